"""Keep the current-state host table and the latest views fresh from streaming host snapshots.

Each micro-batch merges its rows into the buckets of the current-state table that they touch (newest row wins, first
and last observation kept; a late row never replaces a newer one). Then the latest views of the vCenters that it
touched are computed anew, from the hour of their newest run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS, read_table
from rackhouse.operators.state import merge_current
from rackhouse.plans import vmware_rollups as R
from rackhouse.plans.vmware_load import HOST_KEY
from rackhouse.session import scratch_path
from rackhouse.sources.store import Store, bucket, run_hour
from rackhouse.streaming.common import read_stream, run_until_done

CURRENT_COLUMNS = ["vcenter_uuid", "host_moid", "name", "cluster_moid", "connection_state", "power_state",
                   "in_maintenance_mode", "first_observed", "last_observed"]
CURRENT_SCHEMA = ("vcenter_uuid STRING, host_moid STRING, name STRING, cluster_moid STRING, connection_state STRING, "
                  "power_state STRING, in_maintenance_mode BOOLEAN, first_observed TIMESTAMP, last_observed TIMESTAMP")
VIEWS = ["host_inventory_latest", "cluster_latest", "datacenter_latest"]


def host_state_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("vcenter_uuid", "host_moid", "name", "cluster_moid",
                            F.col("runtime.connection_state").alias("connection_state"),
                            F.col("runtime.power_state").alias("power_state"),
                            F.col("runtime.in_maintenance_mode").alias("in_maintenance_mode"),
                            "collection_timestamp")


def _merged(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    before = None if stored is None else stored.withColumn("collection_timestamp", F.col("last_observed"))
    return merge_current(rows, ["vcenter_uuid", "host_moid"], ["collection_timestamp"], observed="collection_timestamp",
                         current=before).select(*CURRENT_COLUMNS)


def current_version(spark: SparkSession, out: str) -> DataFrame:
    """The current-state table as the last micro-batch left it."""
    return Store(spark, out).read("hosts_current", CURRENT_SCHEMA)


def latest_views(snapshots: DataFrame, objects: DataFrame) -> dict[str, DataFrame]:
    """The latest views by the given snapshots. They are stamped with the run that they show."""
    inventory = R.host_inventory_newest(snapshots, objects, R.DEFAULT_AS_OF)
    return {"host_inventory_latest": inventory.withColumn("materialized_at", F.col("collection_timestamp")),
            "cluster_latest": R.cluster_latest_state(objects, snapshots),
            "datacenter_latest": R.datacenter_latest_state(objects, snapshots)}


def refresh_views(store: Store, objects: DataFrame, vcenters: list[str]) -> None:
    """Replace the given vCenters' rows in every latest view, as one step."""
    own = F.col("vcenter_uuid").isin(vcenters)
    newest = (store.read("hosts_current", CURRENT_SCHEMA).filter(own).groupBy("vcenter_uuid")
              .agg(F.max("last_observed").alias("newest")).select(run_hour(F.col("newest"))).distinct())
    snapshots = store.read("host_snapshots", SCHEMAS["host_snapshots"], [r[0] for r in newest.collect()]).filter(own)
    part = bucket(["vcenter_uuid"], 2 ** 31)
    names = store.spark.createDataFrame([(v,) for v in vcenters], "vcenter_uuid STRING")
    parts = [r[0] for r in names.select(part).collect()]
    views = latest_views(snapshots, objects.filter(own))
    store.commit([change for view in VIEWS for change in store.write(view, views[view], part, parts)])


def run_latest_stream(spark: SparkSession, source_folder: str, out: str, max_files: int | None = None,
                      objects: DataFrame | None = None) -> None:
    """Process the snapshots that have landed. With discovered ``objects``, the latest views are kept too."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, out)
        store.add_new("host_snapshots", batch, HOST_KEY, run_hour(F.col("collection_timestamp")))
        store.merge("hosts_current", host_state_rows(batch), bucket(["vcenter_uuid", "host_moid"]), _merged)
        vcenters = [r[0] for r in batch.select("vcenter_uuid").distinct().collect()]
        if objects is not None and vcenters:
            refresh_views(store, objects, vcenters)

    stream = read_stream(spark, source_folder, "host_snapshots", max_files)
    run_until_done(stream.writeStream.foreachBatch(handle), os.path.join(out, "_checkpoint"))


def latest_state_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "latest-state-stream")
    run_latest_stream(spark, root, out, objects=read_table(spark, root, "vc_objects"))
    return current_version(spark, out)


# Reference SQL (DuckDB): the final table equals a batch upsert of all snapshots.
LATEST_STATE_STREAM_SQL = """
WITH r AS (
    SELECT vcenter_uuid, host_moid, name, cluster_moid, runtime.connection_state AS connection_state,
           runtime.power_state AS power_state, runtime.in_maintenance_mode AS in_maintenance_mode,
           collection_timestamp
    FROM host_snapshots
),
b AS (SELECT vcenter_uuid, host_moid, min(collection_timestamp) AS first_observed,
             max(collection_timestamp) AS last_observed FROM r GROUP BY ALL)
SELECT r.vcenter_uuid, r.host_moid, name, cluster_moid, connection_state, power_state, in_maintenance_mode,
       first_observed, last_observed
FROM r JOIN b ON b.vcenter_uuid = r.vcenter_uuid AND b.host_moid = r.host_moid
    AND b.last_observed = r.collection_timestamp
QUALIFY row_number() OVER (PARTITION BY r.vcenter_uuid, r.host_moid ORDER BY name, cluster_moid) = 1
"""
