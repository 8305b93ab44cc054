"""Table maintenance: duplicate repair, retention and refresh of the latest views."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables, read_table
from rackhouse.operators.latest import drop_repeats, with_ingest_position
from rackhouse.operators.series import SAMPLE_KEY, SERIES_KEY
from rackhouse.plans import monitoring, san, storage
from rackhouse.plans import vmware_load as L
from rackhouse.plans import vmware_rollups as R
from rackhouse.session import scratch_path
from rackhouse.sources.sinks import VersionedTable, export_json
from rackhouse.sources.store import ARCHIVE, Store, day

SERIES_REPAIR_KEY = ["vcenter_uuid", "entity_moid", "counter_id", "instance", "start_time"]
DEFAULT_AS_OF = datetime(2026, 3, 4, 0, 0, 0)


def repair_table(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first stored row per key (by ingest position); rows with a NULL key part stay."""
    return drop_repeats(with_ingest_position(df), keys, "ingest_position")


def repair_snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Repaired series, host and VM snapshot tables."""
    return {
        "perf_series": repair_table(read_table(spark, root, "perf_series"), SERIES_REPAIR_KEY),
        "host_snapshots": repair_table(read_table(spark, root, "host_snapshots"),
                                       ["vcenter_uuid", "host_moid", "collection_timestamp"]),
        "vm_snapshots": repair_table(read_table(spark, root, "vm_snapshots"),
                                     ["vcenter_uuid", "vm_moid", "collection_timestamp"]),
    }


def split_retention(samples: DataFrame, as_of: datetime, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """(kept, expired): a sample expires when it is older than ``as_of - days``."""
    cut = F.lit(as_of - timedelta(days=days)).cast("timestamp")
    expired = F.col("sample_timestamp") < cut
    return samples.filter(~expired), samples.filter(expired)


def archive_expired(expired: DataFrame, path: str) -> None:
    """Write expired samples as JSON lines before they leave the sample table."""
    export_json(expired, path)


LATEST_VIEWS = ["host_inventory_latest", "vm_inventory_latest", "cluster_latest", "datacenter_latest",
                "vm_metrics_latest", "cluster_metrics_latest", "datacenter_metrics_latest", "host_metrics_latest"]


def latest_view_builders(t: Tables, as_of: datetime) -> dict[str, callable]:
    return {
        "host_inventory_latest": lambda: R.host_inventory_newest(t.host_snapshots, t.vc_objects, as_of),
        "vm_inventory_latest": lambda: R.vm_inventory_newest(t.vm_snapshots, t.vc_objects, as_of),
        "cluster_latest": lambda: R.cluster_latest_state(t.vc_objects, t.host_snapshots),
        "datacenter_latest": lambda: R.datacenter_latest_state(t.vc_objects, t.host_snapshots),
        "vm_metrics_latest": lambda: R.vm_metrics_newest(R.current_vm_metrics(t), t.vm_snapshots, t.vc_objects),
        "cluster_metrics_latest": lambda: R.current_cluster_metrics(t),
        "datacenter_metrics_latest": lambda: R.current_datacenter_metrics(t),
        "host_metrics_latest": lambda: R.current_host_metrics(t),
    }


def refresh_views(spark: SparkSession, builders: dict, target: str, order: list[str]) -> DataFrame:
    """Write each view as a new version; a failure is recorded and the next view still runs."""
    log = []
    for name in order:
        start = time.perf_counter()
        try:
            VersionedTable(spark, f"{target}/{name}").write(builders[name]())
            status, error = "success", None
        except Exception as err:  # one broken view must not stop the others
            status, error = "error", str(err)
        elapsed = int((time.perf_counter() - start) * 1000)
        log.append((name, status, elapsed, datetime.now(timezone.utc).replace(tzinfo=None), error))
    result = spark.createDataFrame(log, "view_name STRING, status STRING, duration_ms BIGINT, refreshed_at TIMESTAMP, error STRING")
    result.write.mode("append").parquet(f"{target}/_refresh_log")
    return result.drop("error")


# ---- entry points ----------------------------------------------------------

def snapshot_dedup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Repaired performance series with each kept row's ingest position.

    The repaired host and VM snapshots are stored as new versions of their tables under ``warehouse``, or under a
    fresh scratch folder when none is given.
    """
    repaired, target = repair_snapshots(spark, root), warehouse or scratch_path(spark, "snapshot-repair")
    for name in ("host_snapshots", "vm_snapshots"):
        VersionedTable(spark, f"{target}/{name}").write(repaired[name])
    return repaired["perf_series"].select(
        "ingest_position", "collection_timestamp", "vcenter_uuid", "entity_moid", "counter_id", "instance",
        "start_time", "values")


def retention_split(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90,
                    archive: str | None = None) -> DataFrame:
    """Sample counts per UTC date and retention state."""
    t = Tables(spark, root)
    samples = L.perf_samples(t.perf_series, t.perf_counters)
    kept, expired = split_retention(samples, as_of, days)
    if archive:
        archive_expired(expired, archive)
    both = (kept.withColumn("expired", F.lit(False)).unionByName(expired.withColumn("expired", F.lit(True))))
    return both.groupBy(F.to_date("sample_timestamp").alias("sample_date"), "expired").agg(
        F.count(F.lit(1)).alias("sample_rows"))


def stored_series() -> dict[str, tuple[Callable[..., DataFrame], str, list[str]]]:
    """The stored time series: how each is loaded, the time of its rows, and their key."""
    return {
        "host_collection_load": (L.host_collection_load, "collection_timestamp", L.HOST_KEY),
        "vm_collection_load": (L.vm_collection_load, "collection_timestamp", L.VM_KEY),
        "perf_samples_load": (partial(L.perf_samples_load, together=True), "sample_timestamp", SAMPLE_KEY),
        "perf_rollup_15m": (partial(L.perf_rollup_15m, together=True), "window_start", [*SERIES_KEY, "window_start"]),
        "san_port_delta_load": (san.san_port_delta_load, "collection_timestamp", san.PORT_KEY),
        "iostat_delta_load": (storage.iostat_delta_load, "dump_time", ["node", "kind", "dump_time", "object_key"]),
        "network_interface_table": (monitoring.network_interface_table, "polled_at", ["polled_at", "hostid", "interface"]),
    }


def expire_series(store: Store, times: Mapping[str, str], as_of: datetime, days: int = 90) -> None:
    """Move rows older than ``days`` from the stored tables to their archives, for all tables as one step.

    ``times`` names each table's time column. A run that broke off has changed nothing, and a repeated one finds nothing.
    """
    cut = as_of - timedelta(days=days)
    store.commit([change for table, time in times.items() for change in store.expire(table, time, cut)])


def stored_data_retention(spark: SparkSession, root: str, as_of: datetime = datetime(2026, 5, 31, 12), days: int = 90,
                          warehouse: str | None = None) -> DataFrame:
    """Apply the retention period to every stored time series: rows kept and archived per table and day."""
    store, series = Store(spark, warehouse or scratch_path(spark, "retention")), stored_series()
    for table, (load, time, keys) in series.items():
        rows = load(spark, root)
        if store.folders(f"{table}{ARCHIVE}"):  # what has left the table doesn't come back
            rows = rows.filter(F.col(time) >= F.lit((as_of - timedelta(days=days)).isoformat(sep=" ")).cast("timestamp"))
        store.add_new(table, rows, keys, day(F.col(time)), dealt=False)  # a few days, so few files even if every task has them all
    expire_series(store, {table: time for table, (_, time, _) in series.items()}, as_of, days)
    counts = []
    for table, (_, time, _) in series.items():
        for name, archived in ((table, False), (f"{table}{ARCHIVE}", True)):
            if store.folders(name):
                n = F.count(F.lit(1))
                counts.append(store.read(name, f"{time} TIMESTAMP").groupBy(F.to_date(time).alias("data_date")).agg(
                    (F.lit(0).cast("bigint") if archived else n).alias("kept_rows"),
                    (n if archived else F.lit(0).cast("bigint")).alias("archived_rows")).withColumn("table_name", F.lit(table)))
    if not counts:
        return spark.createDataFrame([], "table_name STRING, data_date DATE, kept_rows BIGINT, archived_rows BIGINT")
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "data_date").agg(
        F.sum("kept_rows").alias("kept_rows"), F.sum("archived_rows").alias("archived_rows"))


def latest_views_refresh(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         target: str | None = None) -> DataFrame:
    """Rebuild every latest view as a new version and report each view's status."""
    t = Tables(spark, root)
    target = target or scratch_path(spark, "latest-views")
    return refresh_views(spark, latest_view_builders(t, as_of), target, LATEST_VIEWS)


# ---- reference SQL (DuckDB dialect), used by the tests ----

RETENTION_SPLIT_SQL = L._SAMPLES_SQL + """
SELECT CAST(sample_timestamp AS DATE) AS sample_date,
       sample_timestamp < TIMESTAMPTZ '2026-03-04 00:00:00+00' - INTERVAL 90 DAY AS expired,
       count(*) AS sample_rows
FROM samples GROUP BY ALL
"""
