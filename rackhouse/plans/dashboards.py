"""Dashboard queries: KPI counts, time series, top-k, detail table and cascading filters.

An empty selection list means "no filter" everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.text import location_of
from rackhouse.operators.latest import latest_per_key, newest_run
from rackhouse.operators.ordering import top_k, with_position
from rackhouse.operators.series import newest_windows, series_in_windows
from rackhouse.plans import vmware_views as V
from rackhouse.plans.vmware_discovery import newest_names, object_tree
from rackhouse.plans.vmware_rollups import DEFAULT_AS_OF, HOST_INVENTORY_LATEST_SQL, host_inventory_newest

DEFAULT_START = datetime(2026, 3, 2, 0, 0, 0)
DEFAULT_END = datetime(2026, 3, 4, 0, 0, 0)


def _in(col: Column, values: Sequence) -> Column:
    return col.isin(list(values)) if values else F.lit(True)


def kpis(host_snapshots: DataFrame, vm_snapshots: DataFrame, vcenters: Sequence[str] = (),
         datacenters: Sequence[str] = (), clusters: Sequence[str] = ()) -> DataFrame:
    """One row of executive counts from each vCenter's newest run."""
    def keep(df: DataFrame) -> DataFrame:
        return df.filter(_in(F.col("vcenter_uuid"), vcenters) & _in(F.col("datacenter_moid"), datacenters)
                         & _in(F.col("cluster_moid"), clusters))

    hosts = keep(newest_run(host_snapshots)).select(
        F.lit("h").alias("kind"), "vcenter_uuid", "datacenter_moid", "cluster_moid",
        F.col("host_moid").alias("moid"), F.col("runtime.connection_state").alias("conn"),
        F.col("runtime.in_maintenance_mode").alias("maint"), F.lit(None).cast("string").alias("power"))
    vms = keep(newest_run(vm_snapshots).filter(~F.col("template"))).select(
        F.lit("v").alias("kind"), "vcenter_uuid", "datacenter_moid", "cluster_moid",
        F.col("vm_moid").alias("moid"), F.lit(None).cast("string").alias("conn"),
        F.lit(None).cast("boolean").alias("maint"), F.col("runtime.power_state").alias("power"))
    rows = hosts.unionByName(vms)
    is_h, is_v = F.col("kind") == "h", F.col("kind") == "v"

    def pair(c):
        return F.concat_ws("\u0001", F.col("vcenter_uuid"), F.col(c))

    return rows.agg(
        F.count_distinct(F.when(is_h, pair("datacenter_moid"))).alias("datacenters"),
        F.count_distinct(F.when(is_h & F.col("cluster_moid").isNotNull(), pair("cluster_moid"))).alias("clusters"),
        F.count_distinct(F.when(is_h, pair("moid"))).alias("hosts"),
        F.count_distinct(F.when(is_h & (F.col("conn") == "connected"), pair("moid"))).alias("hosts_connected"),
        F.count_distinct(F.when(is_h & F.col("maint"), pair("moid"))).alias("hosts_maintenance"),
        F.count_distinct(F.when(is_v, pair("moid"))).alias("vms"),
        F.count_distinct(F.when(is_v & (F.col("power") == "poweredOn"), pair("moid"))).alias("vms_powered_on"))


def time_series(metrics: DataFrame, objects: DataFrame, metric: str = "cpu_usage_percent",
                start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                host_moids: Sequence[str] = ()) -> DataFrame:
    """(time, host, name, value) of one wide host metric over an inclusive range."""
    if metric not in metrics.columns:
        raise ValueError(f"unknown metric {metric!r}")
    names = newest_names(objects, ["HostSystem"]).select(
        "vcenter_uuid", F.col("moid").alias("host_moid"), F.col("name").alias("entity_name"))
    rows = metrics.filter(F.col("window_end").between(F.lit(start), F.lit(end))
                          & _in(F.col("host_moid"), host_moids))
    return rows.join(names, ["vcenter_uuid", "host_moid"], "inner").select(
        F.col("window_end").alias("time"), "vcenter_uuid", "host_moid", "entity_name",
        F.col(metric).cast("double").alias("value"))


def top_hosts(latest: DataFrame, metric: str = "cpu_usage_percent", k: int = 20) -> DataFrame:
    """The ``k`` hosts with the highest current metric (NULL as 0), ties by id."""
    value = F.coalesce(F.col(metric), F.lit(0)).cast("decimal(12,2)")
    rows = latest.select("vcenter_uuid", "host_moid", "host_name", value.alias("value"))
    ranked = top_k(rows, [F.col("value").desc(), F.col("vcenter_uuid"), F.col("host_moid")], k)
    return ranked.select("rank", "vcenter_uuid", "host_moid", "host_name", "value")


def detail_table(inventory: DataFrame, metrics: DataFrame) -> DataFrame:
    """Current host inventory with each host's newest metrics, numbered in hierarchy order."""
    newest = latest_per_key(metrics.select("vcenter_uuid", "host_moid", "window_end", "disk_total_latency_ms",
                                           "net_usage_mbps"),
                            ["vcenter_uuid", "host_moid"], ["window_end"])
    rows = inventory.join(newest, ["vcenter_uuid", "host_moid"], "left").select(
        "vcenter_uuid", "host_moid", "datacenter_name", "cluster_name", "host_name", "cpu_usage_percent",
        "memory_usage_percent", F.col("window_end").alias("metrics_window_end"), "disk_total_latency_ms",
        "net_usage_mbps")
    order = [F.col("datacenter_name").asc_nulls_last(), F.col("cluster_name").asc_nulls_last(),
             F.col("host_name").asc_nulls_last(), F.col("vcenter_uuid"), F.col("host_moid")]
    positioned = with_position(rows, order)
    return positioned.select("position", *rows.columns)


def filter_options(objects: DataFrame, vcenters: Sequence[str] = (), datacenters: Sequence[str] = (),
                   locations: Sequence[str] = (), clusters: Sequence[str] = (),
                   hosts: Sequence[str] = ()) -> DataFrame:
    """Distinct names per level (vcenter, datacenter, location, cluster, host, vm) under the selections above."""
    tree = object_tree(objects).filter(~F.coalesce(F.col("is_template"), F.lit(False)))
    current = latest_per_key(tree.select("vcenter_uuid", "moid", "poll_time", "object_type", "name",
                                         "datacenter_moid", "cluster_moid", "host_moid"),
                             ["vcenter_uuid", "moid"], ["poll_time"])
    names = current.select("vcenter_uuid", "moid", "name")
    vc = current.filter(F.col("object_type") == "VCenter").groupBy("vcenter_uuid").agg(
        F.max("name").alias("vc_name"))
    a = (current.join(vc, "vcenter_uuid", "left")
         .join(names.select("vcenter_uuid", F.col("moid").alias("datacenter_moid"), F.col("name").alias("dc_name")),
               ["vcenter_uuid", "datacenter_moid"], "left")
         .join(names.select("vcenter_uuid", F.col("moid").alias("cluster_moid"), F.col("name").alias("cl_name")),
               ["vcenter_uuid", "cluster_moid"], "left")
         .join(names.select("vcenter_uuid", F.col("moid").alias("host_moid"), F.col("name").alias("h_name")),
               ["vcenter_uuid", "host_moid"], "left"))
    t = F.col("object_type")
    own_cluster = F.when(t == "ClusterComputeResource", F.col("name")).otherwise(F.col("cl_name"))
    own_host = F.when(t == "HostSystem", F.col("name")).otherwise(F.col("h_name"))
    ok_vc = _in(F.col("vc_name"), vcenters)
    ok_dc = ok_vc & _in(F.col("dc_name"), datacenters)
    ok_loc = ok_dc & _in(location_of(own_cluster), locations)
    ok_cl = ok_loc & _in(own_cluster, clusters)
    ok_h = ok_cl & _in(own_host, hosts)
    level = (F.when(t == "VCenter", F.array(F.struct(F.lit("vcenter").alias("level"), F.col("name").alias("value"))))
             .when((t == "Datacenter") & ok_vc,
                   F.array(F.struct(F.lit("datacenter").alias("level"), F.col("name").alias("value"))))
             .when((t == "ClusterComputeResource") & ok_dc,
                   F.array(F.struct(F.lit("location").alias("level"), location_of(F.col("name")).alias("value")),
                           *[F.when(ok_loc, F.struct(F.lit("cluster").alias("level"), F.col("name").alias("value")))]))
             .when((t == "HostSystem") & ok_cl,
                   F.array(F.struct(F.lit("host").alias("level"), F.col("name").alias("value"))))
             .when((t == "VirtualMachine") & ok_h,
                   F.array(F.struct(F.lit("vm").alias("level"), F.col("name").alias("value")))))
    out = a.select(F.explode(level).alias("o")).select("o.level", "o.value")
    return out.filter(F.col("level").isNotNull() & F.col("value").isNotNull()).distinct()


# ---- entry points ----------------------------------------------------------

def dashboard_kpis(spark: SparkSession, root: str, vcenters: Sequence[str] = (),
                   datacenters: Sequence[str] = (), clusters: Sequence[str] = ()) -> DataFrame:
    t = Tables(spark, root)
    return kpis(t.host_snapshots, t.vm_snapshots, vcenters, datacenters, clusters)


def dashboard_time_series(spark: SparkSession, root: str, metric: str = "cpu_usage_percent",
                          start: datetime = DEFAULT_START, end: datetime = DEFAULT_END,
                          host_moids: Sequence[str] = ()) -> DataFrame:
    t = Tables(spark, root)
    series = V.host_series(t).filter(F.col("start_time") <= F.lit(end))
    return time_series(V.host_metrics(V.rollups_from(t, series)), t.vc_objects, metric, start, end, host_moids)


def dashboard_top_k(spark: SparkSession, root: str, k: int = 20, metric: str = "cpu_usage_percent") -> DataFrame:
    t = Tables(spark, root)
    return top_hosts(host_inventory_newest(t.host_snapshots, t.vc_objects, DEFAULT_AS_OF), metric, k)


def dashboard_detail_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    host = ["vcenter_uuid", "entity_moid"]
    series = V.host_series(t)
    recent = series_in_windows(series, newest_windows(series, host), host)
    return detail_table(V.host_inventory(newest_run(t.host_snapshots), t.vc_objects),
                        V.host_metrics(V.rollups_from(t, recent)))


def dashboard_filter_options(spark: SparkSession, root: str, vcenters: Sequence[str] = (),
                             datacenters: Sequence[str] = (), locations: Sequence[str] = (),
                             clusters: Sequence[str] = (), hosts: Sequence[str] = ()) -> DataFrame:
    return filter_options(Tables(spark, root).vc_objects, vcenters, datacenters, locations, clusters, hosts)


# ---- reference SQL (DuckDB dialect), used by the tests ----

DASHBOARD_KPIS_SQL = """
WITH h AS (
    SELECT * FROM (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots) x
    WHERE collection_timestamp = (SELECT max(collection_timestamp) FROM host_snapshots y
                                  WHERE y.vcenter_uuid = x.vcenter_uuid)
),
v AS (
    SELECT * FROM vm_snapshots x
    WHERE NOT template AND collection_timestamp = (SELECT max(collection_timestamp) FROM vm_snapshots y
                                                   WHERE y.vcenter_uuid = x.vcenter_uuid)
)
SELECT (SELECT count(DISTINCT (vcenter_uuid, datacenter_moid)) FROM h) AS datacenters,
       (SELECT count(DISTINCT (vcenter_uuid, cluster_moid)) FROM h WHERE cluster_moid IS NOT NULL) AS clusters,
       (SELECT count(DISTINCT (vcenter_uuid, host_moid)) FROM h) AS hosts,
       (SELECT count(DISTINCT (vcenter_uuid, host_moid)) FROM h WHERE runtime.connection_state = 'connected')
         AS hosts_connected,
       (SELECT count(DISTINCT (vcenter_uuid, host_moid)) FROM h WHERE runtime.in_maintenance_mode) AS hosts_maintenance,
       (SELECT count(DISTINCT (vcenter_uuid, vm_moid)) FROM v) AS vms,
       (SELECT count(DISTINCT (vcenter_uuid, vm_moid)) FROM v WHERE runtime.power_state = 'poweredOn') AS vms_powered_on
"""

DASHBOARD_TOP_K_SQL = "WITH latest AS (" + HOST_INVENTORY_LATEST_SQL + """)
SELECT (row_number() OVER (ORDER BY coalesce(cpu_usage_percent, 0) DESC, vcenter_uuid, host_moid))::INT AS rank,
       vcenter_uuid, host_moid, host_name, coalesce(cpu_usage_percent, 0)::DECIMAL(12,2) AS value
FROM latest
ORDER BY rank
LIMIT 20
"""

DASHBOARD_TIME_SERIES_SQL = "WITH wide AS (" + V.HOST_METRICS_SQL + """),
names AS (SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name FROM vc_objects
          WHERE object_type = 'HostSystem' GROUP BY ALL)
SELECT w.window_end AS time, w.vcenter_uuid, w.host_moid, n.name AS entity_name, w.cpu_usage_percent AS value
FROM wide w JOIN names n ON n.vcenter_uuid = w.vcenter_uuid AND n.moid = w.host_moid
WHERE w.window_end BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

DASHBOARD_DETAIL_SQL = "WITH inv AS (" + V.HOST_INVENTORY_SQL + "), wide AS (" + V.HOST_METRICS_SQL + """),
latest AS (
    SELECT inv.* FROM inv
    JOIN (SELECT vcenter_uuid, max(collection_timestamp) AS ts FROM host_snapshots GROUP BY ALL) n
      ON n.vcenter_uuid = inv.vcenter_uuid AND n.ts = inv.collection_timestamp
),
m AS (
    SELECT * FROM wide
    QUALIFY row_number() OVER (PARTITION BY vcenter_uuid, host_moid ORDER BY window_end DESC) = 1
)
SELECT (row_number() OVER (ORDER BY l.datacenter_name ASC NULLS LAST, l.cluster_name ASC NULLS LAST,
                                    l.host_name ASC NULLS LAST, l.vcenter_uuid, l.host_moid))::INT AS position,
       l.vcenter_uuid, l.host_moid, l.datacenter_name, l.cluster_name, l.host_name, l.cpu_usage_percent,
       l.memory_usage_percent, m.window_end AS metrics_window_end, m.disk_total_latency_ms, m.net_usage_mbps
FROM latest l LEFT JOIN m ON m.vcenter_uuid = l.vcenter_uuid AND m.host_moid = l.host_moid
"""

DASHBOARD_FILTER_OPTIONS_SQL = """
WITH o AS (
    SELECT * FROM vc_objects WHERE NOT coalesce(is_template, false)
    QUALIFY row_number() OVER (PARTITION BY vcenter_uuid, moid ORDER BY poll_time DESC, name DESC) = 1
)
SELECT DISTINCT level, value FROM (
    SELECT 'vcenter' AS level, name AS value FROM o WHERE object_type = 'VCenter'
    UNION ALL SELECT 'datacenter', name FROM o WHERE object_type = 'Datacenter'
    UNION ALL SELECT 'location', split_part(name, '-', 1) FROM o WHERE object_type = 'ClusterComputeResource'
    UNION ALL SELECT 'cluster', name FROM o WHERE object_type = 'ClusterComputeResource'
    UNION ALL SELECT 'host', name FROM o WHERE object_type = 'HostSystem'
    UNION ALL SELECT 'vm', name FROM o WHERE object_type = 'VirtualMachine'
) WHERE value IS NOT NULL
"""
