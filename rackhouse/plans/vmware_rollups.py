"""Cluster and datacenter rollups per run, latest state, and 15-minute slot reports.

Rollups aggregate each input separately (hosts, VMs, datastores, statistics)
to one row per group and run, then join the small results: no fan-out join
feeds an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.numeric import exact_percent
from rackhouse.functions.text import location_of
from rackhouse.functions.time import floor_to_slot
from rackhouse.operators import series as S
from rackhouse.operators.latest import latest_per_key, latest_snapshot, newest_run
from rackhouse.plans import vmware_load as L
from rackhouse.plans import vmware_views as V
from rackhouse.plans.vmware_discovery import current_objects, newest_names

MIB = 1024 * 1024
DEFAULT_AS_OF = datetime(2026, 3, 4, 0, 0, 0)
RUN = ["vcenter_uuid", "collection_timestamp"]
STAT_COUNTERS = ["cpu.usage.average", "mem.usage.average", "disk.read.average", "disk.write.average",
                 "net.received.average", "net.transmitted.average"]


def host_members(snapshots: DataFrame) -> DataFrame:
    """Distinct host runs with capacity and use, NULL read as 0."""
    hosts = L.distinct_host_snapshots(snapshots)
    return hosts.select(
        *RUN, "datacenter_moid", "cluster_moid", "host_moid", "datastores",
        (F.coalesce(F.col("num_cpu_cores"), F.lit(0)).cast("bigint")
         * F.coalesce(F.col("cpu_mhz"), F.lit(0))).alias("cpu_capacity"),
        F.coalesce(F.col("runtime.overall_cpu_usage"), F.lit(0)).cast("bigint").alias("cpu_used"),
        F.coalesce(F.col("memory_size"), F.lit(0)).alias("mem_capacity"),
        (F.coalesce(F.col("runtime.overall_memory_usage"), F.lit(0)).cast("bigint") * F.lit(MIB)).alias("mem_used"),
        F.col("runtime.connection_state").alias("connection_state"),
        F.col("runtime.in_maintenance_mode").alias("in_maintenance_mode"),
        floor_to_slot(F.col("collection_timestamp")).alias("window_end"))


def host_stats(stats: DataFrame) -> DataFrame:
    """Per host and window: CPU and memory avg/min/max, disk and network sums (HostSystem stats)."""
    name = F.col("counter_name")
    disk = name.isin("disk.read.average", "disk.write.average")
    net = name.isin("net.received.average", "net.transmitted.average")

    def pick(cond, c, agg):
        return agg(F.when(cond, F.col(c)))

    return (stats.filter(F.col("entity_type") == "HostSystem")
            .groupBy("vcenter_uuid", F.col("entity_moid").alias("host_moid"), "window_end").agg(
                pick(name == "cpu.usage.average", "stat_avg", F.max).alias("cpu_avg"),
                pick(name == "cpu.usage.average", "stat_min", F.min).alias("cpu_min"),
                pick(name == "cpu.usage.average", "stat_max", F.max).alias("cpu_max"),
                pick(name == "mem.usage.average", "stat_avg", F.max).alias("mem_avg"),
                pick(name == "mem.usage.average", "stat_min", F.min).alias("mem_min"),
                pick(name == "mem.usage.average", "stat_max", F.max).alias("mem_max"),
                pick(disk, "stat_avg", F.sum).alias("disk_avg"),
                pick(disk, "stat_min", F.sum).alias("disk_min"),
                pick(disk, "stat_max", F.sum).alias("disk_max"),
                pick(net, "stat_avg", F.sum).alias("net_avg"),
                pick(net, "stat_min", F.sum).alias("net_min"),
                pick(net, "stat_max", F.sum).alias("net_max")))


def _rollup(members: DataFrame, vms: DataFrame, stats: DataFrame, group: str) -> DataFrame:
    keys = [*RUN, group]
    # members hold one row per host and run, so counting rows counts distinct hosts; only the
    # cluster count needs a distinct aggregate (a single one, so rows are not expanded per aggregate)
    capacity = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("host_count"),
        F.count_distinct("cluster_moid").alias("cluster_count"),
        F.sum("cpu_capacity").alias("cpu_capacity_mhz"), F.sum("cpu_used").alias("cpu_used_mhz"),
        F.sum("mem_capacity").alias("memory_capacity_bytes"), F.sum("mem_used").alias("memory_used_bytes"))
    stores = (members.select(*keys, F.explode("datastores").alias("d"))
              .groupBy(*keys, F.col("d.datastore_moid").alias("datastore_moid"))
              .agg(F.max("d.capacity").alias("cap"), F.max("d.free_space").alias("free"))
              .groupBy(*keys).agg(F.sum("cap").alias("storage_capacity_bytes"),
                                  (F.sum("cap") - F.sum("free")).alias("storage_used_bytes")))
    vm_counts = (vms.join(members.select(*RUN, "host_moid", group), [*RUN, "host_moid"])
                 .groupBy(*keys).agg(F.count_distinct("vm_moid").alias("vm_count")))
    st = (members.select(*RUN, group, "host_moid", "window_end")
          .join(stats, ["vcenter_uuid", "host_moid", "window_end"])
          .groupBy(*keys).agg(
              F.avg("cpu_avg").alias("cpu_avg"), F.min("cpu_min").alias("cpu_min"), F.max("cpu_max").alias("cpu_max"),
              F.avg("mem_avg").alias("mem_avg"), F.min("mem_min").alias("mem_min"), F.max("mem_max").alias("mem_max"),
              F.sum("disk_avg").alias("disk_avg_kbps"), F.sum("disk_min").alias("disk_min_kbps"),
              F.sum("disk_max").alias("disk_max_kbps"), F.sum("net_avg").alias("net_avg_kbps"),
              F.sum("net_min").alias("net_min_kbps"), F.sum("net_max").alias("net_max_kbps")))
    return (capacity.join(stores, keys, "left").join(vm_counts, keys, "left").join(st, keys, "left")
            .withColumn("vm_count", F.coalesce("vm_count", F.lit(0)).cast("bigint"))
            .withColumn("storage_capacity_bytes", F.coalesce("storage_capacity_bytes", F.lit(0)).cast("bigint"))
            .withColumn("storage_used_bytes", F.coalesce("storage_used_bytes", F.lit(0)).cast("bigint")))


def _vm_runs(vm_snapshots: DataFrame) -> DataFrame:
    return vm_snapshots.filter(~F.col("template")).select(*RUN, "host_moid", "vm_moid").distinct()


def cluster_metrics(host_snapshots: DataFrame, vm_snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Per cluster and run: counts, capacity and use, pooled statistics (NULL without stats)."""
    members = host_members(host_snapshots).filter(F.col("cluster_moid").isNotNull())
    out = _rollup(members, _vm_runs(vm_snapshots), host_stats(stats), "cluster_moid")
    return out.select(
        "vcenter_uuid", "cluster_moid", "collection_timestamp", F.col("host_count").cast("bigint"), "vm_count",
        "cpu_capacity_mhz", "cpu_used_mhz", "memory_capacity_bytes", "memory_used_bytes",
        "storage_capacity_bytes", "storage_used_bytes", "cpu_avg", "cpu_min", "cpu_max", "mem_avg", "mem_min",
        "mem_max", "disk_avg_kbps", "disk_min_kbps", "disk_max_kbps", "net_avg_kbps", "net_min_kbps",
        "net_max_kbps")


def datacenter_metrics(host_snapshots: DataFrame, vm_snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Per datacenter and run, standalone hosts included; statistics default to 0."""
    members = host_members(host_snapshots)
    out = _rollup(members, _vm_runs(vm_snapshots), host_stats(stats), "datacenter_moid")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0.0)).alias(c)

    return out.select(
        "vcenter_uuid", "datacenter_moid", "collection_timestamp", F.col("cluster_count").cast("bigint"),
        F.col("host_count").cast("bigint"), "vm_count", "cpu_capacity_mhz", "cpu_used_mhz",
        "memory_capacity_bytes", "memory_used_bytes", "storage_capacity_bytes", "storage_used_bytes",
        *[zero(c) for c in ("cpu_avg", "cpu_min", "cpu_max", "mem_avg", "mem_min", "mem_max",
                            "disk_avg_kbps", "net_avg_kbps")])


def newest_run_hosts(host_snapshots: DataFrame) -> DataFrame:
    """Host rows of each vCenter's newest collection run."""
    return host_members(newest_run(host_snapshots))


def _state_sums(hosts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and sums over one run's hosts (one row per host, so conditional counts are distinct counts)."""
    conn = F.col("connection_state")
    return hosts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("host_total"),
        F.count_if(F.coalesce(conn == "connected", F.lit(False))).alias("hosts_connected"),
        F.count_if(F.coalesce(F.col("in_maintenance_mode"), F.lit(False))).alias("hosts_maintenance"),
        F.count_if(F.coalesce(conn != "connected", F.lit(False))).alias("hosts_disconnected"),
        F.count_distinct("cluster_moid").alias("cluster_count"),
        F.sum("cpu_capacity").alias("cpu_capacity_mhz"), F.sum("cpu_used").alias("cpu_used_mhz"),
        F.sum("mem_capacity").alias("memory_capacity_bytes"), F.sum("mem_used").alias("memory_used_bytes"))


def _zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return df


def cluster_latest_state(objects: DataFrame, host_snapshots: DataFrame) -> DataFrame:
    """Every discovered cluster, even empty ones, with its hosts at the vCenter's newest run."""
    clusters = current_objects(objects, ["ClusterComputeResource"]).select(
        "vcenter_uuid", F.col("moid").alias("cluster_moid"), F.col("name").alias("cluster_name"))
    sums = _state_sums(newest_run_hosts(host_snapshots).filter(F.col("cluster_moid").isNotNull()),
                       ["vcenter_uuid", "cluster_moid"])
    out = _zero_fill(clusters.join(sums, ["vcenter_uuid", "cluster_moid"], "left"),
                     ["host_total", "hosts_connected", "hosts_maintenance", "hosts_disconnected",
                      "cpu_capacity_mhz", "cpu_used_mhz", "memory_capacity_bytes", "memory_used_bytes"])
    return out.select(
        "vcenter_uuid", "cluster_moid", "cluster_name", "host_total", "hosts_connected", "hosts_maintenance",
        "hosts_disconnected", "cpu_capacity_mhz", "cpu_used_mhz",
        (F.col("cpu_capacity_mhz") - F.col("cpu_used_mhz")).alias("cpu_free_mhz"),
        "memory_capacity_bytes", "memory_used_bytes",
        (F.col("memory_capacity_bytes") - F.col("memory_used_bytes")).alias("memory_free_bytes"),
        exact_percent(F.col("cpu_used_mhz"), F.col("cpu_capacity_mhz")).alias("cpu_percent"),
        exact_percent(F.col("memory_used_bytes"), F.col("memory_capacity_bytes")).alias("memory_percent"))


def datacenter_latest_state(objects: DataFrame, host_snapshots: DataFrame) -> DataFrame:
    """Every discovered datacenter with its hosts at the newest run and its distinct locations."""
    current = current_objects(objects, ["Datacenter", "ClusterComputeResource"])
    dcs = current.filter(F.col("object_type") == "Datacenter").select(
        "vcenter_uuid", F.col("moid").alias("datacenter_moid"), F.col("name").alias("datacenter_name"))
    hosts = newest_run_hosts(host_snapshots)
    sums = _state_sums(hosts, ["vcenter_uuid", "datacenter_moid"])
    cl_names = current.filter(F.col("object_type") == "ClusterComputeResource").select(
        "vcenter_uuid", F.col("moid").alias("cluster_moid"), location_of(F.col("name")).alias("location"))
    locs = (hosts.select("vcenter_uuid", "datacenter_moid", "cluster_moid").distinct()
            .join(cl_names, ["vcenter_uuid", "cluster_moid"])
            .groupBy("vcenter_uuid", "datacenter_moid")
            .agg(F.array_sort(F.collect_set("location")).alias("locations")))
    out = _zero_fill(dcs.join(sums, ["vcenter_uuid", "datacenter_moid"], "left"),
                     ["cluster_count", "host_total", "hosts_connected", "cpu_capacity_mhz", "cpu_used_mhz",
                      "memory_capacity_bytes", "memory_used_bytes"])
    out = out.join(locs, ["vcenter_uuid", "datacenter_moid"], "left")
    return out.select(
        "vcenter_uuid", "datacenter_moid", "datacenter_name", "cluster_count", "host_total", "hosts_connected",
        "cpu_capacity_mhz", "cpu_used_mhz", "memory_capacity_bytes", "memory_used_bytes",
        exact_percent(F.col("cpu_used_mhz"), F.col("cpu_capacity_mhz")).alias("cpu_percent"),
        exact_percent(F.col("memory_used_bytes"), F.col("memory_capacity_bytes")).alias("memory_percent"),
        F.when(F.size("locations") > 0, F.col("locations")).alias("locations"))


def newest_per_vcenter(df: DataFrame, time_col: str) -> DataFrame:
    """Rows at each vCenter's greatest ``time_col``."""
    return latest_snapshot(df, time_col, per=["vcenter_uuid"])


def host_inventory_newest(host_snapshots: DataFrame, objects: DataFrame, as_of: datetime) -> DataFrame:
    return V.host_inventory(newest_run(host_snapshots), objects).select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "host_name", "cluster_name", "cpu_usage_percent",
        "memory_usage_percent", "datastore_count", "datastore_names",
        F.lit(as_of).cast("timestamp").alias("materialized_at"))


def vm_inventory_newest(vm_snapshots: DataFrame, objects: DataFrame, as_of: datetime) -> DataFrame:
    newest = newest_run(vm_snapshots.filter(~F.col("template")))
    return V.vm_inventory(newest, objects).withColumn("materialized_at", F.lit(as_of).cast("timestamp"))


def vm_metrics_newest(newest: DataFrame, vm_snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """The given newest VM metrics with VM, host and cluster names."""
    vm = latest_per_key(vm_snapshots.select("vcenter_uuid", "vm_moid", "collection_timestamp", "name",
                                            "host_moid", "cluster_moid"),
                        ["vcenter_uuid", "vm_moid"], ["collection_timestamp"]).drop("collection_timestamp")
    names = newest_names(objects, ["ClusterComputeResource", "HostSystem"]).drop("object_type")
    hn = names.select("vcenter_uuid", F.col("moid").alias("host_moid"), F.col("name").alias("host_name"))
    cn = names.select("vcenter_uuid", F.col("moid").alias("cluster_moid"), F.col("name").alias("cluster_name"))
    out = (newest.join(vm, ["vcenter_uuid", "vm_moid"], "left")
           .join(hn, ["vcenter_uuid", "host_moid"], "left").join(cn, ["vcenter_uuid", "cluster_moid"], "left"))
    return out.select("vcenter_uuid", "vm_moid", "window_end", F.col("name").alias("vm_name"), "host_name",
                      "cluster_name", "cpu_usage_percent", "memory_usage_ratio", "disk_total_kbps",
                      "net_total_kbps")


def stats_from(t: Tables, windows: DataFrame | None = None,
               entity_types: Sequence[str] = ("HostSystem",)) -> DataFrame:
    """Pooled statistics of the counters that the rollups use, for the given windows only where stated."""
    series = S.of_counters(t.perf_series.filter(F.col("entity_type").isin(list(entity_types))), t.perf_counters,
                           STAT_COUNTERS)
    if windows is not None:
        series = S.series_in_windows(series, windows)
    return L.counter_stats(L.perf_samples(series, t.perf_counters))


def run_windows(snapshots: DataFrame) -> DataFrame:
    """The window that each run of ``snapshots`` reports on."""
    return snapshots.select("vcenter_uuid", floor_to_slot(F.col("collection_timestamp")).alias("window_end")).distinct()


def vms_of_runs(vm_snapshots: DataFrame, hosts: DataFrame) -> DataFrame:
    """VM snapshots of the runs of ``hosts``, filtered before anything is shuffled."""
    return vm_snapshots.join(S.bounded_broadcast(hosts.select(*RUN).distinct(), 100_000), RUN, "left_semi")


def current_cluster_metrics(t: Tables) -> DataFrame:
    """Cluster metrics of each vCenter's newest run that saw a cluster, computed from that run alone."""
    hosts = newest_run(t.host_snapshots.filter(F.col("cluster_moid").isNotNull()))
    return cluster_metrics(hosts, vms_of_runs(t.vm_snapshots, hosts), stats_from(t, run_windows(hosts)))


def current_datacenter_metrics(t: Tables) -> DataFrame:
    """Datacenter metrics of each vCenter's newest run, computed from that run alone."""
    hosts = newest_run(t.host_snapshots)
    return datacenter_metrics(hosts, vms_of_runs(t.vm_snapshots, hosts), stats_from(t, run_windows(hosts)))


def current_vm_metrics(t: Tables) -> DataFrame:
    """Wide VM metrics of each vCenter's newest window."""
    series = t.perf_series.filter(F.col("entity_type") == "VirtualMachine")
    totals = S.with_counter_info(series, S.counter_names(t.perf_counters)).filter(V.is_vm_total())
    recent = S.series_in_windows(series, S.newest_windows(totals))
    return newest_per_vcenter(V.vm_metrics(V.rollups_from(t, recent)), "window_end")


def current_host_metrics(t: Tables) -> DataFrame:
    """Wide host metrics of each vCenter's newest window."""
    series = V.host_series(t)
    recent = S.series_in_windows(series, S.newest_windows(series))
    return newest_per_vcenter(V.host_metrics(V.rollups_from(t, recent)), "window_end")


# ---- slot reports ------------------------------------------------------------


def interval_host_vm(host_snapshots: DataFrame, vm_snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Last full 15-minute slot per host and per VM in GHz and GB, from the snapshots of the newest runs.

    Capacity, used and free CPU (GHz) and memory (GB); disk = read + write;
    missing statistics count 0; provisioned = committed + uncommitted.
    """
    hosts = host_members(host_snapshots)
    hs = host_stats(stats)
    h = hosts.join(hs, ["vcenter_uuid", "host_moid", "window_end"], "left").select(
        F.lit("host").alias("level"), "vcenter_uuid", F.col("host_moid").alias("entity_moid"),
        F.col("window_end").alias("slot_end"),
        F.round(F.col("cpu_capacity") / 1000.0, 2).alias("cpu_capacity_ghz"),
        F.round(F.col("cpu_used") / 1000.0, 2).alias("cpu_used_ghz"),
        F.round((F.col("cpu_capacity") - F.col("cpu_used")) / 1000.0, 2).alias("cpu_free_ghz"),
        F.round(F.col("mem_capacity") / float(2 ** 30), 2).alias("memory_capacity_gb"),
        F.round(F.col("mem_used") / float(2 ** 30), 2).alias("memory_used_gb"),
        F.round((F.col("mem_capacity") - F.col("mem_used")) / float(2 ** 30), 2).alias("memory_free_gb"),
        F.round(F.coalesce(F.col("disk_avg"), F.lit(0.0)), 2).alias("disk_kbps"),
        F.lit(None).cast("double").alias("provisioned_gb"))
    vms = L.distinct_vm_snapshots(vm_snapshots)
    disk = stats.filter(F.col("counter_name").isin("disk.read.average", "disk.write.average")).groupBy(
        "vcenter_uuid", "entity_moid", "window_end").agg(
        F.sum("stat_avg").alias("disk_avg"), F.count(F.lit(1)).alias("disk_parts"))
    v = (vms.withColumn("window_end", floor_to_slot(F.col("collection_timestamp")))
         .join(disk.withColumnRenamed("entity_moid", "vm_moid"), ["vcenter_uuid", "vm_moid", "window_end"], "left")
         .select(F.lit("vm").alias("level"), "vcenter_uuid", F.col("vm_moid").alias("entity_moid"),
                 F.col("window_end").alias("slot_end"),
                 F.round(F.col("max_cpu_usage") / 1000.0, 2).alias("cpu_capacity_ghz"),
                 F.round(F.col("runtime.overall_cpu_usage") / 1000.0, 2).alias("cpu_used_ghz"),
                 F.round((F.col("max_cpu_usage") - F.col("runtime.overall_cpu_usage")) / 1000.0, 2)
                 .alias("cpu_free_ghz"),
                 F.round(F.col("memory_size_mb") / 1024.0, 2).alias("memory_capacity_gb"),
                 F.round(F.col("runtime.guest_memory_usage") / 1024.0, 2).alias("memory_used_gb"),
                 F.round((F.col("memory_size_mb") - F.col("runtime.guest_memory_usage")) / 1024.0, 2)
                 .alias("memory_free_gb"),
                 F.round(F.when(F.col("disk_parts") == 2, F.col("disk_avg")).otherwise(0.0), 2).alias("disk_kbps"),
                 F.round((L._sum_field("datastores", "committed") + L._sum_field("datastores", "uncommitted"))
                         / float(2 ** 30), 2).alias("provisioned_gb")))
    return h.unionByName(v)


def interval_cluster_dc(host_snapshots: DataFrame, stats: DataFrame) -> DataFrame:
    """Last full slot per cluster and per vCenter-wide datacenter, from the snapshots of the newest runs.

    Average, minimum and maximum CPU and memory percentages are summed over the
    reporting hosts and divided by the count of all hosts, reporting or not.
    """
    hosts = host_members(host_snapshots)
    j = hosts.join(host_stats(stats), ["vcenter_uuid", "host_moid", "window_end"], "left")

    def level(name: str, keys: list[str]) -> DataFrame:
        n = F.count(F.lit(1))
        return j.groupBy(*keys).agg(
            n.alias("host_count"),
            F.round(F.sum("cpu_capacity") / 1000.0, 2).alias("cpu_capacity_ghz"),
            F.round(F.sum("cpu_used") / 1000.0, 2).alias("cpu_used_ghz"),
            F.round(F.sum("mem_capacity") / float(2 ** 30), 2).alias("memory_capacity_gb"),
            F.round(F.sum("mem_used") / float(2 ** 30), 2).alias("memory_used_gb"),
            *[F.round(F.coalesce(F.sum(c), F.lit(0.0)) / n, 2).alias(f"{c}_percent")
              for c in ("cpu_avg", "cpu_min", "cpu_max", "mem_avg", "mem_min", "mem_max")],
            F.max("window_end").alias("slot_end"),
        ).withColumn("level", F.lit(name))

    clusters = level("cluster", ["vcenter_uuid", "cluster_moid"]).filter(F.col("cluster_moid").isNotNull()) \
        .withColumnRenamed("cluster_moid", "entity_moid")
    vcenter = level("datacenter", ["vcenter_uuid"]).withColumn("entity_moid", F.col("vcenter_uuid"))
    return clusters.unionByName(vcenter)


# ---- entry points ----------------------------------------------------------

def cluster_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per cluster and run: counts, capacity, use and pooled statistics."""
    t = Tables(spark, root)
    out = cluster_metrics(t.host_snapshots, t.vm_snapshots, stats_from(t))
    if warehouse:
        from rackhouse.sources.sinks import append_new

        append_new(out.withColumn("collection_date", F.to_date("collection_timestamp")),
                   f"{warehouse}/cluster_metrics", ["vcenter_uuid", "cluster_moid", "collection_timestamp"],
                   ["collection_date"])
    return out


def datacenter_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per datacenter and run: counts, capacity, use and pooled statistics."""
    t = Tables(spark, root)
    out = datacenter_metrics(t.host_snapshots, t.vm_snapshots, stats_from(t))
    if warehouse:
        from rackhouse.sources.sinks import append_new

        append_new(out.withColumn("collection_date", F.to_date("collection_timestamp")),
                   f"{warehouse}/datacenter_metrics", ["vcenter_uuid", "datacenter_moid", "collection_timestamp"],
                   ["collection_date"])
    return out


def cluster_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cluster_latest_state(t.vc_objects, t.host_snapshots)


def datacenter_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return datacenter_latest_state(t.vc_objects, t.host_snapshots)


def host_inventory_latest(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return host_inventory_newest(t.host_snapshots, t.vc_objects, as_of)


def vm_metrics_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vm_metrics_newest(current_vm_metrics(t), t.vm_snapshots, t.vc_objects)


def host_vm_interval_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hosts, vms = newest_run(t.host_snapshots), newest_run(t.vm_snapshots.filter(~F.col("template")))
    slots = run_windows(hosts).unionByName(run_windows(vms))
    return interval_host_vm(hosts, vms, stats_from(t, slots, ("HostSystem", "VirtualMachine")))


def cluster_dc_interval_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hosts = newest_run(t.host_snapshots)
    return interval_cluster_dc(hosts, stats_from(t, run_windows(hosts)))


# ---- reference SQL (DuckDB dialect), used by the tests ----

_HOST_STATS_SQL = L._SAMPLES_SQL + """
, stats AS (
    SELECT vcenter_uuid, entity_type, entity_moid, counter_name, window_end,
           avg(value) / CASE WHEN any_value(unit) = 'percent' THEN 100 ELSE 1 END AS stat_avg,
           min(value) / CASE WHEN any_value(unit) = 'percent' THEN 100.0 ELSE 1.0 END AS stat_min,
           max(value) / CASE WHEN any_value(unit) = 'percent' THEN 100.0 ELSE 1.0 END AS stat_max
    FROM windowed WHERE in_catalog GROUP BY ALL
),
hs AS (
    SELECT vcenter_uuid, entity_moid AS host_moid, window_end,
           max(stat_avg) FILTER (WHERE counter_name = 'cpu.usage.average') AS cpu_avg,
           min(stat_min) FILTER (WHERE counter_name = 'cpu.usage.average') AS cpu_min,
           max(stat_max) FILTER (WHERE counter_name = 'cpu.usage.average') AS cpu_max,
           max(stat_avg) FILTER (WHERE counter_name = 'mem.usage.average') AS mem_avg,
           min(stat_min) FILTER (WHERE counter_name = 'mem.usage.average') AS mem_min,
           max(stat_max) FILTER (WHERE counter_name = 'mem.usage.average') AS mem_max,
           sum(stat_avg) FILTER (WHERE counter_name IN ('disk.read.average', 'disk.write.average')) AS disk_avg,
           sum(stat_min) FILTER (WHERE counter_name IN ('disk.read.average', 'disk.write.average')) AS disk_min,
           sum(stat_max) FILTER (WHERE counter_name IN ('disk.read.average', 'disk.write.average')) AS disk_max,
           sum(stat_avg) FILTER (WHERE counter_name IN ('net.received.average', 'net.transmitted.average')) AS net_avg,
           sum(stat_min) FILTER (WHERE counter_name IN ('net.received.average', 'net.transmitted.average')) AS net_min,
           sum(stat_max) FILTER (WHERE counter_name IN ('net.received.average', 'net.transmitted.average')) AS net_max
    FROM stats WHERE entity_type = 'HostSystem' GROUP BY ALL
),
m AS (
    SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp)
           vcenter_uuid, collection_timestamp, datacenter_moid, cluster_moid, host_moid, datastores,
           coalesce(num_cpu_cores, 0)::BIGINT * coalesce(cpu_mhz, 0) AS cpu_cap,
           coalesce(runtime.overall_cpu_usage, 0)::BIGINT AS cpu_used, coalesce(memory_size, 0) AS mem_cap,
           coalesce(runtime.overall_memory_usage, 0)::BIGINT * 1048576 AS mem_used,
           to_timestamp((epoch_us(collection_timestamp) // 900000000) * 900) AS window_end
    FROM host_snapshots
),
vms AS (SELECT DISTINCT vcenter_uuid, collection_timestamp, host_moid, vm_moid FROM vm_snapshots WHERE NOT template)
"""


def _rollup_sql(group: str, zero_stats: bool) -> str:
    z = (lambda c: f"coalesce({c}, 0.0)") if zero_stats else (lambda c: c)
    where = "WHERE cluster_moid IS NOT NULL" if group == "cluster_moid" else ""
    stat_cols = ["cpu_avg", "cpu_min", "cpu_max", "mem_avg", "mem_min", "mem_max", "disk_avg_kbps"]
    stat_cols += (["net_avg_kbps"] if zero_stats else ["disk_min_kbps", "disk_max_kbps", "net_avg_kbps",
                                                       "net_min_kbps", "net_max_kbps"])
    return _HOST_STATS_SQL + f"""
, mm AS (SELECT * FROM m {where}),
cap AS (
    SELECT vcenter_uuid, {group}, collection_timestamp, count(DISTINCT host_moid) AS host_count,
           count(DISTINCT cluster_moid) AS cluster_count, sum(cpu_cap)::BIGINT AS cpu_capacity_mhz,
           sum(cpu_used)::BIGINT AS cpu_used_mhz, sum(mem_cap)::BIGINT AS memory_capacity_bytes,
           sum(mem_used)::BIGINT AS memory_used_bytes
    FROM mm GROUP BY ALL
),
sto AS (
    SELECT vcenter_uuid, {group}, collection_timestamp, sum(cap)::BIGINT AS c, (sum(cap) - sum(free))::BIGINT AS u
    FROM (SELECT vcenter_uuid, {group}, collection_timestamp, d.datastore_moid, max(d.capacity) AS cap,
                 max(d.free_space) AS free
          FROM (SELECT vcenter_uuid, {group}, collection_timestamp, unnest(datastores) AS d FROM mm) GROUP BY ALL)
    GROUP BY ALL
),
vmc AS (
    SELECT mm.vcenter_uuid, mm.{group}, mm.collection_timestamp, count(DISTINCT vms.vm_moid) AS vm_count
    FROM vms JOIN mm ON mm.vcenter_uuid = vms.vcenter_uuid AND mm.collection_timestamp = vms.collection_timestamp
        AND mm.host_moid = vms.host_moid
    GROUP BY ALL
),
st AS (
    SELECT mm.vcenter_uuid, mm.{group}, mm.collection_timestamp,
           avg(cpu_avg) AS cpu_avg, min(cpu_min) AS cpu_min, max(cpu_max) AS cpu_max,
           avg(mem_avg) AS mem_avg, min(mem_min) AS mem_min, max(mem_max) AS mem_max,
           sum(disk_avg) AS disk_avg_kbps, sum(disk_min) AS disk_min_kbps, sum(disk_max) AS disk_max_kbps,
           sum(net_avg) AS net_avg_kbps, sum(net_min) AS net_min_kbps, sum(net_max) AS net_max_kbps
    FROM mm JOIN hs ON hs.vcenter_uuid = mm.vcenter_uuid AND hs.host_moid = mm.host_moid
        AND hs.window_end = mm.window_end
    GROUP BY ALL
)
SELECT cap.vcenter_uuid, cap.{group}, cap.collection_timestamp,
       {"cap.cluster_count, " if zero_stats else ""}cap.host_count, coalesce(vmc.vm_count, 0) AS vm_count,
       cap.cpu_capacity_mhz, cap.cpu_used_mhz, cap.memory_capacity_bytes, cap.memory_used_bytes,
       coalesce(sto.c, 0) AS storage_capacity_bytes, coalesce(sto.u, 0) AS storage_used_bytes,
       {", ".join(f"{z('st.' + c)} AS {c}" for c in stat_cols)}
FROM cap
LEFT JOIN sto ON sto.vcenter_uuid = cap.vcenter_uuid AND sto.{group} = cap.{group}
    AND sto.collection_timestamp = cap.collection_timestamp
LEFT JOIN vmc ON vmc.vcenter_uuid = cap.vcenter_uuid AND vmc.{group} = cap.{group}
    AND vmc.collection_timestamp = cap.collection_timestamp
LEFT JOIN st ON st.vcenter_uuid = cap.vcenter_uuid AND st.{group} = cap.{group}
    AND st.collection_timestamp = cap.collection_timestamp
"""


CLUSTER_ROLLUP_SQL = _rollup_sql("cluster_moid", zero_stats=False)
DATACENTER_ROLLUP_SQL = _rollup_sql("datacenter_moid", zero_stats=True)

_NEWEST_HOSTS_SQL = """
WITH h AS (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots),
newest AS (SELECT vcenter_uuid, max(collection_timestamp) AS ts FROM h GROUP BY ALL),
hn AS (
    SELECT h.vcenter_uuid, h.datacenter_moid, h.cluster_moid, h.host_moid,
           h.runtime.connection_state AS conn, h.runtime.in_maintenance_mode AS maint,
           coalesce(h.num_cpu_cores, 0)::BIGINT * coalesce(h.cpu_mhz, 0) AS cpu_cap,
           coalesce(h.runtime.overall_cpu_usage, 0)::BIGINT AS cpu_used, coalesce(h.memory_size, 0) AS mem_cap,
           coalesce(h.runtime.overall_memory_usage, 0)::BIGINT * 1048576 AS mem_used
    FROM h JOIN newest ON newest.vcenter_uuid = h.vcenter_uuid AND newest.ts = h.collection_timestamp
),
objs AS (
    SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name, any_value(object_type) AS object_type
    FROM vc_objects WHERE NOT coalesce(is_template, false) GROUP BY vcenter_uuid, moid
)
"""

CLUSTER_LATEST_SQL = _NEWEST_HOSTS_SQL + """
, a AS (
    SELECT vcenter_uuid, cluster_moid, count(DISTINCT host_moid) AS host_total,
           count(DISTINCT host_moid) FILTER (WHERE conn = 'connected') AS hosts_connected,
           count(DISTINCT host_moid) FILTER (WHERE maint) AS hosts_maintenance,
           count(DISTINCT host_moid) FILTER (WHERE conn != 'connected') AS hosts_disconnected,
           sum(cpu_cap) AS cc, sum(cpu_used) AS cu, sum(mem_cap) AS mc, sum(mem_used) AS mu
    FROM hn WHERE cluster_moid IS NOT NULL GROUP BY ALL
),
j AS (
    SELECT o.vcenter_uuid, o.moid AS cluster_moid, o.name AS cluster_name,
           coalesce(a.host_total, 0) AS host_total, coalesce(a.hosts_connected, 0) AS hosts_connected,
           coalesce(a.hosts_maintenance, 0) AS hosts_maintenance,
           coalesce(a.hosts_disconnected, 0) AS hosts_disconnected,
           coalesce(a.cc, 0)::BIGINT AS cc, coalesce(a.cu, 0)::BIGINT AS cu, coalesce(a.mc, 0)::BIGINT AS mc,
           coalesce(a.mu, 0)::BIGINT AS mu
    FROM objs o LEFT JOIN a ON a.vcenter_uuid = o.vcenter_uuid AND a.cluster_moid = o.moid
    WHERE o.object_type = 'ClusterComputeResource'
)
SELECT vcenter_uuid, cluster_moid, cluster_name, host_total, hosts_connected, hosts_maintenance, hosts_disconnected,
       cc AS cpu_capacity_mhz, cu AS cpu_used_mhz, cc - cu AS cpu_free_mhz, mc AS memory_capacity_bytes,
       mu AS memory_used_bytes, mc - mu AS memory_free_bytes,
       CASE WHEN cc > 0 THEN """ + V._exact_ratio_sql("cu::HUGEINT * 100", "cc") + """ END AS cpu_percent,
       CASE WHEN mc > 0 THEN """ + V._exact_ratio_sql("mu::HUGEINT * 100", "mc") + """ END AS memory_percent
FROM j
"""

DATACENTER_LATEST_SQL = _NEWEST_HOSTS_SQL + """
, a AS (
    SELECT vcenter_uuid, datacenter_moid, count(DISTINCT cluster_moid) AS cluster_count,
           count(DISTINCT host_moid) AS host_total,
           count(DISTINCT host_moid) FILTER (WHERE conn = 'connected') AS hosts_connected,
           sum(cpu_cap) AS cc, sum(cpu_used) AS cu, sum(mem_cap) AS mc, sum(mem_used) AS mu
    FROM hn GROUP BY ALL
),
locs AS (
    SELECT hn.vcenter_uuid, hn.datacenter_moid,
           list_sort(list_distinct(list(split_part(o.name, '-', 1)) FILTER (WHERE o.name IS NOT NULL))) AS locations
    FROM (SELECT DISTINCT vcenter_uuid, datacenter_moid, cluster_moid FROM hn) hn
    JOIN objs o ON o.vcenter_uuid = hn.vcenter_uuid AND o.moid = hn.cluster_moid
        AND o.object_type = 'ClusterComputeResource'
    GROUP BY ALL
),
j AS (
    SELECT o.vcenter_uuid, o.moid AS datacenter_moid, o.name AS datacenter_name,
           coalesce(a.cluster_count, 0) AS cluster_count, coalesce(a.host_total, 0) AS host_total,
           coalesce(a.hosts_connected, 0) AS hosts_connected,
           coalesce(a.cc, 0)::BIGINT AS cc, coalesce(a.cu, 0)::BIGINT AS cu, coalesce(a.mc, 0)::BIGINT AS mc,
           coalesce(a.mu, 0)::BIGINT AS mu, locs.locations
    FROM objs o
    LEFT JOIN a ON a.vcenter_uuid = o.vcenter_uuid AND a.datacenter_moid = o.moid
    LEFT JOIN locs ON locs.vcenter_uuid = o.vcenter_uuid AND locs.datacenter_moid = o.moid
    WHERE o.object_type = 'Datacenter'
)
SELECT vcenter_uuid, datacenter_moid, datacenter_name, cluster_count, host_total, hosts_connected,
       cc AS cpu_capacity_mhz, cu AS cpu_used_mhz, mc AS memory_capacity_bytes, mu AS memory_used_bytes,
       CASE WHEN cc > 0 THEN """ + V._exact_ratio_sql("cu::HUGEINT * 100", "cc") + """ END AS cpu_percent,
       CASE WHEN mc > 0 THEN """ + V._exact_ratio_sql("mu::HUGEINT * 100", "mc") + """ END AS memory_percent,
       CASE WHEN len(locations) > 0 THEN locations END AS locations
FROM j
"""

HOST_INVENTORY_LATEST_SQL = "WITH inv AS (" + V.HOST_INVENTORY_SQL + """),
newest AS (SELECT vcenter_uuid, max(collection_timestamp) AS ts FROM host_snapshots GROUP BY ALL)
SELECT inv.vcenter_uuid, host_moid, collection_timestamp, host_name, cluster_name, cpu_usage_percent,
       memory_usage_percent, datastore_count, datastore_names, TIMESTAMP '2026-03-04 00:00:00' AS materialized_at
FROM inv JOIN newest ON newest.vcenter_uuid = inv.vcenter_uuid AND newest.ts = inv.collection_timestamp
"""

VM_METRICS_LATEST_SQL = "WITH wide AS (" + V.VM_METRICS_SQL + """),
newest AS (SELECT vcenter_uuid, max(window_end) AS w FROM wide GROUP BY ALL),
vm AS (
    SELECT vcenter_uuid, vm_moid, name, host_moid, cluster_moid FROM vm_snapshots
    QUALIFY row_number() OVER (PARTITION BY vcenter_uuid, vm_moid ORDER BY collection_timestamp DESC, name DESC,
                               host_moid DESC, cluster_moid DESC) = 1
),
names AS (SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name FROM vc_objects
          WHERE object_type IN ('ClusterComputeResource', 'HostSystem') GROUP BY ALL)
SELECT w.vcenter_uuid, w.vm_moid, w.window_end, vm.name AS vm_name, hn.name AS host_name, cn.name AS cluster_name,
       w.cpu_usage_percent, w.memory_usage_ratio, w.disk_total_kbps, w.net_total_kbps
FROM wide w JOIN newest n ON n.vcenter_uuid = w.vcenter_uuid AND n.w = w.window_end
LEFT JOIN vm ON vm.vcenter_uuid = w.vcenter_uuid AND vm.vm_moid = w.vm_moid
LEFT JOIN names hn ON hn.vcenter_uuid = w.vcenter_uuid AND hn.moid = vm.host_moid
LEFT JOIN names cn ON cn.vcenter_uuid = w.vcenter_uuid AND cn.moid = vm.cluster_moid
"""


def vm_inventory_latest(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """VM inventory at each vCenter's newest collection run, stamped with the time it was materialized."""
    t = Tables(spark, root)
    return vm_inventory_newest(t.vm_snapshots, t.vc_objects, as_of)


def cluster_metrics_latest(spark: SparkSession, root: str) -> DataFrame:
    """Cluster rollup rows of each vCenter's newest collection run."""
    return current_cluster_metrics(Tables(spark, root))


def datacenter_metrics_latest(spark: SparkSession, root: str) -> DataFrame:
    """Datacenter rollup rows of each vCenter's newest collection run."""
    return current_datacenter_metrics(Tables(spark, root))


def host_metrics_latest(spark: SparkSession, root: str) -> DataFrame:
    """Wide host metrics of each vCenter's newest window."""
    return current_host_metrics(Tables(spark, root))


def _newest_sql(inner: str, time_col: str, extra: str = "") -> str:
    return ("WITH q AS (" + inner + f"""),
newest AS (SELECT vcenter_uuid, max({time_col}) AS t FROM q GROUP BY ALL)
SELECT q.*{extra} FROM q JOIN newest ON newest.vcenter_uuid = q.vcenter_uuid AND newest.t = q.{time_col}
""")


VM_INVENTORY_LATEST_SQL = _newest_sql(V.VM_INVENTORY_SQL, "collection_timestamp",
                                      ", TIMESTAMP '2026-03-04 00:00:00' AS materialized_at")
CLUSTER_METRICS_LATEST_SQL = _newest_sql(CLUSTER_ROLLUP_SQL, "collection_timestamp")
DATACENTER_METRICS_LATEST_SQL = _newest_sql(DATACENTER_ROLLUP_SQL, "collection_timestamp")
HOST_METRICS_LATEST_SQL = _newest_sql(V.HOST_METRICS_SQL, "window_end")
