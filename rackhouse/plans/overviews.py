"""VM, cluster and datacenter overviews: named metrics per run, panel series, rankings and lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.numeric import exact_percent
from rackhouse.functions.text import location_of
from rackhouse.operators.latest import latest_per_key, newest_run
from rackhouse.operators.ordering import with_position
from rackhouse.plans import vmware_rollups as R
from rackhouse.plans import vmware_views as V
from rackhouse.plans.dashboards import DEFAULT_END, DEFAULT_START
from rackhouse.plans.vmware_discovery import newest_names, vcenter_names

VM_PANELS = {"vm_cpu": ("cpu_usage_mhz", 50), "vm_memory": ("memory_usage_ratio", 20)}


def _names(objects: DataFrame, kind: str, moid: str, name: str) -> DataFrame:
    return newest_names(objects, [kind]).select("vcenter_uuid", F.col("moid").alias(moid), F.col("name").alias(name))


def _vm_names(vm_snapshots: DataFrame) -> DataFrame:
    newest = latest_per_key(vm_snapshots.select("vcenter_uuid", "vm_moid", "collection_timestamp", "name"),
                            ["vcenter_uuid", "vm_moid"], ["collection_timestamp"])
    return newest.select("vcenter_uuid", F.col("vm_moid").alias("moid"), F.col("name").alias("entity_name"))


def platform_metrics(clusters: DataFrame, datacenters: DataFrame, host_snapshots: DataFrame,
                     objects: DataFrame) -> DataFrame:
    """Cluster and datacenter rollups with names, location, GHz and GB.

    A cluster belongs to the datacenter of its member hosts in that run (the least one if they differ).
    Entities that discovery never saw keep their rows, without names.
    """
    run = ["vcenter_uuid", "collection_timestamp"]
    homes = host_snapshots.filter(F.col("cluster_moid").isNotNull()).groupBy(*run, "cluster_moid").agg(
        F.min("datacenter_moid").alias("datacenter_moid"))
    c = (clusters.join(homes, [*run, "cluster_moid"], "left").withColumn("level", F.lit("cluster"))
         .withColumn("moid", F.col("cluster_moid")))
    d = datacenters.withColumn("level", F.lit("datacenter")).withColumn("moid", F.col("datacenter_moid"))
    named = (c.unionByName(d, allowMissingColumns=True)
             .join(vcenter_names(objects), "vcenter_uuid", "left")
             .join(_names(objects, "Datacenter", "datacenter_moid", "datacenter_name"),
                   ["vcenter_uuid", "datacenter_moid"], "left")
             .join(_names(objects, "ClusterComputeResource", "cluster_moid", "cluster_name"),
                   ["vcenter_uuid", "cluster_moid"], "left"))
    return named.select(
        "level", "vcenter_uuid", "moid", "collection_timestamp", "vcenter_name", "datacenter_name", "cluster_name",
        location_of(F.col("cluster_name")).alias("location"), "host_count", "vm_count",
        exact_percent(F.col("cpu_capacity_mhz"), F.lit(1000), out="decimal(16,2)", factor=1).alias("total_cpu_ghz"),
        exact_percent(F.col("memory_capacity_bytes"), F.lit(2**30), out="decimal(16,2)", factor=1)
        .alias("total_memory_gb"),
        exact_percent(F.col("storage_used_bytes"), F.col("storage_capacity_bytes")).alias("storage_percent"),
        "cpu_avg", "mem_avg", "disk_avg_kbps", "net_avg_kbps")


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, which must be total; no group has to fit one task."""
    placed = with_position(rows, [F.col(group), *order], "_place")
    starts = placed.groupBy(group).agg(F.min("_place").alias("_start"))
    return placed.join(starts, group).withColumn(name, (F.col("_place") - F.col("_start") + 1).cast("int")).drop(
        "_place", "_start")


def _long(rows: DataFrame, level: str, moid: str, time: str, metrics: Sequence[str]) -> DataFrame:
    """One row per entity, time and metric."""
    wide = rows.select(F.lit(level).alias("level"), "vcenter_uuid", F.col(moid).alias("moid"), F.col(time).alias("time"),
                       *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["level", "vcenter_uuid", "moid", "time"], list(metrics), "metric", "value")


# ---- entry points ----------------------------------------------------------

def platform_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and datacenter metrics of every collection run with names, location, GHz and GB."""
    t = Tables(spark, root)
    stats = R.stats_from(t)
    return platform_metrics(R.cluster_metrics(t.host_snapshots, t.vm_snapshots, stats),
                            R.datacenter_metrics(t.host_snapshots, t.vm_snapshots, stats), t.host_snapshots, t.vc_objects)


def overview_panel_series(spark: SparkSession, root: str, start: datetime = DEFAULT_START,
                          end: datetime = DEFAULT_END) -> DataFrame:
    """One value per VM, cluster or datacenter, metric and time in an inclusive range; missing values keep their row."""
    t = Tables(spark, root)

    def within(df: DataFrame, time: str) -> DataFrame:
        return df.filter(F.col(time).between(F.lit(start), F.lit(end)))

    series = t.perf_series.filter((F.col("entity_type") == "VirtualMachine") & (F.col("start_time") <= F.lit(end)))
    vms = _long(within(V.vm_metrics(V.rollups_from(t, series)), "window_end"), "vm", "vm_moid", "window_end",
                ["cpu_usage_mhz", "memory_usage_ratio", "cpu_ready_ms"])
    hosts, stats = within(t.host_snapshots, "collection_timestamp"), R.stats_from(t)
    clusters = _long(R.cluster_metrics(hosts, t.vm_snapshots, stats), "cluster", "cluster_moid", "collection_timestamp",
                     ["cpu_avg", "mem_avg", "disk_avg_kbps", "net_avg_kbps"])
    used = F.when(F.col("storage_capacity_bytes") > 0,
                  F.col("storage_used_bytes") / F.col("storage_capacity_bytes") * 100)
    datacenters = _long(R.datacenter_metrics(hosts, t.vm_snapshots, stats).withColumn("storage_percent", used),
                        "datacenter", "datacenter_moid", "collection_timestamp", ["cpu_avg", "mem_avg", "storage_percent"])
    key = ["vcenter_uuid", "moid"]
    named = vms.join(_vm_names(t.vm_snapshots), key).unionByName(
        clusters.join(_names(t.vc_objects, "ClusterComputeResource", "moid", "entity_name"), key, "left")).unionByName(
        datacenters.join(_names(t.vc_objects, "Datacenter", "moid", "entity_name"), key, "left"))
    return named.select("level", "vcenter_uuid", "moid", "metric", "time", "entity_name", "value")


def overview_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The busiest VMs and all clusters and datacenters by current load; a missing value counts as 0."""
    t = Tables(spark, root)
    order = [F.col("value").desc(), F.col("vcenter_uuid"), F.col("moid")]

    def panel(name: str, rows: DataFrame, moid: str, metric: str) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), "vcenter_uuid", F.col(moid).alias("moid"),
                           F.coalesce(F.col(metric).cast("double"), F.lit(0.0)).alias("value"))

    vms, clusters = R.current_vm_metrics(t), R.current_cluster_metrics(t)
    datacenters = R.datacenter_latest_state(t.vc_objects, t.host_snapshots)
    key = ["vcenter_uuid", "moid"]
    busiest = [panel(name, vms, "vm_moid", metric).orderBy(*order).limit(k) for name, (metric, k) in VM_PANELS.items()]
    rows = busiest[0].unionByName(busiest[1]).join(_vm_names(t.vm_snapshots), key, "left").unionByName(
        panel("cluster_cpu", clusters, "cluster_moid", "cpu_avg")
        .unionByName(panel("cluster_memory", clusters, "cluster_moid", "mem_avg"))
        .join(_names(t.vc_objects, "ClusterComputeResource", "moid", "entity_name"), key, "left")).unionByName(
        panel("datacenter_cpu", datacenters, "datacenter_moid", "cpu_percent")
        .unionByName(panel("datacenter_memory", datacenters, "datacenter_moid", "memory_percent"))
        .join(_names(t.vc_objects, "Datacenter", "moid", "entity_name"), key, "left"))
    return numbered(rows, "panel", order, "rank").select("panel", "rank", "vcenter_uuid", "moid", "entity_name", "value")


def overview_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """VMs, clusters and datacenters of the newest runs with size and use, numbered by place."""
    t = Tables(spark, root)
    vms = V.vm_inventory(newest_run(t.vm_snapshots), t.vc_objects).join(
        vcenter_names(t.vc_objects), "vcenter_uuid", "left").select(
        F.lit("vm").alias("level"), "vcenter_uuid", F.col("vm_moid").alias("moid"), "vcenter_name", "datacenter_name",
        "cluster_name", "host_name", F.col("vm_name").alias("entity_name"), "power_state",
        F.col("num_cpu").alias("cpu_count"), (F.col("memory_size_mb") / 1024).alias("memory_gb"),
        F.col("cpu_usage_percent").cast("double").alias("cpu_percent"),
        F.col("memory_usage_percent").cast("double").alias("memory_percent"))
    groups = platform_metrics(R.current_cluster_metrics(t), R.current_datacenter_metrics(t), t.host_snapshots,
                              t.vc_objects).select(
        "level", "vcenter_uuid", "moid", "vcenter_name", "datacenter_name", "cluster_name",
        F.when(F.col("level") == "cluster", F.col("cluster_name")).otherwise(F.col("datacenter_name")).alias("entity_name"),
        "host_count", "vm_count", F.col("total_cpu_ghz").cast("double").alias("cpu_ghz"),
        F.col("total_memory_gb").cast("double").alias("memory_gb"), F.col("cpu_avg").alias("cpu_percent"),
        F.col("mem_avg").alias("memory_percent"))
    place = ["vcenter_name", "datacenter_name", "cluster_name", "host_name", "entity_name"]
    order = [*[F.col(c).asc_nulls_last() for c in place], F.col("vcenter_uuid"), F.col("moid")]
    rows = numbered(vms.unionByName(groups, allowMissingColumns=True), "level", order, "position")
    return rows.select("level", "position", "vcenter_uuid", "moid", *place, "power_state", "host_count", "vm_count",
                       "cpu_count", "cpu_ghz", "memory_gb", "cpu_percent", "memory_percent")
