"""Hyper-converged clusters: host, VM and cluster statistics over a 15-minute stats window.

Inputs are landed stats responses, one row per entity and metric:
``entity_uuid, metric, successful, values`` (samples of the window), with the
poll's time in ``polled_at`` where several polls are read at once, plus entity
listings with capacities.  Each response is reduced within its row with array
functions; the pivot to one row per entity and poll is one grouped aggregation,
which also collapses repeated responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.text import location_of
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.state import insert_new
from rackhouse.sources.pages import items_of, parse_items

HOST_METRICS = ["hypervisor_memory_usage_ppm", "hypervisor_cpu_usage_ppm", "hypervisor_num_transmitted_bytes",
                "hypervisor_num_received_bytes", "read_io_bandwidth_kBps", "write_io_bandwidth_kBps"]
VM_METRICS = ["hypervisor_memory_usage_ppm", "hypervisor_cpu_usage_ppm", "hypervisor_read_io_bandwidth_kBps",
              "hypervisor_write_io_bandwidth_kBps", "hypervisor_num_transmitted_bytes",
              "hypervisor_num_received_bytes"]
POLLED = "polled_at"


def _array_avg(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def reduce_series(series: DataFrame, scale: Column | None = None) -> DataFrame:
    """min / max / avg per entity and metric; a failed response or an empty window gives NULLs.

    ``scale`` (a column) multiplies each value first, e.g. ppm -> bytes.
    """
    values = F.when(F.col("successful"), F.filter("values", lambda v: v.isNotNull()))
    if scale is not None:
        values = F.transform(values, lambda v: v * scale)
    nonempty = F.coalesce(F.size(values) > 0, F.lit(False))
    return series.select(
        "entity_uuid", "metric", *_poll_of(series),
        F.when(nonempty, F.array_min(values)).alias("min"),
        F.when(nonempty, F.array_max(values)).alias("max"),
        F.when(nonempty, _array_avg(values)).alias("avg"))


def _poll_of(df: DataFrame) -> list[str]:
    return [POLLED] if POLLED in df.columns else []


def _pivot(stats: DataFrame, metrics: list[str], key: str) -> DataFrame:
    aggs = []
    for m in metrics:
        for s in ("min", "max", "avg"):
            aggs.append(F.max(F.when(F.col("metric") == m, F.col(s))).alias(f"{m}_{s}"))
    return stats.groupBy(F.col("entity_uuid").alias(key), *_poll_of(stats)).agg(*aggs)


def host_stats(hosts: DataFrame, series: DataFrame) -> DataFrame:
    """Per host: ppm values turned into bytes (memory) or Hz (CPU) against the host's capacity."""
    caps = hosts.select(F.col("uuid").alias("entity_uuid"),
                        F.coalesce("memory_capacity_in_bytes", F.lit(0)).alias("_mem"),
                        F.coalesce("cpu_capacity_in_hz", F.lit(0)).alias("_cpu"))
    joined = series.filter(F.col("metric").isin(HOST_METRICS)).join(caps, "entity_uuid", "left")
    metric = F.col("metric")
    scale = (F.when(metric.contains("ppm") & metric.contains("memory"), F.col("_mem") / 1e6)
             .when(metric.contains("ppm"), F.col("_cpu") / 1e6).otherwise(F.lit(1.0)))
    wide = _pivot(reduce_series(joined, scale), HOST_METRICS, "uuid")
    return hosts.join(wide, "uuid", "left")


def vm_stats(vms: DataFrame, series: DataFrame) -> DataFrame:
    """Per VM: statistics left in ppm; used storage is the SSD plus the SATA tier bytes."""
    wide = _pivot(reduce_series(series.filter(F.col("metric").isin(VM_METRICS))), VM_METRICS, "uuid")
    used = F.coalesce(F.col("storage_tier_ssd_usage_bytes"), F.lit(0)) + \
        F.coalesce(F.col("storage_tier_das_sata_usage_bytes"), F.lit(0))
    return vms.withColumn("storage_used_bytes", used).join(wide, "uuid", "left")


def cluster_stats(clusters: DataFrame, hosts: DataFrame, host_series: DataFrame) -> DataFrame:
    """Per cluster: summed capacities, VMs and storage; min / max / mean of the host averages in ppm.

    Hosts are grouped by their own cluster, so every cluster gets its own figures.
    """
    ppm = _pivot(reduce_series(host_series.filter(F.col("metric").isin(
        "hypervisor_cpu_usage_ppm", "hypervisor_memory_usage_ppm"))),
        ["hypervisor_cpu_usage_ppm", "hypervisor_memory_usage_ppm"], "uuid")
    h = hosts.join(ppm, "uuid", "left")
    per = h.groupBy("cluster_uuid", *_poll_of(h)).agg(
        F.count(F.lit(1)).alias("host_count"),
        F.sum("memory_capacity_in_bytes").alias("memory_capacity_bytes"),
        F.sum("cpu_capacity_in_hz").alias("cpu_capacity_hz"),
        F.sum("num_vms").alias("vm_count"),
        F.sum("storage_capacity_bytes").alias("storage_capacity_bytes"),
        F.sum("storage_usage_bytes").alias("storage_usage_bytes"),
        F.min("hypervisor_cpu_usage_ppm_avg").alias("cpu_ppm_min"),
        F.max("hypervisor_cpu_usage_ppm_avg").alias("cpu_ppm_max"),
        F.avg("hypervisor_cpu_usage_ppm_avg").alias("cpu_ppm_avg"),
        F.min("hypervisor_memory_usage_ppm_avg").alias("memory_ppm_min"),
        F.max("hypervisor_memory_usage_ppm_avg").alias("memory_ppm_max"),
        F.avg("hypervisor_memory_usage_ppm_avg").alias("memory_ppm_avg"))
    return (clusters.select(F.col("uuid").alias("cluster_uuid"), F.col("name").alias("cluster_name"),
                            location_of(F.col("name")).alias("datacenter"))
            .join(per, "cluster_uuid", "left"))


# ---- protection-domain snapshots and schedules ----------------------------------

SNAPSHOT_KEY = ["prism_ip", "protection_domain_name", "snapshot_id", "schedule_id"]


def _joined_names(arr: Column, field: str | None = None) -> Column:
    items = arr if field is None else F.transform(arr, lambda x: x[field])
    kept = F.filter(F.coalesce(items, F.array().cast("array<string>")), lambda v: v.isNotNull() & (v != ""))
    return F.nullif(F.array_join(kept, ", "), F.lit(""))


def _zero_null(c: Column) -> Column:
    return F.when(c != 0, c)


def snapshot_schedules(snapshots: DataFrame, schedules: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each snapshot joined to its protection domain's schedules (left join per source and domain).

    VM names and missing-entity fields are joined by ', '; sizes default to 0;
    schedule numbers that are 0 become NULL; only the first start time is kept;
    remote policies become JSON text.  Rows whose (source, domain, snapshot,
    schedule) key is already in ``stored`` are left out (insert only when new).
    """
    sched = schedules.select(
        "prism_ip", "protection_domain_name", F.col("type").alias("schedule_type"),
        _zero_null(F.col("every_nth")).alias("schedule_every_nth"),
        _zero_null(F.col("user_start_time_in_usecs")).alias("schedule_user_start_time_in_usecs"),
        _zero_null(F.get(F.col("start_times_in_usecs"), 0)).alias("schedule_start_times_in_usecs"),
        _zero_null(F.col("end_time_in_usecs")).alias("schedule_end_time_in_usecs"),
        F.col("id").alias("schedule_id"), F.col("suspended").alias("schedule_suspended"),
        _zero_null(F.col("retention_policy.local_max_snapshots")).alias("schedule_local_max_snapshots"),
        F.coalesce(F.to_json("retention_policy.remote_max_snapshots"), F.lit("{}"))
        .alias("schedule_remote_max_snapshots"),
        _zero_null(F.col("retention_policy.local_retention_period")).alias("schedule_local_retention_period"),
        F.coalesce(F.to_json("retention_policy.remote_retention_period"), F.lit("{}"))
        .alias("schedule_remote_retention_period"),
        F.col("retention_policy.local_retention_type").alias("schedule_local_retention_type"),
        F.col("retention_policy.remote_retention_type").alias("schedule_remote_retention_type"))
    snaps = snapshots.select(
        "prism_ip", "protection_domain_name", "state",
        _joined_names(F.col("missing_entities"), "entity_name").alias("missing_entity_names"),
        _joined_names(F.col("missing_entities"), "entity_type").alias("missing_entity_types"),
        _joined_names(F.col("missing_entities"), "cg_name").alias("missing_cg_names"),
        F.coalesce("size_in_bytes", F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.coalesce("exclusive_usage_in_bytes", F.lit(0)).cast("bigint").alias("exclusive_usage_in_bytes"),
        "snapshot_id", _zero_null(F.col("snapshot_create_time_usecs")).alias("snapshot_create_time_usecs"),
        _zero_null(F.col("snapshot_expiry_time_usecs")).alias("snapshot_expiry_time_usecs"),
        F.array_join(F.coalesce("vm_names", F.array().cast("array<string>")), ", ").alias("vm_names"))
    rows = snaps.join(sched, ["prism_ip", "protection_domain_name"], "left")
    return insert_new(stored, rows, SNAPSHOT_KEY)


# ---- landed listings ------------------------------------------------------------

HOST_ITEM = ("uuid STRING, name STRING, cluster_uuid STRING, memory_capacity_in_bytes BIGINT, cpu_capacity_in_hz BIGINT, "
             "num_cpu_cores INT, num_vms BIGINT, boot_time_in_usecs BIGINT, usage_stats MAP<STRING, STRING>")
VM_ITEM = ("uuid STRING, vmName STRING, hostUuid STRING, clusterUuid STRING, powerState STRING, "
           "memoryCapacityInBytes BIGINT, numVCpus INT, diskCapacityInBytes BIGINT, stats MAP<STRING, STRING>")
SNAPSHOT_ITEM = ("protection_domain_name STRING, state STRING, snapshot_id STRING, size_in_bytes BIGINT, "
                 "exclusive_usage_in_bytes BIGINT, snapshot_create_time_usecs BIGINT, snapshot_expiry_time_usecs BIGINT, "
                 "missing_entities ARRAY<STRUCT<entity_name: STRING, entity_type: STRING, cg_name: STRING>>, "
                 "vms ARRAY<STRUCT<vm_name: STRING>>")
SCHEDULE_ITEM = ("id STRING, type STRING, every_nth BIGINT, suspended BOOLEAN, user_start_time_in_usecs BIGINT, "
                 "start_times_in_usecs ARRAY<BIGINT>, end_time_in_usecs BIGINT, retention_policy STRUCT<"
                 "local_max_snapshots: BIGINT, remote_max_snapshots: MAP<STRING, BIGINT>, local_retention_period: BIGINT, "
                 "remote_retention_period: MAP<STRING, BIGINT>, local_retention_type: STRING, "
                 "remote_retention_type: STRING>")
_FETCH = ["fetched_at", "page_id", "item_position"]


def _newest_listed(pages: DataFrame, endpoint: str, columns: list[Column], schema: str) -> DataFrame:
    """The newest listed version of every entity; entities without a uuid are left out."""
    rows = parse_items(items_of(pages, "nutanix", endpoint), schema).select(*_FETCH, *columns)
    return latest_per_key(rows.filter(F.col("uuid").isNotNull()), ["uuid"], _FETCH).drop(*_FETCH)


def listed_hosts(pages: DataFrame) -> DataFrame:
    """Hosts as last listed, with their cluster, capacities and storage use."""
    r, usage = F.col("r"), F.col("r.usage_stats")
    return _newest_listed(pages, "hosts", [
        *[r[c].alias(c) for c in ("uuid", "name", "cluster_uuid", "memory_capacity_in_bytes", "cpu_capacity_in_hz",
                                  "num_cpu_cores", "num_vms")],
        usage["storage.capacity_bytes"].try_cast("bigint").alias("storage_capacity_bytes"),
        usage["storage.usage_bytes"].try_cast("bigint").alias("storage_usage_bytes")], HOST_ITEM)


def listed_vms(pages: DataFrame) -> DataFrame:
    """VMs as last listed, with their host, size and bytes used on each storage tier."""
    r, stats = F.col("r"), F.col("r.stats")
    return _newest_listed(pages, "vms", [
        r["uuid"].alias("uuid"), r["vmName"].alias("name"), r["hostUuid"].alias("host_uuid"),
        r["clusterUuid"].alias("cluster_uuid"), r["powerState"].alias("power_state"),
        r["memoryCapacityInBytes"].alias("memory_capacity_bytes"), r["numVCpus"].alias("num_vcpus"),
        r["diskCapacityInBytes"].alias("disk_capacity_bytes"),
        stats["controller.storage_tier.ssd.usage_bytes"].try_cast("bigint").alias("storage_tier_ssd_usage_bytes"),
        stats["controller.storage_tier.das-sata.usage_bytes"].try_cast("bigint")
        .alias("storage_tier_das_sata_usage_bytes")], VM_ITEM)


def _series(t: Tables, entity_type: str) -> DataFrame:
    return t.hci_series.filter(F.col("entity_type") == entity_type)


def hci_host_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listed host and poll: use in bytes and hertz against the host's last listed capacity.

    A host that was never measured has one row without a poll time.
    """
    t = Tables(spark, root)
    return host_stats(listed_hosts(t.device_pages), _series(t, "host"))


def hci_vm_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listed VM and poll: statistics in ppm and the storage it uses on all tiers."""
    t = Tables(spark, root)
    return vm_stats(listed_vms(t.device_pages), _series(t, "vm"))


def hci_cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listed cluster and poll: capacities, VMs and storage of its measured hosts and the spread of their load."""
    t = Tables(spark, root)
    clusters = _newest_listed(t.device_pages, "clusters", [F.col("r.uuid"), F.col("r.name")], "uuid STRING, name STRING")
    return cluster_stats(clusters, listed_hosts(t.device_pages), _series(t, "host"))


def hci_snapshot_schedules(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Protection-domain snapshots with their domain's schedules, each pair as it was first seen.

    With ``warehouse`` only pairs that are not stored there yet are returned and appended.
    """
    pages = Tables(spark, root).device_pages
    domain = ["prism_ip", "protection_domain_name"]
    found = parse_items(items_of(pages, "nutanix", "protection_domains/dr_snapshots"), SNAPSHOT_ITEM).select(
        *_FETCH, F.col("source_ip").alias("prism_ip"), "r.*")
    snapshots = (latest_per_key(found, [*domain, "snapshot_id"], _FETCH, oldest=True)
                 .withColumn("vm_names", F.transform("vms", lambda v: v["vm_name"])))
    plans = pages.filter(F.col("endpoint").like("protection_domains/%/schedules"))
    planned = parse_items(items_of(plans, "nutanix"), SCHEDULE_ITEM).select(
        *_FETCH, F.col("source_ip").alias("prism_ip"),
        F.regexp_extract("endpoint", "^protection_domains/(.*)/schedules$", 1).alias("protection_domain_name"), "r.*")
    # a map can't be compared, so the first version is picked by its place and not by a least row
    first = planned.groupBy(*domain, "id").agg(
        F.min_by(F.struct(*[c for c in planned.columns if c not in (*domain, "id", *_FETCH)]), F.struct(*_FETCH))
        .alias("v"))
    schedules = first.select(*domain, "id", "v.*")
    if not warehouse:
        return snapshot_schedules(snapshots, schedules)
    from rackhouse.sources.sinks import append_new

    return append_new(snapshot_schedules(snapshots, schedules), f"{warehouse}/hci_snapshot_schedules", SNAPSHOT_KEY)
