"""vSphere collection: host and VM snapshots, performance samples and rollups.

A collection run lands one row per host or VM (hardware, runtime and
datastores in one payload) and one row per entity, counter and instance with
an array of 5-minute values.  These jobs split the payloads into snapshot
tables, expand the arrays into samples and roll the samples up per
15-minute window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.operators import series as S
from rackhouse.sources.sinks import append_new
from rackhouse.sources.store import Store, sample_hour, window_hour

HOST_KEY = ["vcenter_uuid", "host_moid", "collection_timestamp"]
VM_KEY = ["vcenter_uuid", "vm_moid", "collection_timestamp"]


def _sum_field(arr: str, field: str):
    return F.aggregate(F.col(arr), F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(x[field], F.lit(0).cast("bigint")))


def distinct_host_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per host and run; replayed runs are exact copies and count once."""
    return snapshots.dropDuplicates(HOST_KEY)


def distinct_vm_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per VM and run; replayed runs count once."""
    return snapshots.dropDuplicates(VM_KEY)


def host_collection(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Split host payloads into ``hardware``, ``runtime`` and ``storage`` snapshot tables.

    ``summary`` is one row per host and run with hardware, runtime (NULL when
    absent, flagged by ``has_runtime``) and datastore totals.  No unit changes.
    """
    hosts = distinct_host_snapshots(snapshots).withColumn("collection_date", F.to_date("collection_timestamp"))
    hardware = hosts.select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "datacenter_moid", "cluster_moid",
        "host_moid", "name", "vendor", "model", "memory_size", "cpu_mhz", "num_cpu_pkgs",
        "num_cpu_cores", "num_cpu_threads")
    runtime = hosts.filter(F.col("runtime").isNotNull()).select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "host_moid", "runtime.*")
    storage = hosts.select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "host_moid",
        F.explode("datastores").alias("ds")).select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "host_moid",
        F.col("ds.datastore_moid"), F.col("ds.name").alias("datastore_name"),
        F.col("ds.type").alias("datastore_type"), F.col("ds.capacity").alias("datastore_capacity"),
        F.col("ds.free_space").alias("datastore_free_space"),
        F.col("ds.accessible").alias("datastore_accessible"))
    summary = hosts.select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "datacenter_moid", "cluster_moid",
        "host_moid", "name", "vendor", "model", "memory_size", "cpu_mhz", "num_cpu_cores",
        "num_cpu_threads",
        F.col("runtime.connection_state").alias("connection_state"),
        F.col("runtime.power_state").alias("power_state"),
        F.col("runtime.in_maintenance_mode").alias("in_maintenance_mode"),
        F.col("runtime.overall_cpu_usage").alias("overall_cpu_usage"),
        F.col("runtime.overall_memory_usage").alias("overall_memory_usage"),
        F.col("runtime.uptime").alias("uptime"),
        F.col("runtime").isNotNull().alias("has_runtime"),
        F.size("datastores").cast("int").alias("datastore_count"),
        _sum_field("datastores", "capacity").alias("datastore_capacity"),
        _sum_field("datastores", "free_space").alias("datastore_free_space"),
    )
    return {"hardware": hardware, "runtime": runtime, "storage": storage, "summary": summary}


def vm_collection(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Split VM payloads into ``config``, ``runtime`` and ``storage`` tables; templates skipped."""
    vms = (distinct_vm_snapshots(snapshots.filter(~F.col("template")))
           .withColumn("collection_date", F.to_date("collection_timestamp"))
           .withColumn("instance_uuid", F.lower("instance_uuid")))
    config = vms.select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "datacenter_moid", "cluster_moid",
        "host_moid", "vm_moid", "name", "instance_uuid", "guest_id", "folder_moid", "num_cpu",
        "memory_size_mb", "max_cpu_usage", "annotation")
    runtime = vms.filter(F.col("runtime").isNotNull()).select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "vm_moid", "runtime.*")
    storage = vms.select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "vm_moid",
        F.explode("datastores").alias("ds")).select(
        "collection_timestamp", "collection_date", "vcenter_uuid", "vm_moid", "ds.*")
    summary = vms.select(
        "collection_timestamp", "vcenter_uuid", "cluster_moid", "host_moid", "vm_moid", "name",
        "instance_uuid", "num_cpu", "memory_size_mb", "max_cpu_usage",
        F.col("runtime.power_state").alias("power_state"),
        F.col("runtime.overall_cpu_usage").alias("overall_cpu_usage"),
        F.col("runtime.guest_memory_usage").alias("guest_memory_usage"),
        F.size("datastores").cast("int").alias("datastore_count"),
        _sum_field("datastores", "committed").alias("committed_total"),
        _sum_field("datastores", "uncommitted").alias("uncommitted_total"),
        _sum_field("datastores", "unshared").alias("unshared_total"),
    )
    return {"config": config, "runtime": runtime, "storage": storage, "summary": summary}


def perf_samples(series: DataFrame, counters: DataFrame, together: bool = False) -> DataFrame:
    """Distinct series rows expanded into named samples.

    With ``together`` the rows of a series are brought to one task while they are still packed, so that grouping their
    samples by series and time takes no further shuffle.
    """
    distinct = S.distinct_series(series)
    if together:
        distinct = distinct.withColumn("instance", F.coalesce("instance", F.lit(""))).repartition(*S.SERIES_KEY)
    samples = S.expand_series(distinct)
    return S.with_counter_info(samples, S.counter_names(counters))


def perf_rollups(samples: DataFrame) -> DataFrame:
    """Per entity, counter, instance and right-closed 15-minute window statistics."""
    rolled = S.rollup_samples(S.with_window(samples))
    return rolled.select(
        "vcenter_uuid", "entity_type", "entity_moid", "counter_id", "counter_name", "instance",
        "window_start", "window_end", "sample_count", "value_avg", "value_stddev", "value_min",
        "value_max", "value_first", "value_last")


def counter_stats(samples: DataFrame) -> DataFrame:
    """Instances pooled per entity, counter and window; percent counters in percent."""
    return S.scaled_stats(S.with_window(samples))


# ---- storing ---------------------------------------------------------------

def store_host_collection(parts: dict[str, DataFrame], warehouse: str) -> None:
    """Append the host tables by date; a replayed run adds no rows."""
    append_new(parts["hardware"], os.path.join(warehouse, "host_hardware"), HOST_KEY, ["collection_date"])
    append_new(parts["runtime"], os.path.join(warehouse, "host_runtime"), HOST_KEY, ["collection_date"])
    append_new(parts["storage"], os.path.join(warehouse, "host_storage"),
               [*HOST_KEY, "datastore_moid"], ["collection_date"])


def store_vm_collection(parts: dict[str, DataFrame], warehouse: str) -> None:
    """Append the VM tables by date; a replayed run adds no rows."""
    append_new(parts["config"], os.path.join(warehouse, "vm_config"), VM_KEY, ["collection_date"])
    append_new(parts["runtime"], os.path.join(warehouse, "vm_runtime"), VM_KEY, ["collection_date"])
    append_new(parts["storage"], os.path.join(warehouse, "vm_storage"),
               [*VM_KEY, "datastore_moid"], ["collection_date"])


SAMPLES_SCHEMA = ("vcenter_uuid STRING, entity_type STRING, entity_moid STRING, counter_id INT, instance STRING, "
                  "sample_timestamp TIMESTAMP, value BIGINT, collection_timestamp TIMESTAMP, counter_name STRING, "
                  "unit STRING, in_catalog BOOLEAN")


def store_samples(store: Store, samples: DataFrame) -> None:
    """Add samples by the hour of their window; samples already stored are not inserted again."""
    columns = [c.split()[0] for c in SAMPLES_SCHEMA.split(", ")]
    store.add_new("perf_samples_load", samples.select(*columns), S.SAMPLE_KEY, sample_hour(F.col("sample_timestamp")))


def stored_samples(store: Store, parts: list[str] | None = None) -> DataFrame:
    return store.read("perf_samples_load", SAMPLES_SCHEMA, parts)


def update_rollups(store: Store) -> list[str]:
    """Roll up every hour anew that got samples since it was last rolled up, so that a window holds those of all loads."""
    return store.follow("perf_rollup_15m", ["perf_samples_load"], window_hour(F.col("window_start")),
                        lambda hours: perf_rollups(stored_samples(store, hours)))


# ---- entry points ----------------------------------------------------------

def host_collection_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Host payloads -> one summary row per host and run (optionally stored by date)."""
    parts = host_collection(Tables(spark, root).host_snapshots)
    if warehouse:
        store_host_collection(parts, warehouse)
    return parts["summary"]


def vm_collection_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """VM payloads -> one summary row per non-template VM and run (optionally stored)."""
    parts = vm_collection(Tables(spark, root).vm_snapshots)
    if warehouse:
        store_vm_collection(parts, warehouse)
    return parts["summary"]


def perf_samples_load(spark: SparkSession, root: str, warehouse: str | None = None, together: bool = False) -> DataFrame:
    """Performance series -> named samples, each stored once."""
    t = Tables(spark, root)
    samples = perf_samples(t.perf_series, t.perf_counters, together or bool(warehouse))
    if warehouse:
        store_samples(Store(spark, warehouse), samples)
    return samples.select("vcenter_uuid", "entity_type", "entity_moid", "counter_id", "counter_name", "unit", "instance",
                          "sample_timestamp", "value", "collection_timestamp")


def perf_rollup_15m(spark: SparkSession, root: str, warehouse: str | None = None, together: bool = False) -> DataFrame:
    """Samples -> 15-minute rollups per entity, counter and instance.

    With a ``warehouse``, the samples are stored there and the result holds the windows of everything stored.
    """
    t = Tables(spark, root)
    samples = perf_samples(t.perf_series, t.perf_counters, together or bool(warehouse))
    if not warehouse:
        return perf_rollups(samples)
    store = Store(spark, warehouse)
    store_samples(store, samples)
    update_rollups(store)
    return store.read("perf_rollup_15m", perf_rollups(samples).schema)


def counter_scaled_stats(spark: SparkSession, root: str) -> DataFrame:
    """Samples -> pooled, unit-scaled statistics per entity, counter and 15-minute window."""
    t = Tables(spark, root)
    return counter_stats(perf_samples(t.perf_series, t.perf_counters)).select(
        "vcenter_uuid", "entity_moid", "counter_name", "window_start", "sample_count",
        "stat_avg", "stat_min", "stat_max")


# ---- reference SQL (DuckDB dialect): independent statements of the rules, used by the tests ----

HOST_COLLECTION_SQL = """
SELECT collection_timestamp, CAST(collection_timestamp AS DATE) AS collection_date, vcenter_uuid, datacenter_moid,
       cluster_moid, host_moid, name, vendor, model, memory_size, cpu_mhz, num_cpu_cores, num_cpu_threads,
       runtime.connection_state AS connection_state, runtime.power_state AS power_state,
       runtime.in_maintenance_mode AS in_maintenance_mode, runtime.overall_cpu_usage AS overall_cpu_usage,
       runtime.overall_memory_usage AS overall_memory_usage, runtime.uptime AS uptime,
       runtime IS NOT NULL AS has_runtime, len(datastores)::INT AS datastore_count,
       coalesce(list_sum(list_transform(datastores, lambda d: coalesce(d.capacity, 0))), 0)::BIGINT AS datastore_capacity,
       coalesce(list_sum(list_transform(datastores, lambda d: coalesce(d.free_space, 0))), 0)::BIGINT AS datastore_free_space
FROM (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots)
"""

VM_COLLECTION_SQL = """
SELECT collection_timestamp, vcenter_uuid, cluster_moid, host_moid, vm_moid, name, lower(instance_uuid) AS instance_uuid,
       num_cpu, memory_size_mb, max_cpu_usage, runtime.power_state AS power_state,
       runtime.overall_cpu_usage AS overall_cpu_usage, runtime.guest_memory_usage AS guest_memory_usage,
       len(datastores)::INT AS datastore_count,
       coalesce(list_sum(list_transform(datastores, lambda d: coalesce(d.committed, 0))), 0)::BIGINT AS committed_total,
       coalesce(list_sum(list_transform(datastores, lambda d: coalesce(d.uncommitted, 0))), 0)::BIGINT AS uncommitted_total,
       coalesce(list_sum(list_transform(datastores, lambda d: coalesce(d.unshared, 0))), 0)::BIGINT AS unshared_total
FROM (SELECT DISTINCT ON (vcenter_uuid, vm_moid, collection_timestamp) * FROM vm_snapshots WHERE NOT template)
"""

_SAMPLES_SQL = """
WITH s AS (
    SELECT DISTINCT collection_timestamp, vcenter_uuid, entity_type, entity_moid, counter_id,
           coalesce(instance, '') AS instance, interval_id, start_time, "values"
    FROM perf_series
),
x AS (
    SELECT s.*, unnest("values") AS value, generate_subscripts("values", 1) - 1 AS i FROM s
),
samples AS (
    SELECT x.vcenter_uuid, x.entity_type, x.entity_moid, x.counter_id,
           coalesce(c.group_key || '.' || c.name_key || '.' || c.rollup_type, 'counter_' || x.counter_id::VARCHAR)
             AS counter_name,
           coalesce(c.unit_key, 'unknown') AS unit, c.counter_id IS NOT NULL AS in_catalog, x.instance,
           x.start_time + to_seconds(x.i * x.interval_id) AS sample_timestamp, x.value, x.collection_timestamp
    FROM x LEFT JOIN perf_counters c ON c.counter_id = x.counter_id
),
windowed AS (
    SELECT *, to_timestamp(((epoch_us(sample_timestamp) + 899999999) // 900000000) * 900) AS window_end
    FROM samples
)
"""

PERF_SAMPLES_SQL = _SAMPLES_SQL + """
SELECT vcenter_uuid, entity_type, entity_moid, counter_id, counter_name, unit, instance, sample_timestamp, value,
       collection_timestamp
FROM samples
"""

PERF_ROLLUP_SQL = _SAMPLES_SQL + """
SELECT vcenter_uuid, entity_type, entity_moid, counter_id, counter_name, instance,
       window_end - INTERVAL 15 MINUTE AS window_start, window_end,
       count(*) AS sample_count, avg(value) AS value_avg, stddev_samp(value) AS value_stddev,
       min(value) AS value_min, max(value) AS value_max,
       arg_min(value, sample_timestamp) AS value_first, arg_max(value, sample_timestamp) AS value_last
FROM windowed
GROUP BY vcenter_uuid, entity_type, entity_moid, counter_id, counter_name, instance, window_end
"""

COUNTER_STATS_SQL = _SAMPLES_SQL + """
SELECT vcenter_uuid, entity_moid, counter_name, window_end - INTERVAL 15 MINUTE AS window_start,
       count(*) AS sample_count,
       avg(value) / CASE WHEN any_value(unit) = 'percent' THEN 100 ELSE 1 END AS stat_avg,
       min(value) / CASE WHEN any_value(unit) = 'percent' THEN 100.0 ELSE 1.0 END AS stat_min,
       max(value) / CASE WHEN any_value(unit) = 'percent' THEN 100.0 ELSE 1.0 END AS stat_max
FROM windowed
WHERE in_catalog
GROUP BY vcenter_uuid, entity_moid, counter_name, window_end
"""
