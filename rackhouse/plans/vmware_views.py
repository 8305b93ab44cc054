"""vSphere reports per collection run: inventory, capacity, health, power, datastores, metrics.

Each report starts from the de-duplicated snapshot of a run and adds names
from discovery.  Percentages are exact ratios rounded half away from zero;
status rules compare the unrounded values, in integer arithmetic where the
inputs are integers.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.numeric import exact_percent, round_to
from rackhouse.functions.text import location_of
from rackhouse.functions.time import floor_to_slot
from rackhouse.operators.series import bounded_broadcast, of_counters
from rackhouse.plans import vmware_load as L
from rackhouse.plans.reference import exact_ratio_sql
from rackhouse.plans.vmware_discovery import newest_names, vcenter_names

MIB = 1024 * 1024
GIB = 1024 ** 3

HOST_METRIC_COUNTERS = {
    "cpu.usage.average": "cpu_usage_percent",
    "cpu.usagemhz.average": "cpu_usage_mhz",
    "cpu.ready.summation": "cpu_ready_ms",
    "mem.usage.average": "memory_usage_percent",
    "disk.read.average": "disk_read_kbps",
    "disk.write.average": "disk_write_kbps",
    "disk.deviceLatency.average": "disk_device_latency_ms",
    "disk.kernelLatency.average": "disk_kernel_latency_ms",
    "net.received.average": "net_rx_kbps",
    "net.transmitted.average": "net_tx_kbps",
    "power.power.average": "power_watts",
}

HEALTH_COUNTERS = ["cpu.usage.average", "disk.deviceLatency.average", "disk.kernelLatency.average"]
POWER_COUNTERS = ["power.power.average", "power.energy.summation", "power.powerCap.average"]
MAX_NAMES = 500_000

VM_METRIC_COUNTERS = {
    "cpu.usage.average": "cpu_usage_percent",
    "cpu.usagemhz.average": "cpu_usage_mhz",
    "cpu.ready.summation": "cpu_ready_ms",
    "mem.usage.average": "memory_usage_ratio",
    "mem.active.average": "memory_active_kb",
    "disk.read.average": "disk_read_kbps",
    "disk.write.average": "disk_write_kbps",
    "net.received.average": "net_rx_kbps",
    "net.transmitted.average": "net_tx_kbps",
    "datastore.totalReadLatency.average": "datastore_read_latency_ms",
}


def _distinct_entries(arr: str, key: str) -> Column:
    """Array entries whose ``key`` appears for the first time (one entry per distinct key)."""
    keys = F.transform(F.col(arr), lambda x: x[key])
    return F.filter(F.col(arr), lambda x, i: F.array_position(keys, x[key]) == i + 1)


def _sorted_names(entries: Column) -> Column:
    names = F.array_sort(F.array_distinct(F.filter(F.transform(entries, lambda x: x["name"]),
                                                   lambda n: n.isNotNull())))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def _sum_entries(entries: Column, field: str) -> Column:
    total = F.aggregate(F.transform(entries, lambda x: x[field]), F.lit(None).cast("bigint"),
                        lambda acc, v: F.when(v.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + v))
    return total


def host_base(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct host runs with runtime fields, names and a per-datastore summary."""
    hosts = L.distinct_host_snapshots(snapshots)
    names = bounded_broadcast(
        newest_names(objects, ["Datacenter", "ClusterComputeResource", "HostSystem"]).drop("object_type"), MAX_NAMES)
    dc = names.select("vcenter_uuid", F.col("moid").alias("datacenter_moid"), F.col("name").alias("datacenter_name"))
    cl = names.select("vcenter_uuid", F.col("moid").alias("cluster_moid"), F.col("name").alias("cluster_name"))
    hn = names.select("vcenter_uuid", F.col("moid").alias("host_moid"), F.col("name").alias("host_name"))
    ds = _distinct_entries("datastores", "datastore_moid")
    base = hosts.select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "datacenter_moid", "cluster_moid",
        "memory_size", "cpu_mhz", "num_cpu_cores",
        (F.col("num_cpu_cores").cast("bigint") * F.col("cpu_mhz")).alias("cpu_total_mhz"),
        F.col("runtime.connection_state").alias("connection_state"),
        F.col("runtime.power_state").alias("power_state"),
        F.col("runtime.overall_status").alias("overall_status"),
        F.col("runtime.in_maintenance_mode").alias("in_maintenance_mode"),
        F.col("runtime.in_quarantine_mode").alias("in_quarantine_mode"),
        F.col("runtime.overall_cpu_usage").alias("overall_cpu_usage"),
        F.col("runtime.overall_memory_usage").alias("overall_memory_usage"),
        F.col("runtime.uptime").alias("uptime"),
        F.size(ds).cast("int").alias("datastore_count"),
        _sum_entries(ds, "capacity").alias("datastore_capacity"),
        _sum_entries(ds, "free_space").alias("datastore_free_space"),
        _sorted_names(ds).alias("datastore_names"),
    ).withColumn("memory_used_bytes", F.col("overall_memory_usage").cast("bigint") * F.lit(MIB))
    return (base.join(dc, ["vcenter_uuid", "datacenter_moid"], "left")
            .join(cl, ["vcenter_uuid", "cluster_moid"], "left")
            .join(hn, ["vcenter_uuid", "host_moid"], "left")
            .join(vcenter_names(objects), ["vcenter_uuid"], "left")
            .withColumn("location", location_of(F.col("cluster_name"))))


def host_inventory(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Host inventory per run: names, CPU and memory use, free capacity, uptime, datastores."""
    b = host_base(snapshots, objects)
    cpu_free = F.when((F.col("num_cpu_cores") > 0) & (F.col("cpu_mhz") > 0), F.round(
        (F.col("cpu_total_mhz") - F.col("overall_cpu_usage")).cast("decimal(20,0)") / F.lit(1000), 2))
    mem_free = F.when(F.col("memory_size") > 0, F.round(
        (F.col("memory_size") - F.col("memory_used_bytes")).cast("decimal(20,0)") / F.lit(GIB).cast("decimal(20,0)"), 2))
    uptime = F.when(F.col("uptime") > 0, F.round(F.col("uptime").cast("decimal(20,0)") / F.lit(86400), 1))
    return b.select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "host_name", "vcenter_name", "datacenter_name",
        "cluster_name", "location",
        exact_percent(F.col("overall_cpu_usage"), F.col("cpu_total_mhz")).alias("cpu_usage_percent"),
        exact_percent(F.col("memory_used_bytes"), F.col("memory_size")).alias("memory_usage_percent"),
        cpu_free.cast("decimal(14,2)").alias("cpu_free_ghz"),
        mem_free.cast("decimal(14,2)").alias("memory_free_gb"),
        uptime.cast("decimal(10,1)").alias("uptime_days"),
        "datastore_count", "datastore_capacity", "datastore_free_space", "datastore_names")


def _at_least(used: Column, capacity: Column, percent: int) -> Column:
    """Exact ``used / capacity * 100 >= percent`` in decimal arithmetic."""
    return used.cast("decimal(38,0)") * F.lit(100) >= capacity.cast("decimal(38,0)") * F.lit(percent)


def _band(used: Column, capacity: Column, critical: int, warning: int) -> Column:
    return (F.when(~(F.coalesce(capacity, F.lit(0)) > 0), "UNKNOWN")
            .when(_at_least(used, capacity, critical), "CRITICAL")
            .when(_at_least(used, capacity, warning), "WARNING")
            .otherwise("OK"))


def host_capacity(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """Per host and run: totals, use, free capacity and CRITICAL/WARNING/OK status."""
    b = host_base(snapshots, objects).withColumn(
        "storage_used", F.col("datastore_capacity") - F.col("datastore_free_space"))
    cpu = _band(F.col("overall_cpu_usage"), F.col("cpu_total_mhz"), 90, 80)
    mem = _band(F.col("memory_used_bytes"), F.col("memory_size"), 90, 80)
    sto = _band(F.col("storage_used"), F.col("datastore_capacity"), 90, 80)
    out = b.select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "host_name", "cluster_name", "location",
        F.col("cpu_total_mhz"), F.col("overall_cpu_usage").alias("cpu_used_mhz"),
        exact_percent(F.col("overall_cpu_usage"), F.col("cpu_total_mhz")).alias("cpu_usage_percent"),
        cpu.alias("cpu_status"),
        F.col("memory_size").alias("memory_total_bytes"), "memory_used_bytes",
        exact_percent(F.col("memory_used_bytes"), F.col("memory_size")).alias("memory_usage_percent"),
        mem.alias("memory_status"),
        F.col("datastore_capacity").alias("storage_total_bytes"),
        F.col("datastore_free_space").alias("storage_free_bytes"),
        exact_percent(F.col("storage_used"), F.col("datastore_capacity")).alias("storage_usage_percent"),
        sto.alias("storage_status"))
    statuses = [F.col("cpu_status"), F.col("memory_status"), F.col("storage_status")]
    overall = (F.when(F.array_contains(F.array(*statuses), "CRITICAL"), "CRITICAL")
               .when(F.array_contains(F.array(*statuses), "WARNING"), "WARNING").otherwise("OK"))
    return out.withColumn("overall_status", overall)


def host_metrics(rollups: DataFrame) -> DataFrame:
    """Host rollups long -> wide: one row per host and window, max across instances.

    A window with other counters only has its row too.
    """
    src = rollups.filter(F.col("entity_type") == "HostSystem")
    wide = src.groupBy("vcenter_uuid", F.col("entity_moid").alias("host_moid"), "window_end").agg(
        *[F.max(F.when(F.col("counter_name") == k, F.col("value_avg"))).alias(v)
          for k, v in HOST_METRIC_COUNTERS.items()])
    return wide.select(
        "vcenter_uuid", "host_moid", "window_end",
        (F.col("cpu_usage_percent") / 100).alias("cpu_usage_percent"), "cpu_usage_mhz", "cpu_ready_ms",
        (F.col("memory_usage_percent") / 100).alias("memory_usage_percent"),
        "disk_read_kbps", "disk_write_kbps", "disk_device_latency_ms", "disk_kernel_latency_ms",
        (F.col("disk_device_latency_ms") + F.col("disk_kernel_latency_ms")).alias("disk_total_latency_ms"),
        "net_rx_kbps", "net_tx_kbps",
        ((F.col("net_rx_kbps") + F.col("net_tx_kbps")) * 8 / 1000).alias("net_usage_mbps"),
        "power_watts")


def is_vm_total() -> Column:
    """Whether a VM's series covers the whole VM instead of one of its devices."""
    whole = F.when(F.col("counter_name").startswith("datastore."), "*").otherwise("")
    return F.coalesce("instance", F.lit("")) == whole


def vm_metrics(rollups: DataFrame) -> DataFrame:
    """VM rollups long -> wide: instance '' only ('*' for datastore counters).

    Memory use is divided by 100 twice: the published column is defined that way.
    """
    src = rollups.filter((F.col("entity_type") == "VirtualMachine") & is_vm_total())
    wide = src.groupBy("vcenter_uuid", F.col("entity_moid").alias("vm_moid"), "window_end").agg(
        *[F.max(F.when(F.col("counter_name") == k, F.col("value_avg"))).alias(v)
          for k, v in VM_METRIC_COUNTERS.items()])
    return wide.select(
        "vcenter_uuid", "vm_moid", "window_end",
        (F.col("cpu_usage_percent") / 100).alias("cpu_usage_percent"), "cpu_usage_mhz", "cpu_ready_ms",
        (F.col("memory_usage_ratio") / 100 / 100).alias("memory_usage_ratio"), "memory_active_kb",
        "disk_read_kbps", "disk_write_kbps",
        (F.col("disk_read_kbps") + F.col("disk_write_kbps")).alias("disk_total_kbps"),
        "net_rx_kbps", "net_tx_kbps",
        (F.col("net_rx_kbps") + F.col("net_tx_kbps")).alias("net_total_kbps"),
        "datastore_read_latency_ms")


def host_health(snapshots: DataFrame, objects: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per host and run: state, resource health, CPU and disk-latency status, uptime, summary."""
    b = host_base(snapshots, objects).withColumn(
        "storage_used", F.col("datastore_capacity") - F.col("datastore_free_space")).withColumn(
        "window_end", floor_to_slot(F.col("collection_timestamp")))
    m = metrics.select("vcenter_uuid", "host_moid", "window_end",
                       F.col("cpu_usage_percent").alias("cpu_util"),
                       F.col("disk_total_latency_ms").alias("disk_latency_ms"))
    j = b.join(m, ["vcenter_uuid", "host_moid", "window_end"], "left")
    conn, power = F.col("connection_state"), F.col("power_state")
    status = F.col("overall_status")
    state = (F.when(conn != "connected", "CRITICAL").when(power != "poweredOn", "WARNING")
             .when(F.col("in_maintenance_mode"), "MAINTENANCE").when(F.col("in_quarantine_mode"), "QUARANTINE")
             .when(status.contains("red"), "CRITICAL").when(status.contains("yellow"), "WARNING")
             .when(status.contains("green"), "OK").otherwise("UNKNOWN"))
    cpu_h = _band(F.col("overall_cpu_usage"), F.col("cpu_total_mhz"), 95, 85)
    mem_h = _band(F.col("memory_used_bytes"), F.col("memory_size"), 95, 85)
    sto_h = _band(F.col("storage_used"), F.col("datastore_capacity"), 95, 85)
    cpu_p = (F.when(F.col("cpu_util") >= 90, "CRITICAL").when(F.col("cpu_util") >= 75, "WARNING")
             .when(F.col("cpu_util").isNotNull(), "OK").otherwise("NO_DATA"))
    disk_p = (F.when(F.col("disk_latency_ms") >= 50, "CRITICAL").when(F.col("disk_latency_ms") >= 20, "WARNING")
              .when(F.col("disk_latency_ms").isNotNull(), "OK").otherwise("NO_DATA"))
    uptime = (F.when(F.col("uptime") < 3600, "RECENTLY_REBOOTED").when(F.col("uptime") < 86400, "UPTIME_LOW")
              .otherwise("UPTIME_OK"))
    out = j.select("vcenter_uuid", "host_moid", "collection_timestamp", "host_name",
                   state.alias("state"), cpu_h.alias("cpu_health"), mem_h.alias("memory_health"),
                   sto_h.alias("storage_health"), cpu_p.alias("cpu_perf_status"),
                   disk_p.alias("disk_latency_status"), uptime.alias("uptime_status"),
                   conn.alias("_conn"), power.alias("_power"), F.col("in_maintenance_mode").alias("_maint"))
    checks = ["cpu_health", "memory_health", "storage_health", "cpu_perf_status", "disk_latency_status"]

    def any_of(v):
        return F.array_contains(F.array(*[F.col(c) for c in checks]), v)

    summary = (F.when((F.col("_conn") != "connected") | (F.col("_power") == "poweredOff") | any_of("CRITICAL"),
                      "CRITICAL")
               .when(F.col("_maint") | any_of("WARNING"), "WARNING")
               .when((F.col("_conn") == "connected") & (F.col("_power") == "poweredOn"), "OK")
               .otherwise("UNKNOWN"))
    return out.withColumn("summary_status", summary).drop("_conn", "_power", "_maint")


def power_readings(snapshots: DataFrame, rollups: DataFrame) -> DataFrame:
    """Per host and run: average, least and greatest watts, joules and power cap of the run's window."""
    hosts = L.distinct_host_snapshots(snapshots).select(
        "vcenter_uuid", "host_moid", "collection_timestamp",
        (F.col("num_cpu_cores").cast("bigint") * F.col("cpu_mhz")).alias("cpu_total_mhz"),
        F.col("runtime.power_state").alias("power_state"),
        floor_to_slot(F.col("collection_timestamp")).alias("window_end"))
    src = rollups.filter((F.col("entity_type") == "HostSystem") & (F.col("instance") == "")
                         & F.col("counter_name").isin(POWER_COUNTERS))
    name = F.col("counter_name")
    p = src.groupBy("vcenter_uuid", F.col("entity_moid").alias("host_moid"), "window_end").agg(
        F.avg(F.when(name == "power.power.average", F.col("value_avg"))).alias("avg"),
        F.min(F.when(name == "power.power.average", F.col("value_min"))).alias("min"),
        F.max(F.when(name == "power.power.average", F.col("value_max"))).alias("max"),
        F.max(F.when(name == "power.energy.summation", F.col("value_last"))).alias("joules"),
        F.avg(F.when(name == "power.powerCap.average", F.col("value_avg"))).alias("cap"))
    return hosts.join(p, ["vcenter_uuid", "host_moid", "window_end"], "left")


def energy_cost(readings: DataFrame, price_per_kwh: str) -> DataFrame:
    """Per host and run: idle and active watts of running hosts, their spread and the price of the energy used."""
    avg, low, high, joules = (F.col(c) for c in ("avg", "min", "max", "joules"))
    runs = F.col("power_state") == "poweredOn"
    price = Fraction(price_per_kwh)
    cost = exact_percent(joules * F.lit(price.numerator), F.lit(3_600_000 * price.denominator), scale=4,
                         out="decimal(16,4)", factor=1)
    return readings.select(
        "vcenter_uuid", "host_moid", "collection_timestamp",
        F.when(runs, low).cast("decimal(14,2)").alias("idle_watts"),
        F.when(runs, round_to(avg - low, 2, "decimal(14,2)")).alias("active_watts"),
        F.when(avg > 0, round_to((high - low) / avg * 100, 2, "decimal(12,2)")).alias("variability_percent"),
        F.when(joules > 0, cost).alias("cost_usd"))


def host_power(snapshots: DataFrame, rollups: DataFrame) -> DataFrame:
    """Per host and run: watts, energy, efficiency, cap use, power status and stability."""
    j = power_readings(snapshots, rollups)
    avg, cap = F.col("avg"), F.col("cap")
    ghz = F.col("cpu_total_mhz") / 1000.0
    status = (F.when(avg.isNull(), "NO_DATA")
              .when((cap > 0) & (avg >= cap * 0.95), "CRITICAL_NEAR_CAP")
              .when((cap > 0) & (avg >= cap * 0.85), "WARNING_HIGH_CAP")
              .when(avg > 500, "HIGH_CONSUMPTION").when(avg > 300, "MEDIUM_CONSUMPTION")
              .when(avg > 0, "NORMAL_CONSUMPTION").otherwise("IDLE_OR_OFF"))
    spread = (F.col("max") - F.col("min")) / avg * 100
    stability = F.when(avg > 0, F.when(spread < 10, "STABLE").when(spread < 25, "MODERATE").otherwise("VARIABLE"))
    return j.select(
        "vcenter_uuid", "host_moid", "collection_timestamp",
        round_to(avg, 2, "decimal(14,2)").alias("power_avg_watts"),
        F.col("min").cast("decimal(14,2)").alias("power_min_watts"),
        F.col("max").cast("decimal(14,2)").alias("power_max_watts"),
        round_to(cap, 2, "decimal(14,2)").alias("power_cap_watts"),
        F.round(F.col("joules").cast("decimal(20,0)") / F.lit(3_600_000), 3).cast("decimal(14,3)")
        .alias("energy_total_kwh"),
        F.when((avg > 0) & (F.col("cpu_total_mhz") > 0), round_to(avg / ghz, 2, "decimal(14,2)"))
        .alias("watts_per_ghz"),
        F.when(cap > 0, round_to(avg / cap * 100, 2, "decimal(12,2)")).alias("cap_usage_percent"),
        status.alias("power_status"), stability.alias("power_stability"))


def host_datastores(snapshots: DataFrame) -> DataFrame:
    """Per host, datastore and run: sizes, used/free %, health, free-space band, SSD flag."""
    hosts = L.distinct_host_snapshots(snapshots)
    rows = hosts.select("vcenter_uuid", "host_moid", "collection_timestamp",
                        F.explode("datastores").alias("d")).select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "d.datastore_moid",
        F.col("d.name").alias("datastore_name"), F.col("d.type").alias("datastore_type"),
        F.col("d.capacity").alias("capacity"), F.col("d.free_space").alias("free_space"),
        F.col("d.accessible").alias("accessible"))
    rows = rows.dropDuplicates(["vcenter_uuid", "host_moid", "collection_timestamp", "datastore_moid"])
    cap, free = F.col("capacity"), F.col("free_space")
    used = cap - free
    has_cap = F.coalesce(cap > 0, F.lit(False))
    health = (F.when(F.col("accessible") == F.lit(False), "INACCESSIBLE")
              .when(~has_cap, "UNKNOWN")
              .when(_at_least(used, cap, 95), "CRITICAL").when(_at_least(used, cap, 85), "WARNING")
              .when(_at_least(used, cap, 75), "ATTENTION").otherwise("HEALTHY"))

    def free_lt(p):
        return has_cap & (free.cast("decimal(38,0)") * F.lit(100) < cap.cast("decimal(38,0)") * F.lit(p))

    band = (F.when(free_lt(5), "CRITICAL_LOW").when(free_lt(10), "LOW").when(free_lt(15), "MODERATE")
            .otherwise("ADEQUATE"))
    ssd = F.coalesce((F.lower(F.col("datastore_type")) == "vsan")
                     | F.lower(F.col("datastore_name")).contains("ssd"), F.lit(False))
    return rows.select(
        "vcenter_uuid", "host_moid", "collection_timestamp", "datastore_moid", "datastore_name",
        "datastore_type", "capacity", "free_space", used.alias("used_bytes"),
        exact_percent(used, cap).alias("used_percent"), exact_percent(free, cap).alias("free_percent"),
        health.alias("health"), band.alias("free_band"), ssd.alias("is_ssd"))


def vm_inventory(snapshots: DataFrame, objects: DataFrame) -> DataFrame:
    """VM inventory per run: names, CPU and memory use, committed/uncommitted storage, datastores."""
    vms = L.distinct_vm_snapshots(snapshots.filter(~F.col("template")))
    names = bounded_broadcast(
        newest_names(objects, ["Datacenter", "ClusterComputeResource", "HostSystem"]).drop("object_type"), MAX_NAMES)

    def pick(col, alias):
        return names.select("vcenter_uuid", F.col("moid").alias(col), F.col("name").alias(alias))

    ds = F.col("datastores")
    base = vms.select(
        "vcenter_uuid", "vm_moid", "collection_timestamp", F.col("name").alias("vm_name"),
        "host_moid", "cluster_moid", "datacenter_moid",
        F.col("runtime.power_state").alias("power_state"), "num_cpu", "memory_size_mb",
        exact_percent(F.col("runtime.overall_cpu_usage"), F.col("max_cpu_usage")).alias("cpu_usage_percent"),
        exact_percent(F.col("runtime.guest_memory_usage"), F.col("memory_size_mb")).alias("memory_usage_percent"),
        L._sum_field("datastores", "committed").alias("committed_bytes"),
        L._sum_field("datastores", "uncommitted").alias("uncommitted_bytes"),
        _sorted_names(ds).alias("datastore_names"))
    out = (base.join(pick("host_moid", "host_name"), ["vcenter_uuid", "host_moid"], "left")
           .join(pick("cluster_moid", "cluster_name"), ["vcenter_uuid", "cluster_moid"], "left")
           .join(pick("datacenter_moid", "datacenter_name"), ["vcenter_uuid", "datacenter_moid"], "left"))
    return out.select(
        "vcenter_uuid", "vm_moid", "collection_timestamp", "vm_name", "host_name", "cluster_name",
        "datacenter_name", "power_state", "num_cpu", "memory_size_mb", "cpu_usage_percent",
        "memory_usage_percent", "committed_bytes", "uncommitted_bytes",
        (F.col("committed_bytes") + F.col("uncommitted_bytes")).alias("provisioned_bytes"), "datastore_names")


def rollups_from(t: Tables, series: DataFrame | None = None) -> DataFrame:
    """15-minute rollups computed from the landed series, or from the given part of them."""
    return L.perf_rollups(L.perf_samples(t.perf_series if series is None else series, t.perf_counters))


def host_series(t: Tables, counters: Sequence[str] | None = None) -> DataFrame:
    """Landed series of hosts, of the named counters only where given."""
    series = t.perf_series.filter(F.col("entity_type") == "HostSystem")
    return series if counters is None else of_counters(series, t.perf_counters, counters)


# ---- entry points ----------------------------------------------------------

def host_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return host_inventory(t.host_snapshots, t.vc_objects)


def host_capacity_report(spark: SparkSession, root: str) -> DataFrame:
    """Which hosts are running out of CPU, memory or storage, per run."""
    t = Tables(spark, root)
    return host_capacity(t.host_snapshots, t.vc_objects)


def host_metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    return host_metrics(rollups_from(Tables(spark, root)))


def vm_metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    return vm_metrics(rollups_from(Tables(spark, root)))


def host_health_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return host_health(t.host_snapshots, t.vc_objects, host_metrics(rollups_from(t, host_series(t, HEALTH_COUNTERS))))


def host_power_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return host_power(t.host_snapshots, rollups_from(t, host_series(t, POWER_COUNTERS)))


def host_energy_cost(spark: SparkSession, root: str, price_per_kwh: str = "0.12") -> DataFrame:
    """What each host's electricity costs per run, and how much of its power is idle and how much active load."""
    t = Tables(spark, root)
    readings = power_readings(t.host_snapshots, rollups_from(t, host_series(t, POWER_COUNTERS)))
    return energy_cost(readings, str(price_per_kwh))


def host_datastore_report(spark: SparkSession, root: str) -> DataFrame:
    return host_datastores(Tables(spark, root).host_snapshots)


def vm_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vm_inventory(t.vm_snapshots, t.vc_objects)


# ---- reference SQL (DuckDB dialect), used by the tests as an independent statement of the rules ----


_exact_ratio_sql = exact_ratio_sql



_HOST_RUN_SQL = """
WITH h AS (
    SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) *
    FROM host_snapshots
),
names AS (
    SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name
    FROM vc_objects
    WHERE object_type IN ('Datacenter', 'ClusterComputeResource', 'HostSystem')
    GROUP BY vcenter_uuid, moid
),
ds AS (
    SELECT vcenter_uuid, host_moid, collection_timestamp, datastore_moid,
           any_value(capacity) AS capacity, any_value(free_space) AS free_space
    FROM (SELECT vcenter_uuid, host_moid, collection_timestamp, unnest(datastores, recursive := true) FROM h)
    GROUP BY ALL
),
dsum AS (
    SELECT vcenter_uuid, host_moid, collection_timestamp,
           sum(capacity)::BIGINT AS cap, sum(free_space)::BIGINT AS free
    FROM ds GROUP BY ALL
),
b AS (
    SELECT h.vcenter_uuid, h.host_moid, h.collection_timestamp,
           hn.name AS host_name, cn.name AS cluster_name, split_part(cn.name, '-', 1) AS location,
           h.num_cpu_cores::BIGINT * h.cpu_mhz AS cpu_total,
           h.runtime.overall_cpu_usage AS cpu_used,
           h.memory_size AS mem_total,
           h.runtime.overall_memory_usage::BIGINT * 1048576 AS mem_used,
           d.cap, d.free
    FROM h
    LEFT JOIN names hn ON hn.vcenter_uuid = h.vcenter_uuid AND hn.moid = h.host_moid
    LEFT JOIN names cn ON cn.vcenter_uuid = h.vcenter_uuid AND cn.moid = h.cluster_moid
    LEFT JOIN dsum d ON d.vcenter_uuid = h.vcenter_uuid AND d.host_moid = h.host_moid
        AND d.collection_timestamp = h.collection_timestamp
)
"""

HOST_CAPACITY_SQL = _HOST_RUN_SQL + """
, s AS (
    SELECT *,
      CASE WHEN NOT coalesce(cpu_total > 0, false) THEN 'UNKNOWN'
           WHEN cpu_used::DECIMAL(38,0) * 100 >= cpu_total * 90 THEN 'CRITICAL'
           WHEN cpu_used::DECIMAL(38,0) * 100 >= cpu_total * 80 THEN 'WARNING' ELSE 'OK' END AS cpu_status,
      CASE WHEN NOT coalesce(mem_total > 0, false) THEN 'UNKNOWN'
           WHEN mem_used::DECIMAL(38,0) * 100 >= mem_total::DECIMAL(38,0) * 90 THEN 'CRITICAL'
           WHEN mem_used::DECIMAL(38,0) * 100 >= mem_total::DECIMAL(38,0) * 80 THEN 'WARNING' ELSE 'OK' END
        AS memory_status,
      CASE WHEN NOT coalesce(cap > 0, false) THEN 'UNKNOWN'
           WHEN (cap - free)::DECIMAL(38,0) * 100 >= cap::DECIMAL(38,0) * 90 THEN 'CRITICAL'
           WHEN (cap - free)::DECIMAL(38,0) * 100 >= cap::DECIMAL(38,0) * 80 THEN 'WARNING' ELSE 'OK' END
        AS storage_status
    FROM b
)
SELECT vcenter_uuid, host_moid, collection_timestamp, host_name, cluster_name, location,
       cpu_total AS cpu_total_mhz, cpu_used AS cpu_used_mhz,
       CASE WHEN cpu_total > 0 THEN """ + _exact_ratio_sql("cpu_used * 100", "cpu_total") + """ END AS cpu_usage_percent,
       cpu_status,
       mem_total AS memory_total_bytes, mem_used AS memory_used_bytes,
       CASE WHEN mem_total > 0 THEN """ + _exact_ratio_sql("mem_used::HUGEINT * 100", "mem_total") + """ END
         AS memory_usage_percent,
       memory_status,
       cap AS storage_total_bytes, free AS storage_free_bytes,
       CASE WHEN cap > 0 THEN """ + _exact_ratio_sql("(cap - free)::HUGEINT * 100", "cap") + """ END
         AS storage_usage_percent,
       storage_status,
       CASE WHEN 'CRITICAL' IN (cpu_status, memory_status, storage_status) THEN 'CRITICAL'
            WHEN 'WARNING' IN (cpu_status, memory_status, storage_status) THEN 'WARNING' ELSE 'OK' END
         AS overall_status
FROM s
"""

_ROLLUPS_SQL = L._SAMPLES_SQL + """
, rollups AS (
    SELECT vcenter_uuid, entity_type, entity_moid, counter_id, counter_name, instance, window_end,
           count(*) AS sample_count, avg(value) AS value_avg, min(value) AS value_min, max(value) AS value_max,
           arg_max(value, sample_timestamp) AS value_last
    FROM windowed GROUP BY ALL
)
"""

HOST_METRICS_SQL = _ROLLUPS_SQL + """
, w AS (
    SELECT vcenter_uuid, entity_moid AS host_moid, window_end,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.usage.average') AS cpu,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.usagemhz.average') AS cpu_mhz,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.ready.summation') AS ready,
      max(value_avg) FILTER (WHERE counter_name = 'mem.usage.average') AS mem,
      max(value_avg) FILTER (WHERE counter_name = 'disk.read.average') AS rd,
      max(value_avg) FILTER (WHERE counter_name = 'disk.write.average') AS wr,
      max(value_avg) FILTER (WHERE counter_name = 'disk.deviceLatency.average') AS dev,
      max(value_avg) FILTER (WHERE counter_name = 'disk.kernelLatency.average') AS ker,
      max(value_avg) FILTER (WHERE counter_name = 'net.received.average') AS rx,
      max(value_avg) FILTER (WHERE counter_name = 'net.transmitted.average') AS tx,
      max(value_avg) FILTER (WHERE counter_name = 'power.power.average') AS pw
    FROM rollups
    WHERE entity_type = 'HostSystem'
    GROUP BY ALL
)
SELECT vcenter_uuid, host_moid, window_end, cpu / 100 AS cpu_usage_percent, cpu_mhz AS cpu_usage_mhz,
       ready AS cpu_ready_ms, mem / 100 AS memory_usage_percent, rd AS disk_read_kbps, wr AS disk_write_kbps,
       dev AS disk_device_latency_ms, ker AS disk_kernel_latency_ms, dev + ker AS disk_total_latency_ms,
       rx AS net_rx_kbps, tx AS net_tx_kbps, (rx + tx) * 8 / 1000 AS net_usage_mbps, pw AS power_watts
FROM w
"""

VM_METRICS_SQL = _ROLLUPS_SQL + """
, w AS (
    SELECT vcenter_uuid, entity_moid AS vm_moid, window_end,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.usage.average') AS cpu,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.usagemhz.average') AS cpu_mhz,
      max(value_avg) FILTER (WHERE counter_name = 'cpu.ready.summation') AS ready,
      max(value_avg) FILTER (WHERE counter_name = 'mem.usage.average') AS mem,
      max(value_avg) FILTER (WHERE counter_name = 'mem.active.average') AS act,
      max(value_avg) FILTER (WHERE counter_name = 'disk.read.average') AS rd,
      max(value_avg) FILTER (WHERE counter_name = 'disk.write.average') AS wr,
      max(value_avg) FILTER (WHERE counter_name = 'net.received.average') AS rx,
      max(value_avg) FILTER (WHERE counter_name = 'net.transmitted.average') AS tx,
      max(value_avg) FILTER (WHERE counter_name = 'datastore.totalReadLatency.average') AS lat
    FROM rollups
    WHERE entity_type = 'VirtualMachine'
      AND CASE WHEN starts_with(counter_name, 'datastore.') THEN instance = '*' ELSE instance = '' END
    GROUP BY ALL
)
SELECT vcenter_uuid, vm_moid, window_end, cpu / 100 AS cpu_usage_percent, cpu_mhz AS cpu_usage_mhz,
       ready AS cpu_ready_ms, mem / 100 / 100 AS memory_usage_ratio, act AS memory_active_kb,
       rd AS disk_read_kbps, wr AS disk_write_kbps, rd + wr AS disk_total_kbps, rx AS net_rx_kbps,
       tx AS net_tx_kbps, rx + tx AS net_total_kbps, lat AS datastore_read_latency_ms
FROM w
"""

HOST_DATASTORE_SQL = """
WITH h AS (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots),
d AS (
    SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp, ds.datastore_moid)
           vcenter_uuid, host_moid, collection_timestamp, ds.datastore_moid AS datastore_moid,
           ds.name AS datastore_name, ds.type AS datastore_type, ds.capacity AS capacity,
           ds.free_space AS free_space, ds.accessible AS accessible
    FROM (SELECT vcenter_uuid, host_moid, collection_timestamp, unnest(datastores) AS ds FROM h)
)
SELECT vcenter_uuid, host_moid, collection_timestamp, datastore_moid, datastore_name, datastore_type, capacity,
       free_space, capacity - free_space AS used_bytes,
       CASE WHEN capacity > 0 THEN """ + _exact_ratio_sql("(capacity - free_space)::HUGEINT * 100", "capacity") + """ END AS used_percent,
       CASE WHEN capacity > 0 THEN """ + _exact_ratio_sql("free_space::HUGEINT * 100", "capacity") + """ END
         AS free_percent,
       CASE WHEN accessible = false THEN 'INACCESSIBLE'
            WHEN NOT coalesce(capacity > 0, false) THEN 'UNKNOWN'
            WHEN (capacity - free_space)::DECIMAL(38,0) * 100 >= capacity::DECIMAL(38,0) * 95 THEN 'CRITICAL'
            WHEN (capacity - free_space)::DECIMAL(38,0) * 100 >= capacity::DECIMAL(38,0) * 85 THEN 'WARNING'
            WHEN (capacity - free_space)::DECIMAL(38,0) * 100 >= capacity::DECIMAL(38,0) * 75 THEN 'ATTENTION'
            ELSE 'HEALTHY' END AS health,
       CASE WHEN capacity > 0 AND free_space::DECIMAL(38,0) * 100 < capacity::DECIMAL(38,0) * 5 THEN 'CRITICAL_LOW'
            WHEN capacity > 0 AND free_space::DECIMAL(38,0) * 100 < capacity::DECIMAL(38,0) * 10 THEN 'LOW'
            WHEN capacity > 0 AND free_space::DECIMAL(38,0) * 100 < capacity::DECIMAL(38,0) * 15 THEN 'MODERATE'
            ELSE 'ADEQUATE' END AS free_band,
       coalesce(lower(datastore_type) = 'vsan' OR contains(lower(datastore_name), 'ssd'), false) AS is_ssd
FROM d
"""

HOST_INVENTORY_SQL = """
WITH h AS (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots),
names AS (
    SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name FROM vc_objects
    WHERE object_type IN ('Datacenter', 'ClusterComputeResource', 'HostSystem') GROUP BY ALL
),
vc AS (SELECT vcenter_uuid, arg_max(name, poll_time) AS name FROM vc_objects WHERE object_type = 'VCenter' GROUP BY ALL),
ds AS (
    SELECT vcenter_uuid, host_moid, collection_timestamp, d.datastore_moid AS moid, any_value(d.name) AS name,
           any_value(d.capacity) AS cap, any_value(d.free_space) AS free
    FROM (SELECT vcenter_uuid, host_moid, collection_timestamp, unnest(datastores) AS d FROM h) GROUP BY ALL
),
dsum AS (
    SELECT vcenter_uuid, host_moid, collection_timestamp, count(DISTINCT moid)::INT AS n, sum(cap)::BIGINT AS cap,
           sum(free)::BIGINT AS free,
           CASE WHEN count(name) > 0 THEN string_agg(DISTINCT name, ', ' ORDER BY name) END AS names
    FROM ds GROUP BY ALL
)
SELECT h.vcenter_uuid, h.host_moid, h.collection_timestamp, hn.name AS host_name, vc.name AS vcenter_name,
       dn.name AS datacenter_name, cn.name AS cluster_name, split_part(cn.name, '-', 1) AS location,
       CASE WHEN h.num_cpu_cores::BIGINT * h.cpu_mhz > 0 THEN """ + _exact_ratio_sql(
    "h.runtime.overall_cpu_usage::HUGEINT * 100", "h.num_cpu_cores::BIGINT * h.cpu_mhz") + """ END
         AS cpu_usage_percent,
       CASE WHEN h.memory_size > 0 THEN """ + _exact_ratio_sql(
    "h.runtime.overall_memory_usage::HUGEINT * 104857600", "h.memory_size") + """ END AS memory_usage_percent,
       CASE WHEN h.num_cpu_cores > 0 AND h.cpu_mhz > 0 THEN """ + _exact_ratio_sql(
    "h.num_cpu_cores::BIGINT * h.cpu_mhz - h.runtime.overall_cpu_usage", "1000", out="DECIMAL(14,2)") + """ END AS cpu_free_ghz,
       CASE WHEN h.memory_size > 0 THEN """ + _exact_ratio_sql(
    "h.memory_size - h.runtime.overall_memory_usage::BIGINT * 1048576", "1073741824", out="DECIMAL(14,2)") + """ END AS memory_free_gb,
       CASE WHEN h.runtime.uptime > 0 THEN """ + _exact_ratio_sql("h.runtime.uptime", "86400", 1, "DECIMAL(10,1)") + """ END AS uptime_days,
       coalesce(d.n, 0)::INT AS datastore_count, d.cap AS datastore_capacity, d.free AS datastore_free_space,
       d.names AS datastore_names
FROM h
LEFT JOIN names hn ON hn.vcenter_uuid = h.vcenter_uuid AND hn.moid = h.host_moid
LEFT JOIN names dn ON dn.vcenter_uuid = h.vcenter_uuid AND dn.moid = h.datacenter_moid
LEFT JOIN names cn ON cn.vcenter_uuid = h.vcenter_uuid AND cn.moid = h.cluster_moid
LEFT JOIN vc ON vc.vcenter_uuid = h.vcenter_uuid
LEFT JOIN dsum d ON d.vcenter_uuid = h.vcenter_uuid AND d.host_moid = h.host_moid
    AND d.collection_timestamp = h.collection_timestamp
"""

VM_INVENTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (vcenter_uuid, vm_moid, collection_timestamp) * FROM vm_snapshots WHERE NOT template),
names AS (
    SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name FROM vc_objects
    WHERE object_type IN ('Datacenter', 'ClusterComputeResource', 'HostSystem') GROUP BY ALL
)
SELECT v.vcenter_uuid, v.vm_moid, v.collection_timestamp, v.name AS vm_name, hn.name AS host_name,
       cn.name AS cluster_name, dn.name AS datacenter_name, v.runtime.power_state AS power_state, v.num_cpu,
       v.memory_size_mb,
       CASE WHEN v.max_cpu_usage > 0 THEN """ + _exact_ratio_sql("v.runtime.overall_cpu_usage::HUGEINT * 100",
                                                                "v.max_cpu_usage") + """ END AS cpu_usage_percent,
       CASE WHEN v.memory_size_mb > 0 THEN """ + _exact_ratio_sql("v.runtime.guest_memory_usage::HUGEINT * 100",
                                                                 "v.memory_size_mb") + """ END
         AS memory_usage_percent,
       coalesce(list_sum(list_transform(v.datastores, lambda d: coalesce(d.committed, 0))), 0)::BIGINT
         AS committed_bytes,
       coalesce(list_sum(list_transform(v.datastores, lambda d: coalesce(d.uncommitted, 0))), 0)::BIGINT
         AS uncommitted_bytes,
       (coalesce(list_sum(list_transform(v.datastores, lambda d: coalesce(d.committed, 0))), 0)
        + coalesce(list_sum(list_transform(v.datastores, lambda d: coalesce(d.uncommitted, 0))), 0))::BIGINT
         AS provisioned_bytes,
       CASE WHEN len(list_filter(list_transform(v.datastores, lambda d: d.name), lambda n: n IS NOT NULL)) > 0
            THEN array_to_string(list_sort(list_distinct(list_filter(list_transform(v.datastores, lambda d: d.name),
                 lambda n: n IS NOT NULL))), ', ') END AS datastore_names
FROM v
LEFT JOIN names hn ON hn.vcenter_uuid = v.vcenter_uuid AND hn.moid = v.host_moid
LEFT JOIN names cn ON cn.vcenter_uuid = v.vcenter_uuid AND cn.moid = v.cluster_moid
LEFT JOIN names dn ON dn.vcenter_uuid = v.vcenter_uuid AND dn.moid = v.datacenter_moid
"""

HOST_POWER_SQL = _ROLLUPS_SQL + """
, h AS (
    SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) vcenter_uuid, host_moid, collection_timestamp,
           num_cpu_cores::BIGINT * cpu_mhz AS cpu_total,
           to_timestamp((epoch_us(collection_timestamp) // 900000000) * 900) AS window_end
    FROM host_snapshots
),
p AS (
    SELECT vcenter_uuid, entity_moid AS host_moid, window_end,
           avg(value_avg) FILTER (WHERE counter_name = 'power.power.average') AS pavg,
           min(value_min) FILTER (WHERE counter_name = 'power.power.average') AS pmin,
           max(value_max) FILTER (WHERE counter_name = 'power.power.average') AS pmax,
           max(value_last) FILTER (WHERE counter_name = 'power.energy.summation') AS joules,
           avg(value_avg) FILTER (WHERE counter_name = 'power.powerCap.average') AS cap
    FROM rollups WHERE entity_type = 'HostSystem' AND instance = '' GROUP BY ALL
),
j AS (SELECT h.*, p.pavg, p.pmin, p.pmax, p.joules, p.cap FROM h LEFT JOIN p USING (vcenter_uuid, host_moid, window_end))
SELECT vcenter_uuid, host_moid, collection_timestamp,
       round(pavg, 2)::DECIMAL(14,2) AS power_avg_watts, pmin::DECIMAL(14,2) AS power_min_watts,
       pmax::DECIMAL(14,2) AS power_max_watts, round(cap, 2)::DECIMAL(14,2) AS power_cap_watts,
       """ + _exact_ratio_sql("joules", "3600000", 3, "DECIMAL(14,3)") + """ AS energy_total_kwh,
       CASE WHEN pavg > 0 AND cpu_total > 0 THEN round(pavg / (cpu_total / 1000.0), 2)::DECIMAL(14,2) END
         AS watts_per_ghz,
       CASE WHEN cap > 0 THEN round(pavg / cap * 100, 2)::DECIMAL(12,2) END AS cap_usage_percent,
       CASE WHEN pavg IS NULL THEN 'NO_DATA'
            WHEN cap > 0 AND pavg >= cap * 0.95 THEN 'CRITICAL_NEAR_CAP'
            WHEN cap > 0 AND pavg >= cap * 0.85 THEN 'WARNING_HIGH_CAP'
            WHEN pavg > 500 THEN 'HIGH_CONSUMPTION' WHEN pavg > 300 THEN 'MEDIUM_CONSUMPTION'
            WHEN pavg > 0 THEN 'NORMAL_CONSUMPTION' ELSE 'IDLE_OR_OFF' END AS power_status,
       CASE WHEN pavg > 0 THEN CASE WHEN (pmax - pmin) / pavg * 100 < 10 THEN 'STABLE'
                                    WHEN (pmax - pmin) / pavg * 100 < 25 THEN 'MODERATE' ELSE 'VARIABLE' END
       END AS power_stability
FROM j
"""

HOST_HEALTH_SQL = _ROLLUPS_SQL + """
, m AS (
    SELECT vcenter_uuid, entity_moid AS host_moid, window_end,
           max(value_avg) FILTER (WHERE counter_name = 'cpu.usage.average') / 100 AS cpu_util,
           max(value_avg) FILTER (WHERE counter_name = 'disk.deviceLatency.average')
           + max(value_avg) FILTER (WHERE counter_name = 'disk.kernelLatency.average') AS lat
    FROM rollups WHERE entity_type = 'HostSystem' GROUP BY ALL
),
h AS (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) * FROM host_snapshots),
names AS (SELECT vcenter_uuid, moid, arg_max(name, poll_time) AS name FROM vc_objects
          WHERE object_type = 'HostSystem' GROUP BY ALL),
ds AS (
    SELECT vcenter_uuid, host_moid, collection_timestamp, sum(cap)::BIGINT AS cap, sum(free)::BIGINT AS free
    FROM (SELECT vcenter_uuid, host_moid, collection_timestamp, d.datastore_moid, any_value(d.capacity) AS cap,
                 any_value(d.free_space) AS free
          FROM (SELECT vcenter_uuid, host_moid, collection_timestamp, unnest(datastores) AS d FROM h) GROUP BY ALL)
    GROUP BY ALL
),
b AS (
    SELECT h.vcenter_uuid, h.host_moid, h.collection_timestamp, n.name AS host_name,
           h.runtime.connection_state AS conn, h.runtime.power_state AS pw, h.runtime.in_maintenance_mode AS maint,
           h.runtime.in_quarantine_mode AS quar, h.runtime.overall_status AS st, h.runtime.uptime AS up,
           h.num_cpu_cores::BIGINT * h.cpu_mhz AS cpu_total, h.runtime.overall_cpu_usage AS cpu_used,
           h.memory_size AS mem_total, h.runtime.overall_memory_usage::BIGINT * 1048576 AS mem_used,
           ds.cap, ds.free, m.cpu_util, m.lat
    FROM h
    LEFT JOIN names n ON n.vcenter_uuid = h.vcenter_uuid AND n.moid = h.host_moid
    LEFT JOIN ds ON ds.vcenter_uuid = h.vcenter_uuid AND ds.host_moid = h.host_moid
        AND ds.collection_timestamp = h.collection_timestamp
    LEFT JOIN m ON m.vcenter_uuid = h.vcenter_uuid AND m.host_moid = h.host_moid
        AND m.window_end = to_timestamp((epoch_us(h.collection_timestamp) // 900000000) * 900)
),
hs AS (
    SELECT *,
      CASE WHEN NOT coalesce(cpu_total > 0, false) THEN 'UNKNOWN'
           WHEN cpu_used::HUGEINT * 100 >= cpu_total::HUGEINT * 95 THEN 'CRITICAL'
           WHEN cpu_used::HUGEINT * 100 >= cpu_total::HUGEINT * 85 THEN 'WARNING' ELSE 'OK' END AS cpu_health,
      CASE WHEN NOT coalesce(mem_total > 0, false) THEN 'UNKNOWN'
           WHEN mem_used::HUGEINT * 100 >= mem_total::HUGEINT * 95 THEN 'CRITICAL'
           WHEN mem_used::HUGEINT * 100 >= mem_total::HUGEINT * 85 THEN 'WARNING' ELSE 'OK' END AS memory_health,
      CASE WHEN NOT coalesce(cap > 0, false) THEN 'UNKNOWN'
           WHEN (cap - free)::HUGEINT * 100 >= cap::HUGEINT * 95 THEN 'CRITICAL'
           WHEN (cap - free)::HUGEINT * 100 >= cap::HUGEINT * 85 THEN 'WARNING' ELSE 'OK' END AS storage_health,
      CASE WHEN cpu_util >= 90 THEN 'CRITICAL' WHEN cpu_util >= 75 THEN 'WARNING'
           WHEN cpu_util IS NOT NULL THEN 'OK' ELSE 'NO_DATA' END AS cpu_perf_status,
      CASE WHEN lat >= 50 THEN 'CRITICAL' WHEN lat >= 20 THEN 'WARNING'
           WHEN lat IS NOT NULL THEN 'OK' ELSE 'NO_DATA' END AS disk_latency_status
    FROM b
)
SELECT vcenter_uuid, host_moid, collection_timestamp, host_name,
       CASE WHEN conn != 'connected' THEN 'CRITICAL' WHEN pw != 'poweredOn' THEN 'WARNING'
            WHEN maint THEN 'MAINTENANCE' WHEN quar THEN 'QUARANTINE'
            WHEN st LIKE '%red%' THEN 'CRITICAL' WHEN st LIKE '%yellow%' THEN 'WARNING'
            WHEN st LIKE '%green%' THEN 'OK' ELSE 'UNKNOWN' END AS state,
       cpu_health, memory_health, storage_health, cpu_perf_status, disk_latency_status,
       CASE WHEN up < 3600 THEN 'RECENTLY_REBOOTED' WHEN up < 86400 THEN 'UPTIME_LOW' ELSE 'UPTIME_OK' END
         AS uptime_status,
       CASE WHEN conn != 'connected' OR pw = 'poweredOff'
                 OR 'CRITICAL' IN (cpu_health, memory_health, storage_health, cpu_perf_status, disk_latency_status)
            THEN 'CRITICAL'
            WHEN maint OR 'WARNING' IN (cpu_health, memory_health, storage_health, cpu_perf_status, disk_latency_status)
            THEN 'WARNING'
            WHEN conn = 'connected' AND pw = 'poweredOn' THEN 'OK' ELSE 'UNKNOWN' END AS summary_status
FROM hs
"""
