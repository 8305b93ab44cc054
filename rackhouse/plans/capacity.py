"""Storage capacity across platforms and when datastores run full."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.numeric import exact_percent
from rackhouse.operators.latest import latest_per_key, newest_run
from rackhouse.operators.shape import as_long, text
from rackhouse.plans.crm import price_entries, products_current
from rackhouse.plans.crm_mapping import category_map
from rackhouse.plans.vmware_discovery import current_objects
from rackhouse.plans.vmware_load import VM_COLLECTION_SQL, distinct_host_snapshots, vm_collection
from rackhouse.sources.pages import items_of

# Platform -> page source and endpoint, then the paths of an item's id, size and used bytes.
LISTED_STORES = {
    "backup_pool": ("netbackup", "storage/disk-pools", "$.id", "$.attributes.usableSizeBytes",
                    "$.attributes.usedCapacityBytes"),
    "vault": ("objectstore", "listVaults", "$.id", "$.usableSize", "$.usedLogicalSizeFromStorage"),
    "hci_host": ("nutanix", "hosts", "$.uuid", "$.usage_stats['storage.capacity_bytes']",
                 "$.usage_stats['storage.usage_bytes']"),
}
DATASTORE = ["vcenter_uuid", "datastore_moid"]


def datastore_points(host_snapshots: DataFrame) -> DataFrame:
    """Capacity and used bytes per datastore and run; a datastore that several hosts share counts once."""
    entries = host_snapshots.select("vcenter_uuid", "collection_timestamp", F.explode("datastores").alias("d")).select(
        "vcenter_uuid", "collection_timestamp", "d.datastore_moid", "d.capacity", "d.free_space").dropna()
    return entries.groupBy(*DATASTORE, "collection_timestamp").agg(
        F.max("capacity").alias("capacity_bytes"), F.max(F.col("capacity") - F.col("free_space")).alias("used_bytes"))


def fill_forecast(points: DataFrame) -> DataFrame:
    """Per datastore the straight-line growth of its used bytes and the days until it is full."""
    day = F.unix_micros("collection_timestamp") / F.lit(86_400_000_000.0)
    grown = points.groupBy(*DATASTORE).agg(
        F.count(F.lit(1)).alias("point_count"),
        F.max(F.struct("collection_timestamp", "capacity_bytes", "used_bytes")).alias("last"),
        F.regr_slope(F.col("used_bytes").cast("double"), day).alias("growth_bytes_per_day"))
    free = F.col("last.capacity_bytes") - F.col("last.used_bytes")
    growth = F.col("growth_bytes_per_day")
    return grown.select(
        *DATASTORE, "point_count", F.col("last.collection_timestamp").alias("last_seen"), "last.capacity_bytes",
        "last.used_bytes", growth, F.when(growth > 0, F.greatest(free / growth, F.lit(0.0))).alias("days_to_full"))


def listed_stores(pages: DataFrame, platform: str) -> DataFrame:
    """Newest listed size and use of one platform's stores."""
    source, endpoint, key, total, used = LISTED_STORES[platform]
    rows = items_of(pages, source, endpoint).select(
        "fetched_at", "page_id", "item_position", F.col("source_ip").alias("source"),
        text(F.get_json_object("item", key)).alias("object_id"),
        as_long(F.get_json_object("item", total)).alias("total_bytes"),
        as_long(F.get_json_object("item", used)).alias("used_bytes")).filter(F.col("object_id").isNotNull())
    newest = latest_per_key(rows, ["source", "object_id"], ["fetched_at", "page_id", "item_position"])
    return newest.select(F.lit(platform).alias("platform"), "source", "object_id", F.col("fetched_at").alias("observed_at"),
                         "total_bytes", "used_bytes")


VM = ["vcenter_uuid", "vm_moid"]


def highest_of_most(values: DataFrame, keys: Sequence[str], value: str, percent: int) -> DataFrame:
    """Per key the least value that at least ``percent`` of its values don't exceed.

    Equal values are counted before the shuffle and the comparison is in whole numbers, so the result is exact.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*keys, value, upto.alias("_upto"), F.sum("_n").over(group).alias("_all"))
    return ranked.filter(F.col("_upto") * 100 >= F.col("_all") * percent).groupBy(*keys).agg(F.min(value).alias(value))


def vm_sizing(vms: DataFrame) -> DataFrame:
    """What each VM used in 95% of its running time against its size, and the size of which that is at most 80%."""
    def newest(where: Column, *fields: str) -> Column:
        return F.max_by(F.struct(*fields), F.when(where, F.col("collection_timestamp")))

    running = F.col("power_state") == "poweredOn"
    sized = (F.col("max_cpu_usage") > 0) & (F.col("num_cpu") > 0)
    sizes = vms.groupBy(*VM).agg(
        newest(F.lit(True), "name", "num_cpu", "memory_size_mb").alias("vm"), newest(sized, "max_cpu_usage", "num_cpu").alias("speed"),
        F.count(F.lit(1)).alias("run_count"), F.count_if(running).alias("on_count"))
    cpu = highest_of_most(vms.filter(running), VM, "overall_cpu_usage", 95).withColumnRenamed("overall_cpu_usage", "cpu_p95_mhz")
    memory = highest_of_most(vms.filter(running), VM, "guest_memory_usage", 95).withColumnRenamed("guest_memory_usage", "memory_p95_mb")

    def least_multiple(used: str, unit: str) -> Column:
        """The least whole number of units, at least one, of which 80% hold what is used."""
        return F.greatest(F.lit(1), F.expr(f"(5 * {used} + 4 * ({unit}) - 1) div (4 * ({unit}))")).cast("bigint")

    cpus = least_multiple("CAST(cpu_p95_mhz AS BIGINT) * speed.num_cpu", "CAST(speed.max_cpu_usage AS BIGINT)")
    gigabytes = least_multiple("CAST(memory_p95_mb AS BIGINT)", "1024L")
    return sizes.join(cpu, VM, "left").join(memory, VM, "left").select(
        *VM, "vm.name", "vm.num_cpu", "vm.memory_size_mb", "run_count", "on_count", "cpu_p95_mhz", "memory_p95_mb",
        F.when(F.col("cpu_p95_mhz").isNotNull() & F.col("speed").isNotNull(), cpus).alias("needed_cpu"),
        F.when(F.col("memory_p95_mb").isNotNull(), gigabytes * 1024).alias("needed_memory_mb"))


def free_capacity(objects: DataFrame, host_snapshots: DataFrame) -> DataFrame:
    """Idle processor cores and free storage of every discovered datacenter at its vCenter's newest run."""
    datacenter = ["vcenter_uuid", "datacenter_moid"]
    hosts = distinct_host_snapshots(newest_run(host_snapshots))
    idle = F.col("num_cpu_cores") - F.coalesce("runtime.overall_cpu_usage", F.lit(0)) / F.col("cpu_mhz")
    cores = hosts.groupBy(*datacenter).agg(F.sum(F.when(F.col("cpu_mhz") > 0, F.greatest(idle, F.lit(0.0)))).alias("free_cores"))
    stores = hosts.select(*datacenter, F.explode("datastores").alias("d")).filter("d.datastore_moid IS NOT NULL").groupBy(
        *datacenter, "d.datastore_moid").agg(F.min("d.free_space").alias("free"))
    storage = stores.groupBy(*datacenter).agg((F.sum("free") / 2**30).alias("free_storage_gb"))
    known = current_objects(objects, ["Datacenter"]).select(
        "vcenter_uuid", F.col("moid").alias("datacenter_moid"), F.col("name").alias("datacenter_name"))
    return known.join(cores, datacenter, "left").join(storage, datacenter, "left").fillna(0.0, ["free_cores", "free_storage_gb"])


def unit_prices(pages: DataFrame, mappings: DataFrame) -> DataFrame:
    """Mean price of a processor core and of a gigabyte of storage in every price list, NULL where it has none."""
    kind = F.concat_ws("/", "category", F.lower("unit"))
    products = category_map(products_current(pages), mappings).select("productid", kind.alias("kind"))
    prices = price_entries(pages).join(products, F.col("product_id") == F.lower("productid"), "left")
    def mean(of: str) -> Column:
        return F.avg(F.when((F.col("kind") == of) & (F.col("amount") > 0), F.col("amount")))

    return prices.groupBy("price_list_name").agg(mean("compute/vcpu").alias("core_price"), mean("storage/gb").alias("storage_gb_price"))


def priced_capacity(free: DataFrame, prices: DataFrame) -> DataFrame:
    """What each datacenter's free capacity would earn by every price list, in the list's own currency.

    Every datacenter is offered at every list, so each takes the (few) lists along as one array.
    """
    cores, storage = F.col("free_cores") * F.col("core_price"), F.col("free_storage_gb") * F.col("storage_gb_price")
    potential = F.when(F.coalesce("core_price", "storage_gb_price").isNotNull(), F.coalesce(cores, F.lit(0.0)) + F.coalesce(storage, F.lit(0.0)))
    lists = prices.agg(F.collect_list(F.struct(*prices.columns)).alias("lists"))
    offered = free.withColumn("_all", F.lit(1)).join(F.broadcast(lists.withColumn("_all", F.lit(1))), "_all")
    return offered.select("*", F.explode("lists").alias("p")).select(
        "vcenter_uuid", "datacenter_moid", "p.price_list_name", "datacenter_name", "free_cores", "free_storage_gb",
        "p.core_price", "p.storage_gb_price").withColumn("potential", potential)


# ---- entry points ----------------------------------------------------------

def datastore_fill_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each datastore runs full, from its growth over all collection runs."""
    return fill_forecast(datastore_points(Tables(spark, root).host_snapshots))


def vm_sizing_report(spark: SparkSession, root: str) -> DataFrame:
    """VMs that are too big, too small or idle, over the whole history."""
    return vm_sizing(vm_collection(Tables(spark, root).vm_snapshots)["summary"])


def sales_potential(spark: SparkSession, root: str) -> DataFrame:
    """What each datacenter's idle cores and free storage would earn at catalogue prices."""
    t = Tables(spark, root)
    return priced_capacity(free_capacity(t.vc_objects, t.host_snapshots), unit_prices(t.api_pages, t.service_mappings))


def storage_capacity_overview(spark: SparkSession, root: str) -> DataFrame:
    """Current size and use of datastores, backup pools, object vaults and hyper-converged hosts."""
    t = Tables(spark, root)
    last = latest_per_key(datastore_points(t.host_snapshots), DATASTORE, ["collection_timestamp"])
    datastores = last.select(
        F.lit("datastore").alias("platform"), F.col("vcenter_uuid").alias("source"),
        F.col("datastore_moid").alias("object_id"), F.col("collection_timestamp").alias("observed_at"),
        F.col("capacity_bytes").alias("total_bytes"), "used_bytes")
    parts = [datastores, *[listed_stores(t.device_pages, platform) for platform in LISTED_STORES]]
    return reduce(DataFrame.unionByName, parts).withColumn(
        "used_percent", exact_percent(F.col("used_bytes"), F.col("total_bytes")))


# ---- reference SQL (DuckDB dialect), used by the tests ----

VM_SIZING_SQL = "WITH vms AS (" + VM_COLLECTION_SQL + """),
sizes AS (
    SELECT vcenter_uuid, vm_moid, arg_max(name, collection_timestamp) AS name, arg_max(num_cpu, collection_timestamp) AS num_cpu,
           arg_max(memory_size_mb, collection_timestamp) AS memory_size_mb, count(*) AS run_count,
           count(*) FILTER (power_state = 'poweredOn') AS on_count,
           arg_max(max_cpu_usage, collection_timestamp) FILTER (max_cpu_usage > 0 AND num_cpu > 0) AS mhz,
           arg_max(num_cpu, collection_timestamp) FILTER (max_cpu_usage > 0 AND num_cpu > 0) AS cpus,
           list_sort(list(overall_cpu_usage) FILTER (power_state = 'poweredOn' AND overall_cpu_usage IS NOT NULL)) AS cpu,
           list_sort(list(guest_memory_usage) FILTER (power_state = 'poweredOn' AND guest_memory_usage IS NOT NULL)) AS memory
    FROM vms GROUP BY ALL
),
used AS (SELECT *, cpu[(len(cpu) * 95 + 99) // 100] AS cpu_p95, memory[(len(memory) * 95 + 99) // 100] AS memory_p95 FROM sizes)
SELECT vcenter_uuid, vm_moid, name, num_cpu, memory_size_mb, run_count, on_count, cpu_p95, memory_p95,
       CASE WHEN cpu_p95 IS NOT NULL AND mhz IS NOT NULL
            THEN greatest(1, (5 * cpu_p95::BIGINT * cpus) // (4 * mhz) + ((5 * cpu_p95::BIGINT * cpus) % (4 * mhz) > 0)::INT) END,
       CASE WHEN memory_p95 IS NOT NULL
            THEN 1024 * greatest(1, (5 * memory_p95::BIGINT) // 4096 + ((5 * memory_p95::BIGINT) % 4096 > 0)::INT) END
FROM used
"""
