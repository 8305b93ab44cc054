"""Usage of hosts and VMs over the whole history, and what it means for customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.text import norm_name
from rackhouse.functions.time import floor_to_slot
from rackhouse.operators import series as S
from rackhouse.operators.latest import newest_run
from rackhouse.plans import vmware_load as L
from rackhouse.plans.assets import ASSET_VMS_SQL, asset_vms
from rackhouse.plans.crm import order_lines_current, orders_current, products_current
from rackhouse.plans.crm_mapping import category_map, customer_alias_seed
from rackhouse.sources.store import Store, day

GIB = float(2 ** 30)
COUNTERS = {"cpu": "cpu.usage.average", "mem": "mem.usage.average", "read": "disk.read.average", "write": "disk.write.average",
            "rx": "net.received.average", "tx": "net.transmitted.average", "power": "power.power.average"}
HISTORY_KEY = ["entity_type", "vcenter_uuid", "moid", "collection_timestamp"]


def _statistics(series: DataFrame, counters: DataFrame) -> DataFrame:
    """Average, minimum and maximum of each counter per entity and window, a column each."""
    stats = L.counter_stats(L.perf_samples(S.of_counters(series, counters, list(COUNTERS.values())), counters))
    return stats.groupBy("vcenter_uuid", F.col("entity_moid").alias("moid"), "window_end").agg(
        *[F.max(F.when(F.col("counter_name") == name, F.col(f"stat_{what}"))).alias(f"{short}_{what}")
          for short, name in COUNTERS.items() for what in ("avg", "min", "max")])


def usage_history(hosts: DataFrame, vms: DataFrame, series: DataFrame, counters: DataFrame) -> DataFrame:
    """Per host, VM and run the statistics of the window before it, with memory and storage in GB. Missing ones count 0."""
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    is_vm = F.col("entity_type") == "vm"
    host_rows = hosts.select(F.lit("host").alias("entity_type"), "vcenter_uuid", F.col("host_moid").alias("moid"), "collection_timestamp",
                             (F.col("memory_size") / GIB).alias("memory_gb"), (F.col("datastore_capacity") / GIB).alias("storage_total_gb"),
                             ((F.col("datastore_capacity") - F.col("datastore_free_space")) / GIB).alias("storage_used_gb"))
    vm_rows = vms.select(F.lit("vm").alias("entity_type"), "vcenter_uuid", F.col("vm_moid").alias("moid"), "collection_timestamp",
                         (F.col("memory_size_mb") / 1024.0).alias("memory_gb"),
                         ((F.col("committed_total") + F.col("uncommitted_total")) / GIB).alias("storage_total_gb"),
                         (F.col("committed_total") / GIB).alias("storage_used_gb"))
    rows = host_rows.unionByName(vm_rows).withColumn("window_end", floor_to_slot(F.col("collection_timestamp")))
    joined = rows.join(_statistics(series, counters), ["vcenter_uuid", "moid", "window_end"], "left")

    def disk(what: str) -> Column:
        both = F.coalesce(F.col(f"read_{what}") + F.col(f"write_{what}"), F.lit(0.0))
        return F.when(is_vm, both).otherwise(zero(f"read_{what}") + zero(f"write_{what}")).alias(f"disk_{what}")

    whats = ("avg", "min", "max")
    return joined.select(
        *HISTORY_KEY, "memory_gb", *[zero(f"cpu_{w}").alias(f"cpu_{w}") for w in whats], *[zero(f"mem_{w}").alias(f"mem_{w}") for w in whats],
        *map(disk, whats), *[(zero(f"rx_{w}") + zero(f"tx_{w}")).alias(f"net_{w}") for w in whats],
        "storage_total_gb", "storage_used_gb", F.when(~is_vm, zero("power_avg")).alias("power_avg"))


def reconciled_vms(registered: DataFrame, running: DataFrame) -> DataFrame:
    """Registered VMs against those of the newest runs, by name without case and extra white space."""
    def side(rows: DataFrame, prefix: str, **columns: Column) -> DataFrame:
        named = rows.withColumn("vm_key", norm_name(F.col("name"))).filter("vm_key <> ''")
        return named.groupBy("vm_key").agg(F.count(F.lit(1)).alias(f"{prefix}_count"), *[F.max(c).alias(n) for n, c in columns.items()])

    registry = side(registered, "registry", vcpus=F.col("vcpus"), memory=F.col("memory"),
                    active=F.coalesce(F.col("status") == "active", F.lit(False)))
    platform = side(running, "platform", num_cpu=F.col("num_cpu"), memory_size_mb=F.col("memory_size_mb"),
                    on=F.coalesce(F.col("power_state") == "poweredOn", F.lit(False)))
    both = registry.join(platform, "vm_key", "full").fillna(0, ["registry_count", "platform_count"])
    r, p = F.col("registry_count"), F.col("platform_count")
    matched = (r == 1) & (p == 1)
    status = (F.when((r > 1) | (p > 1), "ambiguous").when(matched, "matched").when(r == 1, "registry_only").otherwise("platform_only"))
    differs = lambda a, b: F.when(matched, ~F.col(a).eqNullSafe(F.col(b)))
    return both.select("vm_key", status.alias("status"), "registry_count", "platform_count",
                       differs("vcpus", "num_cpu").alias("cpu_differs"), differs("memory", "memory_size_mb").alias("memory_differs"),
                       differs("active", "on").alias("state_differs"))


def sold_and_used(aliases: DataFrame, registered: DataFrame, orders: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per customer the VMs that run under its names, and its orders by service category."""
    key = F.coalesce(F.when(F.col("canonical_customer_key") != "", F.col("canonical_customer_key")), F.col("crm_accountid"))
    accounts = aliases.select(key.alias("customer"), F.lower("crm_accountid").alias("account"), norm_name(F.col("netbox_musteri_value")).alias("owner"))
    zero = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    # VMs are summed by owner first, so that a customer with most of them costs one row
    owned = (registered.filter("status = 'active'").groupBy(norm_name(F.col("musteri")).alias("owner")).agg(
        F.count(F.lit(1)).alias("vm_count"), zero("vcpus", "double").alias("vcpus"), zero("memory", "bigint").alias("memory"), zero("disk", "bigint").alias("disk")))
    used = accounts.select("customer", "owner").distinct().join(owned, "owner").groupBy("customer").agg(
        *[F.sum(c).alias(c) for c in ("vm_count", "vcpus", "memory", "disk")])
    amount = F.coalesce("extendedamount", F.lit(0.0))
    kind = F.when(F.col("category").isin("compute", "storage", "backup"), F.col("category")).otherwise("other")
    sales = (lines.select(F.lower("salesorderid").alias("id"), F.lower("productid").alias("product"), amount.alias("amount"))
             .join(orders.select(F.lower("salesorderid").alias("id"), F.lower("customer_id").alias("account")), "id")
             .join(categories.select(F.lower("productid").alias("product"), "category"), "product", "left").withColumn("kind", kind)
             .join(accounts.select("customer", "account").distinct(), "account"))
    parts = ("compute", "storage", "backup", "other")
    sold = sales.groupBy("customer").agg(F.count_distinct("id").alias("order_count"), F.sum("amount").alias("sold_total"),
                                         *[F.sum(F.when(F.col("kind") == k, F.col("amount")).otherwise(0.0)).alias(f"sold_{k}") for k in parts])
    counts = accounts.groupBy("customer").agg(F.count(F.lit(1)).alias("account_count"))
    return (counts.join(used, "customer", "left").join(sold, "customer", "left").fillna(0).select(
        F.col("customer").alias("canonical_customer_key"), "account_count", "vm_count", "vcpus", "memory", "disk", "order_count",
        "sold_total", *[f"sold_{k}" for k in parts]))


def impact_of_outages(vms: DataFrame, hosts: DataFrame, registered: DataFrame) -> DataFrame:
    """Running VMs and customers on each host, cluster and datastore, and whether the cluster's other hosts could take a host's VMs.

    ``vms`` are VM snapshots and ``hosts`` host summaries of the newest runs. Spare memory is summed per cluster, and a
    host's own share taken off again.
    """
    running = vms.filter("NOT template AND runtime.power_state = 'poweredOn'").dropDuplicates(L.VM_KEY)
    stores = F.transform(F.filter(F.array_distinct(F.transform("datastores", lambda d: d["datastore_moid"])), lambda m: m.isNotNull()),
                         lambda m: F.struct(F.lit("datastore").alias("level"), m.alias("moid")))
    places = F.concat(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_moid").alias("moid")) for level in ("host", "cluster")]), stores)
    placed = running.select("vcenter_uuid", "vm_moid", "memory_size_mb", norm_name(F.col("name")).alias("vm_key"),
                            F.explode(places).alias("place")).select("*", "place.*").filter("moid IS NOT NULL")
    keys = ["level", "vcenter_uuid", "moid"]
    sizes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("vm_count"), F.sum("memory_size_mb").cast("bigint").alias("memory_mb"))
    owners = registered.select(norm_name(F.col("name")).alias("vm_key"), norm_name(F.col("musteri")).alias("owner")).filter(
        "vm_key <> '' AND owner <> ''").distinct()
    customers = placed.join(owners, "vm_key").groupBy(*keys).agg(F.count_distinct("owner").alias("customer_count"))
    usable = F.coalesce((F.col("connection_state") == "connected") & ~F.coalesce("in_maintenance_mode", F.lit(False)), F.lit(False))
    free = F.greatest(F.col("memory_size") / F.lit(2.0 ** 20) - F.coalesce("overall_memory_usage", F.lit(0)), F.lit(0.0))
    room = hosts.select("vcenter_uuid", F.col("host_moid").alias("moid"), "cluster_moid", F.when(usable, free).otherwise(0.0).alias("own"))
    clusters = room.filter("cluster_moid IS NOT NULL").groupBy("vcenter_uuid", "cluster_moid").agg(F.sum("own").alias("all"))
    spare = room.join(clusters, ["vcenter_uuid", "cluster_moid"], "left").select(
        F.lit("host").alias("level"), "vcenter_uuid", "moid", F.greatest(F.col("all") - F.col("own"), F.lit(0.0)).alias("spare"))
    spare_mb = F.when(F.col("level") == "host", F.coalesce("spare", F.lit(0.0)))
    return sizes.join(customers, keys, "left").join(spare, keys, "left").select(
        *keys, "vm_count", F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count"), "memory_mb",
        spare_mb.alias("spare_memory_mb"), (spare_mb >= F.col("memory_mb")).alias("can_restart"))


def newest_vms(snapshots: DataFrame) -> DataFrame:
    """VMs of each vCenter's newest run, templates left out."""
    return L.vm_collection(newest_run(snapshots))["summary"]


# ---- entry points ----------------------------------------------------------

def interval_usage_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The 15-minute usage of every host and VM for the whole history, optionally appended by date."""
    t = Tables(spark, root)
    history = usage_history(L.host_collection(t.host_snapshots)["summary"], L.vm_collection(t.vm_snapshots)["summary"], t.perf_series, t.perf_counters)
    if warehouse:
        store = Store(spark, warehouse)
        for kind in ("host", "vm"):
            store.add_new(f"{kind}_usage_history", history.filter(F.col("entity_type") == kind), HISTORY_KEY, day(F.col("collection_timestamp")))
    return history


def asset_vm_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which VMs the asset registry and the platform agree on."""
    t = Tables(spark, root)
    return reconciled_vms(asset_vms(t.api_pages), newest_vms(t.vm_snapshots))


def customer_sold_and_used(spark: SparkSession, root: str) -> DataFrame:
    """What each customer bought against what it runs."""
    t = Tables(spark, root)
    return sold_and_used(customer_alias_seed(spark, root), asset_vms(t.api_pages), orders_current(t.api_pages),
                         order_lines_current(t.api_pages), category_map(products_current(t.api_pages), t.service_mappings))


def outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Which running VMs and customers an outage of each host, cluster or datastore would hit."""
    t = Tables(spark, root)
    return impact_of_outages(newest_run(t.vm_snapshots), L.host_collection(newest_run(t.host_snapshots))["summary"], asset_vms(t.api_pages))


# ---- reference SQL (DuckDB dialect), used by the tests ----

def _usage_sql() -> str:
    pick = lambda name, what: f"max(s.stat_{what}) FILTER (WHERE s.counter_name = '{name}')"
    one = lambda c: ", ".join(f"coalesce({pick(COUNTERS[c], w)}, 0) AS {c}_{w}" for w in ("avg", "min", "max"))
    disk = ", ".join(f"CASE WHEN e.entity_type = 'vm' THEN coalesce({pick(COUNTERS['read'], w)} + {pick(COUNTERS['write'], w)}, 0) "
                     f"ELSE coalesce({pick(COUNTERS['read'], w)}, 0) + coalesce({pick(COUNTERS['write'], w)}, 0) END AS disk_{w}" for w in ("avg", "min", "max"))
    net = ", ".join(f"coalesce({pick(COUNTERS['rx'], w)}, 0) + coalesce({pick(COUNTERS['tx'], w)}, 0) AS net_{w}" for w in ("avg", "min", "max"))
    return f"""
WITH hosts AS ({L.HOST_COLLECTION_SQL}), vms AS ({L.VM_COLLECTION_SQL}), stats AS ({L.COUNTER_STATS_SQL}),
e AS (
    SELECT 'host' AS entity_type, vcenter_uuid, host_moid AS moid, collection_timestamp, memory_size / 1073741824 AS memory_gb,
           datastore_capacity / 1073741824 AS total, (datastore_capacity - datastore_free_space) / 1073741824 AS used FROM hosts
    UNION ALL
    SELECT 'vm', vcenter_uuid, vm_moid, collection_timestamp, memory_size_mb / 1024, (committed_total + uncommitted_total) / 1073741824,
           committed_total / 1073741824 FROM vms
)
SELECT e.entity_type, e.vcenter_uuid, e.moid, e.collection_timestamp, e.memory_gb, {one('cpu')}, {one('mem')}, {disk}, {net},
       e.total, e.used, CASE WHEN e.entity_type = 'host' THEN coalesce({pick(COUNTERS['power'], 'avg')}, 0) END AS power_avg
FROM e LEFT JOIN stats s ON s.vcenter_uuid = e.vcenter_uuid AND s.entity_moid = e.moid
    AND s.window_start = to_timestamp((epoch_us(e.collection_timestamp) // 900000000) * 900 - 900)
GROUP BY e.entity_type, e.vcenter_uuid, e.moid, e.collection_timestamp, e.memory_gb, e.total, e.used
"""


USAGE_HISTORY_SQL = _usage_sql()
VM_RECONCILIATION_SQL = f"""
WITH registry AS (SELECT *, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS vm_key FROM ({ASSET_VMS_SQL})),
newest AS (SELECT vcenter_uuid, max(collection_timestamp) AS collection_timestamp FROM vm_snapshots GROUP BY ALL),
platform AS (
    SELECT v.*, trim(regexp_replace(lower(v.name), '\\s+', ' ', 'g')) AS vm_key
    FROM ({L.VM_COLLECTION_SQL}) v JOIN newest USING (vcenter_uuid, collection_timestamp)
),
names AS (SELECT vm_key FROM registry UNION SELECT vm_key FROM platform),
counted AS (
    SELECT vm_key, (SELECT count(*) FROM registry r WHERE r.vm_key = n.vm_key) AS r, (SELECT count(*) FROM platform p WHERE p.vm_key = n.vm_key) AS p
    FROM names n WHERE vm_key <> ''
)
SELECT c.vm_key, CASE WHEN c.r > 1 OR c.p > 1 THEN 'ambiguous' WHEN c.r = c.p THEN 'matched' WHEN c.r = 1 THEN 'registry_only' ELSE 'platform_only' END,
       c.r, c.p, CASE WHEN c.r = 1 AND c.p = 1 THEN r.vcpus IS DISTINCT FROM p.num_cpu END,
       CASE WHEN c.r = 1 AND c.p = 1 THEN r.memory IS DISTINCT FROM p.memory_size_mb END,
       CASE WHEN c.r = 1 AND c.p = 1 THEN coalesce(r.status = 'active', false) <> coalesce(p.power_state = 'poweredOn', false) END
FROM counted c LEFT JOIN registry r ON r.vm_key = c.vm_key AND c.r = 1 AND c.p = 1 LEFT JOIN platform p ON p.vm_key = c.vm_key AND c.r = 1 AND c.p = 1
"""

OUTAGE_IMPACT_SQL = f"""
WITH vms AS (
    SELECT DISTINCT ON (vcenter_uuid, vm_moid) *, trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS vm_key
    FROM vm_snapshots JOIN (SELECT vcenter_uuid, max(collection_timestamp) AS collection_timestamp FROM vm_snapshots GROUP BY ALL)
        USING (vcenter_uuid, collection_timestamp)
    WHERE NOT template AND runtime.power_state = 'poweredOn'
),
places AS (
    SELECT DISTINCT * FROM (
        SELECT 'host' AS level, vcenter_uuid, host_moid AS moid, vm_moid, vm_key, memory_size_mb FROM vms
        UNION ALL SELECT 'cluster', vcenter_uuid, cluster_moid, vm_moid, vm_key, memory_size_mb FROM vms
        UNION ALL SELECT 'datastore', vcenter_uuid, d.datastore_moid, vm_moid, vm_key, memory_size_mb
                  FROM (SELECT *, unnest(datastores) AS d FROM vms))
    WHERE moid IS NOT NULL
),
owners AS (
    SELECT DISTINCT trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS vm_key, trim(regexp_replace(lower(musteri), '\\s+', ' ', 'g')) AS owner
    FROM ({ASSET_VMS_SQL})
),
hosts AS (
    SELECT h.vcenter_uuid, h.host_moid, h.cluster_moid,
           CASE WHEN connection_state = 'connected' AND NOT coalesce(in_maintenance_mode, false)
                THEN greatest(memory_size / 1048576 - coalesce(overall_memory_usage, 0), 0) ELSE 0 END AS free
    FROM ({L.HOST_COLLECTION_SQL}) h
    JOIN (SELECT vcenter_uuid, max(collection_timestamp) AS collection_timestamp FROM host_snapshots GROUP BY ALL)
        USING (vcenter_uuid, collection_timestamp)
),
sums AS (
    SELECT level, vcenter_uuid, moid, count(*) AS vm_count, sum(memory_size_mb)::BIGINT AS memory_mb FROM places GROUP BY ALL
),
spare AS (
    SELECT a.vcenter_uuid, a.host_moid, sum(b.free) AS free
    FROM hosts a JOIN hosts b ON a.vcenter_uuid = b.vcenter_uuid AND a.cluster_moid = b.cluster_moid AND a.host_moid <> b.host_moid
    GROUP BY ALL
)
SELECT s.level, s.vcenter_uuid, s.moid, s.vm_count,
       (SELECT count(DISTINCT owner) FROM places p JOIN owners o ON o.vm_key = p.vm_key
        WHERE p.level = s.level AND p.vcenter_uuid = s.vcenter_uuid AND p.moid = s.moid AND o.vm_key <> '' AND owner <> '') AS customer_count,
       s.memory_mb, CASE WHEN s.level = 'host' THEN coalesce(f.free, 0) END, CASE WHEN s.level = 'host' THEN coalesce(f.free, 0) >= s.memory_mb END
FROM sums s LEFT JOIN spare f ON s.level = 'host' AND f.vcenter_uuid = s.vcenter_uuid AND f.host_moid = s.moid
"""
