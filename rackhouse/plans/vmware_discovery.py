"""vSphere discovery: current-state objects, hierarchy, folder paths and inventory reports.

``vc_objects`` lists every managed object of a vCenter per discovery poll with
its parent link.  Folders only organise the tree; reports want each object's
nearest datacenter, cluster and host, and each VM's folder path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.text import location_of
from rackhouse.operators.hierarchy import POLL, ancestor_paths, until_repeat
from rackhouse.operators.latest import latest_per_key
from rackhouse.sources.store import Store, bucket

TRACKED_TYPES = ["VCenter", "Datacenter", "ClusterComputeResource", "HostSystem", "VirtualMachine"]
# Folder names vSphere creates itself; they are left out of VM folder paths.
BUILTIN_FOLDERS = ["vm", "Datacenters", "host", "network", "datastore"]


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per object and poll (an object listed twice in a poll counts once)."""
    return latest_per_key(objects, [*POLL, "moid"], ["object_type"])


def infrastructure(objects: DataFrame) -> DataFrame:
    """Non-VM objects, the part of the tree the walk runs over."""
    return objects.filter(F.col("object_type") != "VirtualMachine").select(
        *POLL, "moid", "object_type", "name", "parent_moid")


def _nearest(wanted: Column) -> Column:
    """Id of the first of the ``wanted`` nodes."""
    return F.get(wanted, F.lit(0))["moid"]


def ancestors(objects: DataFrame) -> DataFrame:
    """Per poll and object: nearest datacenter, cluster, host and non-folder ancestor, and depth.

    The object itself does not count; a VM goes to its host first.  ``depth``
    counts the links followed to objects present in the poll.
    """
    objs = distinct_objects(objects)
    nearest = lambda kind: _nearest(F.filter("path", lambda n: n["object_type"] == kind))
    infra = ancestor_paths(infrastructure(objs)).select(
        *POLL, "moid", nearest("Datacenter").alias("datacenter_moid"), nearest("ClusterComputeResource").alias("cluster_moid"),
        nearest("HostSystem").alias("host_moid"), _nearest(F.filter("path", lambda n: n["object_type"] != "Folder")).alias("parent_non_folder"),
        F.size("path").alias("depth"))
    # VMs: one hop to their host, then the host's own ancestors.
    vms = objs.filter(F.col("object_type") == "VirtualMachine").select(*POLL, "moid", F.col("host_moid").alias("h"))
    host_rows = objs.filter(F.col("object_type") == "HostSystem").select(*POLL, F.col("moid").alias("h"))
    host_anc = infra.select(*POLL, F.col("moid").alias("h"), F.col("datacenter_moid").alias("a_dc"),
                            F.col("cluster_moid").alias("a_cl"), F.col("depth").alias("a_depth"))
    vm_anc = (vms.join(host_rows.withColumn("h_found", F.lit(True)), [*POLL, "h"], "left")
              .join(host_anc, [*POLL, "h"], "left")
              .select(*POLL, "moid",
                      F.when(F.col("h_found"), F.col("a_dc")).alias("datacenter_moid"),
                      F.when(F.col("h_found"), F.col("a_cl")).alias("cluster_moid"),
                      F.when(F.col("h_found"), F.col("h")).alias("host_moid"),
                      F.col("h").alias("parent_non_folder"),
                      F.when(F.col("h_found"), F.col("a_depth") + 1).otherwise(0).alias("depth")))
    return infra.unionByName(vm_anc)


def object_tree(objects: DataFrame) -> DataFrame:
    """Objects with their ancestor columns (one row per poll and object)."""
    objs = distinct_objects(objects).withColumnRenamed("host_moid", "listed_host_moid")
    return objs.join(ancestors(objects), [*POLL, "moid"], "left")


def hierarchy(objects: DataFrame) -> DataFrame:
    """Datacenters, clusters, hosts and non-template VMs with their nearest ancestors per poll."""
    tree = object_tree(objects)
    keep = (F.col("object_type").isin("Datacenter", "ClusterComputeResource", "HostSystem")
            | ((F.col("object_type") == "VirtualMachine") & ~F.coalesce(F.col("is_template"), F.lit(False))))
    return tree.filter(keep).select(
        *POLL, "moid", "object_type", "datacenter_moid", "cluster_moid",
        "host_moid", F.col("depth").cast("int").alias("depth"))


def folder_paths(objects: DataFrame) -> DataFrame:
    """Per poll and VM: folder names from the datacenter down, built-in folders left out."""
    objs = distinct_objects(objects)
    nodes = infrastructure(objs)
    here = nodes.select(*POLL, "moid", F.struct("moid", "object_type", "name").alias("node"))
    upwards = until_repeat(F.concat(F.array("node"), "path"))
    datacenter = F.array_position(F.transform("up", lambda n: n["object_type"] == "Datacenter"), F.lit(True))
    folders = F.filter("up", lambda n, i: (n["object_type"] == "Folder") & ~n["name"].isin(BUILTIN_FOLDERS)
                       & ((datacenter == 0) | (i < datacenter)))
    paths = (here.join(ancestor_paths(nodes), [*POLL, "moid"]).withColumn("up", upwards)
             .select(*POLL, F.col("moid").alias("parent_moid"),
                     F.array_join(F.reverse(F.transform(folders, lambda n: n["name"])), "/").alias("folder_path")))
    vms = objs.filter(F.col("object_type") == "VirtualMachine").select(
        *POLL, F.col("moid").alias("vm_moid"), "parent_moid")
    return (vms.join(paths, [*POLL, "parent_moid"], "left")
            .select(*POLL, "vm_moid", F.coalesce("folder_path", F.lit("")).alias("folder_path")))


def discovery_status(tree: DataFrame) -> DataFrame:
    """``active``/``passive`` per object kind and a human-readable description."""
    t = F.col("object_type")
    active = (F.when(t == "VirtualMachine", F.col("power_state") == "poweredOn")
              .when(t == "HostSystem", (F.col("connection_state") == "connected")
                    & ~F.coalesce(F.col("in_maintenance"), F.lit(False)))
              .when(t == "ClusterComputeResource", F.col("overall_status").isin("green", "gray"))
              .when(t == "Datacenter", F.lit(True))
              .when(t == "VCenter", F.col("reachable")))
    status = F.when(F.coalesce(active, F.lit(False)), "active").otherwise("passive")
    detail = (F.when(t == "VirtualMachine", F.concat_ws(" ", F.lit("power"), F.col("power_state")))
              .when(t == "HostSystem", F.concat_ws(" ", F.col("connection_state"),
                                                   F.when(F.col("in_maintenance"), "maintenance")))
              .when(t == "ClusterComputeResource", F.concat_ws(" ", F.lit("status"), F.col("overall_status")))
              .when(t == "VCenter", F.when(F.col("reachable"), "reachable").otherwise("unreachable"))
              .otherwise(F.lit("datacenter")))
    return tree.withColumn("status", status).withColumn("description", detail)


def discovery_current(objects: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current-state row per tracked object: newest poll's fields, first and last observation.

    Objects that vanish from later polls keep their last row. ``poll_time`` stays in the table, so that merging
    the same or older polls again changes nothing.
    """
    tree = object_tree(objects).filter(
        F.col("object_type").isin(TRACKED_TYPES) & ~F.coalesce(F.col("is_template"), F.lit(False)))
    rows = discovery_status(tree).select(
        "vcenter_uuid", "moid", "object_type", "name",
        F.col("parent_non_folder").alias("parent_moid"), "status", "poll_time")
    from rackhouse.operators.state import merge_current

    merged = merge_current(rows, ["vcenter_uuid", "moid"], ["poll_time"], observed="poll_time", current=current)
    return merged.select("vcenter_uuid", "moid", "object_type", "name", "parent_moid", "status",
                         "first_observed", "last_observed", "poll_time")


def current_objects(objects: DataFrame, types: list[str]) -> DataFrame:
    """Current (vcenter_uuid, moid, name) of tracked objects of ``types``, without parent links.

    The same rows as the discovery current state for those types, for jobs
    that need names only and so skip the walk up the tree.
    """
    src = objects.filter(F.col("object_type").isin(types) & ~F.coalesce(F.col("is_template"), F.lit(False)))
    return latest_per_key(src.select("vcenter_uuid", "moid", "poll_time", "object_type", "name"),
                          ["vcenter_uuid", "moid"], ["poll_time"]).drop("poll_time")


def newest_names(objects: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Name of each object at its newest poll: ``vcenter_uuid, moid, object_type, name``."""
    src = objects if types is None else objects.filter(F.col("object_type").isin(types))
    return latest_per_key(src.select("vcenter_uuid", "moid", "object_type", "name", "poll_time"),
                          ["vcenter_uuid", "moid"], ["poll_time"]).drop("poll_time")


def vcenter_names(objects: DataFrame) -> DataFrame:
    """Newest name of each vCenter root object."""
    return newest_names(objects, ["VCenter"]).select("vcenter_uuid", F.col("name").alias("vcenter_name"))


def asof_latest(events: DataFrame, facts: DataFrame, keys: list[str], event_time: str,
                fact_time: str, fact_cols: list[str]) -> DataFrame:
    """For each event row, the newest fact row with the same keys at or before its time.

    Events and facts are unioned and ordered per key; ``last(ignorenulls)``
    carries the newest fact forward.  Work per key is linear in its rows, with
    no pairwise expansion.
    """
    from pyspark.sql import Window

    ev = events.select("*", F.col(event_time).alias("_t"), F.lit(1).alias("_side"),
                       *[F.lit(None).cast(facts.schema[c].dataType).alias(f"_f_{c}") for c in fact_cols])
    fa = facts.select(*keys, F.col(fact_time).alias("_t"), F.lit(0).alias("_side"),
                      *[F.col(c).alias(f"_f_{c}") for c in fact_cols])
    both = ev.unionByName(fa, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.select("*", *[F.last(f"_f_{c}", ignorenulls=True).over(w).alias(f"_c_{c}") for c in fact_cols])
    out = carried.filter(F.col("_side") == 1)
    return out.select(*events.columns, *[F.col(f"_c_{c}").alias(c) for c in fact_cols])


def cluster_inventory(objects: DataFrame, host_snapshots: DataFrame) -> DataFrame:
    """Per cluster and poll: names, location, member host count and capacity in GHz and GB."""
    tree = object_tree(objects)
    clusters = tree.filter(F.col("object_type") == "ClusterComputeResource").select(
        *POLL, F.col("moid").alias("cluster_moid"), F.col("name").alias("cluster_name"),
        "datacenter_moid", "overall_status")
    members = tree.filter(F.col("object_type") == "HostSystem").select(
        *POLL, F.col("parent_moid").alias("cluster_moid"), F.col("moid").alias("host_moid")).distinct()
    hosts = host_snapshots.select(
        "vcenter_uuid", "host_moid", "collection_timestamp",
        (F.col("num_cpu_cores").cast("bigint") * F.col("cpu_mhz")).alias("cpu_total_mhz"),
        "memory_size").dropDuplicates(["vcenter_uuid", "host_moid", "collection_timestamp"])
    sized = asof_latest(members, hosts, ["vcenter_uuid", "host_moid"], "poll_time", "collection_timestamp",
                        ["cpu_total_mhz", "memory_size"])
    per_cluster = sized.groupBy(*POLL, "cluster_moid").agg(
        F.count_distinct("host_moid").alias("host_count"),
        F.sum("cpu_total_mhz").alias("cpu_mhz"), F.sum("memory_size").alias("mem_bytes"))
    out = clusters.join(per_cluster, [*POLL, "cluster_moid"], "left")
    ghz = F.round(F.coalesce(F.col("cpu_mhz"), F.lit(0)).cast("decimal(30,0)") / F.lit(1000), 2)
    gb = F.round(F.coalesce(F.col("mem_bytes"), F.lit(0)).cast("decimal(30,0)") / F.lit(2 ** 30).cast("decimal(20,0)"), 2)
    return out.select(
        "vcenter_uuid", "cluster_moid", "poll_time", "cluster_name",
        location_of(F.col("cluster_name")).alias("location"), "datacenter_moid", "overall_status",
        F.coalesce("host_count", F.lit(0)).cast("bigint").alias("host_count"),
        ghz.cast("decimal(16,2)").alias("total_cpu_ghz"), gb.cast("decimal(16,2)").alias("total_memory_gb"))


def datacenter_inventory(objects: DataFrame) -> DataFrame:
    """Per datacenter and poll: vCenter name and counts of clusters, hosts and VMs beneath it."""
    tree = object_tree(objects)
    dcs = tree.filter(F.col("object_type") == "Datacenter").select(
        *POLL, F.col("moid").alias("datacenter_moid"), F.col("name").alias("datacenter_name"))
    vc = (tree.filter(F.col("object_type") == "VCenter")
          .groupBy(*POLL).agg(F.max("name").alias("vcenter_name")))
    t = F.col("object_type")
    # the tree holds one row per poll and object, so conditional counts are distinct counts
    counts = (tree.filter(F.col("datacenter_moid").isNotNull())
              .groupBy(*POLL, "datacenter_moid").agg(
                  F.count_if(t == "ClusterComputeResource").alias("cluster_count"),
                  F.count_if(t == "HostSystem").alias("host_count"),
                  F.count_if((t == "VirtualMachine") & ~F.coalesce(F.col("is_template"), F.lit(False)))
                  .alias("vm_count")))
    out = dcs.join(vc, POLL, "left").join(counts, [*POLL, "datacenter_moid"], "left")
    return out.select(
        "vcenter_uuid", "datacenter_moid", "poll_time", "datacenter_name", "vcenter_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cluster_count", "host_count", "vm_count")])


# ---- entry points ----------------------------------------------------------

def vmware_discovery_sync(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current-state row per discovered vCenter object; with a ``warehouse``, merged into the table stored there."""
    objects = Tables(spark, root).vc_objects
    if not warehouse:
        return discovery_current(objects).drop("poll_time")
    store = Store(spark, warehouse)
    store.merge("vmware_discovery_sync", objects, bucket(["vcenter_uuid", "moid"]), discovery_current)
    return store.read("vmware_discovery_sync", discovery_current(objects.limit(0)).schema).drop("poll_time")


def object_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Nearest datacenter, cluster and host of each object per poll."""
    return hierarchy(Tables(spark, root).vc_objects)


def vm_folder_paths(spark: SparkSession, root: str) -> DataFrame:
    """Folder path of every VM per poll."""
    return folder_paths(Tables(spark, root).vc_objects)


def cluster_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Cluster inventory per discovery poll."""
    t = Tables(spark, root)
    return cluster_inventory(t.vc_objects, t.host_snapshots)


def datacenter_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Datacenter inventory per discovery poll."""
    return datacenter_inventory(Tables(spark, root).vc_objects)


# ---- reference SQL (DuckDB dialect, recursive CTEs), used by the tests ----

_OBJECTS_SQL = """
WITH RECURSIVE o AS (
    SELECT DISTINCT ON (poll_time, vcenter_uuid, moid) *
    FROM vc_objects ORDER BY poll_time, vcenter_uuid, moid, object_type DESC, name DESC
),
"""

OBJECT_HIERARCHY_SQL = _OBJECTS_SQL + """
walk(poll_time, vcenter_uuid, start, object_type, cur, dc, cl, host, depth) AS (
    SELECT poll_time, vcenter_uuid, moid, object_type,
           CASE WHEN object_type = 'VirtualMachine' THEN host_moid ELSE parent_moid END,
           NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, 0
    FROM o
    WHERE object_type IN ('Datacenter', 'ClusterComputeResource', 'HostSystem')
       OR (object_type = 'VirtualMachine' AND NOT coalesce(is_template, false))
    UNION ALL
    SELECT w.poll_time, w.vcenter_uuid, w.start, w.object_type, p.parent_moid,
           coalesce(w.dc, CASE WHEN p.object_type = 'Datacenter' THEN p.moid END),
           coalesce(w.cl, CASE WHEN p.object_type = 'ClusterComputeResource' THEN p.moid END),
           coalesce(w.host, CASE WHEN p.object_type = 'HostSystem' THEN p.moid END),
           w.depth + 1
    FROM walk w JOIN o p ON p.poll_time = w.poll_time AND p.vcenter_uuid = w.vcenter_uuid AND p.moid = w.cur
    WHERE w.depth < 1000
)
SELECT poll_time, vcenter_uuid, start AS moid, object_type, dc AS datacenter_moid, cl AS cluster_moid,
       host AS host_moid, depth::INT AS depth
FROM walk
QUALIFY row_number() OVER (PARTITION BY poll_time, vcenter_uuid, start ORDER BY depth DESC) = 1
"""

VM_FOLDER_PATHS_SQL = _OBJECTS_SQL + """
walk(poll_time, vcenter_uuid, vm, cur, names, done, depth) AS (
    SELECT poll_time, vcenter_uuid, moid, parent_moid, []::VARCHAR[], false, 0
    FROM o WHERE object_type = 'VirtualMachine'
    UNION ALL
    SELECT w.poll_time, w.vcenter_uuid, w.vm, p.parent_moid,
           CASE WHEN p.object_type = 'Folder' AND p.name NOT IN ('vm', 'Datacenters', 'host', 'network', 'datastore')
                THEN list_prepend(p.name, w.names) ELSE w.names END,
           p.object_type = 'Datacenter', w.depth + 1
    FROM walk w JOIN o p ON p.poll_time = w.poll_time AND p.vcenter_uuid = w.vcenter_uuid AND p.moid = w.cur
    WHERE NOT w.done AND w.depth < 1000
)
SELECT poll_time, vcenter_uuid, vm AS vm_moid, array_to_string(names, '/') AS folder_path
FROM walk
QUALIFY row_number() OVER (PARTITION BY poll_time, vcenter_uuid, vm ORDER BY depth DESC) = 1
"""

DISCOVERY_SYNC_SQL = _OBJECTS_SQL + """
tracked AS (
    SELECT * FROM o
    WHERE object_type IN ('VCenter', 'Datacenter', 'ClusterComputeResource', 'HostSystem', 'VirtualMachine')
      AND NOT coalesce(is_template, false)
),
newest AS (
    SELECT * FROM tracked
    QUALIFY row_number() OVER (PARTITION BY vcenter_uuid, moid ORDER BY poll_time DESC) = 1
),
walk(poll_time, vcenter_uuid, start, cur, found, depth) AS (
    SELECT poll_time, vcenter_uuid, moid, parent_moid, NULL::VARCHAR, 0
    FROM newest WHERE object_type != 'VirtualMachine'
    UNION ALL
    SELECT w.poll_time, w.vcenter_uuid, w.start, p.parent_moid,
           CASE WHEN p.object_type != 'Folder' THEN p.moid END, w.depth + 1
    FROM walk w JOIN o p ON p.poll_time = w.poll_time AND p.vcenter_uuid = w.vcenter_uuid AND p.moid = w.cur
    WHERE w.found IS NULL AND w.depth < 1000
),
parents AS (
    SELECT vcenter_uuid, start AS moid, max(found) AS parent_moid FROM walk GROUP BY ALL
),
seen AS (SELECT vcenter_uuid, moid, min(poll_time) AS first_observed, max(poll_time) AS last_observed
         FROM tracked GROUP BY ALL)
SELECT n.vcenter_uuid, n.moid, n.object_type, n.name,
       CASE WHEN n.object_type = 'VirtualMachine' THEN n.host_moid ELSE p.parent_moid END AS parent_moid,
       CASE WHEN CASE n.object_type
                   WHEN 'VirtualMachine' THEN n.power_state = 'poweredOn'
                   WHEN 'HostSystem' THEN n.connection_state = 'connected' AND NOT coalesce(n.in_maintenance, false)
                   WHEN 'ClusterComputeResource' THEN n.overall_status IN ('green', 'gray')
                   WHEN 'Datacenter' THEN true
                   WHEN 'VCenter' THEN n.reachable END
            THEN 'active' ELSE 'passive' END AS status,
       s.first_observed, s.last_observed
FROM newest n
LEFT JOIN parents p ON p.vcenter_uuid = n.vcenter_uuid AND p.moid = n.moid
JOIN seen s ON s.vcenter_uuid = n.vcenter_uuid AND s.moid = n.moid
"""


def _inventory_sql(body: str) -> str:
    from rackhouse.plans.reference import exact_ratio_sql as _exact_ratio_sql

    return body.replace("{cpu}", _exact_ratio_sql("coalesce(cpu_mhz, 0)", "1000", out="DECIMAL(16,2)")).replace(
        "{mem}", _exact_ratio_sql("coalesce(mem_bytes, 0)", "1073741824", out="DECIMAL(16,2)"))


CLUSTER_INVENTORY_SQL = "WITH tree AS (" + OBJECT_HIERARCHY_SQL + """),
o AS (SELECT DISTINCT ON (poll_time, vcenter_uuid, moid) * FROM vc_objects
      ORDER BY poll_time, vcenter_uuid, moid, object_type DESC, name DESC),
members AS (SELECT DISTINCT poll_time, vcenter_uuid, parent_moid AS cluster_moid, moid AS host_moid
            FROM o WHERE object_type = 'HostSystem'),
hs AS (SELECT DISTINCT ON (vcenter_uuid, host_moid, collection_timestamp) vcenter_uuid, host_moid,
              collection_timestamp, num_cpu_cores::BIGINT * cpu_mhz AS cpu_total, memory_size
       FROM host_snapshots),
sized AS (
    SELECT m.poll_time, m.vcenter_uuid, m.cluster_moid, m.host_moid, h.cpu_total, h.memory_size
    FROM members m ASOF LEFT JOIN hs h
      ON h.vcenter_uuid = m.vcenter_uuid AND h.host_moid = m.host_moid AND h.collection_timestamp <= m.poll_time
),
agg AS (SELECT poll_time, vcenter_uuid, cluster_moid, count(DISTINCT host_moid) AS host_count,
               sum(cpu_total) AS cpu_mhz, sum(memory_size) AS mem_bytes FROM sized GROUP BY ALL)
SELECT c.vcenter_uuid, c.moid AS cluster_moid, c.poll_time, c.name AS cluster_name,
       split_part(c.name, '-', 1) AS location, t.datacenter_moid, c.overall_status,
       coalesce(a.host_count, 0) AS host_count, {cpu} AS total_cpu_ghz, {mem} AS total_memory_gb
FROM o c
LEFT JOIN tree t ON t.poll_time = c.poll_time AND t.vcenter_uuid = c.vcenter_uuid AND t.moid = c.moid
LEFT JOIN agg a ON a.poll_time = c.poll_time AND a.vcenter_uuid = c.vcenter_uuid AND a.cluster_moid = c.moid
WHERE c.object_type = 'ClusterComputeResource'
"""
CLUSTER_INVENTORY_SQL = _inventory_sql(CLUSTER_INVENTORY_SQL)

DATACENTER_INVENTORY_SQL = "WITH tree AS (" + OBJECT_HIERARCHY_SQL + """),
o AS (SELECT DISTINCT ON (poll_time, vcenter_uuid, moid) * FROM vc_objects
      ORDER BY poll_time, vcenter_uuid, moid, object_type DESC, name DESC),
vc AS (SELECT poll_time, vcenter_uuid, max(name) AS vcenter_name FROM o WHERE object_type = 'VCenter' GROUP BY ALL),
counts AS (
    SELECT poll_time, vcenter_uuid, datacenter_moid,
           count(DISTINCT moid) FILTER (WHERE object_type = 'ClusterComputeResource') AS cluster_count,
           count(DISTINCT moid) FILTER (WHERE object_type = 'HostSystem') AS host_count,
           count(DISTINCT moid) FILTER (WHERE object_type = 'VirtualMachine') AS vm_count
    FROM tree WHERE datacenter_moid IS NOT NULL GROUP BY ALL
)
SELECT d.vcenter_uuid, d.moid AS datacenter_moid, d.poll_time, d.name AS datacenter_name, vc.vcenter_name,
       coalesce(c.cluster_count, 0) AS cluster_count, coalesce(c.host_count, 0) AS host_count,
       coalesce(c.vm_count, 0) AS vm_count
FROM o d
LEFT JOIN vc ON vc.poll_time = d.poll_time AND vc.vcenter_uuid = d.vcenter_uuid
LEFT JOIN counts c ON c.poll_time = d.poll_time AND c.vcenter_uuid = d.vcenter_uuid AND c.datacenter_moid = d.moid
WHERE d.object_type = 'Datacenter'
"""
