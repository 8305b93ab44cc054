"""What changed in the virtual inventory between discovery polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.operators.series import bounded_broadcast
from rackhouse.session import scratch_path
from rackhouse.sources.store import Store, day

POLL = ["vcenter_uuid", "poll_time"]
WATCHED_TYPES = ["Datacenter", "ClusterComputeResource", "HostSystem", "VirtualMachine"]
WATCHED = ["name", "parent_moid", "host_moid", "power_state", "connection_state", "in_maintenance", "overall_status"]


def complete_polls(objects: DataFrame) -> DataFrame:
    """Objects without the polls that couldn't reach something: what they lack hasn't vanished."""
    failed = objects.filter(~F.col("reachable")).select(*POLL).distinct()
    return objects.join(bounded_broadcast(failed, 100_000), POLL, "left_anti")


def poll_changes(objects: DataFrame) -> DataFrame:
    """One row per object, poll and attribute that differs from the same vCenter's poll before it.

    Every object is set beside itself at the next poll by one aggregation: its row counts once for its own poll and
    once, as the older state, for the next. Objects that only one of the two polls has change in ``presence`` alone.
    """
    by_time = Window.partitionBy("vcenter_uuid").orderBy("poll_time")
    polls = objects.select(*POLL).distinct().select(
        *POLL, F.lag("poll_time").over(by_time).isNotNull().alias("compared"), F.lead("poll_time").over(by_time).alias("next_poll"))
    template = (F.col("object_type") == "VirtualMachine") & F.coalesce("is_template", F.lit(False))
    rows = objects.filter(F.col("object_type").isin(WATCHED_TYPES) & ~template).join(bounded_broadcast(polls, 1_000_000), POLL)
    sides = F.array(F.struct(F.when(F.col("compared"), F.col("poll_time")).alias("changed_at"), F.lit(True).alias("is_new")),
                    F.struct(F.col("next_poll").alias("changed_at"), F.lit(False).alias("is_new")))
    sided = rows.select("vcenter_uuid", "moid", "object_type", *[F.col(c).cast("string").alias(c) for c in WATCHED],
                        F.explode(sides).alias("side")).select("*", "side.*").filter(F.col("changed_at").isNotNull())

    def state(is_new: bool):
        mine = F.col("is_new") == is_new
        return F.struct(F.count_if(mine).alias("rows"), *[F.max(F.when(mine, F.col(c))).alias(c) for c in ["object_type", *WATCHED]])

    pairs = sided.groupBy("vcenter_uuid", "moid", "changed_at").agg(state(False).alias("old"), state(True).alias("new"))

    def change(attribute: str, old, new):
        return F.struct(F.lit(attribute).alias("attribute"), old.alias("old_value"), new.alias("new_value"))

    def presence(side: str):
        return F.when(F.col(f"{side}.rows") > 0, "present").otherwise("absent")

    in_both = (F.col("old.rows") > 0) & (F.col("new.rows") > 0)
    compared = F.filter(F.array(*[change(c, F.col(f"old.{c}"), F.col(f"new.{c}")) for c in WATCHED]),
                        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    changes = F.when(in_both, compared).otherwise(F.array(change("presence", presence("old"), presence("new"))))
    return pairs.select("vcenter_uuid", "moid", F.coalesce("new.object_type", "old.object_type").alias("object_type"),
                        "changed_at", F.explode(changes).alias("c")).select("vcenter_uuid", "moid", "object_type", "changed_at", "c.*")


def store_changes(store: Store, objects: DataFrame) -> None:
    """Add the changes that newly landed polls show, the first ones against each vCenter's last stored poll."""
    store.extend("inventory_changes", complete_polls(objects), ["vcenter_uuid"], "poll_time", day(F.col("changed_at")), poll_changes)


def inventory_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The history of changes stored under ``warehouse`` or a fresh scratch folder, brought up to date with all polls."""
    objects, store = Tables(spark, root).vc_objects, Store(spark, warehouse or scratch_path(spark, "inventory-changes"))
    store_changes(store, objects)
    return store.read("inventory_changes", poll_changes(objects).schema)


# ---- reference SQL (DuckDB dialect), used by the tests ----

INVENTORY_CHANGES_SQL = """
WITH usable AS (
    SELECT * FROM vc_objects o
    WHERE NOT EXISTS (SELECT 1 FROM vc_objects f WHERE f.vcenter_uuid = o.vcenter_uuid AND f.poll_time = o.poll_time AND NOT f.reachable)
),
polls AS (
    SELECT vcenter_uuid, poll_time, lag(poll_time) OVER (PARTITION BY vcenter_uuid ORDER BY poll_time) AS before
    FROM (SELECT DISTINCT vcenter_uuid, poll_time FROM usable)
),
state AS (
    SELECT vcenter_uuid, poll_time, moid, max(object_type) AS object_type, """ + ", ".join(
    f"max({c}::VARCHAR) AS {c}" for c in WATCHED) + """
    FROM usable WHERE object_type IN (""" + ", ".join(f"'{t}'" for t in WATCHED_TYPES) + """)
      AND NOT (object_type = 'VirtualMachine' AND coalesce(is_template, false))
    GROUP BY ALL
),
steps AS (SELECT * FROM polls WHERE before IS NOT NULL),
now AS (SELECT p.before, s.* FROM steps p JOIN state s USING (vcenter_uuid, poll_time)),
was AS (SELECT p.poll_time AS changed_at, s.* FROM steps p JOIN state s ON s.vcenter_uuid = p.vcenter_uuid AND s.poll_time = p.before)
SELECT vcenter_uuid, moid, object_type, poll_time AS changed_at, 'presence' AS attribute, 'absent' AS old_value, 'present' AS new_value
FROM now n WHERE NOT EXISTS (SELECT 1 FROM was w WHERE w.vcenter_uuid = n.vcenter_uuid AND w.moid = n.moid AND w.changed_at = n.poll_time)
UNION ALL
SELECT vcenter_uuid, moid, object_type, changed_at, 'presence', 'present', 'absent'
FROM was w WHERE NOT EXISTS (SELECT 1 FROM now n WHERE w.vcenter_uuid = n.vcenter_uuid AND w.moid = n.moid AND w.changed_at = n.poll_time)
""" + "".join(f"""UNION ALL
SELECT n.vcenter_uuid, n.moid, n.object_type, n.poll_time, '{c}', w.{c}, n.{c}
FROM now n JOIN was w ON w.vcenter_uuid = n.vcenter_uuid AND w.moid = n.moid AND w.changed_at = n.poll_time
WHERE w.{c} IS DISTINCT FROM n.{c}
""" for c in WATCHED)
