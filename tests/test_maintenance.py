"""Duplicate repair of stored snapshots."""

import os

from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.plans import maintenance
from rackhouse.sources.sinks import VersionedTable


def test_repaired_host_and_vm_snapshots_are_stored(spark, data_root, scratch):
    small, keys = os.path.join(data_root, "sf0.001"), {"host_snapshots": "host_moid", "vm_snapshots": "vm_moid"}
    for table in ("perf_series", *keys):
        rows = read_table(spark, small, table).limit(200).coalesce(1)
        if table in keys:  # the repeats differ in their name, and one row has no key
            rows = rows.unionByName(rows.withColumn("name", F.lit("repeat"))).unionByName(
                rows.limit(1).withColumn(keys[table], F.lit(None).cast("string"))).coalesce(1)
        rows.write.parquet(f"{scratch}/in/{table}.parquet")
    maintenance.snapshot_dedup(spark, f"{scratch}/in", f"{scratch}/out")
    for table, moid in keys.items():
        stored, landed = VersionedTable(spark, f"{scratch}/out/{table}").read(), read_table(spark, f"{scratch}/in", table)
        named = landed.filter(F.col(moid).isNotNull()).select("vcenter_uuid", moid, "collection_timestamp").distinct().count()
        assert stored.count() == named + landed.filter(F.col(moid).isNull()).count() < landed.count()
        assert stored.filter("name = 'repeat'").count() == 0
