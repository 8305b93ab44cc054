"""Customers' purchases against their VMs, and the stored mapping tables. All rows are made up for the test."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS
from rackhouse.plans import crm_mapping, usage
from tests.conftest import rows_of

T0 = datetime(2026, 3, 2)


def test_sold_and_used_by_customer(spark):
    aliases = spark.createDataFrame([
        ("A1", "Acme", "acme", "ACME  Ltd", "auto", T0, T0), ("A2", "Acme 2", "acme", "acme ltd", "auto", T0, T0),   # one customer, two accounts
        ("B1", None, None, None, "manual", T0, T0), ("C1", "Idle", "idle", None, "auto", T0, T0)], SCHEMAS["customer_aliases"])
    vms = spark.createDataFrame([("active", " acme LTD", 2.0, 10, None), ("active", "Acme Ltd", None, 5, 7), ("offline", "Acme Ltd", 9.0, 9, 9)],
                                "status STRING, musteri STRING, vcpus DOUBLE, memory BIGINT, disk BIGINT")
    orders = spark.createDataFrame([("O1", "a1"), ("O2", "A2"), ("O3", "b1"), ("O4", "a1")], "salesorderid STRING, customer_id STRING")
    lines = spark.createDataFrame([("o1", "P1", 10.0), ("o1", "p2", 5.0), ("o2", "p1", None), ("o3", "p9", 2.5), ("o8", "p1", 99.0)],
                                  "salesorderid STRING, productid STRING, extendedamount DOUBLE")
    categories = spark.createDataFrame([("p1", "compute"), ("p2", "network")], "productid STRING, category STRING")
    assert rows_of(usage.sold_and_used(aliases, vms, orders, lines, categories)) == [
        ("B1", 1, 0, 0.0, 0, 0, 1, 2.5, 0.0, 0.0, 0.0, 2.5),
        ("acme", 2, 2, 2.0, 15, 7, 2, 15.0, 10.0, 0.0, 0.0, 5.0),
        ("idle", 1, 0, 0.0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_stored_aliases_and_overrides_survive_repeats(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    manual = spark.read.parquet(f"{small}/customer_aliases.parquet").filter("source = 'manual'")
    expected = rows_of(crm_mapping.customer_alias_seed(spark, small))
    for _ in range(2):
        stored = crm_mapping.customer_alias_seed(spark, small, warehouse=scratch)
        assert rows_of(stored) == expected
    assert rows_of(stored.filter("source = 'manual'")) == rows_of(manual.select(*stored.columns))
    for _ in range(2):
        assert rows_of(crm_mapping.legacy_override_adopt(spark, small, scratch)) == rows_of(crm_mapping.legacy_override_adopt(spark, small))


def test_categories_without_a_name_and_rules_in_order(spark):
    products = spark.createDataFrame([("p1", "Backup block 1"), ("p2", "Colocation rack"), ("p3", "Rack")], "productid STRING, name STRING")
    mappings = spark.createDataFrame([("P1", None, " ", "override", T0), ("p1", "backup", "GB", "preset", T0), ("p2", "support", "U", "preset", T0)],
                                     SCHEMAS["service_mappings"])
    assert rows_of(crm_mapping.category_map(products, mappings)) == [
        ("p1", "Backup block 1", "other", "override", "Adet"), ("p2", "Colocation rack", "support", "yaml", "U"), ("p3", "Rack", "other", "default", "Adet")]
    moved = crm_mapping.reclassify(mappings, products, [("support", "^colo", "other"), ("other", "RACK", "colocation")])
    row = moved.filter(F.col("productid") == "p2").first()
    assert (row["old_category"], row["category"], row["moved"]) == ("support", "colocation", True)
