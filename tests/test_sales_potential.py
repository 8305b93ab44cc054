"""Free capacity of datacenters and what it would earn."""

import os
from collections import defaultdict

import pytest

from rackhouse.catalog import Tables
from rackhouse.plans.capacity import free_capacity, highest_of_most, priced_capacity


def test_free_capacity_equals_a_count_by_hand(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    snapshots = t.host_snapshots.collect()
    newest = {}
    for s in snapshots:
        newest[s["vcenter_uuid"]] = max(s["collection_timestamp"], newest.get(s["vcenter_uuid"], s["collection_timestamp"]))
    hosts = {(s["vcenter_uuid"], s["host_moid"]): s for s in snapshots if s["collection_timestamp"] == newest[s["vcenter_uuid"]]}
    cores, stores = defaultdict(float), defaultdict(dict)
    for (vcenter, _), s in hosts.items():
        place = vcenter, s["datacenter_moid"]
        used = (s["runtime"] and s["runtime"]["overall_cpu_usage"]) or 0
        if s["cpu_mhz"] > 0:
            cores[place] += max(s["num_cpu_cores"] - used / s["cpu_mhz"], 0)
        for d in s["datastores"]:
            if d["datastore_moid"] is not None and d["free_space"] is not None:
                stores[place][d["datastore_moid"]] = min(d["free_space"], stores[place].get(d["datastore_moid"], d["free_space"]))
    rows = free_capacity(t.vc_objects, t.host_snapshots).collect()
    assert rows and any(r["free_cores"] > 0 for r in rows)
    for r in rows:
        place = r["vcenter_uuid"], r["datacenter_moid"]
        assert r["free_cores"] == pytest.approx(cores[place])
        assert r["free_storage_gb"] == pytest.approx(sum(stores[place].values()) / 2**30)


def test_a_part_without_a_price_earns_nothing(spark):
    free = spark.createDataFrame([("v", "d", "North", 2.0, 10.0)],
                                 "vcenter_uuid STRING, datacenter_moid STRING, datacenter_name STRING, free_cores DOUBLE, free_storage_gb DOUBLE")
    prices = spark.createDataFrame([("both", 5.0, 1.0), ("cores", 5.0, None), ("neither", None, None)],
                                   "price_list_name STRING, core_price DOUBLE, storage_gb_price DOUBLE")
    assert {r["price_list_name"]: r["potential"] for r in priced_capacity(free, prices).collect()} == {"both": 20.0, "cores": 10.0, "neither": None}


def test_the_value_that_most_do_not_exceed_is_exact(spark):
    rows = spark.createDataFrame([("twenty", i) for i in range(1, 21)] + [("few", 7), ("few", 9), ("few", None)], "k STRING, v INT")
    assert {r["k"]: r["v"] for r in highest_of_most(rows, ["k"], "v", 95).collect()} == {"twenty": 19, "few": 9}
