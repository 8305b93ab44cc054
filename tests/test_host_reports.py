"""Host reports against reference SQL and hand-made edge cases."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS
from rackhouse.plans import vmware_views as V
from tests.conftest import duck_rows, rows_of


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_host_capacity_matches_reference_sql(spark, data_root, sf):
    root = os.path.join(data_root, sf)
    got = rows_of(V.host_capacity_report(spark, root))
    want = duck_rows(V.HOST_CAPACITY_SQL, root, ["host_snapshots", "vc_objects"])
    assert len(got) == len(want)
    assert got == want


def _host(ts, moid, cores, mhz, mem, cpu_used, mem_used, stores, cluster="domain-c1"):
    runtime = None if cpu_used == "none" else ("connected", "poweredOn", "green", False, False,
                                               cpu_used, mem_used, 7200, None)
    return (ts, "vc-1", "datacenter-1", cluster, moid, moid, "v", "m", mem, mhz, 1, cores, cores * 2,
            runtime, stores)


def test_capacity_thresholds_and_edge_cases(spark):
    t = datetime(2026, 3, 2, 0, 0, 7)

    def ds(moid, cap, free):
        return (moid, f"ds {moid}", "VMFS", cap, free, True)

    rows = [
        # exactly 90 % CPU, 80 % memory, shared datastore listed twice
        _host(t, "h-exact", 10, 1000, 100 * 2 ** 20, 9000, 80, [ds("d1", 100, 10), ds("d1", 100, 10)]),
        # memory use above 2048 MB must not overflow
        _host(t, "h-big", 2, 1000, 8 * 2 ** 30, 1000, 4096, []),
        # zero capacity everywhere
        _host(t, "h-zero", 0, 1000, 0, 10, 10, [ds("d2", 0, 0)]),
        # no runtime: usage NULL with known capacity is OK
        _host(t, "h-nort", 4, 1000, 2 ** 30, "none", None, [ds("d3", 1000, 900)]),
    ]
    snaps = spark.createDataFrame(rows, SCHEMAS["host_snapshots"])
    objs = spark.createDataFrame([], SCHEMAS["vc_objects"])
    out = {r["host_moid"]: r for r in V.host_capacity(snaps, objs).collect()}
    assert out["h-exact"]["cpu_status"] == "CRITICAL"
    assert out["h-exact"]["memory_status"] == "WARNING"
    assert out["h-exact"]["storage_total_bytes"] == 100
    assert out["h-exact"]["storage_status"] == "CRITICAL"
    assert out["h-exact"]["overall_status"] == "CRITICAL"
    assert out["h-big"]["memory_used_bytes"] == 4096 * 2 ** 20
    assert float(out["h-big"]["memory_usage_percent"]) == 50.0
    assert out["h-zero"]["cpu_status"] == "UNKNOWN"
    assert out["h-zero"]["memory_status"] == "UNKNOWN"
    assert out["h-zero"]["storage_status"] == "UNKNOWN"
    assert out["h-zero"]["overall_status"] == "OK"
    assert out["h-nort"]["cpu_status"] == "OK"
    assert out["h-nort"]["cpu_usage_percent"] is None


def test_percent_rounds_half_away_from_zero(spark):
    from rackhouse.functions.numeric import exact_percent

    row = spark.range(1).select(exact_percent(F.lit(1), F.lit(32)).alias("a"),
                                exact_percent(F.lit(1), F.lit(0)).alias("b")).first()
    assert str(row["a"]) == "3.13"
    assert row["b"] is None
