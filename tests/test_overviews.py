"""Overview, capacity, energy and volume reports on small made-up rows with hand-worked results."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS
from rackhouse.operators.latest import newest_run
from rackhouse.operators.series import newest_windows, series_in_windows
from rackhouse.plans import capacity, hmc, overviews, vmware_rollups, vmware_views

T0 = datetime(2026, 3, 2)


def _series(spark, rows):
    """Made-up series: (entity, start minute, values)."""
    return spark.createDataFrame(
        [(T0, "vc", "HostSystem", entity, 1, None, 300, T0 + timedelta(minutes=m), values) for entity, m, values in rows],
        SCHEMAS["perf_series"])


def test_newest_run_reads_each_groups_last_run(spark, scratch):
    rows = [("a", T0, 1), ("a", T0 + timedelta(days=1), 2), ("b", T0, 3), ("b", T0 - timedelta(days=9), 4), ("c", None, 5)]
    spark.createDataFrame(rows, "vcenter_uuid STRING, collection_timestamp TIMESTAMP, n INT").write.parquet(f"{scratch}/t")
    newest = newest_run(spark.read.parquet(f"{scratch}/t"))
    assert sorted(r.n for r in newest.collect()) == [2, 3]
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(collection_timestamp" in plan
    assert newest_run(spark.read.parquet(f"{scratch}/t").filter("n > 9")).count() == 0


def test_series_of_the_newest_window_are_found_unexpanded(spark):
    series = _series(spark, [("h1", 0, [1, 1, 1]), ("h1", 15, [1, 1]), ("h2", 5, [1, 1, 1]), ("h2", 0, [1]), ("h3", 60, [])])
    windows = newest_windows(series)
    assert windows.first().window_end == T0 + timedelta(minutes=30)       # the last sample is at minute 20
    kept = series_in_windows(series, windows).select("entity_moid", "start_time").collect()
    # h2's samples end at minute 15, which still belongs to the window before
    assert [tuple(r) for r in kept] == [("h1", T0 + timedelta(minutes=15))]


def test_fill_forecast_counts_shared_datastores_once(spark):
    def host(day, name, *stores):
        return (T0 + timedelta(days=day), "vc", name, [(moid, None, None, cap, free, True) for moid, cap, free in stores])
    fields = "collection_timestamp TIMESTAMP, vcenter_uuid STRING, host_moid STRING, datastores ARRAY<STRUCT<" \
             "datastore_moid: STRING, name: STRING, type: STRING, capacity: BIGINT, free_space: BIGINT, accessible: BOOLEAN>>"
    hosts = spark.createDataFrame([
        host(0, "h1", ("grows", 100, 90), ("still", 50, 20), ("once", 9, 9)), host(0, "h2", ("grows", 100, 90)),
        host(1, "h1", ("grows", 100, 80), ("still", 50, 20), (None, 5, 5), ("void", None, 5)),
        host(2, "h1", ("grows", 100, 70))], fields)
    out = {r.datastore_moid: r for r in capacity.fill_forecast(capacity.datastore_points(hosts)).collect()}
    assert set(out) == {"grows", "still", "once"}
    g = out["grows"]
    assert (g.point_count, g.used_bytes, round(g.growth_bytes_per_day, 6), round(g.days_to_full, 6)) == (3, 30, 10, 7)
    assert (out["still"].growth_bytes_per_day, out["still"].days_to_full) == (0, None)
    assert out["once"].growth_bytes_per_day is None


def test_energy_cost_of_running_and_idle_hosts(spark):
    readings = spark.createDataFrame(
        [("vc", "on", T0, "poweredOn", 150.0, 100, 200, 3_600_000), ("vc", "off", T0, "poweredOff", 5.0, 5, 5, 0),
         ("vc", "tie", T0, "poweredOn", None, None, None, 1_500)],
        "vcenter_uuid STRING, host_moid STRING, collection_timestamp TIMESTAMP, power_state STRING, avg DOUBLE, min BIGINT, "
        "max BIGINT, joules BIGINT")
    out = {r.host_moid: tuple(r)[3:] for r in vmware_views.energy_cost(readings, "0.12").collect()}
    assert out["on"] == (Decimal("100.00"), Decimal("50.00"), Decimal("66.67"), Decimal("0.1200"))
    assert out["off"] == (None, None, Decimal("0.00"), None)
    assert out["tie"] == (None, None, None, Decimal("0.0001"))            # exactly 0.00005


def test_io_servers_add_up_to_their_server(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    one = hmc.hmc_vios_rollup(spark, root).groupBy("server", "sample_time").agg(
        *[F.sum(c).alias(c) for c in ("net_rbytes", "net_wbytes", "disk_rbytes", "disk_wbytes")])
    both = one.join(hmc.hmc_server_rollup(spark, root), ["server", "sample_time"])
    pairs = [("net_rbytes", "vios_net_rbytes"), ("net_wbytes", "vios_net_wbytes"), ("disk_rbytes", "vios_fc_rbytes"),
             ("disk_wbytes", "vios_fc_wbytes")]
    assert both.count() == one.count() > 0
    for a, b in pairs:
        assert both.filter(F.abs(F.col(a) - F.col(b)) > 1e-6 * (F.abs(F.col(b)) + 1)).count() == 0


def test_overviews_agree_with_the_reports_they_summarise(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ranks = overviews.overview_rankings(spark, root).collect()
    for panel in {r.panel for r in ranks}:
        rows = sorted((r for r in ranks if r.panel == panel), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [r.value for r in rows] == sorted((r.value for r in rows), reverse=True)
    clusters = {r.cluster_moid: r.cpu_avg for r in vmware_rollups.cluster_metrics_latest(spark, root).collect()}
    assert {r.moid: r.value for r in ranks if r.panel == "cluster_cpu"} == {m: v or 0.0 for m, v in clusters.items()}

    details = overviews.overview_detail_table(spark, root).collect()
    vms = vmware_rollups.vm_inventory_latest(spark, root).count()
    assert sorted(r.position for r in details if r.level == "vm") == list(range(1, vms + 1))
    assert {r.moid for r in details if r.level == "cluster"} == set(clusters)


def test_host_windows_with_other_counters_keep_their_row(spark):
    rollups = spark.createDataFrame([("vc", "HostSystem", "h1", "sys.uptime.latest", T0, 5.0)],
                                    "vcenter_uuid STRING, entity_type STRING, entity_moid STRING, counter_name STRING, "
                                    "window_end TIMESTAMP, value_avg DOUBLE")
    row = vmware_views.host_metrics(rollups).first()
    assert (row.host_moid, row.window_end, row.cpu_usage_percent) == ("h1", T0, None)
