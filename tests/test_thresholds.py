"""Status thresholds at their exact boundaries (power, datastores, health)."""

from __future__ import annotations

from datetime import datetime

from rackhouse.catalog import SCHEMAS
from rackhouse.plans import vmware_views as V

T = datetime(2026, 3, 2, 0, 15, 7)
W = datetime(2026, 3, 2, 0, 15)


def _host(moid, cores=10, mhz=1000, uptime=7200, conn="connected", power="poweredOn", status="green", maint=False,
          stores=()):
    runtime = (conn, power, status, maint, False, 100, 100, uptime, None)
    return (T, "vc", "dc", "cl", moid, moid, "v", "m", 2 ** 34, mhz, 1, cores, cores, runtime, list(stores))


def _rollup(moid, counter, avg, mn, mx, last=None):
    return ("vc", "HostSystem", moid, 0, counter, "", W, W, 3, float(avg), None, mn, mx, mn, last)


ROLLUP_SCHEMA = ("vcenter_uuid STRING, entity_type STRING, entity_moid STRING, counter_id INT, counter_name STRING, "
                 "instance STRING, window_start TIMESTAMP, window_end TIMESTAMP, sample_count BIGINT, "
                 "value_avg DOUBLE, value_stddev DOUBLE, value_min BIGINT, value_max BIGINT, value_first BIGINT, "
                 "value_last BIGINT")


def test_power_status_and_stability_boundaries(spark):
    # made-up hosts and power rollups for the test
    hosts = spark.createDataFrame([_host(h) for h in ("cap95", "cap85", "w500", "w300", "w1", "zero", "none")],
                                  SCHEMAS["host_snapshots"])
    rows = [_rollup("cap95", "power.power.average", 95, 95, 95), _rollup("cap95", "power.powerCap.average", 100, 100, 100),
            _rollup("cap85", "power.power.average", 85, 80, 90), _rollup("cap85", "power.powerCap.average", 100, 100, 100),
            _rollup("w500", "power.power.average", 500, 450, 560), _rollup("w300", "power.power.average", 300, 270, 330),
            _rollup("w1", "power.power.average", 1, 1, 1), _rollup("zero", "power.power.average", 0, 0, 0),
            _rollup("w1", "power.energy.summation", 0, 0, 0, 5400000)]
    rollups = spark.createDataFrame(rows, ROLLUP_SCHEMA)
    out = {r.host_moid: r for r in V.host_power(hosts, rollups).collect()}
    assert out["cap95"].power_status == "CRITICAL_NEAR_CAP" and out["cap95"].power_stability == "STABLE"
    assert out["cap85"].power_status == "WARNING_HIGH_CAP" and out["cap85"].power_stability == "MODERATE"
    assert out["w500"].power_status == "MEDIUM_CONSUMPTION"        # 500 is not above 500
    assert out["w500"].power_stability == "MODERATE"               # (560 - 450) / 500 = 22 %
    assert out["w300"].power_status == "NORMAL_CONSUMPTION"
    assert out["w300"].power_stability == "MODERATE"               # exactly 20 %
    assert out["w1"].power_status == "NORMAL_CONSUMPTION" and str(out["w1"].energy_total_kwh) == "1.500"
    assert out["zero"].power_status == "IDLE_OR_OFF" and out["zero"].power_stability is None
    assert out["none"].power_status == "NO_DATA"
    assert str(out["cap85"].cap_usage_percent) == "85.00"
    assert str(out["w1"].watts_per_ghz) == "0.10"


def test_datastore_health_and_free_band_boundaries(spark):
    # made-up datastores for the test
    def ds(moid, cap, free, accessible=True, kind="VMFS", name="x"):
        return (moid, name, kind, cap, free, accessible)

    stores = [ds("d95", 100, 5), ds("d85", 100, 15), ds("d75", 100, 25), ds("d74", 100, 26),
              ds("dead", 100, 50, accessible=False), ds("nocap", 0, 0), ds("ssd", 100, 4, name="Fast-SSD-01"),
              ds("vsan", 100, 10, kind="VSAN")]
    hosts = spark.createDataFrame([_host("h", stores=stores)], SCHEMAS["host_snapshots"])
    out = {r.datastore_moid: r for r in V.host_datastores(hosts).collect()}
    assert (out["d95"].health, out["d95"].free_band) == ("CRITICAL", "LOW")
    assert (out["d85"].health, out["d85"].free_band) == ("WARNING", "ADEQUATE")
    assert (out["d75"].health, out["d75"].free_band) == ("ATTENTION", "ADEQUATE")
    assert out["d74"].health == "HEALTHY"
    assert out["dead"].health == "INACCESSIBLE"
    assert (out["nocap"].health, out["nocap"].used_percent) == ("UNKNOWN", None)
    assert out["ssd"].is_ssd and out["ssd"].free_band == "CRITICAL_LOW"
    assert out["vsan"].is_ssd and out["vsan"].free_band == "MODERATE"
    assert not out["d74"].is_ssd


def test_health_state_order_and_summary(spark):
    # made-up hosts for the test
    hosts = spark.createDataFrame([
        _host("disc", conn="disconnected"), _host("off", power="poweredOff"), _host("maint", maint=True),
        _host("red", status="red"), _host("powered", status="yellowish powered"), _host("fresh", uptime=3599),
        _host("low", uptime=86399)], SCHEMAS["host_snapshots"])
    objects = spark.createDataFrame([], SCHEMAS["vc_objects"])
    metrics = spark.createDataFrame([], "vcenter_uuid STRING, host_moid STRING, window_end TIMESTAMP, "
                                        "cpu_usage_percent DOUBLE, disk_total_latency_ms DOUBLE")
    out = {r.host_moid: r for r in V.host_health(hosts, objects, metrics).collect()}
    assert (out["disc"].state, out["disc"].summary_status) == ("CRITICAL", "CRITICAL")
    assert (out["off"].state, out["off"].summary_status) == ("WARNING", "CRITICAL")
    assert (out["maint"].state, out["maint"].summary_status) == ("MAINTENANCE", "WARNING")
    assert (out["red"].state, out["red"].summary_status) == ("CRITICAL", "OK")
    # substring rule: "powered" contains "red", which is tested before "yellow"
    assert out["powered"].state == "CRITICAL"
    assert out["fresh"].uptime_status == "RECENTLY_REBOOTED" and out["low"].uptime_status == "UPTIME_LOW"
    assert out["red"].cpu_perf_status == "NO_DATA"
