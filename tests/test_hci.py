"""Hyper-converged statistics on small hand-made responses."""

from __future__ import annotations

from rackhouse.plans.hci import cluster_stats, host_stats, vm_stats

SERIES = "entity_uuid STRING, metric STRING, successful BOOLEAN, values ARRAY<DOUBLE>"


def test_hci_host_vm_and_cluster_stats(spark):
    # made-up hosts, VMs and stats responses for the test
    hosts = spark.createDataFrame(
        [("h1", "c1", 1000.0, 2000.0, 2, 100, 60), ("h2", "c1", 1000.0, 2000.0, 3, 100, 40), ("h3", "c2", 10.0, 20.0, 1, 5, 1)],
        "uuid STRING, cluster_uuid STRING, memory_capacity_in_bytes DOUBLE, cpu_capacity_in_hz DOUBLE, num_vms INT, "
        "storage_capacity_bytes BIGINT, storage_usage_bytes BIGINT")
    series = spark.createDataFrame([
        ("h1", "hypervisor_memory_usage_ppm", True, [500000.0, 250000.0]),
        ("h1", "hypervisor_cpu_usage_ppm", True, [100000.0]),
        ("h1", "read_io_bandwidth_kBps", True, [10.0, 30.0]),
        ("h2", "hypervisor_cpu_usage_ppm", True, [300000.0]),
        ("h2", "hypervisor_memory_usage_ppm", False, [1.0]),
        ("h3", "hypervisor_cpu_usage_ppm", True, []),
    ], SERIES)
    out = {r.uuid: r for r in host_stats(hosts, series).collect()}
    assert (out["h1"].hypervisor_memory_usage_ppm_min, out["h1"].hypervisor_memory_usage_ppm_max,
            out["h1"].hypervisor_memory_usage_ppm_avg) == (250.0, 500.0, 375.0)
    assert out["h1"].hypervisor_cpu_usage_ppm_avg == 200.0
    assert out["h1"].read_io_bandwidth_kBps_avg == 20.0
    assert out["h2"].hypervisor_memory_usage_ppm_avg is None          # failed response
    assert out["h3"].hypervisor_cpu_usage_ppm_avg is None             # empty window

    vms = spark.createDataFrame([("v1", 5, 7), ("v2", None, 2)],
                                "uuid STRING, storage_tier_ssd_usage_bytes BIGINT, storage_tier_das_sata_usage_bytes BIGINT")
    vm_series = spark.createDataFrame([("v1", "hypervisor_cpu_usage_ppm", True, [10.0, 30.0])], SERIES)
    v = {r.uuid: r for r in vm_stats(vms, vm_series).collect()}
    assert v["v1"].storage_used_bytes == 12 and v["v2"].storage_used_bytes == 2
    assert v["v1"].hypervisor_cpu_usage_ppm_avg == 20.0               # left in ppm

    clusters = spark.createDataFrame([("c1", "IST-hci-1"), ("c2", "ANK-hci-2")], "uuid STRING, name STRING")
    c = {r.cluster_uuid: r for r in cluster_stats(clusters, hosts, series).collect()}
    assert (c["c1"].host_count, c["c1"].vm_count, c["c1"].storage_usage_bytes) == (2, 5, 100)
    assert (c["c1"].cpu_ppm_min, c["c1"].cpu_ppm_max, c["c1"].cpu_ppm_avg) == (100000.0, 300000.0, 200000.0)
    assert c["c2"].datacenter == "ANK" and c["c2"].cpu_ppm_avg is None


def test_snapshot_schedules_join_lists_defaults_and_new_rows_only(spark):
    from rackhouse.plans.hci import snapshot_schedules

    # made-up protection-domain snapshots and schedules for the test
    snaps = spark.createDataFrame(
        [("10.0.0.5", "pd1", "OK", "s1", None, 7, 1000, 0, ["vm-a", "vm-b"],
          [("e1", "vm", ""), ("e2", None, "cg")]),
         ("10.0.0.5", "pd2", "OK", "s2", 5, 1, 0, 0, [], [])],
        "prism_ip STRING, protection_domain_name STRING, state STRING, snapshot_id STRING, size_in_bytes BIGINT, "
        "exclusive_usage_in_bytes BIGINT, snapshot_create_time_usecs BIGINT, snapshot_expiry_time_usecs BIGINT, "
        "vm_names ARRAY<STRING>, missing_entities ARRAY<STRUCT<entity_name: STRING, entity_type: STRING, cg_name: STRING>>")
    scheds = spark.createDataFrame(
        [("10.0.0.5", "pd1", "DAILY", 1, 0, [111, 222], 0, "sch1", False, (3, {"remote": 2}, 0, None, "COUNT", None)),
         ("10.0.0.5", "pd1", "HOURLY", 0, 5, [], 9, "sch2", None, (0, None, 7, None, None, None))],
        "prism_ip STRING, protection_domain_name STRING, type STRING, every_nth BIGINT, "
        "user_start_time_in_usecs BIGINT, start_times_in_usecs ARRAY<BIGINT>, end_time_in_usecs BIGINT, id STRING, "
        "suspended BOOLEAN, retention_policy STRUCT<local_max_snapshots: BIGINT, "
        "remote_max_snapshots: MAP<STRING, BIGINT>, local_retention_period: BIGINT, "
        "remote_retention_period: MAP<STRING, BIGINT>, local_retention_type: STRING, remote_retention_type: STRING>")
    rows = snapshot_schedules(snaps, scheds)
    out = {(r.snapshot_id, r.schedule_id): r for r in rows.collect()}
    assert set(out) == {("s1", "sch1"), ("s1", "sch2"), ("s2", None)}    # a second schedule is not lost
    a = out[("s1", "sch1")]
    assert (a.vm_names, a.missing_entity_names, a.missing_entity_types, a.missing_cg_names) == \
        ("vm-a, vm-b", "e1, e2", "vm", "cg")
    assert (a.size_in_bytes, a.schedule_start_times_in_usecs, a.schedule_user_start_time_in_usecs) == (0, 111, None)
    assert a.schedule_remote_max_snapshots == '{"remote":2}' and a.schedule_remote_retention_period == "{}"
    assert out[("s1", "sch2")].schedule_every_nth is None and out[("s1", "sch2")].schedule_local_max_snapshots is None
    assert out[("s2", None)].vm_names == "" and out[("s2", None)].snapshot_create_time_usecs is None
    assert snapshot_schedules(snaps, scheds, stored=rows).count() == 0
