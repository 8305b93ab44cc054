"""Loads that read landed device pages, on small made-up pages with hand-worked results."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from rackhouse.catalog import SCHEMAS
from rackhouse.plans import backup, hci, object_storage, server_hardware
from rackhouse.sources.pages import unwrap_pages

T0, T1 = datetime(2026, 3, 2, 0), datetime(2026, 3, 2, 6)


@pytest.fixture()
def land(spark, scratch):
    """Write made-up pages, given as (source, endpoint, time, body), and return their folder."""
    def write(pages, **tables):
        rows = [(i, source, endpoint, "10.0.0.5", at, 0, 200, body if isinstance(body, str) else json.dumps(body))
                for i, (source, endpoint, at, body) in enumerate(pages)]
        spark.createDataFrame(rows, SCHEMAS["device_pages"]).write.parquet(f"{scratch}/device_pages.parquet")
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def _host(uuid, mem, vms, used):
    return {"uuid": uuid, "name": uuid, "cluster_uuid": "c1", "memory_capacity_in_bytes": mem, "cpu_capacity_in_hz": 2000,
            "num_vms": vms, "usage_stats": {"storage.capacity_bytes": "100", "storage.usage_bytes": str(used)}}


def test_hyper_converged_statistics_per_poll(spark, land):
    cpu, mem = "hypervisor_cpu_usage_ppm", "hypervisor_memory_usage_ppm"
    root = land(
        [("nutanix", "clusters", T0, {"entities": [{"uuid": "c1", "name": "IST-hci-1"}]}),
         ("nutanix", "hosts", T0, {"entities": [_host("h1", 500, 9, 1)]}),
         ("nutanix", "hosts", T1, {"entities": [_host("h1", 1000, 2, 60), _host("h2", 1000, 3, 40)]}),
         ("nutanix", "hosts", T1, '{"entities": [{"uuid": "cut'),
         ("nutanix", "vms", T1, {"entities": [{"uuid": "v1", "vmName": "a", "stats": {
             "controller.storage_tier.ssd.usage_bytes": "5", "controller.storage_tier.das-sata.usage_bytes": "7"}}]})],
        hci_series=[
            (T0, "10.0.0.5", "host", "h1", mem, True, None, [500000, 250000]),
            (T0, "10.0.0.5", "host", "h1", mem, True, None, [500000, 250000]),
            (T0, "10.0.0.5", "host", "h1", cpu, True, None, [100000]),
            (T1, "10.0.0.5", "host", "h1", cpu, False, "timeout", None),
            (T0, "10.0.0.5", "host", "h2", cpu, True, None, [300000, None]),
            (T0, "10.0.0.5", "vm", "v1", cpu, True, None, [10, 30])])
    hosts = {(r.uuid, r.polled_at): r for r in hci.hci_host_stats(spark, root).collect()}
    assert set(hosts) == {("h1", T0), ("h1", T1), ("h2", T0)}
    first = hosts["h1", T0]
    assert (first[f"{mem}_min"], first[f"{mem}_max"], first[f"{mem}_avg"], first[f"{cpu}_avg"]) == (250, 500, 375, 200)
    assert hosts["h1", T1][f"{cpu}_avg"] is None and hosts["h2", T0][f"{cpu}_avg"] == 600

    vm = hci.hci_vm_stats(spark, root).first()
    assert (vm.storage_used_bytes, vm[f"{cpu}_avg"], vm.polled_at) == (12, 20, T0)

    clusters = {r.polled_at: r for r in hci.hci_cluster_stats(spark, root).collect()}
    c = clusters[T0]
    assert (c.datacenter, c.host_count, c.vm_count, c.storage_usage_bytes) == ("IST", 2, 5, 100)
    assert (c.cpu_ppm_min, c.cpu_ppm_max, c.cpu_ppm_avg) == (100000, 300000, 200000)


def test_snapshot_schedules_are_stored_once(spark, land, tmp_path):
    snapshot = {"protection_domain_name": "PD-1", "snapshot_id": "s1", "vms": [{"vm_name": "a"}, {"vm_name": "b"}]}
    lonely = {"protection_domain_name": "PD-2", "snapshot_id": "s2", "vms": []}
    plan = {"id": "p1", "type": "DAILY", "every_nth": 1, "retention_policy": {"remote_max_snapshots": {"dr": 2}}}
    root = land([("nutanix", "protection_domains/dr_snapshots", at, {"entities": [snapshot, lonely]}) for at in (T0, T1)]
                + [("nutanix", "protection_domains/PD-1/schedules", at, [plan]) for at in (T0, T1)]
                + [("nutanix", "protection_domains/PD-2/schedules", T0, [])])
    store = str(tmp_path)
    rows = {r.snapshot_id: r for r in hci.hci_snapshot_schedules(spark, root, store).collect()}
    assert (rows["s1"].schedule_id, rows["s1"].vm_names, rows["s1"].schedule_remote_max_snapshots) == \
        ("p1", "a, b", '{"dr":2}')
    assert rows["s2"].schedule_id is None
    assert hci.hci_snapshot_schedules(spark, root, store).count() == 0
    assert spark.read.parquet(f"{store}/hci_snapshot_schedules").count() == 2


def test_vaults_and_backup_records(spark, land):
    root = land([
        ("objectstore", "listVaults", T0, {"responseData": {"vaults": [
            {"id": 1, "name": "v", "usableSize": 9, "storagePools": [{"storagePool": {"id": 4, "usableSize": 5}}]},
            {"name": "no id"}]}}),
        ("veeam", "v1/backupInfrastructure/repositories/states", T0, {"data": [{"id": "r", "freeGB": 1.5}]}),
        ("veeam", "v1/jobs/states", T0, {"data": [{"id": "j", "lastRun": "1970-01-01T03:00:01.5000000+03:00"}]})])
    vaults = {r.table_name: r for r in object_storage.object_vault_load(spark, root).collect()}
    assert set(vaults) == {"inventory", "metrics", "pools"}
    assert (vaults["metrics"].usable_size_bytes, vaults["pools"].pool_id, vaults["pools"].usable_size_bytes) == (9, "4", 5)
    records = {r.data_type: r for r in backup.veeam_records_load(spark, root).collect()}
    assert records["repositories_states"].fields["free_gb"] == "1.5"
    assert records["jobs_states"].last_run_ms == 1500


def test_server_documents_meet_by_server_and_poll(spark, land):
    top = "/redfish/v1/"
    drives = top + "Systems/1/SmartStorage/ArrayControllers/0/DiskDrives/"
    root = land([("redfish", top + "Chassis/1/", T0, {"SerialNumber": "CZ1"}),
                 ("redfish", top + "Systems/1/", T0, {"HostName": "srv"}),
                 ("redfish", drives, T0, {"Members": []}),
                 ("redfish", drives + "0/", T0, {"Id": "0", "CapacityMiB": 3}),
                 ("redfish", drives + "1/", T0, {"Id": "1", "CapacityMiB": None}),
                 ("redfish", top + "Systems/1/", T1, {"HostName": "no chassis answered"})])
    rows = server_hardware.server_hardware_load(spark, root).collect()
    assert [r.system_hostname for r in rows if r.table_name == "inventory"] == ["srv"]
    assert {r.disk_id: r.capacity_bytes for r in rows if r.table_name == "disks"} == {"0": 3 * 2**20, "1": None}


def test_lists_are_pages_and_broken_text_is_not(spark):
    rows = [(1, "nutanix", "protection_domains/a/schedules", "10.0.0.5", T0, 0, 200, "[]"),
            (2, "nutanix", "protection_domains/a/schedules", "10.0.0.5", T0, 0, 200, '[{"id": 1}]'),
            (3, "nutanix", "protection_domains/a/schedules", "10.0.0.5", T0, 0, 200, '[{"id": 1}, {"i')]
    items, quarantine = unwrap_pages(spark.createDataFrame(rows, SCHEMAS["device_pages"]))
    assert [r.page_id for r in items.collect()] == [2]
    assert [(r.page_id, r.reason) for r in quarantine.collect()] == [(3, "invalid_json")]
