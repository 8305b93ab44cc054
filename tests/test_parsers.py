"""Parsers of legacy reports, measurement lines and CLI listings on small hand-written inputs."""

from __future__ import annotations

from datetime import datetime

from rackhouse.plans.landed_texts import legacy_report_backfill
from rackhouse.sources.cli import parse_cli_tables, pivot_stats, typed_listing
from rackhouse.sources.legacy import link_legacy_vms, parse_reports
from rackhouse.sources.measurements import parse_measurement_lines


def test_legacy_report_values_may_contain_colons_and_missing_keys_are_null(spark):
    # made-up legacy report block for the test
    block = "\n".join(["Datacenter: DC1", "Cluster:    C1-prod", "VMHost:     esx01", "Timestamp:  2026-03-02 10:15",
                       "CPU GHz Capacity: 48.5", "CPU GHz Used:     not-a-number", "Uptime:                 3 days, 04:05:06"])
    row = parse_reports(spark.createDataFrame([(block,)], "block STRING")).first()
    assert row.datacenter == "DC1" and row.cluster == "C1-prod" and row.host == "esx01"
    assert row.report_time == datetime(2026, 3, 2, 10, 15)
    assert row.cpu_ghz_capacity == 48.5 and row.cpu_ghz_used is None
    assert row.uptime == "3 days, 04:05:06"
    assert row.memory_gb_used is None


def test_host_and_cluster_reports_are_both_read(spark, scratch):
    # made-up legacy reports for the test
    texts = [(1, "cluster_report", "c.txt", "Cluster: C1\nvHost Count: 4\nVM Count: 40\nTotal FreeSpace GB: 2.5\nTotal Capacity GB: 9.5"),
             (2, "host_report", "h.txt", "Cluster: C1\nVMHost: esx01\nTotal CapacityGB: 7.5\nTotal FreeSpaceGB: 1.5"),
             (3, "measurement", "m.txt", "{}")]
    spark.createDataFrame(texts, "text_id BIGINT, kind STRING, file_name STRING, body STRING").write.parquet(f"{scratch}/legacy_texts.parquet")
    rows = legacy_report_backfill(spark, scratch).orderBy("text_id").select(
        "kind", "cluster", "host", "host_count", "vm_count", "storage_gb_capacity", "storage_gb_free").collect()
    assert [tuple(r) for r in rows] == [("cluster_report", "C1", None, 4, 40, 9.5, 2.5), ("host_report", "C1", "esx01", None, None, 7.5, 1.5)]


def test_measurement_lines_single_quotes_and_rejects(spark):
    # made-up measurement lines for the test; the last two are broken
    lines = ["{'measurement': 'lpar_memory', 'time': '2026-03-02T00:00:00Z', 'tags': {'lparname': 'lp1'}, "
             "'fields': {'logicalMem': '8192.0'}}",
             "{'measurement': 'server_memory', 'time': '2026-03-02T00:00:30Z', 'tags': {}, 'fields': {'totalMem': 1.5}}",
             "{'measurement': 'lpar_memory', 'time': ",
             "not a point"]
    points, rejects = parse_measurement_lines(spark.createDataFrame([(x,) for x in lines], "value STRING"))
    got = sorted((r.measurement, r.time, dict(r.fields)) for r in points.collect())
    assert got == [("lpar_memory", datetime(2026, 3, 2), {"logicalMem": 8192.0}),
                   ("server_memory", datetime(2026, 3, 2, 0, 0, 30), {"totalMem": 1.5})]
    assert rejects.count() == 2


def test_cli_listing_header_and_quoted_csv(spark):
    # made-up CLI listing for the test
    out = 'id,name,capacity,note\n0,vdisk0,1.0TB,\n1,"vdisk,1",2.0TB,"a b"\n'
    listings = spark.createDataFrame([("10.0.0.1", "lsvdisk", out)], "host_ip STRING, command STRING, output STRING")
    parsed = parse_cli_tables(listings)
    rows = sorted((r.line_no, dict(r.fields)) for r in parsed.collect())
    assert rows == [(1, {"id": "0", "name": "vdisk0", "capacity": "1.0TB", "note": None}),
                    (2, {"id": "1", "name": "vdisk,1", "capacity": "2.0TB", "note": "a b"})]
    typed = typed_listing(parsed, "lsvdisk", [("id", "int"), ("name", "string")]).collect()
    assert sorted((r.id, r.name) for r in typed) == [(0, "vdisk0"), (1, "vdisk,1")]


def test_pivot_stats_last_value_wins(spark):
    rows = [("n1", "cpu_pc", "10", 1), ("n1", "cpu_pc", "12", 2), ("n1", "fc_mb", "5", 3), ("n2", "cpu_pc", "7", 1)]
    stats = spark.createDataFrame(rows, "node STRING, stat_name STRING, stat_current STRING, line_no INT")
    out = {r.node: (r.cpu_pc, r.fc_mb, r.missing) for r in pivot_stats(stats, ["node"], ["cpu_pc", "fc_mb", "missing"]).collect()}
    assert out == {"n1": ("12", "5", None), "n2": ("7", None, None)}


def test_legacy_vm_rows_link_on_the_legacy_key(spark):
    t = datetime(2026, 3, 2)
    configs = spark.createDataFrame([("vc", "vm-1", "abc-def", "web", "h1", "c1", t)],
                                    "vcenter_uuid STRING, vm_moid STRING, instance_uuid STRING, name STRING, "
                                    "host_moid STRING, cluster_moid STRING, collection_timestamp TIMESTAMP")
    legacy = spark.createDataFrame([("VirtualMachine-vm-1:abc-def", 1.0), ("VirtualMachine-vm-2:zzz", 2.0)],
                                   "vm_uuid STRING, cpu DOUBLE")
    out = {r.vm_uuid: r.vm_name for r in link_legacy_vms(configs, legacy).collect()}
    assert out == {"VirtualMachine-vm-1:abc-def": "web", "VirtualMachine-vm-2:zzz": None}


def test_shared_pool_stats_from_a_pool_document(spark):
    import json

    from rackhouse.plans.hmc import shared_pool_stats

    # made-up shared storage pool document for the test
    doc = {"sspUtil": {"utilInfo": {"name": "pool1", "clusterName": "c1"}, "utilSamples": [
        {"sampleInfo": {"timeStamp": "2026-03-02T00:00:00Z", "status": 0},
         "poolUtil": {"size": [1000.0], "free": [400.0], "numOfReads": [10.0], "numOfWrites": [5.0],
                      "readBytes": [2048.0], "writeBytes": [1024.0], "readServiceTime": [1.5],
                      "writeServiceTime": [2.5],
                      "nodeUtil": [{"name": "vios1.example", "readBytes": [2048.0], "writeBytes": [1024.0]}]}}]}}
    pages = spark.createDataFrame([(1, "hmc", "SharedStoragePool", datetime(2026, 3, 2), 0, 200, json.dumps(doc))],
                                  "page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, "
                                  "page_no INT, http_status INT, body STRING")
    row = shared_pool_stats(pages).first()
    assert (row.pool, row.size, row.free, row.reads, row.write_service_time) == ("pool1", 1000.0, 400.0, 10.0, 2.5)
    assert dict(row.vios_read_kb) == {"vios1": 2.0} and dict(row.vios_write_kb) == {"vios1": 1.0}


def test_backup_pools_first_volume_and_defaults(spark):
    import json

    from rackhouse.plans.backup import backup_pools

    # made-up disk-pool page for the test
    body = {"data": [
        {"type": "diskPool", "id": "dp1", "attributes": {
            "name": "pool-a", "highWaterMark": 98, "lowWaterMark": 80, "rawSizeBytes": 1000,
            "diskVolumes": [{"name": "vol1", "rawSizeBytes": 600, "freeSizeBytes": 100, "isReplicationSource": True},
                            {"name": "vol2", "rawSizeBytes": 400}]}},
        {"type": "diskPool", "id": "dp2", "attributes": {"name": "pool-b", "maximumIoStreams": {"limitIoStreams": 4},
                                                         "readOnly": True}}]}
    pages = spark.createDataFrame([(1, "netbackup", "storage/disk-pools", datetime(2026, 3, 2), 0, 200, json.dumps(body))],
                                  "page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, "
                                  "page_no INT, http_status INT, body STRING")
    out = {r.pool_id: r for r in backup_pools(pages).collect()}
    a, b = out["dp1"], out["dp2"]
    assert (a.volume_name, a.volume_raw_size_bytes, a.volume_is_replication_source, a.max_limit_io_streams) == \
        ("vol1", 600, True, 0)
    assert (a.high_water_mark, a.read_only, a.worm_capable) == (98, False, False)
    assert (b.volume_name, b.max_limit_io_streams, b.read_only) == (None, 4, True)


def test_backup_server_records_flatten_and_times(spark):
    import json

    from rackhouse.plans.backup import backup_server_records

    # made-up backup-server records for the test
    recs = [("sessions", {"id": "s1", "creationTime": "2026-03-02T03:00:00+03:00", "endTime": "bad",
                          "result": {"result": "Success", "isCanceled": False}}),
            ("proxies", {"id": "p1", "server": {"hostId": "h9", "maxTaskCount": 4}, "lastRun": None}),
            ("other", {"id": "x"})]
    df = spark.createDataFrame([(k, "10.1.1.1", datetime(2026, 3, 2), json.dumps(r)) for k, r in recs],
                               "data_type STRING, source_ip STRING, collection_time TIMESTAMP, record STRING")
    out = {r.data_type: r for r in backup_server_records(df).collect()}
    assert set(out) == {"sessions", "proxies"}
    s, p = out["sessions"], out["proxies"]
    assert s.creation_time_ms == int(datetime(2026, 3, 2).timestamp() * 1000) and s.end_time_ms is None
    assert dict(s.fields)["result_result"] == "Success" and dict(s.fields)["end_time"] == "bad"
    assert dict(p.fields)["server_host_id"] == "h9" and dict(p.fields)["server_max_task_count"] == "4"


def test_dcim_records_flatten_slots_and_custom_fields(spark):
    import json

    from rackhouse.plans.assets import dcim_records

    # made-up asset-registry device and rack pages for the test
    devices = {"results": [{"id": 5, "name": "sw-1", "status": {"value": "active"},
                            "device_type": {"model": "X-48"}, "role": {}, "site": {"name": "IST"},
                            "rack": {"name": "R12"}, "position": 40.0, "tags": [{"name": "core"}],
                            "custom_fields": {"owner": "net"}},
                           {"id": 6, "name": "sw-2", "custom_fields": {}}]}
    racks = {"results": [{"id": 5, "name": "R12", "site": {"name": "IST"}, "u_height": 42}]}
    cols = "page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, page_no INT, http_status INT, body STRING"
    pages = spark.createDataFrame([(1, "netbox", "dcim/devices", datetime(2026, 3, 2), 0, 200, json.dumps(devices)),
                                   (2, "netbox", "dcim/racks", datetime(2026, 3, 2), 0, 200, json.dumps(racks))], cols)
    out = {(r.kind, r.id): r for r in dcim_records(pages).collect()}
    d = out[("device", 5)]
    assert (d.model, d.role_name, d.rack_name, d.position, d.tag_1, d.tag_2) == ("X-48", None, "R12", 40.0, "core", None)
    assert json.loads(d.custom_fields) == {"owner": "net"}
    assert out[("device", 6)].custom_fields is None
    assert out[("rack", 5)].u_height == 42.0 and out[("rack", 5)].site_name == "IST"
