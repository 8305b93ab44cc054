"""Server management documents split into inventory and metric tables."""

from __future__ import annotations

import json
from datetime import datetime

from rackhouse.plans.server_hardware import server_hardware


def test_enabled_only_disk_bytes_and_per_cpu_rows(spark):
    # made-up server management documents for the test
    chassis = {"SerialNumber": "CZ123", "Model": "DL380"}
    system = {"HostName": "srv1", "ProcessorSummary": {"Count": 2, "Model": "Xeon"},
              "Oem": {"Hpe": {"SystemUsage": {"CPUUtil": 12.0, "CPU0Power": 80.0, "CPU1Power": 75.0,
                                              "AvgCPU0Freq": 2100.0}}}}
    thermal = {"Temperatures": [{"Name": "inlet", "ReadingCelsius": 21.0, "Status": {"State": "Enabled"}},
                                {"Name": "spare", "ReadingCelsius": 0.0, "Status": {"State": "Absent"}}],
               "Fans": [{"Name": "fan1", "Reading": 30.0, "Status": {"State": "Enabled"}}]}
    power = {"PowerSupplies": [{"MemberId": "0", "PowerCapacityWatts": 800.0, "Status": {"State": "Enabled"}},
                               {"MemberId": "x", "Status": {"State": "Enabled"}},
                               {"MemberId": "2", "Status": {"State": "Absent"}}]}
    drives = [json.dumps({"Id": "d1", "CapacityMiB": 2, "PowerOnHours": 10.0})]
    docs = spark.createDataFrame([(datetime(2026, 3, 2), json.dumps(chassis), json.dumps(system), json.dumps(thermal),
                                   json.dumps(power), drives)],
                                 "collection_timestamp TIMESTAMP, chassis STRING, system STRING, thermal STRING, "
                                 "power STRING, drives ARRAY<STRING>")
    t = server_hardware(docs)
    assert [r.sensor_name for r in t["temperatures"].collect()] == ["inlet"]
    assert [r.fan_name for r in t["fans"].collect()] == ["fan1"]
    assert [r.psu_id for r in t["psus"].collect()] == [0]
    assert t["disks"].first().capacity_bytes == 2 * 1024 * 1024
    cpus = sorted((r.cpu_id, r.power_watts, r.frequency_mhz) for r in t["cpu_metrics"].collect())
    assert cpus == [(1, 80.0, 2100.0), (2, 75.0, None)]
    assert t["inventory"].first().chassis_serial_number == "CZ123"
