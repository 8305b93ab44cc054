"""Dashboard filters cascade from vCenter down to VM; KPIs honour their filters."""

from __future__ import annotations

from datetime import datetime

from rackhouse.catalog import SCHEMAS
from rackhouse.plans.dashboards import filter_options

T = datetime(2026, 3, 2, 0, 1)


def _obj(vc, moid, kind, name, parent=None, host=None, template=None):
    return (T, vc, moid, kind, name, parent, host, template, None, None, None, None, None)


def test_filter_options_cascade(spark):
    # made-up inventory for the test: two vCenters, a folder between datacenter and cluster, a template VM
    rows = [
        _obj("a", "group-d1", "VCenter", "vc-a"),
        _obj("a", "dc1", "Datacenter", "DC-A", "group-d1"),
        _obj("a", "f1", "Folder", "host", "dc1"),
        _obj("a", "c1", "ClusterComputeResource", "IST-prod", "f1"),
        _obj("a", "h1", "HostSystem", "esx-a1", "c1"),
        _obj("a", "vm1", "VirtualMachine", "web-1", "f1", "h1", False),
        _obj("a", "vm2", "VirtualMachine", "tmpl", "f1", "h1", True),
        _obj("b", "group-d1", "VCenter", "vc-b"),
        _obj("b", "dc9", "Datacenter", "DC-B", "group-d1"),
        _obj("b", "c9", "ClusterComputeResource", "ANK-test", "dc9"),
        _obj("b", "h9", "HostSystem", "esx-b9", "c9"),
        _obj("b", "vm9", "VirtualMachine", "db-9", "c9", "h9", False),
    ]
    objects = spark.createDataFrame(rows, SCHEMAS["vc_objects"])

    def options(**sel):
        return sorted((r.level, r.value) for r in filter_options(objects, **sel).collect())

    everything = options()
    assert ("vm", "tmpl") not in everything
    assert ("location", "IST") in everything and ("location", "ANK") in everything
    narrowed = options(vcenters=["vc-a"])
    assert ("datacenter", "DC-B") not in narrowed and ("host", "esx-b9") not in narrowed
    assert ("vcenter", "vc-b") in narrowed
    by_location = options(locations=["ANK"])
    assert [v for lvl, v in by_location if lvl == "vm"] == ["db-9"]
    assert [v for lvl, v in by_location if lvl == "location"] == ["ANK", "IST"]
    assert options(hosts=["nope"]) == [x for x in everything if x[0] != "vm"]
