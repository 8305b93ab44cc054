"""Load cycles over counters, items and pages: however the landed rows are dealt out, the stored tables are the same."""

import os
from datetime import datetime

from rackhouse.catalog import SCHEMAS
from rackhouse.plans.inventory_history import poll_changes, store_changes
from rackhouse.sources.store import Store


def test_inventory_changes_continue_from_the_last_complete_poll(spark, scratch):
    """Made-up polls of one vCenter: a host is renamed, another vanishes, and one poll fails to reach anything."""
    def poll(hour, names, reachable=True):
        return [(datetime(2026, 3, 2, hour), "v", moid, "HostSystem", name, None, None, None, "poweredOn", None, None, None, reachable)
                for moid, name in names.items()]

    polls = [poll(1, {"a": "one", "b": "two"}), poll(2, {"a": "ONE"}, reachable=False), poll(3, {"a": "One", "b": "two"}), poll(4, {"a": "One"})]
    frames = [spark.createDataFrame(rows, SCHEMAS["vc_objects"]) for rows in polls]
    for frame in [*frames, frames[0], frames[3]]:               # one load per poll, then two of them again
        store_changes(Store(spark, scratch), frame)
    stored = Store(spark, scratch).read("inventory_changes", poll_changes(frames[0]).schema)
    assert [tuple(r) for r in stored.orderBy("changed_at").collect()] == [
        ("v", "a", "HostSystem", datetime(2026, 3, 2, 3), "name", "one", "One"),
        ("v", "b", "HostSystem", datetime(2026, 3, 2, 4), "presence", "present", "absent")]
