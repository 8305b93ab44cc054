"""Refreshing latest views: each view becomes a new version; a failing view does not stop the others."""

from __future__ import annotations

import os

from rackhouse.plans.maintenance import refresh_views
from rackhouse.sources.sinks import VersionedTable


def test_refresh_continues_after_a_failed_view(spark, scratch):
    def good():
        return spark.createDataFrame([(1,)], "x INT")

    def broken():
        raise ValueError("made-up failure for the test")

    target = os.path.join(scratch, "views")
    status = refresh_views(spark, {"a": good, "b": broken, "c": good}, target, ["a", "b", "c"])
    rows = {r.view_name: r.status for r in status.collect()}
    assert rows == {"a": "success", "b": "error", "c": "success"}
    assert VersionedTable(spark, os.path.join(target, "c")).read().count() == 1
    assert spark.read.parquet(os.path.join(target, "_refresh_log")).count() == 3
    refresh_views(spark, {"a": good}, target, ["a"])
    assert VersionedTable(spark, os.path.join(target, "a")).read().count() == 1
