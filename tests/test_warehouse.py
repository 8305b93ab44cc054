"""Collection cycles: however the landed rows are dealt out, the stored tables are the same."""

import os
from datetime import datetime

import pytest

from rackhouse.catalog import SCHEMAS
from rackhouse.plans import vmware_load


def test_a_window_filled_by_two_loads_is_whole(spark, scratch):
    """Made-up samples: one window, its values landed in two loads."""
    noon = datetime(2026, 3, 2, 12, 0)
    counters = spark.createDataFrame([(1, "cpu", "usage", "average", "percent", "rate", 1)], SCHEMAS["perf_counters"])
    for i, values in enumerate(([10], [20, 60])):
        series = spark.createDataFrame([(noon, "v", "HostSystem", "h", 1, None, 300, noon.replace(minute=5 + 5 * i), values)], SCHEMAS["perf_series"])
        root = f"{scratch}/load{i}"
        series.write.parquet(f"{root}/perf_series.parquet")
        counters.write.parquet(f"{root}/perf_counters.parquet")
        stored = vmware_load.perf_rollup_15m(spark, root, f"{scratch}/store")
    row = stored.first()
    assert stored.count() == 1
    assert (row["sample_count"], row["value_avg"], row["value_first"], row["value_last"]) == (3, 30.0, 10, 60)
