"""Late rows of streams: none is lost. All series are made up for the test."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from rackhouse.catalog import SCHEMAS
from rackhouse.streaming import alerts
from tests.conftest import rows_of

START = datetime(2026, 3, 2)


def land(spark, folder, n, *rows):
    """``rows``: hours after the start, host and values."""
    series = [(START + timedelta(hours=h), "v", "HostSystem", host, 1, "", 300, START + timedelta(hours=h), values) for h, host, values in rows]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(series, SCHEMAS["perf_series"]).toArrow(), f"{folder}/perf_series-{n}.parquet")


@pytest.fixture()
def runs(spark, scratch):
    """Three landings: the second holds a repeat, a row of two days before and one whose first sample alone is late."""
    def landings(run):
        land(spark, f"{scratch}/in", 0, (0, "a", [1, 2]), (48, "a", [3]))
        run(f"{scratch}/in", f"{scratch}/out")
        land(spark, f"{scratch}/in", 1, (48, "a", [3]), (1, "b", [4, 5, 6]), (23 + 11 / 12, "c", [7, 8, 9]), (50, "a", [8]))
        run(f"{scratch}/in", f"{scratch}/out")
        land(spark, f"{scratch}/in", 2, (90, "a", [9]))
        run(f"{scratch}/in", f"{scratch}/out")
        return f"{scratch}/in", f"{scratch}/out"

    return landings


def test_late_samples_correct_alerts(spark, scratch):
    """A host's processor is over 90% for 20 minutes; the middle samples come last, and once more."""
    counters = spark.createDataFrame([(1, "cpu", "usage", "average", "percent", "rate", 1)], SCHEMAS["perf_counters"])
    whole = [1000, 9500, 9500, 9500, 9500, 1000, 1000, 1000]
    at = lambda i: i / 12
    land(spark, f"{scratch}/in", 0, (0, "h", whole[:2]), (at(5), "h", whole[5:]), (99, "h", [-1]))
    alerts.run_alert_stream(spark, f"{scratch}/in", counters, f"{scratch}/out")
    assert [r["ended_at"] for r in alerts.stored_alerts(spark, f"{scratch}/out").collect()] == [START + timedelta(minutes=15)]
    land(spark, f"{scratch}/in", 1, (at(2), "h", whole[2:5]), (at(2), "h", whole[2:5]))
    alerts.run_alert_stream(spark, f"{scratch}/in", counters, f"{scratch}/out")
    got = alerts.stored_alerts(spark, f"{scratch}/out")
    means = {i: sum(w) / len(w) / 100 for i in range(10) if (w := whole[max(0, i - 2):i + 1])}
    high = [i for i, m in means.items() if m >= 75]
    assert high == [3, 4] and rows_of(got) == [
        ("v", "h", "cpu", START + timedelta(minutes=15), START + timedelta(minutes=20), 95.0, "CRITICAL")]
