"""Retention of stored tables: what leaves a table is in its archive. All rows are made up for the test."""

import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.operators.series import SAMPLE_KEY
from rackhouse.plans.maintenance import expire_series
from rackhouse.plans.vmware_load import perf_rollups, perf_samples
from rackhouse.sources.store import Store, day
from tests.conftest import rows_of

SCHEMA = "k INT, at TIMESTAMP, v DOUBLE"
START = datetime(2026, 3, 1, 0, 0, 0, 123456)


def test_kept_and_archived_rows_are_those_of_before(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(i, START + timedelta(hours=5 * i), i / 3 if i % 2 else None) for i in range(30)], SCHEMA)
    store = Store(spark, scratch)
    for table in ("a", "b"):
        store.add_new(table, rows, ["k"], day(F.col("at")))
    untouched = {f for f in store.folders("a") if f[-10:] > "2026-03-04"}
    before, cut = rows_of(store.read("a")), START.replace(microsecond=0) + timedelta(days=3, hours=7)
    as_of, times = cut + timedelta(days=90), {"a": "at", "b": "at"}

    with monkeypatch.context() as broken:                     # the run breaks off when all files are written
        broken.setattr(Store, "commit", lambda self, changes: (_ for _ in ()).throw(RuntimeError("made-up failure")))
        with pytest.raises(RuntimeError):
            expire_series(store, times, as_of)
    assert rows_of(Store(spark, scratch).read("a")) == before

    for _ in range(2):                                        # the second run finds nothing
        expire_series(store, times, as_of)
        for table in times:
            kept, archived = rows_of(store.read(table)), rows_of(store.read(f"{table}_archive", SCHEMA))
            assert sorted(kept + archived, key=repr) == before
            assert min(r[1] for r in kept) >= cut > max(r[1] for r in archived)
    assert untouched <= set(store.folders("a")) and len(store.folders("a")) == len(untouched) + 1
    assert glob.glob(f"{scratch}/a_archive/*/*/*.json.gz") and not glob.glob(f"{scratch}/a_archive/*/*/*.json")


def test_series_kept_together_are_grouped_without_another_shuffle(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    samples, apart = (perf_samples(t.perf_series, t.perf_counters, together) for together in (True, False))

    def shuffles(rows):
        return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(samples.dropDuplicates(SAMPLE_KEY)) == shuffles(perf_rollups(samples)) == shuffles(samples)
    assert rows_of(perf_rollups(samples)) == rows_of(perf_rollups(apart))
