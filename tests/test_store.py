"""The store of tables in parts. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from rackhouse.operators.latest import latest_per_key
from rackhouse.sources.store import Store, bucket
from tests.conftest import rows_of

SCHEMA = "day STRING, k INT, v STRING"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_parts_are_added_to_replaced_and_emptied(spark, scratch):
    store, day = Store(spark, scratch), F.col("day")
    assert store.read("t", SCHEMA).count() == 0
    store.add_new("t", rows(spark, ("a", 1, "x"), ("a", 1, "x"), ("b", None, "y")), ["day", "k"], day)
    store.add_new("t", rows(spark, ("a", 1, "x"), ("a", 2, "z"), ("b", None, "y")), ["day", "k"], day)
    assert rows_of(store.read("t")) == [("a", 1, "x"), ("a", 2, "z"), ("b", None, "y")]
    assert rows_of(store.read("t", parts=["b"])) == [("b", None, "y")]
    changes = store.write("t", rows(spark, ("a", 9, "new")), day, ["a", "b"])
    assert store.read("t").count() == 3                       # nothing shows before the commit
    store.commit(changes)
    assert rows_of(store.read("t")) == [("a", 9, "new")]
    store.commit(store.write("t", rows(spark, ("b", 1, "again")), day))
    assert rows_of(store.read("t")) == [("a", 9, "new"), ("b", 1, "again")]
    with pytest.raises(ValueError):
        store.write("t", rows(spark, ("c", 1, "")), day, ["a"])


def test_a_run_that_broke_off_is_caught_up_on(spark, scratch):
    store, day = Store(spark, scratch), F.col("day")
    counted = []

    def count(parts):
        counted.append(parts)
        return store.read("t", SCHEMA, parts).groupBy("day").count()

    store.add_new("t", rows(spark, ("a", 1, "x"), ("b", 1, "x")), ["day", "k"], day)
    assert store.follow("sums", ["t"], day, count) == ["a", "b"]
    store.add_new("t", rows(spark, ("b", 2, "x")), ["day", "k"], day)
    with pytest.raises(RuntimeError):
        store.follow("sums", ["t"], day, lambda parts: (_ for _ in ()).throw(RuntimeError("made-up failure")))
    assert store.follow("sums", ["t"], day, count) == ["b"] and store.follow("sums", ["t"], day, count) == []
    assert rows_of(store.read("sums")) == [("a", 1), ("b", 2)] and counted == [["a", "b"], ["b"]]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    store, part = Store(spark, scratch), bucket(["k"])

    def newest(new, stored):
        return latest_per_key(new if stored is None else stored.unionByName(new), ["k"], ["day"])

    store.merge("t", rows(spark, *[("1", k, "old") for k in range(200)]), part, newest)
    before = set(store.folders("t"))
    store.merge("t", rows(spark, ("2", 7, "new")), part, newest)
    assert len(before) > 50 and len(set(store.folders("t")) - before) == 1
    store.merge("t", rows(spark, ("1", 7, "late")), part, newest)
    stored = {r["k"]: r["v"] for r in store.read("t").collect()}
    assert len(stored) == 200 and stored[7] == "new"
