"""Generic operators: latest rows, de-duplication, merges, appends, positions, versions, pages."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS
from rackhouse.operators.latest import drop_repeats, last_n_snapshots, latest_per_key, latest_snapshot, split_repeats
from rackhouse.operators.ordering import top_k, with_position
from rackhouse.operators.series import distinct_series
from rackhouse.sources.pages import unwrap_pages
from rackhouse.sources.sinks import VersionedTable, append_new
from tests.conftest import rows_of

T = [datetime(2026, 3, 2, 0, m) for m in range(6)]


def test_latest_per_key_takes_newest_with_its_nulls(spark):
    df = spark.createDataFrame([("a", T[0], "x"), ("a", T[2], None), ("b", T[1], "y")], "k STRING, t TIMESTAMP, v STRING")
    out = {r.k: r for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert out["a"].t == T[2] and out["a"].v is None
    assert out["b"].v == "y"


def test_latest_snapshot_per_group(spark):
    df = spark.createDataFrame([("v1", T[0], 1), ("v1", T[1], 2), ("v1", T[1], 3), ("v2", T[0], 4)],
                               "g STRING, t TIMESTAMP, x INT")
    assert sorted(r.x for r in latest_snapshot(df, "t", ["g"]).collect()) == [2, 3, 4]
    assert sorted(r.x for r in latest_snapshot(df, "t").collect()) == [2, 3]


def test_drop_repeats_keeps_first_and_all_null_key_rows(spark):
    df = spark.createDataFrame([(1, "a", 0), (1, "a", 1), (None, "a", 2), (None, "a", 3), (2, "b", 4)],
                               "k INT, j STRING, pos BIGINT")
    once = drop_repeats(df, ["k", "j"], "pos")
    assert sorted(r.pos for r in once.collect()) == [0, 2, 3, 4]
    assert rows_of(drop_repeats(once, ["k", "j"], "pos")) == rows_of(once)


def test_first_rows_without_repeats_are_not_moved(spark):
    df = spark.range(1000, numPartitions=4).select((F.col("id") % 995).alias("k"), F.col("id").alias("pos"), F.spark_partition_id().alias("was"))
    kept = drop_repeats(df, ["k"], "pos").withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.pos for r in kept) == list(range(995))
    assert all(r.now == r.was for r in kept if r.k >= 5)


def test_distinct_series_moves_only_copies(spark):
    # made-up series; the second half of the copies has no instance
    row = (T[0], "vc", "HostSystem", "h", 1, "", 300, T[0], [1, 2])
    df = spark.createDataFrame([(*row[:4], i, *row[5:]) for i in range(2, 90)] + [row] * 5 + [(*row[:5], None, *row[6:])] * 5, SCHEMAS["perf_series"])
    was = df.withColumn("was", F.spark_partition_id()).select("counter_id", "was").distinct().collect()
    now = distinct_series(df).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.counter_id for r in now) == list(range(1, 90)) and {r.instance for r in now} == {""}
    assert {(r.counter_id, r.was) for r in was if r.counter_id > 1} == {(r.counter_id, r.now) for r in now if r.counter_id > 1}


def test_keys_are_split_by_whether_they_repeat(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k INT, v STRING")
    for most in (10, 0):                                       # few repeated keys, and too many to send to every task
        once, again = split_repeats(df, ["k"], most)
        assert rows_of(once) == [(2, "e")] and sorted(r.v for r in again.collect()) == ["a", "b", "c", "d"]


def test_last_n_snapshots_ranks_distinct_times(spark):
    df = spark.createDataFrame([("n", T[0]), ("n", T[1]), ("n", T[1]), ("n", T[2]), ("m", T[0])],
                               "node STRING, t TIMESTAMP")
    out = last_n_snapshots(df, ["node"], "t", 2)
    assert sorted((r.node, r.t, r.dump_rank) for r in out.collect()) == [
        ("m", T[0], 1), ("n", T[1], 2), ("n", T[1], 2), ("n", T[2], 1)]


def test_append_new_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "2026-03-02"), (2, "2026-03-03")], "k INT, d STRING")
    append_new(df, path, ["k"], ["d"])
    append_new(df, path, ["k"], ["d"])
    assert spark.read.parquet(path).count() == 2


def test_positions_follow_a_total_order_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    out = with_position(df, [F.col("v").desc()])
    got = sorted((r.position, r.v) for r in out.collect())
    assert got == [(i + 1, 999 - i) for i in range(1000)]
    assert [r.v for r in top_k(df, [F.col("v")], 3).orderBy("rank").collect()] == [0, 1, 2]


def test_versioned_table_readers_see_the_newest_complete_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "view"))
    table.write(spark.createDataFrame([(1,)], "x INT"))
    table.write(spark.createDataFrame([(2,), (3,)], "x INT"))
    assert sorted(r.x for r in table.read().collect()) == [2, 3]


def test_pages_unwrap_envelopes_and_quarantine_bad_pages(spark):
    # made-up landed pages for the test: a list envelope, a single-object envelope, a missing
    # envelope, a whole-body document, a failed fetch and a truncated body
    pages = spark.createDataFrame([
        (1, "crm", "accounts", T[0], 0, 200, '{"value": [{"a": 1}, {"a": 2}]}'),
        (2, "netbox", "x", T[0], 0, 200, '{"results": {"id": 7}}'),
        (3, "itsm", "users", T[0], 0, 200, '{"totalCount": 0}'),
        (4, "hmc", "ProcessedMetrics", T[0], 0, 200, '{"systemUtil": {}}'),
        (5, "crm", "accounts", T[0], 0, 503, '{"error": {}}'),
        (6, "crm", "accounts", T[0], 0, 200, '{"value": [{"a": 1}, {"a"'),
    ], "page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, page_no INT, http_status INT, body STRING")
    items, quarantine = unwrap_pages(pages)
    got = sorted((r.page_id, r.item_position, r.item.replace(" ", "")) for r in items.collect())
    assert got == [(1, 0, '{"a":1}'), (1, 1, '{"a":2}'), (2, 0, '{"id":7}'), (4, 0, '{"systemUtil":{}}')]
    assert sorted((r.page_id, r.reason) for r in quarantine.collect()) == [(5, "http_status 503"), (6, "invalid_json")]
