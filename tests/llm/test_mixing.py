"""Mixing sources: targets against repeated sharing, copies against rates."""

import math

import pytest
from pyspark.sql import functions as F

from rackhouse.llm import mixing

SCHEMA = "doc_id BIGINT, text STRING, source STRING, copies STRING, size STRING"


def shared_out(sizes: dict, weights, share=1.5, most=2.0) -> dict:
    """Repeated sharing, done literally."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, share * sum(sizes.values())
    while len(target) < len(names):
        left = total - sum(target.values())
        open_ones = [s for s in names if s not in target]
        part = {s: left * weight[s] / sum(weight[x] for x in open_ones) for s in open_ones}
        full = [s for s in open_ones if part[s] > most * sizes[s]]
        target |= {s: most * sizes[s] for s in full} if full else part
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 10, "c": 1000, None: 5}, {"a": 0, "b": 7}, {"only": 3}, {"x": 5, "y": 5, "z": 5, "é": 5000, None: 1}])
def test_targets_follow_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source STRING, source_size BIGINT")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    want = shared_out(sizes, mixing.WEIGHTS)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[s], want[s], rel_tol=1e-9, abs_tol=1e-9) for s in want)


def corpus(spark):
    rows = [(i, "word " * (i % 17 + 1), "big" if i % 3 else f"s{i % 5}", "own", None) for i in range(900)]
    return spark.createDataFrame(rows + [(1000, None, None, None, "x"), (1001, "", "big", None, None), rows[1]], SCHEMA)


def test_taken_words_meet_the_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    planned = mixing.with_copies(docs)
    assert planned.count() == docs.count()
    for r in planned.groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= max(17, 0.02 * r["target"])
    assert planned.agg(F.max("copies")).first()[0] <= 2
    assert sorted(map(str, planned.collect())) == sorted(map(str, mixing.with_copies(docs).collect()))


def test_mix_repeats_whole_rows_and_keeps_the_columns(spark):
    docs = corpus(spark)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.with_copies(docs).agg(F.sum("copies")).first()[0]


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
