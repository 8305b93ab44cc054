"""Exact search against a full sort of all scores."""

import random

import pytest

from rackhouse.llm import exact_search


def brute(queries, vectors, k):
    out = set()
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_top_scores_equal_a_full_sort(spark, monkeypatch, block_rows):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block_rows)
    rng = random.Random(1)
    vectors = [(i, [rng.randrange(-3, 4) for _ in range(4)]) for i in range(150)] + [(i, [1, 1, 1, 1]) for i in range(150, 220)]
    vectors += [(300, []), (301, [100_000] * 4)]
    table = spark.createDataFrame([*vectors, (400, None), (None, [1, 2, 3, 4])], "id BIGINT, vector ARRAY<BIGINT>")
    got = {tuple(r) for r in exact_search.top_scores(table.filter("id % 10 = 0"), table).collect()}
    assert got == brute({i: v for i, v in vectors if i % 10 == 0}, vectors, 5)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [2]), (2, [3]), (3, [-4])], "id BIGINT, vector ARRAY<BIGINT>")
    got = {tuple(r) for r in exact_search.top_scores(table, table).collect()}
    assert got == {(1, 1, 2, 6), (1, 2, 3, -8), (2, 1, 1, 6), (2, 2, 3, -12), (3, 1, 1, -8), (3, 2, 2, -12)}
    assert exact_search.top_scores(table.limit(1), table.limit(1)).count() == 0
    assert exact_search.top_scores(table.limit(0), table.limit(0)).count() == 0


def test_vectors_with_null_or_infinite_components_are_left_out(spark):
    table = spark.createDataFrame(
        [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, None), (6, [])],
        "id INT, v ARRAY<FLOAT>")
    got = dict(table.select("id", exact_search.whole_numbers(table["v"])).collect())
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
