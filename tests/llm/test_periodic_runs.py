"""Periodic runs: every run of made-up word sequences against a search through all periods."""

import hashlib
import random

import numpy as np
import pytest

from rackhouse.llm import periodic_runs

SCHEMA = "doc_id STRING, text STRING, runs STRING, low STRING, period BIGINT"


def all_runs(words) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, found by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng) -> list[str]:
    words = []
    for _ in range(rng.randrange(1, 9)):
        unit = [f"w{rng.randrange(rng.choice([1, 2, 5, 100]))}" for _ in range(rng.randrange(1, rng.choice([3, 8, 40])))]
        words += (unit * rng.randrange(1, 12))[:rng.randrange(1, 300)]
    return words


def collapse(words, runs) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def joined(fragments) -> list[tuple[int, int, int]]:
    """Runs from fragments, one at a time."""
    stretches = {}
    for period, first, stop in sorted(fragments):
        own = stretches.setdefault(period, [])
        if own and first <= own[-1][1]:
            own[-1][1] = max(stop, own[-1][1])
        else:
            own.append([first, stop])
    runs = [(a, b - a + p, p) for p, own in stretches.items() for a, b in own if b - a + p >= max(6, 4 * p)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("tile_words", [32, 8192])
def test_tiles_of_any_size_hold_every_run(monkeypatch, tile_words):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile_words)
    rng = random.Random(tile_words)
    for _ in range(300):
        words = made_up(rng)
        numbers = np.unique(words, return_inverse=True)[1]
        assert joined(f for t in periodic_runs.tiles(numbers) for f in periodic_runs.solve(t)) == all_runs(words)


def test_runs_and_collapsed_texts_equal_a_search_through_all_periods(spark):
    rng = random.Random(8)
    texts = {f"d{i}": made_up(rng) for i in range(150)}
    docs = spark.createDataFrame([(k, "\n".join(w) + " ", "own", None, 1) for k, w in texts.items()], SCHEMA)
    for r in periodic_runs.collapsed(docs).collect():
        runs = [tuple(x) for x in r["runs"] or []]
        assert runs == all_runs(texts[r["doc_id"]]) and r["text"] == collapse(texts[r["doc_id"]], runs)


def test_a_very_long_text(spark):
    words = ["x"] * 60_000 + ["a", "b", "c"] * 20_000 + [f"w{i}" for i in range(30_000)]
    r = periodic_runs.collapsed(spark.createDataFrame([("long", " ".join(words), None, None, 1)], SCHEMA)).first()
    assert [tuple(x) for x in r["runs"]] == [(0, 60_000, 1), (60_000, 60_000, 3)]
    assert r["text"] == " ".join(["x", "a", "b", "c", *words[120_000:]])


def test_fragments_of_tiles_are_joined(spark, monkeypatch):
    text = "a b c " * 200
    halves = [(1, 2, 3, 0, 300), (1, 2, 3, 300, 597), (1, 2, 5, 0, 4)]
    monkeypatch.setattr(periodic_runs, "_fragments", lambda batches: iter([
        periodic_runs.pa.RecordBatch.from_arrays([periodic_runs.pa.array(c) for c in zip(*halves)], schema=periodic_runs._FRAGMENTS)
        for _ in batches]))
    runs = periodic_runs.text_runs(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")).first()["runs"]
    assert [tuple(r) for r in runs] == [(0, 600, 3)]


def test_digests_of_hand_worked_documents(spark):
    rows = [("a", "go go go go go go stop"), ("a", "go go go go go go stop"), ("b", None), ("c", " \t"), ("d", "x y x y x y x"),
            ("e", "x y x y x y x y 日 日 日 日 日 日"), (None, "one")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    got = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert periodic_runs.run_digests(docs).count() == len(rows)
    assert tuple(got["a"])[1:] == (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("go stop"))
    assert tuple(got["e"])[1:] == (2, 8, 6, 1, 6000, sha("0,8,2\n8,6,1\n"), sha("x y 日"))
    for key, kept in (("b", ""), ("c", ""), ("d", "x y x y x y x"), (None, "one")):
        assert tuple(got[key])[1:] == (0, None, None, None, None, sha(""), sha(kept))
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
