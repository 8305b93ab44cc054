"""Repeated passages against a search for every string. All texts are made up for the test."""

import hashlib
import random
from collections import Counter

import pytest

from rackhouse.llm import repeated_passages
from rackhouse.llm.suffix_merge import common_prefix, front_coded, merged

SCHEMA = "doc_id BIGINT, text STRING, key STRING, spans STRING"


def brute(texts, length):
    """Bytes that are left of each text."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


def corpus(seed, alphabet="abé", size=60):
    rng = random.Random(seed)
    say = lambda n: "".join(rng.choice(alphabet) for _ in range(n))
    passages = [say(rng.randrange(8, 50)) for _ in range(5)]
    texts = [None, "", "a", "a" * 300, "ab" * 100, "xyz" * 2000]
    texts += ["".join(rng.choice([say(rng.randrange(1, 40)), rng.choice(passages)]) for _ in range(rng.randrange(1, 6))) for _ in range(size)]
    return texts + [texts[9], texts[10], texts[10]]


def test_merging_keeps_order_and_shared_prefixes():
    rng = random.Random(1)
    for n in (1, 2, 3, 5, 8, 13):
        runs = [sorted(bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(0, 90))) for _ in range(rng.randrange(0, 30))) for _ in range(n)]
        found = list(merged([front_coded(r) for r in runs]))
        texts = [runs[run][at] for _, run, at in found]
        assert texts == sorted(t for r in runs for t in r)
        assert [s for s, _, _ in found[1:]] == [common_prefix(a, b) for a, b in zip(texts, texts[1:])]
    assert list(merged([])) == []


@pytest.mark.parametrize("seed,length,limits", [(1, 12, {}), (2, 17, {"MERGE_ANCHORS": 50, "COMPARE_ANCHORS": 5}), (3, 30, {"BROADCAST_PLACES": 0, "BROADCAST_TEXTS": 0})])
def test_what_is_left_equals_a_search_for_every_string(spark, monkeypatch, seed, length, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    texts = corpus(seed, "abcdefghij é" if length > 12 else "abcdeé")
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA)
    left = repeated_passages.remove_repeats(docs, length)
    assert left.columns == docs.columns
    got, want = {r["doc_id"]: r["text"] for r in left.collect()}, brute(texts, length)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == (None if t is None else want[i].decode(errors="ignore")), (i, t)


def test_every_reported_column_equals_a_search(spark, scratch):
    """Passages around 400 bytes, the length of the report; a very long text, and ids that are no numbers."""
    rng = random.Random(7)
    say = lambda n: "".join(rng.choice("abcdefghij é") for _ in range(n))
    passages = [say(n) for n in (300, 380, 420, 700)]
    texts = [None, "", say(200_000) + passages[3], passages[0] * 3] + [say(150) + rng.choice(passages) + say(150) for _ in range(25)]
    docs = spark.createDataFrame([(f"a{i}", t) for i, t in enumerate(texts)], "doc_id STRING, text STRING")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.repeated_bytes(spark, scratch).collect()}
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    removed = 0
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if count[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        runs = len([r for r in gone.split(b"\0") if r])
        kept = hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()
        assert rows[f"a{n}"] == (len(d), sum(gone), runs, kept)
        removed += sum(gone)
    assert removed > 5000


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
