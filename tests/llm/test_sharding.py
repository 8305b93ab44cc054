"""Sharding: boundaries against a plain running sum, sizes near equal, slots without gaps."""

import random
import zlib

from pyspark.sql import functions as F

from rackhouse.llm import sharding

SCHEMA = "doc_id BIGINT, text STRING, shard STRING, size STRING"


def by_shard(rows):
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    return shards


def test_boundaries_equal_a_running_sum(spark):
    rng = random.Random(3)
    rows = [(f"{rng.getrandbits(88):022x}", rng.choice([16, 40, 300, 9000])) for _ in range(3000)]
    cuts = sharding.boundaries(spark.createDataFrame(rows, "key STRING, size BIGINT"), 7, tolerance=0)
    assert len(cuts) == 6
    total = sum(size for _, size in rows)
    for n, cut in enumerate(cuts, 1):
        below, sums = sum(size for key, size in rows if key < cut), [0]
        for _, size in sorted(rows):
            sums.append(sums[-1] + size)
        assert abs(below - n * total / 7) <= min(abs(s - n * total / 7) for s in sums) + 1


def test_a_third_in_copies_is_cut_and_small_groups_stay_whole(spark):
    rng = random.Random(5)
    texts = ["copy " * 20] * 1500 + ["".join(rng.choices("abcdé ", k=rng.randrange(200))) for _ in range(2800)]
    texts += [t for t in texts[-100:] for _ in range(3)] + [None, "", "long " * 200]
    docs = spark.createDataFrame([(i, t, None, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = sharding.sharded(docs, 8).select("doc.doc_id", "doc.text", "size", "text_crc32", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    shards = by_shard(rows)
    share = sum(r["size"] for r in rows) / 8
    assert sorted(shards) == list(range(8))
    for own in shards.values():
        assert abs(sum(r["size"] for r in own) - share) <= 1016 + 2 * share * sharding.TOLERANCE
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    homes = {}
    for r in rows:
        homes.setdefault(r["text"] or "", set()).add(r["shard"])
    assert len(homes["copy " * 20]) > 1
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_few_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x", None), (1, "a", "x", None), (None, None, None, None)], SCHEMA)
    first = sharding.sharded(docs).select("doc", "shard", "slot")
    assert first.count() == 3 and first.exceptAll(sharding.sharded(docs).select("doc", "shard", "slot")).count() == 0
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard(first.collect()).values())
    assert sharding.sharded(docs.limit(0)).count() == 0
    assert sharding.sharded(docs, 1).agg(F.max("shard")).first()[0] == 0
