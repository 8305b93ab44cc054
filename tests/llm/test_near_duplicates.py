"""Near duplicates against the comparison of all pairs. All texts are made up for the test."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rackhouse.llm import near_duplicates
from rackhouse.llm.components import connected_components
from rackhouse.llm.shingles import hashed_shingles

SCHEMA = "doc_id BIGINT, text STRING, key STRING, kept STRING"


def shingles(text):
    words = re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs, similarity=0.8):
    sets = [shingles(t) for _, t in docs]
    links, root = [0] * len(docs), list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]) - 1e-9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                root[max(top(i), top(j))] = min(top(i), top(j))
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, least[top(i)], links[i]) for i, (doc_id, _) in enumerate(docs))


def corpus(n=500):
    rng = random.Random(8)
    say = lambda k: [rng.choice(["été", "A", "b2", "sea", "dog", "Tree", "x"]) + rng.choice("abcdefgh") for _ in range(k)]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "one"), (4, "One!"), (5, "a b c"), (6, "word " * 30_000), (7, "word " * 20_000)]
    passage = say(40)
    while len(docs) < n:
        text = say(rng.randrange(6, 120)) + (passage if rng.random() < 0.4 else [])
        for _ in range(rng.choice([1, 1, 2, 3, 20])):
            copy = list(text)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = say(1)[0]
            docs.append((len(docs) * 7 % 10_007, rng.choice([" ", ", ", "\n"]).join(copy)))
    return docs + docs[20:23]


def test_hashes_stand_for_the_sets():
    texts = [t for _, t in corpus(200)]
    seen = {}
    for first, hashes, bounds in hashed_shingles(pa.array(texts)):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = shingles(texts[first + i])
            assert len(set(hashes[a:b].tolist())) == len(own)
            for h in set(hashes[a:b].tolist()):
                seen.setdefault(h, []).append(own)
    assert all(set.intersection(*sets) for sets in seen.values())


@pytest.mark.parametrize("sizes", [{}, {"BUCKET": 12, "BLOCK": 7}])
def test_classes_and_links_equal_the_comparison_of_all_pairs(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(near_duplicates, name, value)
    docs = corpus()
    found = near_duplicates.document_classes(spark.createDataFrame([(*d, "own", None) for d in docs], SCHEMA))
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found.collect()) == brute(docs)


def test_a_similar_pair_with_few_equal_samples_is_found(spark):
    # eight of ten shingles are shared, but only 15 of the first 32 sampled ones
    shared = " ".join(f"w143723n{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"left {shared}"), (2, f"right {shared}")], "doc_id BIGINT, text STRING")
    assert [(r["class_id"], r["n_links"]) for r in near_duplicates.document_classes(docs).collect()] == [(1, 1)] * 2


def test_one_document_of_each_class_stays(spark):
    docs = corpus()
    table = spark.createDataFrame([(*d, "own", None) for d in docs], SCHEMA)
    kept = near_duplicates.keep_one_of_each_class(table)
    want = {class_id for _, class_id, _ in brute(docs)}
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(want)
    assert near_duplicates.keep_one_of_each_class(table.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "same words here", "", ""), (None, "same words here", "", ""), (None, None, "", "")], SCHEMA)
    assert near_duplicates.keep_one_of_each_class(odd).count() == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(1, 2), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).agg(
        F.count("node"), F.count_distinct("node"), F.sort_array(F.collect_set("root"))).first()
    assert tuple(found) == (61 + 35 + 2, 61 + 35 + 2, [1, 5, 100])
