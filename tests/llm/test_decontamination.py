"""Benchmark passages in documents, against a word-by-word search."""

import random
import re

from rackhouse.llm import decontamination

SCHEMA = "doc_id BIGINT, text STRING, spans STRING, n_hit STRING"


def brute(text, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, t in items:
        own = words(t)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def test_scan_equals_word_by_word_search(spark):
    rng = random.Random(5)
    vocabulary = ["été", "A1", "bee", "sea", "Dee", "x"]
    say = lambda n: rng.choice([" ", ", ", "\n", " - "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, say(14)), (2, say(10)), (10, say(4)), (3, "..."), (4, None), (None, say(12)), (1, say(11)), (5, "Bee")]
    passages = [t for _, t in items if t]
    docs = [(i, say(30), "own", None) for i in range(10)]
    docs += [(i, f"{say(rng.randrange(1, 60))}. {rng.choice(passages).upper()} {say(3)}", "own", None) for i in range(10, 50)]
    docs += [(100, None, None, None), (101, "", None, None), (102, "?!", None, None), docs[1]]
    table = spark.createDataFrame(docs, SCHEMA)
    for part_bytes in (1 << 20, 60):
        found = decontamination.scan(table, spark.createDataFrame(items, "item_id BIGINT, text STRING"), part_bytes=part_bytes).collect()
        assert len(found) == len(docs)
        for r in found:
            assert (r["n_words"], r["n_hit"], r["item_ids"]) == brute(r["doc"]["text"], items), r["doc"]


def test_spans_point_into_the_original_text(spark):
    question = "What is the name of the large river that crosses this city?"
    text = "Ärger: \"WHAT is the  name of the large river, that crosses this city\" and more."
    r = decontamination.scan(spark.createDataFrame([(1, text)], "doc_id INT, text STRING"),
                             spark.createDataFrame([(7, question)], "item_id INT, text STRING")).first()
    [span] = r["spans"]
    assert text[span["start"]:span["end"]] == "WHAT is the  name of the large river, that crosses this city"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id INT, text STRING")
    items = spark.createDataFrame([], "item_id INT, text STRING")
    assert decontamination.scan(docs, items).first()["n_hit"] == 0
    assert decontamination.scan(docs.limit(0), items).count() == 0
