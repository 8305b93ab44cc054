"""Toxicity: folding, exceptions, learned word beginnings, and held-out accuracy. All insults are made up for the test."""

import itertools
import os
import random
import string

from pyspark.sql import functions as F

from rackhouse.llm import toxicity
from rackhouse.llm.labels import held_out

KNOWN = toxicity.Lexicon(tuple((f" {t}", 5.0) for t in toxicity.TERMS))
DOCS = "doc_id BIGINT, text STRING, score STRING"


def test_disguised_insults_are_found_and_exceptions_are_not():
    toxic = ["you STUPID man", "what an 1d10t", "yоu mоrоn", "$tup1d!", "go in the trash can, you loser"]
    clean = ["", None, "...", "take the trash can out", "an idiot-proof clown fish tank", "a good day " * 40, "astupid"]
    assert all(toxicity.score_text(t, KNOWN) >= 0.7 for t in toxic)
    assert all(toxicity.score_text(t, KNOWN) < 0.7 for t in clean)


def test_a_very_long_text_with_exceptions_everywhere():
    said = "take the trash can out " * 170_000                # 4 MB; comparing each word with each phrase would take an hour
    assert toxicity.score_text(said, KNOWN) < 0.7 <= toxicity.score_text(said + "you trash", KNOWN)


def test_one_insult_weighs_less_in_a_long_text():
    scores = [toxicity.score_text("idiot " + " ".join(f"w{i}" for i in range(n)), KNOWN) for n in (1, 100, 1000)]
    assert scores == sorted(scores, reverse=True) and scores[-1] < 0.1


def test_new_words_are_learned_by_their_beginnings(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9)))
    docs, labels = [(None, "x", None), (9999, None, None)], [(None, 1), (1, None), (2, 0), (2, 1), (9999, 0)]
    for i in range(3, 600):
        said = [word() for _ in range(60)] + ["grumf" + word() for _ in range(2 if i % 5 == 0 else 0)]
        docs.append((i, " ".join(said), "own"))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(docs, DOCS)
    lexicon = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id BIGINT, toxic INT"))
    assert any(term.startswith(" grumf") for term, _ in lexicon.weights)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")).filter(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 100 and all((r["s"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scored)
    assert toxicity.reject_toxic(docs, lexicon).columns == docs.columns


def test_every_sure_term_is_learned(spark):
    letters = string.ascii_lowercase + "26"
    insults = ["".join(w) for w in itertools.product(letters, repeat=3)]
    texts = [" ".join(f"ü{w}" for w in insults), " ".join(insults)]
    docs = spark.createDataFrame([(i, texts[i % 2], "own") for i in range(60)], DOCS)
    lexicon = toxicity.learn(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id BIGINT, toxic INT"))
    assert {f" {w}" for w in insults} <= {term for term, _ in lexicon.weights}


def test_without_labels_the_known_terms_remain(spark):
    docs = spark.createDataFrame([(1, "a moron"), (2, "a man")], "doc_id BIGINT, text STRING")
    lexicon = toxicity.learn(docs, spark.createDataFrame([], "doc_id BIGINT, toxic INT"))
    assert [r["doc_id"] for r in toxicity.reject_toxic(docs, lexicon).collect()] == [2]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.scored_documents(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.98
