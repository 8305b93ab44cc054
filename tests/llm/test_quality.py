"""Quality classifier: held-out accuracy, and defined results for odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from rackhouse.llm import quality


def test_features_are_the_pairs_and_triples_of_the_whole_text():
    assert len(quality.features(None)) == len(quality.features("")) == len(quality.features("a")) == 0
    assert len(quality.features("ab")) == 1 and len(quality.features("abc")) == 3
    assert set(quality.features("abc")) < set(quality.features("abc" * 50_000 + "é"))


def test_descent_separates_what_can_be_separated():
    rows = [np.array([0, 2]), np.array([0, 3]), np.array([1, 2]), np.array([1, 3])]
    signs = np.array([1.0, 1.0, -1.0, -1.0])
    weights, intercept = quality._dual_coordinate_descent(rows, signs, np.ones(4))
    assert all(s * (weights[r].sum() / np.sqrt(2) + intercept) > 0.9 for r, s in zip(rows, signs, strict=True))


def test_one_label_only_gives_even_odds(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else "text", "x") for i in range(9)], "doc_id BIGINT, text STRING, score STRING")
    for labels in ([], [(i, 1) for i in range(9)]):
        model = quality.learn(docs, spark.createDataFrame(labels, "doc_id BIGINT, quality INT"))
        assert {r[0] for r in docs.select(quality.quality(F.col("text"), model)).collect()} == {0.5}


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.scored_documents(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.96
