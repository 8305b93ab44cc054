"""Text quality by naive Bayes support vectors.

A text is the set of byte pairs and triples that it holds, hashed into ``FEATURES`` places. Each is scaled by the
log ratio of its counts in good and bad labelled documents, and a linear model with hinge loss is fitted to the
scaled indicators by dual coordinate descent.

The counts cover all labelled documents that are not held out. The linear model is fitted on at most
``FIT_DOCUMENTS`` of them, chosen by a hash of their id: more change its weights little, and so the fit fits in the
driver's memory at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.llm.labels import held_out, training_rows

FEATURES = 1 << 16
FIT_DOCUMENTS = 8_000
THRESHOLD = 0.5
PENALTY = 1.0
MAX_PASSES = 40

_COUNTS_SCHEMA = "feature INT, good BIGINT, bad BIGINT"


@dataclass(frozen=True)
class Model:
    """Count ratios, and the weights of the scaled indicators with an intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: str | None) -> np.ndarray:
    """Sorted places of the byte pairs and triples in a whole text."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    pairs = data[:-1] << 8 | data[1:]
    triples = pairs[:-1] << 8 | data[2:]
    seen = np.zeros(FEATURES, bool)
    for codes, odd in ((pairs, 2654435761), (triples, 2246822519)):
        seen[(codes * np.uint32(odd)) >> np.uint32(16)] = True
    return np.flatnonzero(seen).astype(np.uint16)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
            counts[label.as_py(), features(text.as_py())] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_pydict({"feature": used.astype(np.int32), "good": counts[1, used], "bad": counts[0, used]})


def _dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the hinge loss; each row has unit length, plus a constant 1."""
    weights, intercept = np.zeros(len(scale)), 0.0
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    dual, order = np.zeros(len(rows)), np.random.default_rng(0)
    share = {s: PENALTY * len(signs) / (2 * max(1, int((signs == s).sum()))) for s in (-1.0, 1.0)}
    for _ in range(MAX_PASSES):
        moved = 0.0
        for i in order.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + intercept) - 1
            new = min(max(dual[i] - slope / 2, 0.0), share[sign])
            if step := (new - dual[i]) * sign:
                weights[row] += step * value
                intercept += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, intercept


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that are not held out; without both labels it scores all texts 0.5."""
    rows = training_rows(docs, labels, "quality")
    counts = rows.select("text", "label").mapInArrow(_count_features, _COUNTS_SCHEMA).groupBy("feature").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas()
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    good[counts["feature"]] += counts["good"]
    bad[counts["feature"]] += counts["bad"]
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())

    place = F.arrow_udf(lambda texts: pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary()), "binary")
    at = F.xxhash64("doc_id")
    last = rows.select(at.alias("at")).orderBy("at").limit(FIT_DOCUMENTS).agg(F.max("at")).first()[0]
    fitted = rows.filter(at <= last).select("label", place("text").alias("places")).orderBy("label", "places").collect()
    signs = np.array([2.0 * r["label"] - 1 for r in fitted])
    if len(set(signs)) < 2:
        return Model(ratios, np.zeros(FEATURES), 0.0)
    weights, intercept = _dual_coordinate_descent([np.frombuffer(r["places"], np.uint16) for r in fitted], signs, ratios)
    return Model(ratios, weights, intercept)


def quality(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of a text column; null reads as empty."""
    products, squares = model.weights * model.ratios, model.ratios**2
    shared = SparkSession.active().sparkContext.broadcast((products, squares, model.intercept))

    def score(texts: pa.Array) -> pa.Array:
        products, squares, intercept = shared.value
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = features(text.as_py())
            margins[i] = products[found].sum() / max(np.sqrt(squares[found].sum()), 1e-9) + intercept
        return pa.array(1 / (1 + np.exp(-2 * np.clip(margins, -100, 100))))

    return F.arrow_udf(score, "double")(text)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, and whether it was held out when the model was learned."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
