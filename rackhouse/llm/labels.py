"""Labelled documents, split into those to learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse.operators.series import bounded_broadcast

# Labels up to this number travel with the tasks (some 40 MB); more are joined by a shuffle.
BROADCAST_LABELS = 2_000_000


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids (by a checksum of the id's text) that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of the labelled documents that are not held out.

    Documents whose labels contradict each other, and labels other than 0 and 1, are left out.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1)")
             .filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .filter("label = most").drop("most"))
    return docs.select("doc_id", "text").join(bounded_broadcast(known, BROADCAST_LABELS), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
