"""From raw documents to a training corpus, in five stages.

Toxic documents go, one document of each group of near copies stays, passages that repeat across documents are cut
out, documents that hold benchmark items go, and the rest is mixed to target weights by source. Each stage is written
as Parquet and read again by the next, so a lost executor costs no more than one stage.

    from corpus_pipeline import run
    corpus = run(spark, "/data/landing")   # reads documents, labels and benchmark under this folder
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.llm import decontamination, mixing, near_duplicates, repeated_passages, toxicity
from rackhouse.session import scratch_path

# Bytes of a passage that may not repeat: somewhat less than fifty words.
PASSAGE_BYTES = 240


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold, by a lexicon learned from the labelled ones."""
    return toxicity.reject_toxic(docs, toxicity.learn(docs, read_table(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that hangs together through 80% of shared five-word shingles."""
    return near_duplicates.keep_one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand in other places too; ``n_chars`` follows the text."""
    cut = repeated_passages.remove_repeats(docs, PASSAGE_BYTES)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a whole window of benchmark words.

    An item shorter than a window, such as a one-word answer, counts only where it stands next to other items.
    """
    found = decontamination.scan(docs, read_table(spark, root, "benchmark"))
    return found.filter(F.col("n_run") < decontamination.WINDOW).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out until each source has its target share."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", reject_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The corpus made from the documents under ``root``; the stages' tables stay in the shared checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage={number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
