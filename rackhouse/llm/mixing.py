"""Mixing document sources to target weights.

Each source gets a share of the wanted corpus size in proportion to its weight, but never more than
``max_repeats`` times what it holds; what a full source cannot take goes to the others by weight. A source's
repetition rate is its target over its size. Every document is then emitted ``floor(rate)`` times, plus once more
when a hash of the document falls below the fraction that is left.

The draws are seeded by the document itself, so a rerun takes the same documents. For each source the seed that
brings its taken words closest to the target is used, out of ``SEEDS`` seeds compared in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.operators.series import bounded_broadcast
from rackhouse.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
CORPUS_SHARE = 1.5
MAX_REPEATS = 2.0
SEEDS = 32
# Rows of the plan (one per source) up to which it travels with the tasks instead of shuffling the documents.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, corpus_share: float = CORPUS_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size per source, from one row ``(source, source_size)`` per source.

    Weights go to the sources in code point order, null last, and repeat. The shares are those of repeated
    sharing: sources are ordered by the share at which they are full, so running sums give the level at which the
    others stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(corpus_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", left / sharing)
            .withColumn("target", F.coalesce(F.least("most", level * F.col("weight")), F.col("most")))
            .select("source", "source_size", "target"))


def _draw(seed: Column) -> Column:
    """A number from 0 to 1 that follows from the document's digest and the seed."""
    return F.shiftrightunsigned(F.xxhash64("digest", seed), 11) / F.lit(float(1 << 53))


def _copies(seed: Column) -> Column:
    return F.floor("rate") + (_draw(seed) < F.col("rate") - F.floor("rate")).cast("bigint")


def _measured(docs: DataFrame) -> DataFrame:
    """The documents as one struct, with what the mix needs to know of each."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"),
        F.xxhash64("doc.doc_id", "doc.text").alias("digest"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, corpus_share: float = CORPUS_SHARE,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Rate, target and seed per source of ``docs`` (doc_id, text, source)."""
    sized = cut_lineage(_measured(docs).select("source", "size", "digest"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, corpus_share, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
        .otherwise(F.lit(0.0)))
    targets = cut_lineage(targets)
    taken = _with_plan(sized, targets).groupBy("source").agg(
        F.first("target").alias("target"),
        F.array(*[F.sum(F.col("size") * _copies(F.lit(k))) for k in range(SEEDS)]).alias("taken"))
    misses = F.transform("taken", lambda words, k: F.struct(F.abs(words - F.col("target")).alias("miss"), k.alias("seed")))
    seeds = taken.select(F.col("source").alias("seeded"), F.array_min(misses)["seed"].alias("seed"))
    return targets.join(seeds, F.col("source").eqNullSafe(F.col("seeded"))).drop("seeded")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row with its source's plan; the plan has a row per source and is sent along only while it is small."""
    plan = plan.withColumnRenamed("source", "planned")
    return rows.join(bounded_broadcast(plan, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def with_copies(docs: DataFrame, **options) -> DataFrame:
    """Every document as ``doc`` (a struct of its columns) with size, source_size, target and copies.

    Documents without words, and all documents of a source without words, have whatever copies the draw gives
    them; they take no words. Repeated rows draw alike. An empty table gives an empty result.
    """
    plan = cut_lineage(plan_mix(docs, **options))
    return _with_plan(_measured(docs), plan).select(
        "doc", "size", "source_size", "target", _copies(F.col("seed")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as its source's rate says."""
    return (with_copies(docs, **options).filter("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy")).select("doc.*"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
