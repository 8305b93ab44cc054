"""Exact nearest vectors by inner product, found through score histograms.

Every query is scored against every vector, in blocks. The first passes keep only histograms: they locate the k-th
highest score of each query, first to a wide bin, then to ever narrower ones inside it. The last pass returns the
scores at or above that value, and equal scores are ordered by vector id.

Scores are recomputed in each pass, which costs far less than storing them: what is shuffled per query and block is
never more than k rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.session import cut_lineage

TOP = 5
SCALE = 256
EVERY = 50
BLOCK_ROWS = 2048
BINS = 1 << 12

# Stands for the product of a vector with itself; its negative is a 64-bit number too.
_NO_SCORE = -(2**63) + 1

_BINS_SCHEMA = "query_id BIGINT, bin BIGINT, n BIGINT"
_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(fine, whole)


def _blocks(rows: DataFrame, n_blocks: int, prefix: str) -> DataFrame:
    """The rows in blocks of about ``BLOCK_ROWS``, dealt by a hash of id and vector."""
    names = [c for c in rows.columns if c != "vector"]
    block = F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks)).cast("int")
    members = F.collect_list(F.struct(*names, "vector"))
    return rows.groupBy(block.alias(f"{prefix}_block")).agg(members.alias(f"{prefix}_rows"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled with zeros, which add nothing to a product."""
    offsets, values = vectors.offsets.to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole inner products: through the fast float product where it is exact, else in 64-bit numbers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Query columns, vector ids and the score matrix of each pair of blocks; a vector never meets itself."""
    for batch in batches:
        for i in range(batch.num_rows):
            queries = batch.column("query_rows").slice(i, 1).flatten()
            vectors = batch.column("vector_rows").slice(i, 1).flatten()
            asked = {f.name: queries.field(f.name).to_numpy(zero_copy_only=False)
                     for f in queries.type if f.name != "vector"}
            ids = vectors.field("id").to_numpy(zero_copy_only=False)
            scores = _products(_matrix(queries.field("vector")), _matrix(vectors.field("vector")))
            scores[asked["id"][:, None] == ids[None, :]] = _NO_SCORE
            yield asked, ids, scores


def _bin_counts(k: int, width: int):
    """Counts by bin of ``width`` scores inside each query's range [low, high), only for the block's best k scores.

    A block's lower scores can't be the k-th highest of all, so leaving them out changes no result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, _, scores in _scored(batches):
            best = -np.partition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            low, high = asked["low"][:, None], asked["high"][:, None]
            row, column = np.nonzero((best >= low) & (best < high))
            bins = (best[row, column] - asked["low"][row]) // width
            found, n = np.unique(np.stack([row, bins]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_pydict({"query_id": asked["id"][found[0]], "bin": found[1], "n": n})
    return run


def _at_least(k: int):
    """Scores at or above each query's k-th; of a block's equal ones at most the k with the smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, ids, scores in _scored(batches):
            order = np.argsort(ids, kind="stable")
            ids, scores = ids[order], scores[:, order]
            tied = scores == asked["low"][:, None]
            keep = (scores > asked["low"][:, None]) | (tied & (np.cumsum(tied, axis=1) <= k))
            row, column = np.nonzero(keep & (scores > _NO_SCORE))
            yield pa.RecordBatch.from_pydict(
                {"query_id": asked["id"][row], "vec_id": ids[column], "score": scores[row, column]})
    return run


def top_scores(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The k highest inner products of each query with the other vectors: query_id, rank, vec_id, score.

    Both tables have ``id`` (long, not null) and ``vector`` (array of long); queries are told apart by id, and a
    vector with the query's own id is left out. Rows without a vector take no part. Equal scores go to the smaller
    id. A query with fewer than k others gets all of them; empty tables give an empty result. Products must fit in
    64 bits.
    """
    queries = cut_lineage(queries.filter("id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["id"]))
    vectors = vectors.filter("id IS NOT NULL AND vector IS NOT NULL")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x.cast("double")))
    n_vectors, longest = vectors.agg(F.count("id"), F.max(norm)).first()
    n_queries, longest_query = queries.agg(F.count("id"), F.max(norm)).first()
    query_blocks, vector_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_queries, n_vectors))
    bound = int((longest or 0.0) * (longest_query or 0.0) * 1.001) + 1  # no product is larger
    dealt = cut_lineage(_blocks(vectors, vector_blocks, "vector"))
    dealt = dealt.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def pairs(asked: DataFrame) -> DataFrame:
        return (dealt.join(_blocks(asked, query_blocks, "query"), "query_block")
                .repartition(query_blocks * vector_blocks, "query_block", "vector_block")
                .select("query_rows", "vector_rows"))

    asked = queries.select("id", "vector", F.lit(-bound).alias("low"), F.lit(bound + 1).alias("high"),
                           F.lit(k).cast("bigint").alias("wanted"))
    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        counts = pairs(asked).mapInArrow(_bin_counts(k, width), _BINS_SCHEMA).groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        # the highest bin down to which there are enough scores; with fewer in all, the lowest there is
        reached = counts.withColumn("above", above).join(asked.select(F.col("id").alias("query_id"), "wanted"), "query_id")
        reached = reached.groupBy("query_id").agg(
            F.coalesce(F.max(F.when(F.col("above") >= F.col("wanted"), F.struct("bin", (F.col("above") - F.col("n")).alias("over")))),
                       F.min(F.struct("bin", (F.col("above") - F.col("n")).alias("over")))).alias("at"))
        asked = cut_lineage(asked.join(reached.withColumnRenamed("query_id", "id"), "id").select(
            "id", "vector", (F.col("low") + F.col("at.bin") * width).alias("low"),
            F.least("high", F.col("low") + (F.col("at.bin") + 1) * width).alias("high"),
            (F.col("wanted") - F.col("at.over")).alias("wanted")))
    best = pairs(asked).mapInArrow(_at_least(k), _SCORES_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by whole-number inner product."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_scores(vectors.filter(F.col("id") % EVERY == 0), vectors)
