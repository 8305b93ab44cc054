"""Dealing documents into shards of near equal size by histogram sort.

Documents are ordered by a key of hexadecimal digits. The boundary between two shards is found by counting: the bytes
of all documents are summed per beginning of the key, the beginning that holds the wanted byte is split by two more
digits, and so on until a boundary lies within ``TOLERANCE`` of its place or next to a single document. Only such sums
are exchanged. When every boundary is known, the documents move once, to the place that they keep.

The key's first digits come from the text and the others from the document. Copies of a text thus share a shard,
unless there are so many of them that a boundary has to cut through.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.session import cut_lineage

SHARDS = 40
# Bytes in the size of a document beside its text.
OVERHEAD = 16
# How far a boundary may lie from its place, as a share of a shard.
TOLERANCE = 0.001
# Digits that each round adds to the beginnings of keys: 256 sums for each boundary that is still open.
DIGITS = 2
TEXT_DIGITS = 6
# Digits of the document's part of the key by which a shard is dealt into pieces that are numbered side by side.
PIECE_DIGITS = 3
# Pieces whose counts travel with the tasks; beyond that they are joined by a shuffle.
BROADCAST_PIECES = 1_000_000


class Sought(NamedTuple):
    """A boundary still to be found: ``offset`` bytes into the documents whose keys begin with ``cell``."""

    boundary: int
    cell: str
    offset: int


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def measured(docs: DataFrame) -> DataFrame:
    """The documents as one struct ``doc``, with size, checksum and the two parts of the key."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.substring(_hex(F.xxhash64(text)), 1, TEXT_DIGITS).alias("copies"),
        _hex(F.xxhash64("doc.doc_id", text)).alias("own"))


def _cells(keyed: DataFrame, sought: list[Sought]) -> DataFrame:
    """Bytes per next longer beginning of the key, within the cells that hold a wanted boundary, and the bytes before it."""
    width = len(sought[0].cell)
    parent, cell = F.substring("key", 1, width), F.substring("key", 1, width + DIGITS)
    within = Window.partitionBy("parent").orderBy("cell")
    return (keyed.filter(parent.isin(sorted({s.cell for s in sought})))
            .groupBy(parent.alias("parent"), cell.alias("cell"))
            .agg(F.sum("size").alias("bytes"), (F.min("key") < F.max("key")).alias("divisible"))
            .withColumn("before", F.sum("bytes").over(within) - F.col("bytes")))


def boundaries(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` keys at which a new shard begins, from ``key`` and ``size`` of every document."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    sought = [Sought(n, "", -(-n * total // shards)) for n in range(1, shards)] if total else []
    found: dict[int, str] = {}
    while sought:
        wanted = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in s._asdict().items()]) for s in sought])
        here = F.filter(wanted, lambda s: (s["cell"] == F.col("parent")) & (s["offset"] > F.col("before"))
                        & (s["offset"] <= F.col("before") + F.col("bytes")))
        # one row per boundary that is still open
        hits = _cells(keyed, sought).select("*", F.explode(here).alias("at")).collect()
        sought = []
        for r in hits:
            left = r["at"]["offset"] - r["before"]
            right = r["bytes"] - left
            if r["divisible"] and min(left, right) > tolerance * total / shards:
                sought.append(Sought(r["at"]["boundary"], r["cell"], left))
            else:  # '~' follows every digit, so that the whole cell stays on the left
                found[r["at"]["boundary"]] = r["cell"] if left <= right else r["cell"] + "~"
    return [found[n] for n in sorted(found)]


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Every document as ``doc`` (a struct of its columns) with size, text_crc32, shard and slot.

    Slots count from 0 without gaps within a shard, and follow no order of the texts. Shards differ by little more
    than their largest documents; with fewer documents than shards some stay empty. A null text counts as empty.
    Rows with the same doc_id and text go together. An empty table gives an empty result. Reruns agree.
    """
    rows = measured(docs)
    keyed = cut_lineage(rows.select("size", "own", F.concat("copies", "own").alias("key")))
    cuts = F.array(*map(F.lit, boundaries(keyed, shards, tolerance))).cast("array<string>")

    def placed(df: DataFrame, key: Column) -> DataFrame:
        return df.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= key))).withColumn(
            "piece", F.substring("own", 1, PIECE_DIGITS))

    counts = placed(keyed, F.col("key")).groupBy("shard", "piece").count()
    earlier = Window.partitionBy("shard").orderBy("piece")
    first = counts.select("shard", "piece", (F.sum("count").over(earlier) - F.col("count")).alias("first"))
    in_piece = Window.partitionBy("shard", "piece").orderBy("own", "doc.doc_id")
    if shards * 16 ** PIECE_DIGITS <= BROADCAST_PIECES:
        first = F.broadcast(first)
    return (placed(rows, F.concat("copies", "own")).join(first, ["shard", "piece"])
            .withColumn("slot", F.col("first") + F.row_number().over(in_piece) - 1)
            .select("doc", "size", "text_crc32", "shard", "slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, in shards of near equal bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sharded(docs).select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
