"""Positions and ranks over a global order without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackhouse.session import cut_lineage


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1.. in ``order`` (which must be a total order).

    The rows are range-partitioned and sorted; each partition's count gives
    its offset, and a row's position is the offset plus its index in the
    partition.  The sorted rows are checkpointed so both passes see the same
    partitioning.
    """
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sorted_rows = cut_lineage(sorted_rows)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # one row per partition of the sorted data: bounded by the partition count
    return (sorted_rows.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k (each partition keeps only its best ``k``)."""
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(name, F.row_number().over(w).cast("int"))
