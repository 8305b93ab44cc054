"""Latest rows, latest snapshots and de-duplication.

All of these are written as aggregations (``max``/``min`` over a struct whose
leading fields are the ordering), not as windows: an aggregation combines rows
map-side before the shuffle, so a key holding a third of the table does not
land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse.session import cut_lineage


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None, oldest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (``DISTINCT ON ... ORDER BY DESC``).

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic.  With ``oldest`` the least row wins instead.
    """
    payload = [c for c in (columns or df.columns) if c not in keys]
    tail = [c for c in payload if c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in tail]
    picked = (F.min if oldest else F.max)(F.struct(*fields)).alias("_w")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_w._o{order.index(c)}").alias(c) if c in order
                               else F.col(f"_w.{c}") for c in payload])


def latest_snapshot(df: DataFrame, time_col: str, per: Sequence[str] | None = None) -> DataFrame:
    """All rows stamped with the greatest ``time_col``, per group ``per`` (global when None).

    The maxima form a tiny table (one row per group) that adaptive execution
    broadcasts into a semi join; the big side is never shuffled by group, so a
    group holding most rows does not skew a task.
    """
    per = list(per or [])
    newest = df.groupBy(*per).agg(F.max(time_col).alias(time_col))
    return df.join(newest, on=[*per, time_col], how="left_semi").select(*df.columns)


def newest_run(df: DataFrame, time_col: str = "collection_timestamp",
               per: Sequence[str] = ("vcenter_uuid",)) -> DataFrame:
    """``latest_snapshot`` of a stored history that reads little of it.

    The newest time of every group comes from the time column alone.  The
    least of them becomes a constant filter, so that the scan of the other
    columns skips the files and row groups of earlier runs.
    """
    newest = df.groupBy(*per).agg(F.max(F.unix_micros(time_col)).alias("_newest"))
    bound = newest.agg(F.min("_newest")).first()[0]
    recent = df if bound is None else df.filter(F.col(time_col) >= F.timestamp_micros(F.lit(bound)))
    return latest_snapshot(recent, time_col, per)


def split_repeats(df: DataFrame, keys: Sequence[str], max_repeated: int = 8_000_000) -> tuple[DataFrame, DataFrame]:
    """(once, again): rows whose key surely occurs once, and those that have to be compared with others.

    Hashes of the keys are counted first. That takes far less memory and shuffling than grouping whole rows, and where
    few keys repeat, most rows stay where they were read. Different keys of one hash are compared too, so nothing is lost.
    """
    from rackhouse.operators.series import bounded_broadcast

    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    known = bounded_broadcast(repeated, max_repeated)
    return tuple(hashed.join(known, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def drop_repeats(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the first row per key by ``order``; rows with any NULL key part are all kept."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    with_null = df.filter(any_null)
    once, again = split_repeats(df.filter(~any_null), keys)
    first = latest_per_key(again, keys, [order], oldest=True)
    return once.unionByName(first).unionByName(with_null)


def last_n_snapshots(df: DataFrame, keys: Sequence[str], time_col: str, n: int = 2,
                     rank_col: str = "dump_rank") -> DataFrame:
    """Rows whose ``time_col`` is among the ``n`` greatest distinct values per key.

    The distinct times per key are ranked (a small table), then joined back.
    """
    from pyspark.sql import Window

    times = df.select(*keys, time_col).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    ranked = times.withColumn(rank_col, F.dense_rank().over(w).cast("int")).filter(F.col(rank_col) <= n)
    return df.join(ranked, on=[*keys, time_col], how="inner")


def with_ingest_position(df: DataFrame, name: str = "ingest_position") -> DataFrame:
    """Number rows 0.. in the order they were stored: by file name, then row within the file.

    Per-file row counts (one row per file) give each file's offset, so no
    single task ever sees all rows.
    """
    from pyspark.sql import Window

    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    files = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    from rackhouse.operators.series import bounded_broadcast

    return (located.join(bounded_broadcast(offsets, 1_000_000), "_file")
            .withColumn(name, (F.col("_offset") + F.col("_row")).cast("bigint"))
            .drop("_file", "_row", "_offset"))
