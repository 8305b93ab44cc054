"""Performance series: expansion into samples, counter naming, rollups and pooling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackhouse.functions.time import ceil_to_slot, floor_to_slot
from rackhouse.operators.latest import split_repeats

SERIES_KEY = ["vcenter_uuid", "entity_moid", "counter_id", "instance"]
SAMPLE_KEY = [*SERIES_KEY, "sample_timestamp"]


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def counter_names(counters: DataFrame) -> DataFrame:
    """Counter catalog as ``counter_id, counter_name (group.name.rollup), unit, in_catalog``."""
    return counters.select(
        "counter_id",
        F.concat_ws(".", "group_key", "name_key", "rollup_type").alias("counter_name"),
        F.col("unit_key").alias("unit"),
        F.lit(True).alias("in_catalog"),
    )


def of_counters(series: DataFrame, counters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Series of the named counters.

    Their ids are looked up in the catalog first (a few per name), so the scan itself filters by id.
    """
    ids = counter_names(counters).filter(F.col("counter_name").isin(list(names))).select("counter_id").collect()
    return series.filter(F.col("counter_id").isin([r.counter_id for r in ids]))


def last_sample() -> Column:
    """Time of a series row's last value."""
    steps = (F.size("values") - 1).cast("bigint") * F.col("interval_id")
    return F.timestamp_micros(F.unix_micros("start_time") + steps * F.lit(1_000_000))


def newest_windows(series: DataFrame, keys: Sequence[str] = ("vcenter_uuid",)) -> DataFrame:
    """Per group the end of the last window that holds a sample, found without expanding the series."""
    return series.filter(F.size("values") > 0).groupBy(*keys).agg(
        ceil_to_slot(F.max(last_sample())).alias("window_end"))


def series_in_windows(series: DataFrame, windows: DataFrame, keys: Sequence[str] = ("vcenter_uuid",),
                      seconds: int = 900, max_windows: int = 1_000_000) -> DataFrame:
    """Series rows that span a sample time in one of their group's windows.

    All samples of those windows are kept; windows beside them may be incomplete.
    """
    wanted = bounded_broadcast(windows.select(*[F.col(k).alias(f"_{k}") for k in keys],
                                              F.col("window_end").alias("_end")).distinct(), max_windows)
    reaches = ((F.size("values") > 0) & (F.col("start_time") <= F.col("_end"))
               & (F.unix_micros(last_sample()) > F.unix_micros("_end") - F.lit(seconds * 1_000_000)))
    same = reduce(and_, [F.col(k) == F.col(f"_{k}") for k in keys])
    return series.join(wanted, same & reaches, "left_semi")


def distinct_series(series: DataFrame) -> DataFrame:
    """Series rows with exact repeats removed and a NULL instance read as ''.

    Only rows that may have a copy are grouped. ``distinct`` combines them before its shuffle, so even a group of copies
    holding a large share of the table reaches the exchange as one row per input partition.
    """
    normalized = series.withColumn("instance", F.coalesce(F.col("instance"), F.lit("")))
    once, again = split_repeats(normalized, normalized.columns)
    return once.unionByName(again.distinct())


def expand_series(series: DataFrame) -> DataFrame:
    """One row per value: value i at ``start_time + i * interval_id`` seconds.

    Empty arrays give no rows; a NULL instance becomes ''.
    """
    exploded = series.select(
        "vcenter_uuid", "entity_type", "entity_moid", "counter_id",
        F.coalesce(F.col("instance"), F.lit("")).alias("instance"),
        "collection_timestamp", "start_time", "interval_id",
        F.posexplode("values").alias("pos", "value"),
    )
    return exploded.select(
        "vcenter_uuid", "entity_type", "entity_moid", "counter_id", "instance",
        F.timestamp_micros(F.unix_micros("start_time")
                           + F.col("pos").cast("bigint") * F.col("interval_id") * F.lit(1_000_000))
        .alias("sample_timestamp"),
        "value", "collection_timestamp",
    )


def with_counter_info(samples: DataFrame, names: DataFrame, max_catalog_rows: int = 100_000) -> DataFrame:
    """Attach ``counter_name`` and ``unit``; unknown ids get ``counter_<id>`` and ``unknown``.

    The catalog is the vCenter counter list (hundreds of rows, independent of
    the data volume); it is broadcast after a size check.
    """
    joined = samples.join(bounded_broadcast(names, max_catalog_rows), "counter_id", "left")
    return (joined
            .withColumn("counter_name", F.coalesce("counter_name",
                                                   F.concat(F.lit("counter_"), F.col("counter_id").cast("string"))))
            .withColumn("unit", F.coalesce("unit", F.lit("unknown")))
            .withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False))))


def with_window(samples: DataFrame, seconds: int = 900) -> DataFrame:
    """Right-closed slots: ``window_end`` = first multiple of ``seconds`` >= the sample time."""
    end = ceil_to_slot(F.col("sample_timestamp"), seconds)
    start = floor_to_slot(F.timestamp_micros(F.unix_micros("sample_timestamp") - F.lit(1)), seconds)
    return samples.withColumn("window_end", end).withColumn("window_start", start)


def rollup_samples(samples: DataFrame, keys: Sequence[str] = SERIES_KEY,
                   extra: Sequence[str] = ("entity_type", "counter_name")) -> DataFrame:
    """Per key and window: count, mean, sample deviation, extremes, first and last value.

    Samples must carry ``window_start``/``window_end`` (see ``with_window``).
    ``extra`` columns depend on the key and ride along as grouping columns,
    which keeps every aggregate buffer fixed-width (hash aggregation).
    """
    return samples.groupBy(*keys, *extra, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("value").alias("value_avg"),
        F.stddev_samp("value").alias("value_stddev"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.min_by("value", "sample_timestamp").alias("value_first"),
        F.max_by("value", "sample_timestamp").alias("value_last"),
    )


def scaled_stats(samples: DataFrame) -> DataFrame:
    """Pool all instances of a catalogued counter per entity and window.

    Average, minimum and maximum are divided by 100 for percent counters
    (stored in hundredths) and left as they are otherwise.
    """
    pooled = samples.filter("in_catalog").groupBy(
        "vcenter_uuid", "entity_moid", "counter_name", "entity_type", "unit",
        "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.avg("value").alias("avg"), F.min("value").alias("min"), F.max("value").alias("max"))
    scale = F.when(F.col("unit") == "percent", F.lit(100.0)).otherwise(F.lit(1.0))
    return pooled.select(
        "vcenter_uuid", "entity_type", "entity_moid", "counter_name", "window_start", "window_end",
        "sample_count",
        (F.col("avg") / scale).alias("stat_avg"),
        (F.col("min").cast("double") / scale).alias("stat_min"),
        (F.col("max").cast("double") / scale).alias("stat_max"),
    )
