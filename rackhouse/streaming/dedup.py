"""Streaming removal of repeated performance series rows caused by overlapping polls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.session import scratch_path
from rackhouse.streaming.common import read_stream, run_until_done
from rackhouse.streaming.lateness import LATE_AFTER_HOURS, set_late_aside, timely_stream

DEDUP_KEY = ["collection_timestamp", "vcenter_uuid", "entity_moid", "counter_id", "instance"]
OUTPUT_COLUMNS = ["collection_timestamp", "vcenter_uuid", "entity_moid", "counter_id", "instance", "start_time",
                  "values"]


def dedup_series(series: DataFrame, delay: str = f"{LATE_AFTER_HOURS} hours") -> DataFrame:
    """One row per key within ``delay``; rows with a NULL key part bypass de-duplication."""
    marked = series.withWatermark("collection_timestamp", delay)
    has_null = F.lit(False)
    for k in DEDUP_KEY:
        has_null = has_null | F.col(k).isNull()
    keyed = marked.filter(~has_null).dropDuplicatesWithinWatermark(DEDUP_KEY)
    return keyed.unionByName(marked.filter(has_null)).select(*OUTPUT_COLUMNS)


def run_dedup_stream(spark: SparkSession, source_folder: str, out: str, max_files: int | None = None) -> None:
    """Append rows that weren't there before to ``out/series``; those too late to tell are kept in ``out/late``."""
    series = read_stream(spark, source_folder, "perf_series", max_files)
    set_late_aside(series, "collection_timestamp", out)
    writer = dedup_series(timely_stream(spark, out, series.schema)).writeStream.format("parquet").outputMode("append").option(
        "path", os.path.join(out, "series"))
    run_until_done(writer, os.path.join(out, "_checkpoint"))


def sample_dedup_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "sample-dedup-stream")
    run_dedup_stream(spark, root, out)
    return spark.read.parquet(os.path.join(out, "series"))


# Reference SQL (DuckDB): one row per complete key, every row with a NULL key part.
SAMPLE_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (collection_timestamp, vcenter_uuid, entity_moid, counter_id, instance)
       collection_timestamp, vcenter_uuid, entity_moid, counter_id, instance, start_time, "values"
FROM perf_series
WHERE collection_timestamp IS NOT NULL AND vcenter_uuid IS NOT NULL AND entity_moid IS NOT NULL
  AND counter_id IS NOT NULL AND instance IS NOT NULL
UNION ALL
SELECT collection_timestamp, vcenter_uuid, entity_moid, counter_id, instance, start_time, "values"
FROM perf_series
WHERE collection_timestamp IS NULL OR vcenter_uuid IS NULL OR entity_moid IS NULL OR counter_id IS NULL
   OR instance IS NULL
"""
