"""Continuous ingestion of landed API pages: items routed by source and endpoint, bad pages quarantined."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rackhouse.session import scratch_path
from rackhouse.sources.pages import unwrap_pages
from rackhouse.streaming.common import read_batches, read_stream, run_until_done, write_batch

ITEMS_SCHEMA = ("page_id BIGINT, source STRING, endpoint STRING, fetched_at TIMESTAMP, item_position INT, "
                "item STRING")


def ingest_pages(spark: SparkSession, source_folder: str, out: str, max_files: int | None = None) -> None:
    """Run the ingestion stream until the landed files are processed.

    Each micro-batch writes its items partitioned by source and endpoint (one
    routed table per pair) and its rejected pages to the quarantine, both in
    the batch's own folder; a replayed batch rewrites the same folders.
    """
    pages = read_stream(spark, source_folder, "api_pages", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        items, quarantine = unwrap_pages(batch)
        write_batch(items, out, "items", batch_id, ("source", "endpoint"))
        write_batch(quarantine, out, "quarantine", batch_id)

    run_until_done(pages.writeStream.foreachBatch(handle), os.path.join(out, "_checkpoint"))


def ingested_items(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "items", ITEMS_SCHEMA).select(
        "page_id", "source", "endpoint", "fetched_at", "item_position", "item")


def records_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landed pages under ``root`` and return every routed item row."""
    out = out or scratch_path(spark, "records-stream")
    ingest_pages(spark, root, out)
    return ingested_items(spark, out)


def _reference_sql() -> str:
    from rackhouse.plans.crm import API_ITEMS_SQL

    return API_ITEMS_SQL


# Reference SQL (DuckDB): the stream's final output equals the batch unwrapping of the pages.
RECORDS_STREAM_SQL = _reference_sql()
