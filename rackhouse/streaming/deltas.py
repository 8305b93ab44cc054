"""Streaming SAN port counter deltas with each switch's last poll kept as state.

The state is a small table (the rows of each switch's newest processed poll),
versioned by micro-batch id in the checkpoint folder.  A batch reads the
state written by the batch before it, so a replayed batch computes the same
result.  The batch delta operator does the arithmetic: the state rows are the
"previous poll" of the first new poll.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import SCHEMAS
from rackhouse.plans.san import deltas_since
from rackhouse.session import scratch_path
from rackhouse.sources.sinks import read_if_exists
from rackhouse.streaming.common import batch_folder, read_batches, read_stream, run_until_done, write_batch

OUTPUT_COLUMNS = ["switch_host", "port_index", "collection_timestamp", "elapsed_seconds", "in_octets_delta",
                  "out_octets_delta", "crc_errors_delta"]
OUTPUT_SCHEMA = ("switch_host STRING, port_index INT, collection_timestamp TIMESTAMP, elapsed_seconds BIGINT, "
                 "in_octets_delta BIGINT, out_octets_delta BIGINT, crc_errors_delta BIGINT")


def _state_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """State written by the newest batch before ``batch_id`` (found by listing the state log)."""
    log = read_if_exists(spark, os.path.join(out, "state_log"))
    if log is None:
        return None
    prev = log.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if prev is None:
        return None
    return spark.read.schema(SCHEMAS["san_port_counters"]).parquet(batch_folder(out, "state", prev))


def run_delta_stream(spark: SparkSession, source_folder: str, out: str, max_files: int | None = None) -> None:
    stream = read_stream(spark, source_folder, "san_port_counters", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _state_before(spark, out, batch_id)
        if state is None:
            state = spark.createDataFrame([], SCHEMAS["san_port_counters"])
        for name, rows in deltas_since(batch, state).items():
            write_batch(rows, out, name, batch_id)
        (spark.createDataFrame([(batch_id,)], "batch_id BIGINT").write.mode("append")
         .parquet(os.path.join(out, "state_log")))

    run_until_done(stream.writeStream.foreachBatch(handle), os.path.join(out, "_checkpoint"))


def counter_delta_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "counter-delta-stream")
    run_delta_stream(spark, root, out)
    return read_batches(spark, out, "deltas", OUTPUT_SCHEMA).select(*OUTPUT_COLUMNS)


def _reference_sql() -> str:
    from rackhouse.plans.san import SAN_PORT_DELTA_SQL

    return "SELECT " + ", ".join(OUTPUT_COLUMNS) + " FROM (" + SAN_PORT_DELTA_SQL + ")"


# Reference SQL (DuckDB): on the whole table the stream equals the batch deltas.
COUNTER_DELTA_STREAM_SQL = _reference_sql()
