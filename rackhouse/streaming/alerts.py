"""Alerts on hosts whose trailing 15-minute reading is too high, kept right as samples stream in.

Readings overlap: one every five minutes, over the fifteen minutes before it. Each sample is stored with the marks
whose reading it counts for, and a micro-batch computes the hours anew that its samples touch. A late sample thus
corrects the readings and alerts that it belongs to, however late it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackhouse.catalog import read_table
from rackhouse.functions.time import ceil_to_slot
from rackhouse.operators import series as S
from rackhouse.session import scratch_path
from rackhouse.sources.store import Store, window_hour
from rackhouse.streaming.common import read_stream, run_until_done

SLIDE, WIDTH = 300, 900
# counter -> metric, divisor, warning and critical limit
LIMITS = {"cpu.usage.average": ("cpu", 100, 75, 90), "mem.usage.average": ("memory", 100, 85, 95),
          "disk.deviceLatency.average": ("disk_latency", 1, 20, 50)}
READING_KEY = ["vcenter_uuid", "host_moid", "metric"]
SAMPLES_SCHEMA = "vcenter_uuid STRING, host_moid STRING, metric STRING, instance STRING, sample_timestamp TIMESTAMP, value DOUBLE, mark TIMESTAMP"


def marked_samples(series: DataFrame, counters: DataFrame) -> DataFrame:
    """Host samples of the watched counters, once for each mark whose trailing window holds them."""
    hosts = S.of_counters(series.filter(F.col("entity_type") == "HostSystem"), counters, list(LIMITS))
    samples = S.with_counter_info(S.expand_series(S.distinct_series(hosts)), S.counter_names(counters)).filter("value >= 0")
    metric, divisor = F.lit(None).cast("string"), F.lit(1)
    for counter, (name, by, *_) in LIMITS.items():
        here = F.col("counter_name") == counter
        metric, divisor = F.when(here, name).otherwise(metric), F.when(here, by).otherwise(divisor)
    first = F.unix_micros(ceil_to_slot(F.col("sample_timestamp"), SLIDE))
    marks = F.sequence(first, first + (WIDTH - SLIDE) * 1_000_000, F.lit(SLIDE * 1_000_000).cast("bigint"))
    return samples.select("vcenter_uuid", F.col("entity_moid").alias("host_moid"), metric.alias("metric"), "instance",
                          "sample_timestamp", (F.col("value") / divisor).alias("value"), F.explode(marks).alias("at")).select(
        "*", F.timestamp_micros("at").alias("mark")).drop("at")


def trailing_readings(marked: DataFrame) -> DataFrame:
    """Per host, metric and mark the mean over the trailing window, the greatest one of several instances."""
    means = marked.groupBy(*READING_KEY, "mark", "instance").agg(F.avg("value").alias("reading"))
    return means.groupBy(*READING_KEY, "mark").agg(F.max("reading").alias("reading"))


def alerts(readings: DataFrame) -> DataFrame:
    """One row per longest run of successive marks whose readings reach the warning limit."""
    limit = lambda i: F.coalesce(*[F.when(F.col("metric") == name, F.lit(float(limits[i]))) for name, _, *limits in LIMITS.values()])
    high = readings.filter(F.col("reading") >= limit(0))
    series = Window.partitionBy(*READING_KEY).orderBy("mark")
    # successive marks lie as far apart as their numbers do
    run = F.unix_seconds("mark") - F.row_number().over(series) * SLIDE
    return (high.withColumn("run", run).groupBy(*READING_KEY, "run").agg(
        F.min("mark").alias("started_at"), F.max("mark").alias("ended_at"), F.max("reading").alias("peak_value"))
        .select(*READING_KEY, "started_at", "ended_at", "peak_value",
                F.when(F.col("peak_value") >= limit(1), "CRITICAL").otherwise("WARNING").alias("severity")))


def run_alert_stream(spark: SparkSession, source_folder: str, counters: DataFrame, out: str, max_files: int | None = None) -> None:
    """Bring the stored readings up to date with the series that have landed since the last run."""
    hour = window_hour(F.col("mark"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, out)
        store.add_new("samples", marked_samples(batch, counters), [*READING_KEY, "instance", "sample_timestamp", "mark"], hour)
        store.follow("readings", ["samples"], hour, lambda hours: trailing_readings(store.read("samples", SAMPLES_SCHEMA, hours)))

    stream = read_stream(spark, source_folder, "perf_series", max_files)
    run_until_done(stream.writeStream.foreachBatch(handle), os.path.join(out, "_checkpoint"))


def stored_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts by all samples so far."""
    return alerts(Store(spark, out).read("readings", "vcenter_uuid STRING, host_moid STRING, metric STRING, mark TIMESTAMP, reading DOUBLE"))


def host_alert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "host-alerts")
    run_alert_stream(spark, root, read_table(spark, root, "perf_counters"), out)
    return stored_alerts(spark, out)


# Reference SQL (DuckDB): the readings of all marks at once, and their runs.
HOST_ALERT_SQL = """
WITH s AS (
    SELECT DISTINCT collection_timestamp, vcenter_uuid, entity_moid, counter_id, coalesce(instance, '') AS instance,
           interval_id, start_time, "values"
    FROM perf_series WHERE entity_type = 'HostSystem'
),
x AS (
    SELECT s.*, unnest("values") AS value, generate_subscripts("values", 1) - 1 AS i FROM s
),
samples AS (
    SELECT vcenter_uuid, entity_moid AS host_moid, instance, value / l.divisor AS value, l.*,
           epoch_us(start_time) + i * interval_id * 1000000 AS t
    FROM x JOIN perf_counters c USING (counter_id)
    JOIN (VALUES ('cpu', 'cpu.usage.average', 100.0, 75, 90), ('memory', 'mem.usage.average', 100.0, 85, 95),
                 ('disk_latency', 'disk.deviceLatency.average', 1.0, 20, 50)) l(metric, counter, divisor, warning, critical)
      ON l.counter = c.group_key || '.' || c.name_key || '.' || c.rollup_type
    WHERE value >= 0
),
marks AS (
    SELECT *, ((t + 299999999) // 300000000 + k) * 300 AS mark FROM samples, range(3) r(k)
),
readings AS (
    SELECT vcenter_uuid, host_moid, metric, mark, max(reading) AS reading, any_value(warning) AS warning, any_value(critical) AS critical
    FROM (SELECT vcenter_uuid, host_moid, metric, mark, instance, avg(value) AS reading, any_value(warning) AS warning,
                 any_value(critical) AS critical FROM marks GROUP BY ALL)
    GROUP BY vcenter_uuid, host_moid, metric, mark
),
high AS (
    SELECT *, mark - 300 * row_number() OVER (PARTITION BY vcenter_uuid, host_moid, metric ORDER BY mark) AS run
    FROM readings WHERE reading >= warning
)
SELECT vcenter_uuid, host_moid, metric, to_timestamp(min(mark)) AS started_at, to_timestamp(max(mark)) AS ended_at,
       max(reading) AS peak_value, CASE WHEN max(reading) >= any_value(critical) THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM high GROUP BY vcenter_uuid, host_moid, metric, run
"""
