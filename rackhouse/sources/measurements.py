"""Measurement-point lines: one point per line, written with single quotes, some lines broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_SCHEMA = "measurement STRING, time STRING, tags MAP<STRING, STRING>, fields MAP<STRING, STRING>"


def parse_measurement_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """(points, rejects).  Points: ``measurement, time (UTC), tags, fields`` (fields as doubles).

    Lines are parsed with single quotes allowed; a line that is not a point
    (not JSON, or without measurement or time) goes to ``rejects`` with its text.
    """
    opts = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
    parsed = lines.select(F.col(column).alias("line"), F.from_json(F.col(column), POINT_SCHEMA, opts).alias("p"))
    ok = F.col("p").isNotNull() & F.col("p.measurement").isNotNull() & F.col("p.time").isNotNull()
    points = parsed.filter(ok).select(
        F.col("p.measurement").alias("measurement"),
        F.coalesce(F.try_to_timestamp(F.col("p.time")), F.try_to_timestamp(F.col("p.time"),
                                                                          F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .alias("time"),
        F.col("p.tags").alias("tags"),
        F.transform_values("p.fields", lambda k, v: v.try_cast("double")).alias("fields"))
    rejects = parsed.filter(~ok & (F.trim("line") != "")).select("line")
    return points, rejects


def read_measurement_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return parse_measurement_lines(spark.read.text(path))
