"""Landed record batches: JSON arrays of mixed records, routing by type, combining sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_records(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """JSON array files -> one row per element with the declared schema; malformed input -> rejects.

    Returns (records, rejects); rejects carry the raw text and the file name.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    raw = (spark.read.schema(with_corrupt).option("multiLine", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).json(path)
           .withColumn("_file", F.col("_metadata.file_name")))
    raw = raw.cache()
    bad = F.col(CORRUPT).isNotNull()
    records = raw.filter(~bad).drop(CORRUPT, "_file")
    rejects = raw.filter(bad).select(F.col(CORRUPT).alias("raw"), F.col("_file").alias("file_name"))
    return records, rejects


def route(batch: DataFrame, routes: Sequence[str], column: str = "data_type") -> dict[str, DataFrame]:
    """Split a mixed batch by its type column; rows of other or missing types go to ``unmatched``.

    Every row lands in exactly one output, so routing loses nothing.
    """
    out = {r: batch.filter(F.col(column) == r) for r in routes}
    out["unmatched"] = batch.filter(~F.coalesce(F.col(column).isin(list(routes)), F.lit(False)))
    return out


def combine_sources(batches: Mapping[str, DataFrame], column: str = "source") -> DataFrame:
    """Bag union of several endpoints' batches, each tagged with its source; missing columns are NULL."""
    parts = [df.withColumn(column, F.lit(name)) for name, df in batches.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
