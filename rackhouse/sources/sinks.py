"""Warehouse writers: insert-only appends, versioned tables, exports and retention.

Plain Parquet has no transactions, so every writer follows two rules: never
overwrite a path that is being read, and make a replayed batch harmless.
Appends skip rows whose key is already stored; views are written as a new
version and readers switch through a small commit log.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, schema=None, base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet. Partition folders count from ``base`` on."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        if base is not None:
            reader = reader.option("basePath", base)
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Insert-only append, partitioned (normally by a date column)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append only rows whose key is not stored yet; returns the rows that were new.

    The partition columns must be functions of the key (a date of a key
    timestamp), so only the stored partitions the batch touches can hold a
    conflicting key: the stored side is filtered to those partition values,
    which Parquet partition pruning turns into reading a few folders instead of
    the whole table.  A batch covers a handful of dates, so the list of its
    partition partition values is small.  Keys compare NULL-safely, so loading the same
    batch twice adds nothing.
    """
    spark = df.sparkSession
    stored = read_if_exists(spark, path)
    fresh = df.dropDuplicates(list(keys))
    if stored is not None:
        if partition_by:
            touched = fresh.select(*partition_by).distinct().collect()
            cond = F.lit(False)
            for row in touched:
                match = F.lit(True)
                for c in partition_by:
                    match = match & F.col(c).eqNullSafe(F.lit(row[c]))
                cond = cond | match
            stored = stored.filter(cond)
        known = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
        fresh = fresh.join(known, reduce(and_, same), "left_anti")
    # Materialise before writing: the anti join reads the folder being appended to.
    fresh = _stage(fresh)
    append(fresh, path, partition_by)
    return fresh


def _stage(df: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder before writing next to the input."""
    from rackhouse.session import cut_lineage

    return cut_lineage(df, eager=True)


class VersionedTable:
    """A table whose readers always see one complete version.

    ``write`` stores the data under ``<root>/version=<n>`` and only then
    appends ``n`` to ``<root>/_commits``; ``read`` takes the newest committed
    version.  A failed or partial write is never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def current_version(self) -> int | None:
        log = read_if_exists(self.spark, self.log)
        if log is None:
            return None
        row = log.agg(F.max("version")).first()
        return None if row is None else row[0]

    def write(self, df: DataFrame) -> int:
        version = int(time.time() * 1000)
        current = self.current_version()
        if current is not None and version <= current:
            version = current + 1
        df.write.mode("errorifexists").parquet(f"{self.root}/version={version}")
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        (self.spark.createDataFrame([(version, stamp)], "version BIGINT, committed_at TIMESTAMP")
         .coalesce(1).write.mode("append").parquet(self.log))
        return version

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/version={version}")


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines without NULL fields (0, false and '' are kept); times in ISO-8601 UTC."""
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "true")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
     .json(path))


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """CSV report with a header line."""
    df.write.mode("overwrite").option("header", "true").option("sep", sep).csv(path)


def archive_raw(pages: DataFrame, path: str) -> None:
    """Keep landed payloads untouched, with endpoint and fetch time, for replay; a page that is there already isn't added."""
    append_new(pages.withColumn("fetch_date", F.to_date("fetched_at")), path, ["page_id", "fetched_at"], ["fetch_date"])
