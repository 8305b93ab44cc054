"""Stored tables that later loads add to and correct.

A table lies in parts: the hours of a time series, or the buckets of a current-state table. A load writes new files
beside the old ones and then adds one entry per part to a log that all tables share. That entry is the commit: readers
follow the log, so that they see all changes of a load or none, and a load that broke off leaves nothing behind but
unused files. Only the parts that a load touches are written again.

One load at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rackhouse.functions.time import SLOT_SECONDS, floor_to_slot
from rackhouse.operators.latest import latest_per_key, latest_snapshot
from rackhouse.session import cut_lineage
from rackhouse.sources.sinks import read_if_exists

PART = "stored_part"
ARCHIVE = "_archive"
BUCKETS = 64
# Archives hold times to the microsecond.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
LOG_SCHEMA = "commit BIGINT, table STRING, part STRING, replaces BOOLEAN, folder STRING"


class Change(NamedTuple):
    """What a commit does to one part: add the files of ``folder``, or put them in place of all others.

    A part that is replaced without a folder has no rows any more.
    """

    table: str
    part: str
    replaces: bool
    folder: str | None


def window_hour(window_start: Column) -> Column:
    """Part of a time series: the hour in which a 15-minute window starts."""
    return F.date_format(window_start, "yyyy-MM-dd'T'HH")


def sample_hour(time: Column) -> Column:
    """Part of a sample: that of the window which it closes or lies in."""
    return window_hour(floor_to_slot(F.timestamp_micros(F.unix_micros(time) - F.lit(1))))


def run_hour(time: Column) -> Column:
    """Part of a collection run: that of the last full window before it, on which the run reports."""
    return window_hour(F.timestamp_micros(F.unix_micros(floor_to_slot(time)) - F.lit(SLOT_SECONDS * 1_000_000)))


def day(time: Column) -> Column:
    """Part of a time series that is loaded by the day."""
    return F.to_date(time).cast("string")


def bucket(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    """Part of a current-state table: a bucket that follows from the key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


class Store:
    """The tables under ``root`` as they were when the store was opened, and as its own commits leave them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[tuple[int, Change]] | None = None

    def _log(self) -> list[tuple[int, Change]]:
        """Every change since its part was last replaced, read once: a few per part, however many commits there were."""
        if self._commits is None:
            log = read_if_exists(self.spark, f"{self.root}/_commits", LOG_SCHEMA)
            rows = []
            if log is not None:
                replaced = log.filter("replaces").groupBy("table", "part").agg(F.max("commit").alias("since"))
                rows = log.join(replaced, ["table", "part"], "left").filter("since IS NULL OR commit >= since").collect()
            self._commits = [(r["commit"], Change(r["table"], r["part"], r["replaces"], r["folder"])) for r in rows]
        return self._commits

    def changes(self, table: str) -> dict[str, int]:
        """The newest commit of each part."""
        newest: dict[str, int] = {}
        for number, change in self._log():
            if change.table == table:
                newest[change.part] = max(number, newest.get(change.part, 0))
        return newest

    def folders(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """Where the rows of a table lie: what was added to each part since it was last replaced."""
        return sorted(f"{self.root}/{c.folder}/{PART}={c.part}" for _, c in self._log()
                      if c.table == table and c.folder and (parts is None or c.part in parts))

    def read(self, table: str, schema: StructType | str | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of a table, or of some parts. ``schema`` is that of an empty table."""
        folders = self.folders(table, parts)
        if folders and table.endswith(ARCHIVE):
            return self.spark.read.schema(schema).options(**JSON_TIMES).json(folders)
        if folders:
            return self.spark.read.parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"{table} has no rows under {self.root}")
        return self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, part: Column, replaced: Collection[str] | None = None,
              dealt: bool = True) -> list[Change]:
        """Write ``rows`` by part and return the changes to commit.

        Without ``replaced`` the rows are added. Otherwise they take the place of all rows of those parts. Rows are dealt
        out by part first, which makes large files, or else written from where they are, which saves a shuffle.
        """
        folder, rows_by_part = f"{table}/{uuid.uuid4().hex}", rows.withColumn(PART, part)
        if dealt:
            rows_by_part = rows_by_part.hint("rebalance", F.col(PART))
        rows_by_part.write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")
        found = {r[0] for r in written.select(F.col(PART).cast("string")).distinct().collect()} if PART in written.columns else set()
        if replaced is not None and not found <= set(replaced):
            raise ValueError(f"{table}: rows of {sorted(found - set(replaced))} don't belong to the parts that they replace")
        return [Change(table, p, replaced is not None, folder if p in found else None) for p in sorted(found | set(replaced or ()))]

    def _write_part(self, table: str, rows: DataFrame, part: str) -> str:
        """Write rows that all belong to one part, archives as compressed JSON lines. They are neither shuffled nor sorted."""
        folder = f"{table}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}/{PART}={part}"
        if table.endswith(ARCHIVE):
            rows.write.options(**JSON_TIMES, compression="gzip").json(path)
        else:
            rows.write.parquet(path)
        return folder

    def commit(self, changes: list[Change]) -> None:
        """Make the changes visible, all at once."""
        if changes:
            number = max((n for n, _ in self._log()), default=0) + 1
            self.spark.createDataFrame([(number, *c) for c in changes], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{self.root}/_commits")
            gone = {(c.table, c.part) for c in changes if c.replaces}
            self._commits = [(n, c) for n, c in self._log() if (c.table, c.part) not in gone] + [(number, c) for c in changes]

    def together(self, loads: Sequence[Callable[[Store], None]], at_once: int = 3) -> None:
        """Run loads of different tables side by side and commit what they write as one step.

        Every load gets a store of its own that shows what is committed so far. Small tables cost more in waiting than in
        work, so running some at the same time keeps the cluster busy.
        """
        drafts = [_Draft(self) for _ in loads]
        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(lambda load, draft: load(draft), loads, drafts))
        self.commit([change for draft in drafts for change in draft.written])

    def add_new(self, table: str, rows: DataFrame, keys: Sequence[str], part: Column, dealt: bool = True) -> None:
        """Add the rows whose key isn't stored yet. The part must follow from the key; keys compare NULL-safely."""
        rows = rows.dropDuplicates(list(keys))
        if self.changes(table):
            touched = [r[0] for r in rows.select(part).distinct().collect()]
            stored = self.read(table, rows.schema, touched).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
            rows = rows.join(stored, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]), "left_anti")
        self.commit(self.write(table, rows, part, dealt=dealt))

    def merge(self, table: str, rows: DataFrame, part: Column, merged: Callable[[DataFrame, DataFrame | None], DataFrame]) -> None:
        """Merge ``rows`` into a current-state table, rewriting only their buckets.

        ``merged`` makes the new rows from the given ones and from those stored in the same buckets (None at first).
        """
        rows = cut_lineage(rows)
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        if touched:
            stored = self.read(table, parts=touched) if self.folders(table, touched) else None
            self.commit(self.write(table, merged(rows, stored), part, touched))

    def extend(self, table: str, rows: DataFrame, keys: Sequence[str], time: str, part: Column,
               computed: Callable[[DataFrame], DataFrame]) -> None:
        """Add what newly landed ``rows`` give when each is compared with the one before it.

        The last rows of every ``keys``, those at the greatest ``time``, are kept for the next load and committed together
        with the result. Loads must follow each other in time: rows that are no later than those kept change nothing.
        """
        kept = self.read(f"{table}_last", rows.schema)
        since = kept.groupBy(*keys).agg(F.max(time).alias("_since"))
        new = rows.join(since, list(keys), "left").filter(F.col("_since").isNull() | (F.col(time) > F.col("_since")))
        new = cut_lineage(new.select(*rows.columns))
        if not new.isEmpty():
            both = kept.unionByName(new)
            self.commit(self.write(table, computed(both), part)
                        + self.write(f"{table}_last", latest_snapshot(both, time, keys), F.lit("all"), ["all"]))

    def keep_newest(self, table: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> None:
        """Merge ``rows`` into a current-state table: per key the greatest ``order`` wins."""
        self.merge(table, rows, bucket(keys), lambda new, stored: latest_per_key(
            new if stored is None else stored.unionByName(new), keys, order))

    def follow(self, table: str, sources: Sequence[str], part: Column, computed: Callable[[list[str]], DataFrame]) -> list[str]:
        """Compute anew the parts of ``table`` whose sources changed since, and replace them as one step.

        What has to be done follows from the log alone, so the next run catches up on one that broke off.
        """
        done = self.changes(table)
        stale = sorted({p for s in sources for p, at in self.changes(s).items() if at > done.get(p, 0)})
        if stale:
            self.commit(self.write(table, computed(stale), part, stale))
        return stale

    def expire(self, table: str, time: str, cut: datetime, part: Callable[[Column], Column] = day) -> list[Change]:
        """Move the rows before ``cut`` to the table's archive; returns the changes to commit.

        Parts that end before ``cut`` are dropped whole, and only the one that holds it is written again. ``part`` is the
        table's rule for its parts, whose names must sort by time.
        """
        border = F.lit(cut.isoformat(sep=" ")).cast("timestamp")
        last = self.spark.range(1).select(part(border)).first()[0]
        changes = []
        for name in sorted(p for p in self.changes(table) if p <= last and self.folders(table, [p])):
            rows = self.read(table, parts=[name])
            expired, kept = rows.filter(F.col(time) < border), rows.filter(F.coalesce(F.col(time) >= border, F.lit(True)))
            if not expired.isEmpty():
                stays = name == last and not kept.isEmpty()
                changes += [Change(f"{table}{ARCHIVE}", name, False, self._write_part(f"{table}{ARCHIVE}", expired, name)),
                            Change(table, name, True, self._write_part(table, kept, name) if stays else None)]
        return changes


class _Draft(Store):
    """A store whose commits wait for those of others."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._commits = list(store._log())
        self.written: list[Change] = []

    def commit(self, changes: list[Change]) -> None:
        self.written += changes


def keep_newest(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``rows`` into the current-state table at ``path``: per key the greatest ``order`` wins.

    The order columns are stored too, so that reading older rows again changes nothing.
    """
    store = Store(rows.sparkSession, path)
    store.keep_newest("current", rows, keys, order)
    return store.read("current", rows.schema)
