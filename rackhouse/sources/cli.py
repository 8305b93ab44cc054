"""Storage CLI listings: a header line plus CSV lines in one string per (host, command)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackhouse.functions.text import last_value_map

# split on commas that are not inside double quotes
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def parse_cli_tables(listings: DataFrame, output: str = "output") -> DataFrame:
    """One row per data line: ``host_ip, command, line_no, fields`` (column name -> text).

    Empty values become NULL; quotes around a value are removed. Of columns with one name the last one counts.
    """
    lines = listings.select(
        "*", F.filter(F.split(F.regexp_replace(F.col(output), "\r", ""), "\n"), lambda l: F.trim(l) != "")
        .alias("_lines"))
    header = F.split(F.get(F.col("_lines"), 0), ",")
    rows = lines.select(
        *[c for c in listings.columns if c != output], header.alias("_header"),
        F.posexplode(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("line_no", "_line"))
    values = F.transform(F.split(F.col("_line"), _CSV_SPLIT),
                         lambda v: F.nullif(F.regexp_replace(F.trim(v), r'^"(.*)"$', "$1"), F.lit("")))
    size = F.least(F.size("_header"), F.size(values))
    return rows.select(
        *[c for c in listings.columns if c != output], (F.col("line_no") + 1).alias("line_no"),
        last_value_map(F.slice("_header", 1, size), F.slice(values, 1, size)).alias("fields"))


def typed_listing(parsed: DataFrame, command: str, columns: Sequence[tuple[str, str]],
                  keep: Sequence[str] = ("host_ip", "collected_at")) -> DataFrame:
    """Rows of one command with the named fields as typed columns (text that does not parse -> NULL)."""
    rows = parsed.filter(F.col("command") == command)
    return rows.select(*[c for c in keep if c in parsed.columns],
                       *[F.col("fields")[name].try_cast(kind).alias(name) for name, kind in columns])


def pivot_stats(stats: DataFrame, keys: Sequence[str], names: Sequence[str], order: str | None = None) -> DataFrame:
    """``stat_name``/``stat_current`` rows -> one column per known statistic; the last value wins.

    Passing the names avoids the extra job that discovers pivot values.
    """
    order = order or "line_no"
    last = stats.groupBy(*keys, "stat_name").agg(F.max_by("stat_current", order).alias("v"))
    return last.groupBy(*keys).pivot("stat_name", list(names)).agg(F.first("v"))
