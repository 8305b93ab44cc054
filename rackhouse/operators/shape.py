"""Lenient typing and reshaping of loosely typed records.

Payload fields arrive as text (numbers, flags and times included).  These
helpers turn them into typed columns: empty text and values that do not parse
become NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rackhouse.functions.time import parse_utc

ANNOTATION = "@OData.Community.Display.V1.FormattedValue"


def text(c: Column, null_words: Sequence[str] = ()) -> Column:
    """'' (and optional words such as 'none') -> NULL."""
    out = F.nullif(c, F.lit(""))
    for w in null_words:
        out = F.when(F.lower(F.trim(out)) == w, F.lit(None).cast("string")).otherwise(out)
    return out


def as_long(c: Column) -> Column:
    t = F.nullif(F.trim(c), F.lit(""))
    return F.coalesce(t.try_cast("bigint"),
                      F.when(t.try_cast("double") == F.floor(t.try_cast("double")),
                             t.try_cast("double").try_cast("bigint")))


def as_int(c: Column) -> Column:
    return as_long(c).try_cast("int")


def as_double(c: Column) -> Column:
    return F.nullif(F.trim(c), F.lit("")).try_cast("double")


def as_bool(c: Column) -> Column:
    """JSON true/false (also as text) -> boolean; anything else -> NULL."""
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def as_time(c: Column) -> Column:
    return parse_utc(c)


def string_schema(fields: Sequence[str]) -> StructType:
    """All fields as text: typing happens afterwards with the helpers above."""
    return StructType([StructField(f, StringType()) for f in fields])


def field(record: str, name: str) -> Column:
    """Field access that tolerates '.', '@' and other characters in the name."""
    return F.col(record).getField(name)


def json_array_text(arr: Column) -> Column:
    """Array of strings -> JSON array text with ', ' between items ('[]' when empty, NULL when absent)."""
    quoted = F.transform(arr, lambda x: F.regexp_extract(F.to_json(F.array(x)), r"^\[(.*)\]$", 1))
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def spread_slots(arr: Column, n: int, prefix: str, pick=lambda x: x) -> list[Column]:
    """First ``n`` items of an array as numbered columns ``prefix_1..prefix_n``, NULL-padded."""
    return [pick(F.get(arr, i)).alias(f"{prefix}_{i + 1}") for i in range(n)]


def conform(df: DataFrame, contract: StructType, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Fit rows to a table contract: missing columns NULL, extras dropped, types cast leniently.

    Returns (accepted, rejected); rows whose key columns are NULL are rejected.
    """
    cols = []
    for f in contract.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    shaped = df.select(*cols)
    bad = F.lit(False)
    for k in keys:
        bad = bad | F.col(k).isNull()
    return shaped.filter(~bad), shaped.filter(bad)


def snake_case(name: str) -> str:
    """camelCase and dashed names -> snake_case."""
    import re

    s = re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).replace("-", "_")
    return s.lower()


def flatten(df: DataFrame, sep: str = "_", snake: bool = True, first_of_arrays: Sequence[str] = ()) -> DataFrame:
    """Nested structs -> ``parent_child`` columns (one ``select`` generated from the schema).

    With ``snake`` names go to snake_case; columns named in ``first_of_arrays``
    (metric arrays) are replaced by their first item.
    """
    from pyspark.sql.types import StructType as _Struct

    cols: list[Column] = []

    def walk(prefix: list[str], dtype, expr: Column) -> None:
        if isinstance(dtype, _Struct):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, expr.getField(f.name))
            return
        name = sep.join(snake_case(p) if snake else p for p in prefix)
        value = F.get(expr, 0) if prefix[-1] in first_of_arrays else expr
        cols.append(value.alias(name))

    for f in df.schema.fields:
        walk([f.name], f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)


def lookback(df: DataFrame, column: str, as_of, span, closed: bool = True) -> DataFrame:
    """Rows whose ``column`` lies within ``span`` before ``as_of`` (>= when closed, > otherwise; <= as_of).

    Written as a plain filter so it reaches the Parquet scan.
    """
    hi = F.lit(as_of).cast("timestamp")
    lo = F.lit(as_of - span).cast("timestamp")
    lower = F.col(column) >= lo if closed else F.col(column) > lo
    return df.filter(lower & (F.col(column) <= hi))


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Several tables as one, each row with its ``table_name``; columns a table lacks are NULL."""
    parts = [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
