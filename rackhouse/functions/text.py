"""Text helpers for names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_of(cluster_name: Column) -> Column:
    """Site code of a cluster: its name up to the first '-' (the whole name if none)."""
    return F.split_part(cluster_name, F.lit("-"), F.lit(1))


def norm_name(name: Column) -> Column:
    """Customer-name key: lower-case, whitespace runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def normalize_wwpn(wwpn: Column) -> Column:
    """Fabric port names compare without ':' separators and case."""
    return F.lower(F.regexp_replace(wwpn, ":", ""))


def last_value_map(names: Column, values: Column) -> Column:
    """Map from two arrays of one length; of a name that occurs again the last value counts, and NULL names go."""
    last = F.size(names) + 1
    known = F.filter(F.array_distinct(names), lambda n: n.isNotNull())
    return F.map_from_arrays(known, F.transform(known, lambda n: F.get(values, (last - F.array_position(F.reverse(names), n) - 1).cast("int"))))
