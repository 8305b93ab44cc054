"""Column-expression helpers shared by the jobs.  All build on Spark built-ins,
so every expression stays inside whole-stage code generation."""

from rackhouse.functions.numeric import exact_percent, round_to, safe_ratio
from rackhouse.functions.text import location_of, norm_name, normalize_wwpn
from rackhouse.functions.time import ceil_to_slot, floor_to_slot, parse_utc

__all__ = [
    "exact_percent", "round_to", "safe_ratio", "location_of", "norm_name", "normalize_wwpn",
    "ceil_to_slot", "floor_to_slot", "parse_utc",
]
