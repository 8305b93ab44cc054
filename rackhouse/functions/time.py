"""Time helpers: fixed slots on the epoch and lenient ISO-8601 parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, hours and minutes, seconds, fraction, 'Z' or hours of the offset, minutes of the offset
ISO_TIME = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:[.,](\d{1,6})\d*)?)?"
            r"(?: ?([Zz]|[+-]\d{2})(?::?(\d{2}))?)?)?$")

SLOT_SECONDS = 900  # the 15-minute collection slot


def floor_to_slot(ts: Column, seconds: int = SLOT_SECONDS) -> Column:
    """Start of the slot holding ``ts`` (a multiple of ``seconds`` since the epoch)."""
    width = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def ceil_to_slot(ts: Column, seconds: int = SLOT_SECONDS) -> Column:
    """Smallest multiple of ``seconds`` since the epoch that is >= ``ts`` (right-closed windows)."""
    width = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros + F.pmod(-micros, width))


def parse_utc(text: Column) -> Column:
    """ISO-8601 text with 'Z', an offset, or no zone (read as UTC) -> UTC timestamp.

    Seconds and the time may be absent, a blank may stand for the 'T', offsets may lack the colon or the minutes, and
    digits beyond microseconds are cut. Empty or unparsable text gives NULL instead of an error.
    """
    cleaned = F.trim(text)
    part = [F.regexp_extract(cleaned, ISO_TIME, i) for i in range(7)]
    or_else = lambda value, default: F.coalesce(F.nullif(value, F.lit("")), F.lit(default))
    zone = F.when(part[5].isin("", "Z", "z"), "+00:00").otherwise(F.concat(part[5], F.lit(":"), or_else(part[6], "00")))
    canonical = F.concat(part[1], F.lit("T"), or_else(part[2], "00:00"), F.lit(":"), or_else(part[3], "00"), F.lit("."),
                         or_else(part[4], "0"), zone)
    return F.when(cleaned.rlike(ISO_TIME), canonical.try_cast("timestamp"))
