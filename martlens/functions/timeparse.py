"""Timestamp parsing and whole-day durations.

Each text is parsed on its own: ``YYYY-MM-DD`` (midnight) or
``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds, as a zone-less
timestamp. Anything else, and impossible dates such as 30 February, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_FORM = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
_DAY_US = 86_400_000_000


def parse_timestamp(s: Column, fmt: str | None = None) -> Column:
    """Text to ``timestamp_ntz``; NULL for any other form or an impossible date.

    With ``fmt`` the text must match that datetime pattern instead."""
    if fmt is not None:
        return F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(_ISO_FORM), s.try_cast("timestamp_ntz"))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days of 86,400 s from ``start`` to ``end``, floored (two hours across
    midnight is 0, one hour early is -1); NULL when either side is NULL."""
    us = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(_DAY_US)
    return ((us - F.pmod(us, day)) / day).cast("bigint")
