"""Time expressions: the recent-activity window and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CUTOFF_MODES = ("exact", "midnight")


def window_cutoff(as_of: Column, days: int = 120, cutoff: str = "exact") -> Column:
    """Start of the recent window.

    ``exact``: ``as_of`` minus ``days`` x 24 hours. ``midnight``: 00:00 of that
    instant's calendar day, as SQL ``DATE_SUB`` on a date gives.
    """
    if cutoff not in CUTOFF_MODES:
        raise ValueError(f"cutoff must be one of {CUTOFF_MODES}, not {cutoff!r}")
    exact = as_of - F.make_dt_interval(F.lit(days))
    if cutoff == "exact":
        return exact
    return F.to_date(exact).cast("timestamp_ntz")


def month_start(col) -> Column:
    """First day of the calendar month, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def micros_between(start, end) -> Column:
    """Microseconds from one zoneless time to another, whatever the session's time zone."""
    gap = F.col(end) - F.col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")
