"""Time column helpers. Time of day is kept as integer seconds since midnight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def snapshot_time(ts: Column) -> Column:
    """Floor a timestamp to its UTC minute (the grain of a market snapshot)."""
    return F.date_trunc("minute", ts)


def as_date(ts: Column) -> Column:
    """Calendar date of a timestamp (in the session time zone, UTC for these jobs)."""
    return F.to_date(ts)


def hours_before(ts: Column, hours: int) -> Column:
    """``ts`` minus a whole number of hours."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def shift_hours(start: Column, end: Column, overnight: str = "wrap") -> Column:
    """Length of a shift in hours from its start and end (seconds since midnight).

    ``overnight='signed'`` returns ``(end - start) / 3600`` as is, negative for a shift that
    crosses midnight. ``overnight='wrap'`` treats ``end < start`` as ending the next day.
    Equal start and end give 0 either way.
    """
    diff = end - start
    if overnight == "wrap":
        diff = F.when(end < start, diff + F.lit(SECONDS_PER_DAY)).otherwise(diff)
    elif overnight != "signed":
        raise ValueError(f"overnight must be 'wrap' or 'signed', not {overnight!r}")
    return diff.cast("double") / F.lit(3600.0)


def seconds_to_clock(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:MM:SS`` for display."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(F.pmod(seconds, F.lit(3600)) / 60),
        F.pmod(seconds, F.lit(60)),
    )
