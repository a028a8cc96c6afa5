"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(value: Column, lower: bool = False) -> Column:
    """Null becomes the empty string; optionally lower-case. Blanks are not trimmed."""
    out = F.coalesce(value, F.lit(""))
    return F.lower(out) if lower else out


def non_empty(value: Column) -> Column:
    """Non-null with at least one character (a lone blank counts as a character)."""
    return value.isNotNull() & (F.length(value) > 0)


def too_long(value: Column, max_chars: int) -> Column:
    """Non-null text longer than ``max_chars`` code points."""
    return value.isNotNull() & (F.char_length(value) > max_chars)
