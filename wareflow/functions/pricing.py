"""Order-mart column helpers: negative discount amounts and hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text that stands for a null part of a surrogate key, so that (null, 1) and (1, null) differ.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def discounted_amount(price: Column, rate: Column, scale: int = 2) -> Column:
    """The discount of one line as a negative amount: ``-price * rate`` as ``decimal(16, scale)``.

    The rate is a fraction (0.05 is five percent). Rounded half away from zero per line, so
    summing lines sums the rounded amounts.
    """
    return (-(price * rate)).cast(DecimalType(16, scale))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns as text joined by ``-``; nulls become a sentinel."""
    parts = [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(SURROGATE_KEY_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def money(value: Column) -> Column:
    """Cast an amount to ``decimal(12,2)``, rounding half away from zero."""
    return value.cast(DecimalType(12, 2))
