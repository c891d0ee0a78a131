"""Numeric expressions: NaN handling, the two rounding rules, truncation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def round_half_up(c, digits: int = 1) -> Column:
    """Round the value's shortest decimal text, halves away from zero.

    Spark's ``round`` works on the decimal form of a double, so 29.95 gives
    30.0 and 24.95 gives 25.0.
    """
    return F.round(col_of(c), digits)


def round_exact(c) -> Column:
    """Round the exact binary value to one decimal, exact ties to even.

    This is Python's ``round(x, 1)``: 29.95 is stored as 29.949999..., so it
    gives 29.9, while 0.25 is an exact tie and gives 0.2. ``s = x * 10`` is
    rounded; because ``x * 8`` and ``x * 2`` are exact and the subtractions
    below are exact (Sterbenz), ``err`` is the exact rounding error of ``s``.
    When ``s`` lands on a half, ``err`` tells which side the true product lies
    on; otherwise ``rint`` (ties to even) is already correct. Adding 0.0 turns
    a negative zero into zero.
    """
    x = col_of(c)
    s = x * F.lit(10.0)
    err = x * F.lit(2.0) - (s - x * F.lit(8.0))
    on_half = (s - F.floor(s)) == F.lit(0.5)
    r = (F.when(on_half & (err > 0), F.ceil(s).cast("double"))
         .when(on_half & (err < 0), F.floor(s).cast("double"))
         .otherwise(F.rint(s)))
    return r / F.lit(10.0) + F.lit(0.0)


def truncate_to_int(c) -> Column:
    """Truncate toward zero to INT (70.9 gives 70); out of range gives null."""
    return col_of(c).try_cast("int")
