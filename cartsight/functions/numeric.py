"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round like NumPy: scale, round half to even on the binary value, unscale.

    ``round``/``bround`` work on the decimal text, so 1.015 gives 1.02; NumPy
    sees 101.49999... and gives 1.01. This keeps NumPy's answer.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clamped(c: Column, low: float, high: float) -> Column:
    """The value moved into [low, high]; NULL and NaN, which ``greatest`` would turn into a bound, give NULL."""
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d), F.least(F.greatest(d, F.lit(low)), F.lit(high)))


def only_nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; infinity stays."""
    return F.when(~F.isnan(c), c)


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become NULL; other doubles pass through."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).otherwise(d)
