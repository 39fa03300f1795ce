"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, on the double itself.

    One explicit formula (sign * floor(|x| * 10^d + 0.5) / 10^d) so that every
    engine computing the same report gets the same doubles.
    """
    x = _col(c)
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NaN would otherwise compare above every number."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL where either side is constant.

    Spark's own ``corr`` divides by zero there, which fails the job.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, safe_div(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


# A plain decimal number: no exponent, no type suffix, no NaN.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_decimal(text: Column) -> Column:
    """The number that a text cell states as a plain decimal, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(num, den)
