"""Exact decimal money arithmetic.

Python floats would turn decimals into doubles, so constants are Decimal
literals and results are cast to declared widths with ``try_cast``, which
gives NULL instead of an error on overflow whatever the session's ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def money(value: str | Decimal) -> Column:
    """A decimal literal, e.g. ``money('1.05')``."""
    d = Decimal(value)
    return F.lit(d)


def to_money(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Cast to DECIMAL(precision, scale); NULL when the value does not fit."""
    return c.try_cast(T.DecimalType(precision, scale))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round to ``scale`` places with halves away from zero (Spark's ``round``)."""
    return F.round(c, scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def div_round(numerator: Column, denominator: Column, scale: int = 2, num_precision: int = 24,
              den_precision: int = 22) -> Column:
    """round(numerator / denominator, scale), halves away from zero; NULL when
    the denominator is 0 or NULL.

    Both sides are first narrowed to DECIMAL(num_precision, 2) and
    DECIMAL(den_precision, 2) (integers keep scale 0), so Spark keeps at
    least 14 fractional digits in the quotient and the final rounding is
    exact for any realistic money totals.
    """
    num = numerator.try_cast(T.DecimalType(num_precision, 2))
    den = denominator.try_cast(T.DecimalType(den_precision, 2))
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0))), scale)


def percent_round(change: Column, base: Column, scale: int = 2) -> Column:
    """round(change × 100 / base, scale), NULL when base is 0 or NULL."""
    return div_round(change * F.lit(Decimal(100)), base, scale, num_precision=26, den_precision=20)
