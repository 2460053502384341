"""Aggregate statistics with NULL instead of errors on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(y: Column, x: Column, scale: int | None = 2) -> Column:
    """Pearson correlation over the pairs where both values are non-NULL.

    NULL when fewer than two pairs exist or either side is constant. Spark's
    ``corr`` raises a division by zero on a constant side under ANSI mode, so
    this divides the co-moment sums with ``try_divide``. Rounded to ``scale``
    places (halves away from zero); adding 0.0 turns -0.0 into 0.0.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when(F.regr_count(y, x) >= 2, r)
    if scale is not None:
        r = F.round(r, scale) + F.lit(0.0)
    return r
