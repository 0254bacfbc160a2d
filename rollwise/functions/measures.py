"""Predicates and guarded arithmetic on readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of a healthy reading: 30 to 50, both ends inside.
BAND_LOW = 30
BAND_HIGH = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def out_of_band(value: Column | str, low: float = BAND_LOW, high: float = BAND_HIGH) -> Column:
    """True when the reading lies strictly outside ``[low, high]``.

    NULL readings give NULL, which filters and ``count_if`` treat as false.
    """
    v = _col(value)
    return (v < F.lit(low)) | (v > F.lit(high))


def mean_or_null(total: Column | str, n: Column | str) -> Column:
    """``total / n`` as a double, NULL when ``n`` is 0."""
    t, c = _col(total), _col(n)
    return F.when(c > 0, t.cast("double") / c)


def mean_or_zero(total: Column | str, n: Column | str) -> Column:
    """``total / n`` as a double, 0 when ``n`` is 0 (the additive merge's rule)."""
    t, c = _col(total), _col(n)
    return F.when(c > 0, t.cast("double") / c).otherwise(F.lit(0.0))


def flag_exceeds(z: Column | str, threshold: float) -> Column:
    """True when ``|z|`` rounded to 9 places exceeds ``threshold``.

    Rounding absorbs float noise: two distinct readings always lie exactly one
    deviation from their mean, and must not be flagged at threshold 1.
    A NULL score never flags.
    """
    return F.coalesce(F.round(F.abs(_col(z)), 9) > F.lit(float(threshold)), F.lit(False))
