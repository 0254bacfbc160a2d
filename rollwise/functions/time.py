"""Wall-clock time helpers.

Sample times are zone-less (``TIMESTAMP_NTZ``).  Spark's ``date_trunc`` turns
such a value into a zoned timestamp first, which moves times that fall in a
daylight-saving gap of the session zone, so the hour bucket is rebuilt from its
wall-clock fields instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: str) -> Column:
    """A zone-less time literal, e.g. ``wall_clock('2024-01-01 01:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def hour_bucket(ts: Column | str) -> Column:
    """Start of the clock hour ``ts`` falls in; NULL stays NULL."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def in_months(ts: Column | str, months: Iterable[tuple[int, int]]) -> Column:
    """Whether ``ts`` lies in one of the (year, month) pairs, as ranges that a
    Parquet scan can skip files by.  Adjacent months make one range."""
    numbers = sorted({12 * year + month - 1 for year, month in months})
    starts = [n for n in numbers if n - 1 not in numbers]
    ends = [n + 1 for n in numbers if n + 1 not in numbers]

    def first_day(n: int) -> Column:
        return wall_clock(f"{n // 12:04d}-{n % 12 + 1:02d}-01")

    t, found = _col(ts), F.lit(False)
    for start, end in zip(starts, ends, strict=True):
        found = found | ((t >= first_day(start)) & (t < first_day(end)))
    return found


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock time."""
    return F.hour(_col(ts))
