"""Repeatable synthetic readings for load tests.

One row per series and tick, both time bounds inclusive.  Each reading comes
from the MD5 digest of ``'seed:series:tick'``: the first eight hex digits give
a uniform draw ``a`` deciding between the band and the full range, the next
eight give ``b`` for the value.  A reading depends only on seed, series and
tick, so the table is the same for any partitioning and any cluster size,
unlike ``rand(seed)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.time import wall_clock

# Defaults of the standard load test: servers 1-3, every 5 minutes of 2024,
# a band reading (30-50) with probability 0.8 and otherwise a 0-100 reading.
DEFAULT_SERIES = (1, 3)
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-12-31 23:59:59"
DEFAULT_STEP = timedelta(minutes=5)
DEFAULT_P = 0.8
DEFAULT_BAND = (30, 50)
DEFAULT_FULL = (0, 100)

ROWS_PER_PARTITION = 4_000_000


def tick_count(start: str, end: str, step: timedelta) -> int:
    """Ticks ``start + k * step <= end`` for k = 0, 1, ..."""
    t0 = datetime.fromisoformat(start)
    t1 = datetime.fromisoformat(end)
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    if t1 < t0:
        return 0
    return (t1 - t0) // step + 1


def generate_time_grid(
    spark: SparkSession,
    series: tuple[int, int] = DEFAULT_SERIES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    step: timedelta = DEFAULT_STEP,
    partitions: int | None = None,
) -> DataFrame:
    """``(series, tick, ts)`` for series ``series[0]..series[1]`` and every tick.

    A single ``range`` split with integer division, so there is no cross join
    and partitions are even whatever the number of series.
    """
    first, last = series
    n_series = max(0, last - first + 1)
    ticks = tick_count(start, end, step)
    total = n_series * ticks
    parts = partitions or max(1, -(-total // ROWS_PER_PARTITION))
    step_us = step // timedelta(microseconds=1)
    ids = spark.range(0, total, 1, parts)
    tick = F.col("id") % F.lit(ticks) if ticks else F.lit(0).cast("long")
    return ids.select(
        (F.lit(first) + F.floor(F.col("id") / F.lit(max(ticks, 1)))).cast("int").alias("series"),
        tick.alias("tick"),
    ).select(
        "series",
        "tick",
        F.timestamp_add("MICROSECOND", F.col("tick") * F.lit(step_us), wall_clock(start)).alias("ts"),
    )


def generate_samples(
    grid: DataFrame,
    seed: int = 42,
    p: float = DEFAULT_P,
    band: tuple[int, int] = DEFAULT_BAND,
    full: tuple[int, int] = DEFAULT_FULL,
) -> DataFrame:
    """Give each grid row a repeatable reading: ``band`` with probability ``p``,
    otherwise ``full``; bounds inclusive."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("series").cast("string"), F.col("tick").cast("string")))
    a = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    b = F.conv(F.substring(digest, 9, 8), 16, 10).cast("long")
    in_band = (a.cast("double") / F.lit(float(2**32))) <= F.lit(float(p))
    value = F.when(in_band, F.lit(band[0]) + b % F.lit(band[1] - band[0] + 1)).otherwise(
        F.lit(full[0]) + b % F.lit(full[1] - full[0] + 1)
    )
    return grid.select("series", "ts", value.cast("int").alias("value"))


def generate_year(spark: SparkSession, seed: int = 42, **grid_options) -> DataFrame:
    """The standard load test: one reading per server every 5 minutes of 2024."""
    return generate_samples(generate_time_grid(spark, **grid_options), seed=seed)
