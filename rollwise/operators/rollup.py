"""Hourly rollups and hour-of-day profiles.

The rollup groups existing rows only (no gap filling) by series and clock-hour
bucket.  ``n`` counts non-NULL readings, so an all-NULL bucket has ``n`` 0 and
NULL measures.  Partial aggregation runs before the shuffle, so the exchange
carries at most one row per bucket and task however skewed the series are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.measures import mean_or_null, out_of_band
from rollwise.functions.time import hour_bucket, hour_of_day
from rollwise.sources.samples import ROLLUP_COLUMNS

# Output names of the configured hourly-table layout, in column order.
CONFIGURED_ROLLUP_NAMES = {
    "series": "Server",
    "bucket": "Time",
    "minimum": "Minimum",
    "maximum": "Maximum",
    "average": "Average",
    "total": "Total",
    "n": "Count",
}


def hourly_rollup(samples: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Minimum, maximum, average, total and count per series and clock hour.

    Rows with a NULL series or time are left out.  Totals keep Spark's sum
    type: 64-bit for integer readings, decimal for decimal ones.  ``names``
    renames output columns, e.g. ``CONFIGURED_ROLLUP_NAMES``.
    """
    rows = samples.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy("series", hour_bucket("ts").alias("bucket")).agg(
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.sum("value").alias("total"),
        F.count("value").alias("n"),
    )
    out = agg.withColumn("average", mean_or_null("total", "n")).select(*ROLLUP_COLUMNS)
    if names:
        out = out.withColumnsRenamed(names)
    return out


def rollup_from_keys(keys: DataFrame) -> DataFrame:
    """The hourly rollup from measures per series and time (``series, ts,
    minimum, maximum, total, n``) instead of single readings.

    Keys that lie together by series and ``day`` are grouped where they are.  The
    bucket's start is worked out once for each bucket, not for each key.
    """
    day = F.col("day") if "day" in keys.columns else F.to_date("ts").alias("day")
    agg = keys.groupBy("series", day, hour_of_day("ts").alias("hour")).agg(
        F.min("ts").alias("ts"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
    )
    buckets = agg.withColumn("bucket", hour_bucket("ts")).withColumn("average", mean_or_null("total", "n"))
    return buckets.select(*ROLLUP_COLUMNS)


def hour_of_day_profile(rollup: DataFrame) -> DataFrame:
    """Count-weighted mean per series and hour of day across all buckets.

    ``SUM(total) / SUM(n)``: never a mean of hourly means, which would weigh a
    thin bucket like a full one.  NULL when the summed count is 0 or every
    total is NULL.
    """
    agg = rollup.groupBy("series", hour_of_day("bucket").alias("hour_of_day")).agg(
        F.sum("total").alias("_total"), F.sum("n").alias("_n")
    )
    return agg.select(
        F.col("hour_of_day"),
        mean_or_null("_total", "_n").alias("average_value"),
        F.col("series"),
    )


def profile_from_samples(samples: DataFrame) -> DataFrame:
    """The hour-of-day profile computed straight from samples in one aggregate.

    Equal to ``hour_of_day_profile(hourly_rollup(samples))``, without the
    intermediate per-bucket shuffle.
    """
    rows = samples.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy("series", hour_of_day("ts").alias("hour_of_day")).agg(
        F.sum("value").alias("_total"), F.count("value").alias("_n")
    )
    return agg.select(
        F.col("hour_of_day"),
        mean_or_null("_total", "_n").alias("average_value"),
        F.col("series"),
    )


def out_of_band_hourly_counts(samples: DataFrame, low: float = 30, high: float = 50) -> DataFrame:
    """Per series and clock hour: readings (``n``) and readings outside the band."""
    rows = samples.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("series", hour_bucket("ts").alias("bucket")).agg(
        F.count("value").alias("n"),
        F.count_if(out_of_band("value", low, high)).alias("out_of_band"),
    )
