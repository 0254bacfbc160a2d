"""Outlier scoring, reports and removal over the landed samples.

The interactive cleaners use threshold 1 (per series or whole table); the
packaged, scheduled cleaner uses threshold 2 on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.measures import flag_exceeds
from rollwise.functions.time import hour_of_day, wall_clock
from rollwise.operators import outliers as ops
from rollwise.operators import rollup
from rollwise.operators.joins import materialize
from rollwise.operators.zscore import group_statistics, score_against, scoring, z_column
from rollwise.operators.zscore import zscore_by_series as _zscore_by_series
from rollwise.operators.zscore import zscore_global as _zscore_global
from rollwise.plans.common import log, work_folder
from rollwise.sources import samples as src
from rollwise.sources import staged


def zscore_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sample with its z-score against the whole table."""
    return _zscore_global(src.landed_samples(spark, data_dir))


def zscore_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sample with its z-score against its own server."""
    return _zscore_by_series(src.landed_samples(spark, data_dir))


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL series: rows, non-NULL readings, mean and population
    deviation of the readings."""
    samples = src.landed_samples(spark, data_dir).filter(F.col("series").isNotNull())
    stats = group_statistics(samples, ["series"])
    return stats.select(
        "series",
        F.col("rows").alias("row_count"),
        F.col("values").alias("value_count"),
        "mean",
        "stddev_pop",
    )


def outliers_global(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Landed samples flagged by the whole-table test."""
    return ops.outliers_global(src.landed_samples(spark, data_dir), threshold)


def outliers_by_series(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Landed samples flagged by the per-server test."""
    return ops.outliers_by_series(src.landed_samples(spark, data_dir), threshold)


def outliers_by_series_omit_nulls(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Per-server outliers with NULL readings left out of the statistics."""
    return ops.outliers_by_series(src.landed_samples(spark, data_dir), threshold, nulls="omit")


def count_outliers(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Flagged rows under the whole-table and the per-series test.

    A score depends on a reading's series and value alone, so both tests run on
    the number of rows of each such pair, and the readings are read once.
    """
    samples = src.landed_samples(spark, data_dir)
    pairs, _ = materialize(samples.groupBy("series", "value").agg(F.count(F.lit(1)).alias("rows")))

    def flagged(mode: str, scored: DataFrame) -> DataFrame:
        rows = F.sum(F.when(flag_exceeds("z_score", threshold), F.col("rows")))
        return scored.agg(F.lit(mode).alias("mode"), F.coalesce(rows, F.lit(0)).alias("flagged"))

    named = pairs.where(F.col("series").isNotNull())
    by_series = scoring(group_statistics(named, ["series"], weight="rows"), ["series"])
    overall = scoring(group_statistics(pairs, [], weight="rows"), [])
    return flagged("global", pairs.crossJoin(F.broadcast(overall)).withColumn("z_score", z_column())).unionByName(
        flagged("series", score_against(named, by_series)))


def count_outliers_by_series(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Flagged rows per series under the per-series test, largest first."""
    return ops.count_outliers_by_series(ops.outliers_by_series(src.landed_samples(spark, data_dir), threshold))


def outlier_share_by_series(spark: SparkSession, data_dir: str, threshold: float = 1) -> DataFrame:
    """Per series: rows, flagged rows, rows removed by the keyed delete (flagged
    rows plus rows sharing their keys) and the removed share."""
    keys = ops.summarize_keys(src.landed_samples(spark, data_dir), threshold)
    removed = F.when((F.col("flagged") > 0) & F.col("ts").isNotNull(), F.col("rows")).otherwise(0)
    agg = keys.groupBy("series").agg(
        F.sum("rows").alias("row_count"),
        F.sum("flagged").alias("flagged"),
        F.sum(removed).alias("removed"),
    )
    return agg.withColumn("removed_share", F.col("removed").cast("double") / F.col("row_count"))


def _clean_and_write(
    spark: SparkSession, data_dir: str, scope: str, threshold: float, nulls: str, job: str, work_dir: str | None
) -> DataFrame:
    """Clean, report the flagged rows and write the cleaned samples.

    The reports come from the flagged rows counted per key, which the cleaning
    already checkpointed, rather than from another pass over the readings.
    """
    work = work_folder(spark, job, work_dir)
    cleaning = ops.remove_outliers(src.landed_samples(spark, data_dir), scope, threshold, nulls)
    flagged = cleaning.flagged_count()
    log.info("%s: %d rows flagged at threshold %s", job, flagged, threshold)
    if scope == "series":
        ordered = cleaning.flagged_by_series()
        staged.replace(ordered, f"{work}/flagged_by_series", tag="report")
        log.info("%s: flagged rows of each series are in %s/flagged_by_series", job, work)
    staged.replace(
        spark.createDataFrame([(scope, float(threshold), flagged)], "scope string, threshold double, flagged long"),
        f"{work}/flagged_count",
        tag="report",
    )
    staged.replace(cleaning.cleaned, f"{work}/cleaned_samples", tag="clean")
    return staged.read(spark, f"{work}/cleaned_samples")


def remove_outliers_global(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Whole-table cleaning at threshold 1; writes the cleaned samples and the
    flagged count under ``work_dir``."""
    return _clean_and_write(spark, data_dir, "global", 1, "propagate", "remove_outliers_global", work_dir)


def remove_outliers_global_threshold2(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The packaged cleaner: whole-table cleaning at threshold 2."""
    return _clean_and_write(spark, data_dir, "global", 2, "propagate", "remove_outliers_global_t2", work_dir)


def remove_outliers_global_omit_nulls(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Whole-table cleaning at threshold 1 with NULL readings left out of the
    statistics."""
    return _clean_and_write(spark, data_dir, "global", 1, "omit", "remove_outliers_global_omit", work_dir)


def remove_outliers_by_series(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-series cleaning at threshold 1; writes the cleaned samples, the
    flagged count and the per-series report."""
    return _clean_and_write(spark, data_dir, "series", 1, "propagate", "remove_outliers_by_series", work_dir)


def cleaned_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of what per-series cleaning at threshold 1 leaves."""
    return rollup.rollup_from_keys(ops.cleaned_keys(src.landed_samples(spark, data_dir), by_day=True))


def cleaned_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's typical reading per hour of day once its outliers are
    removed: the flagship question."""
    keys = ops.cleaned_keys(src.landed_samples(spark, data_dir))
    return rollup.hour_of_day_profile(keys.withColumnRenamed("ts", "bucket"))


def server_profile_drift(spark: SparkSession, data_dir: str, tolerance: float = 2) -> DataFrame:
    """Hours of day at which a server's typical reading moved by more than
    ``tolerance`` from the first half of 2024 to the second, after cleaning."""
    cleaned = ops.cleaned_keys(src.landed_samples(spark, data_dir))
    first = (F.col("ts") >= wall_clock("2024-01-01")) & (F.col("ts") < wall_clock("2024-07-01"))
    second = (F.col("ts") >= wall_clock("2024-07-01")) & (F.col("ts") < wall_clock("2025-01-01"))

    def mean(period):
        total, n = (F.sum(F.when(period, F.col(c))) for c in ("total", "n"))
        return F.when(n > 0, total.cast("double") / n)

    profile = cleaned.where(first | second).groupBy(
        "series", hour_of_day("ts").alias("hour_of_day")
    ).agg(mean(first).alias("first_average"), mean(second).alias("second_average"))
    shift = F.col("second_average") - F.col("first_average")
    return profile.withColumn("shift", shift).where(flag_exceeds("shift", tolerance))


def hours_off_profile(spark: SparkSession, data_dir: str, distance: float = 10) -> DataFrame:
    """Clock hours whose mean reading lies more than ``distance`` from the
    server's typical reading at that hour of day."""
    landed = src.landed_samples(spark, data_dir)
    typical = rollup.hour_of_day_profile(ops.cleaned_keys(landed).withColumnRenamed("ts", "bucket"))
    hours = rollup.hourly_rollup(landed).withColumn("hour_of_day", hour_of_day("bucket"))
    compared = hours.join(typical, ["series", "hour_of_day"]).withColumn("off", F.col("average") - F.col("average_value"))
    return compared.where(flag_exceeds("off", distance)).select(
        "series", "bucket", "average", F.col("average_value").alias("typical"), "n")
