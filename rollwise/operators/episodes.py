"""Episodes: how long a condition held in a series without a break.

An episode needs a series in time order, but one series may hold a third of all
readings, so a series is never one task.  Readings are dealt out by series and day
and reduced to one row for each time.  Each day finds its own runs in order.  Only
runs at either end of a day can go on in another day; those few rows are put in
order for the whole series and joined up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.session import group_in_place

MEASURES = ("start_ts", "end_ts", "readings", "minimum", "maximum")


def _day_runs(times: DataFrame) -> DataFrame:
    """One row for each day's stretch between two times at which the condition
    fails, numbered from 0 if the day starts with it; ``last`` ends the day.
    Stretches in which it never holds are left out, but for the last."""
    day = Window.partitionBy("series", "day")
    fails = F.when(F.col("holds"), 0).otherwise(1)
    stretches = times.withColumn("stretch", F.sum(fails).over(day.orderBy("ts"))).withColumn(
        "last", F.col("stretch") == F.max("stretch").over(day))
    return stretches.where("holds or last").groupBy("series", "day", "stretch", "last").agg(
        F.min(F.when(F.col("holds"), F.col("ts"))).alias("start_ts"),
        F.max(F.when(F.col("holds"), F.col("ts"))).alias("end_ts"),
        F.count_if("holds").alias("readings"),
        F.min(F.when(F.col("holds"), F.col("minimum"))).alias("minimum"),
        F.max(F.when(F.col("holds"), F.col("maximum"))).alias("maximum"),
    )


def episodes(df: DataFrame, holds: Column) -> DataFrame:
    """The longest runs of successive times of a series at which ``holds`` is true.

    ``df`` has series, ts and value; ``holds`` is true for a time if it is for any
    reading of that time.  Returns series, start_ts, end_ts, readings (distinct
    times), minimum and maximum.  Missing readings do not end a run.  Rows with a
    NULL series, time or value are ignored, and repeated rows change nothing.
    """
    known = df.where("series is not null and ts is not null and value is not null")

    def runs_of(rows: DataFrame) -> DataFrame:
        return _day_runs(rows.groupBy("series", F.to_date("ts").alias("day"), "ts").agg(
            F.max(holds).alias("holds"), F.min("value").alias("minimum"), F.max("value").alias("maximum")
        ))

    runs = group_in_place(known, [F.col("series"), F.to_date("ts")], runs_of, held=2)
    # NULL for the runs to join up; any other run stays with those of its day.
    at_an_end = (F.col("stretch") == 0) | F.col("last")
    runs = runs.withColumn("within", F.when(~at_an_end, F.col("day")))

    # The row before a day's first stretch is the last one of the day before it.
    order = Window.partitionBy("series", "within").orderBy("day", "stretch")
    goes_on = (F.col("stretch") == 0) & (F.lag("readings").over(order) > 0)
    return (
        runs.withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
        .withColumn("episode", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(order))
        .groupBy("series", "within", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("readings").alias("readings"),
            F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        )
        .where("readings > 0").select("series", *MEASURES)
    )
