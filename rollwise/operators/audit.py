"""Slices, counts and data-quality reports over samples and rollups.

Reports aggregate with partial aggregation before their shuffle, except where
nearly every row has a key of its own (``duplicate_sample_keys``,
``data_quality_counts``); multi-level
reports (distinct rows, then distinct keys, then series) chain aggregates so
that a hot series or key is combined inside each task before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.measures import out_of_band
from rollwise.functions.time import wall_clock
from rollwise.operators.joins import join_derived
from rollwise.session import group_in_place, task_count
from rollwise.sources.samples import ROLLUP_COLUMNS

SAMPLE_KEY = ["series", "ts"]
ROLLUP_KEY = ["series", "bucket"]
# Tasks that share the copies of one key.
HOT_KEY_PARTS = 16


# Slices ---------------------------------------------------------------------

def filter_series(df: DataFrame, key) -> DataFrame:
    """Rows of one series (NULL series never match)."""
    return df.filter(F.col("series") == F.lit(key))


def filter_out_of_band(df: DataFrame, low: float = 30, high: float = 50) -> DataFrame:
    """Rows whose reading lies strictly outside ``[low, high]``."""
    return df.filter(out_of_band("value", low, high))


def filter_before(df: DataFrame, key, end: str) -> DataFrame:
    """Rows of one series strictly before the wall-clock time ``end``."""
    return filter_series(df, key).filter(F.col("ts") < wall_clock(end))


def filter_time_range(df: DataFrame, key, start: str, end: str) -> DataFrame:
    """Rows of one series with ``start <= ts <= end`` (wall clock)."""
    return filter_series(df, key).filter(F.col("ts").between(wall_clock(start), wall_clock(end)))


def lookup_bucket(rollup: DataFrame, key, bucket: str) -> DataFrame:
    """Total and count of one stored bucket: zero or one row."""
    return rollup.filter(
        (F.col("series") == F.lit(key)) & (F.col("bucket") == wall_clock(bucket))
    ).select("total", "n")


def preview_rollup(rollup: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` buckets by series, then bucket: a top-n, so each task
    keeps only its own first ``n`` before the final merge."""
    return rollup.select(*ROLLUP_COLUMNS).orderBy("series", "bucket").limit(n)


# Counts ---------------------------------------------------------------------

def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_out_of_band(df: DataFrame, low: float = 30, high: float = 50) -> DataFrame:
    """One row: readings strictly outside ``[low, high]``; NULL readings are neither."""
    return df.agg(F.count_if(out_of_band("value", low, high)).alias("out_of_band"))


def count_out_of_band_by_series(df: DataFrame, low: float = 30, high: float = 50) -> DataFrame:
    """Per non-NULL series; a clean series reports 0."""
    return (
        df.filter(F.col("series").isNotNull())
        .groupBy("series")
        .agg(F.count_if(out_of_band("value", low, high)).alias("out_of_band"))
    )


def sum_values(df: DataFrame) -> DataFrame:
    """One row: ``total``, NULL when no reading qualifies."""
    return df.agg(F.sum("value").alias("total"))


def sum_before(df: DataFrame, key, end: str) -> DataFrame:
    """One row: the sum of one series' readings strictly before ``end``."""
    return sum_values(filter_before(df, key, end))


def sum_time_range(df: DataFrame, key, start: str, end: str) -> DataFrame:
    """One row: the sum of one series' readings with ``start <= ts <= end``."""
    return sum_values(filter_time_range(df, key, start, end))


def distinct_series(df: DataFrame) -> DataFrame:
    """Each series present once, NULL included when present."""
    return df.select("series").distinct()


# Data quality ---------------------------------------------------------------

def data_quality_counts(
    landed: DataFrame, low: float = 30, high: float = 50, epoch_start: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Per series (NULL series as one row): rows, NULL readings, NULL times,
    repeated rows, repeated keys, out-of-band readings and times before
    ``epoch_start`` (unset clocks report 1970).

    Three chained aggregates: identical rows, then keys, then series.  The rows
    are dealt out by key first, so only the counts per series are shuffled again.
    Where very many rows share a key, each level combines inside its tasks before
    its own exchange instead.
    """
    full = ["series", "ts", "value", "received_at", "batch_id"]

    def keys_of(part: DataFrame) -> DataFrame:
        rows = part.groupBy(*full).agg(F.count(F.lit(1)).alias("c"))
        return rows.groupBy("series", "ts").agg(
            F.sum("c").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("null_values"),
            F.sum(F.when(out_of_band("value", low, high), F.col("c")).otherwise(0)).alias("out_of_band"),
        )

    keys = group_in_place(landed, [F.col("series"), F.col("ts")], keys_of, held=3)
    return keys.groupBy("series").agg(
        F.sum("rows").alias("row_count"),
        F.sum("null_values").alias("null_values"),
        F.sum(F.when(F.col("ts").isNull(), F.col("rows")).otherwise(0)).alias("null_times"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        (F.sum(F.when(F.col("ts").isNotNull(), F.col("rows")).otherwise(0)) - F.count("ts")).alias(
            "repeated_keys"
        ),
        F.sum("out_of_band").alias("out_of_band"),
        F.sum(F.when(F.col("ts") < wall_clock(epoch_start), F.col("rows")).otherwise(0)).alias(
            "before_2024"
        ),
    ).select(
        F.col("series"),
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "row_count",
                "null_values",
                "null_times",
                "repeated_rows",
                "repeated_keys",
                "out_of_band",
                "before_2024",
            )
        ],
    )


def duplicate_sample_keys(samples: DataFrame) -> DataFrame:
    """Keys ``(series, ts)`` held by two or more rows, with the number of rows
    and of distinct non-NULL readings; ``conflicting`` when they disagree.

    Few rows share a key, so combining them before a shuffle would only fill the
    memory of the tasks that scan.  The rows are dealt out first instead, to more
    tasks for a larger table.  Any further columns of ``samples`` part the copies
    of a hot key, which then meet as one row for each part.
    """
    tasks = task_count(samples, samples.sparkSession.sparkContext.defaultParallelism)
    reading = [*SAMPLE_KEY, "value"]
    others = [F.col(c) for c in samples.columns if c not in reading]
    part = F.pmod(F.hash(*others), F.lit(HOT_KEY_PARTS)) if others else F.lit(0)
    rows = samples.filter(F.col("series").isNotNull() & F.col("ts").isNotNull()).select(*reading, part.alias("part"))
    parts = rows.repartition(tasks, *reading, "part").groupBy(*reading, "part").agg(F.count(F.lit(1)).alias("c"))
    per_value = parts.repartition(tasks, *SAMPLE_KEY).groupBy(*reading).agg(F.sum("c").alias("c"))
    per_key = per_value.groupBy("series", "ts").agg(
        F.sum("c").alias("row_count"), F.count("value").alias("distinct_values")
    )
    return per_key.filter(F.col("row_count") >= 2).select(
        "series",
        "ts",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        (F.col("distinct_values") > 1).alias("conflicting"),
    )


def keyed_store_vs_landed(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per series: keys on both sides, only stored, only landed, and keys where
    a landed non-NULL reading differs from a non-NULL stored one.

    Landed rows collapse to one row per key (with the lowest and highest
    reading) before the full outer join, so both join sides have unique keys.
    """
    landed_keys = (
        landed.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
        .groupBy("series", "ts")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
        .withColumn("_landed", F.lit(True))
    )
    stored_keys = stored.select("series", "ts", F.col("value").alias("sv"), F.lit(True).alias("_stored"))
    j = landed_keys.join(stored_keys, SAMPLE_KEY, "full_outer")
    both = F.col("_landed").isNotNull() & F.col("_stored").isNotNull()
    disagree = both & F.col("sv").isNotNull() & ((F.col("lo") != F.col("sv")) | (F.col("hi") != F.col("sv")))
    return j.groupBy("series").agg(
        F.count_if(both).alias("both"),
        F.count_if(F.col("_landed").isNull()).alias("stored_only"),
        F.count_if(F.col("_stored").isNull()).alias("landed_only"),
        F.count_if(F.coalesce(disagree, F.lit(False))).alias("disagree"),
    )


def stale_bucket_report(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Buckets where the stored rollup and a fresh one disagree: ``stored_only``,
    ``fresh_only`` or ``differs`` (minimum, maximum, total or count differ,
    NULL equal only to NULL; averages are not compared)."""
    s = stored.select(*ROLLUP_KEY, *[F.col(c).alias(f"s_{c}") for c in ("minimum", "maximum", "total", "n")],
                      F.lit(True).alias("_s"))
    f = fresh.select(*ROLLUP_KEY, *[F.col(c).alias(f"f_{c}") for c in ("minimum", "maximum", "total", "n")],
                     F.lit(True).alias("_f"))
    j = s.join(f, ROLLUP_KEY, "full_outer")
    same = F.lit(True)
    for c in ("minimum", "maximum", "total", "n"):
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (
        F.when(F.col("_f").isNull(), F.lit("stored_only"))
        .when(F.col("_s").isNull(), F.lit("fresh_only"))
        .when(~same, F.lit("differs"))
    )
    return j.select(
        *ROLLUP_KEY,
        status.alias("status"),
        F.col("s_n").cast("long").alias("stored_n"),
        F.col("f_n").cast("long").alias("fresh_n"),
    ).filter(F.col("status").isNotNull())


def validate_batch_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Every key violation appending ``batch`` to a store keyed on
    ``(series, ts)`` would cause: ``null_key`` (one row per such batch row),
    ``repeated_in_batch`` and ``already_stored`` (one row per key, with the
    number of batch rows holding it).  No row means the batch may be appended.

    The batch's keys are counted first; checking them against the store then
    streams the store past the (counted, usually broadcast) batch keys.
    """
    null_rows = batch.filter(F.col("series").isNull() | F.col("ts").isNull()).select(
        "series", "ts", F.lit("null_key").alias("reason"), F.lit(1).cast("long").alias("row_count")
    )
    counted = (
        batch.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
        .groupBy("series", "ts")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    repeated = counted.filter(F.col("row_count") > 1).select(
        "series", "ts", F.lit("repeated_in_batch").alias("reason"), "row_count"
    )
    stored_keys = stored.select("series", "ts")
    already = join_derived(stored_keys, counted, SAMPLE_KEY, "inner").select(
        "series", "ts", F.lit("already_stored").alias("reason"), "row_count"
    )
    return null_rows.unionByName(repeated).unionByName(already)


# Lateness bands of landed rows: up to 90 seconds after the reading, up to an
# hour, up to a day, later; rows stamped after they landed and rows without a
# time get their own bands.
LATENESS_BANDS = (("on_time", 90), ("minutes", 3600), ("hours", 86400))


def late_arrival_report(landed: DataFrame) -> DataFrame:
    """Per series and lateness band (``received_at - ts``), the number of
    landed rows.  Lateness is measured on the wall clock, so it does not
    depend on the session zone."""
    late = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    band = F.when(F.col("ts").isNull(), F.lit("no_time")).when(late < 0, F.lit("clock_ahead"))
    for name, seconds in LATENESS_BANDS:
        band = band.when(late <= F.lit(seconds * 1_000_000), F.lit(name))
    band = band.otherwise(F.lit("days"))
    return landed.groupBy("series", band.alias("band")).agg(F.count(F.lit(1)).alias("row_count"))


def keyed_store_gap_report(stored: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Per series of a keyed store on a fixed grid: first and last time, the
    ticks the grid expects between them, the ticks present and the ticks
    missing.  Keys are unique, so present ticks are a plain count."""
    first, last = F.min("ts"), F.max("ts")
    agg = stored.filter(F.col("ts").isNotNull()).groupBy("series").agg(
        first.alias("first_ts"), last.alias("last_ts"), F.count("ts").alias("present")
    )
    span = F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts"))
    expected = (F.floor(span / F.lit(step_seconds)) + 1).cast("long")
    return agg.select(
        "series", "first_ts", "last_ts", expected.alias("expected"), F.col("present").cast("long").alias("present"),
        (expected - F.col("present")).cast("long").alias("missing"),
    )


def landed_gap_report(samples: DataFrame, cadence: DataFrame) -> DataFrame:
    """Per series, the readings due at its own cadence in 2024 and how many of
    them are missing.

    ``cadence`` has (series, cadence_us).  Readings collapse to ticks before
    they are counted, so a busy series costs each task no more than its ticks.
    Series without a positive cadence keep a row without counts.
    """
    start = wall_clock("2024-01-01")
    timed = samples.where(F.col("series").isNotNull() & (F.col("ts") >= start) & (F.col("ts") < wall_clock("2025-01-01")))
    step = F.when(F.col("cadence_us") > 0, F.col("cadence_us"))
    tick = F.floor(F.timestamp_diff("MICROSECOND", start, F.col("ts")) / step)
    ticks = (
        timed.join(cadence.select(F.col("series").cast("int").alias("series"), "cadence_us"), "series", "left")
        .groupBy("series", tick.alias("tick")).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    expected = F.max("tick") - F.min("tick") + 1
    present = F.when(F.count("tick") > 0, F.count("tick"))
    return ticks.groupBy("series").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        expected.alias("expected"), present.alias("present"), (expected - present).alias("missing"),
    )
