"""Outlier detection and removal.

A row is *flagged* when its absolute z-score, rounded to 9 places, exceeds the
threshold.  Removal deletes by key: every row whose ``(series, ts)`` equals a
flagged row's goes, flagged or not, as a keyed delete in a database would.
Rows with a NULL series or time never match a key and always stay.  Removal is
one pass: the statistics are not recomputed after the delete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.measures import flag_exceeds
from rollwise.operators.joins import join_derived, materialize
from rollwise.operators.zscore import zscore_by_series, zscore_global
from rollwise.session import group_in_place

KEY = ["series", "ts"]


def score(df: DataFrame, scope: str, nulls: str = "propagate") -> DataFrame:
    """Add ``z_score`` with whole-table (``scope='global'``) or per-series
    (``scope='series'``) statistics."""
    if scope == "global":
        return zscore_global(df, nulls)
    if scope == "series":
        return zscore_by_series(df, nulls)
    raise ValueError("scope must be 'global' or 'series'")


def outliers(scored: DataFrame, threshold: float = 1) -> DataFrame:
    """The flagged rows of a scored DataFrame, with their ``z_score``."""
    return scored.filter(flag_exceeds("z_score", threshold))


def outliers_global(df: DataFrame, threshold: float = 1, nulls: str = "propagate") -> DataFrame:
    """Rows whose whole-table z-score exceeds ``threshold``, with ``z_score``."""
    return outliers(zscore_global(df, nulls), threshold)


def outliers_by_series(df: DataFrame, threshold: float = 1, nulls: str = "propagate") -> DataFrame:
    """Rows whose per-series z-score exceeds ``threshold``, with ``z_score``."""
    return outliers(zscore_by_series(df, nulls), threshold)


def flagged_keys(flagged: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of flagged rows.

    The distinct runs as a partial aggregate before its shuffle, so a key
    repeated on many rows reaches the exchange once per task.
    """
    return flagged.select(*KEY).filter(F.col("series").isNotNull() & F.col("ts").isNotNull()).distinct()


def delete_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``(series, ts)`` matches no row of ``keys``.

    An anti join: a key list that turns out small is broadcast; a large one is
    shuffle-joined.  NULL keys never match, so such rows stay.
    """
    return join_derived(df, keys.select(*KEY), KEY, "left_anti")


@dataclass
class Cleaning:
    """Outcome of one removal pass.

    ``flagged_keys`` holds one row per key of flagged rows with their number
    (``rows``), NULL keys included; it is already written to the checkpoint
    folder, so the reports below cost no further pass over the readings.
    """

    cleaned: DataFrame
    flagged: DataFrame
    flagged_keys: DataFrame

    def flagged_count(self) -> int:
        return self.flagged_keys.agg(F.sum("rows")).first()[0] or 0

    def flagged_by_series(self) -> DataFrame:
        """Flagged rows per series, largest count first; series without
        flags are absent."""
        return (
            self.flagged_keys.groupBy("series")
            .agg(F.sum("rows").cast("long").alias("flagged"))
            .orderBy(F.desc("flagged"), F.asc_nulls_last("series"))
        )


def count_outliers_by_series(flagged: DataFrame) -> DataFrame:
    """Flagged rows per series, largest count first."""
    return (
        flagged.groupBy("series")
        .agg(F.count(F.lit(1)).alias("flagged"))
        .orderBy(F.desc("flagged"), F.asc_nulls_last("series"))
    )


def remove_outliers(
    df: DataFrame, scope: str, threshold: float = 1, nulls: str = "propagate"
) -> Cleaning:
    """Score ``df``, flag at ``threshold`` and delete every row sharing a
    flagged key.  With no flagged rows the samples come back unchanged.

    Only the role columns are scored; any other columns of ``df`` ride along
    to the cleaned rows.  The flagged rows are counted per key in one pass and
    checkpointed; the key list for the delete and the flag reports both come
    from that.
    """
    scored = score(df.select("series", "ts", "value"), scope, nulls)
    flagged = outliers(scored, threshold)
    per_key, _ = materialize(flagged.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")))
    keys = per_key.filter(F.col("series").isNotNull() & F.col("ts").isNotNull()).select(*KEY)
    cleaned = join_derived(df, keys, KEY, "left_anti", known_rows=keys.count())
    return Cleaning(cleaned=cleaned, flagged=flagged, flagged_keys=per_key)


def summarize_keys(
    df: DataFrame, threshold: float = 1, nulls: str = "propagate", by_day: bool = False
) -> DataFrame:
    """Per series and time: rows, flagged rows, and the readings' minimum,
    maximum, total and count (``n``), with the per-series test.

    A keyed delete removes whole keys, so a job that needs only aggregates of
    the cleaned samples can drop the keys with flagged rows from here, instead
    of joining the flagged keys back to the readings.  Rows of a hot key
    collapse inside each task, before the shuffle.

    With ``by_day`` the keys also have their ``day``, and those of a series' day
    lie in one task, so that a job can group them by series, day and more in place.
    """
    samples = df.select("series", "ts", "value").filter(F.col("series").isNotNull())
    tested = zscore_by_series(samples, nulls).select(*KEY, "value", flag_exceeds("z_score", threshold).alias("flag"))

    def keys_of(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("flag").alias("flagged"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.sum("value").alias("total"),
            F.count("value").alias("n"),
        )

    if not by_day:
        return keys_of(tested, *KEY)
    return group_in_place(
        tested, [F.col("series"), F.to_date("ts")],
        lambda rows: keys_of(rows.withColumn("day", F.to_date("ts")), "series", "day", "ts"),
        held=2, counted=samples,
    )


def cleaned_keys(
    df: DataFrame, threshold: float = 1, nulls: str = "propagate", by_day: bool = False
) -> DataFrame:
    """The keys of ``summarize_keys`` that per-series removal leaves.  Rows
    without a time are left out, as in every rollup."""
    return summarize_keys(df, threshold, nulls, by_day).filter((F.col("flagged") == 0) & F.col("ts").isNotNull())


def remove_outliers_global(df: DataFrame, threshold: float = 1, nulls: str = "propagate") -> Cleaning:
    """One keyed-delete pass against whole-table statistics."""
    return remove_outliers(df, "global", threshold, nulls)


def remove_outliers_by_series(df: DataFrame, threshold: float = 1, nulls: str = "propagate") -> Cleaning:
    """One keyed-delete pass against each series' own statistics."""
    return remove_outliers(df, "series", threshold, nulls)
