"""Z-scores against whole-table or per-series statistics.

``z = (value - mean) / sigma`` with the population deviation.  A group is left
unscored (z NULL for every row) when its deviation is 0 or it has a single
value, and, under ``nulls='propagate'``, when any of its values is NULL: one
NULL reading makes the whole group's statistics undefined.  ``nulls='omit'``
scores the non-NULL values and leaves NULL readings unscored.

For integer readings the moments are exact: the sum and the sum of squares are
accumulated as 16-bit limbs in 64-bit counters, which cannot overflow below
about 10^14 rows per group, and recombined once per group in decimal.  The
mean and deviation therefore do not depend on how rows are partitioned, and a
rerun flags exactly the same rows.  Other numeric readings use Spark's
``avg`` and ``stddev_pop``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.operators.joins import join_derived

_DEC = "decimal(38,0)"
_LIMB = 0xFFFF
NULL_MODES = ("propagate", "omit")


def _integral(df: DataFrame, value: str) -> bool:
    return isinstance(df.schema[value].dataType, T.IntegralType)


def _limb_sums(value: str, keep: Column | None = None, weight: str | None = None) -> list[Column]:
    """Aggregates whose recombination gives the exact sum and sum of squares
    of ``value`` over the rows where ``keep`` holds (all rows when None), each
    row counted ``weight`` times when given."""
    v = F.col(value).cast("long")
    if keep is not None:
        v = F.when(keep, v)
    sq = v * v
    w = F.col(weight).cast("long") if weight else None

    def total(limb: Column) -> Column:
        return F.sum(limb * w if w is not None else limb)

    parts = [
        total(F.shiftright(v, 16)).alias("_s1"),
        total(v.bitwiseAND(F.lit(_LIMB))).alias("_s0"),
    ]
    for k in range(4):
        parts.append(total(F.shiftrightunsigned(sq, 16 * k).bitwiseAND(F.lit(_LIMB))).alias(f"_q{k}"))
    return parts


def moment_aggregates(value: str = "value", keep: Column | None = None, weight: str | None = None) -> list[Column]:
    """Aggregate expressions behind ``group_statistics`` for integer readings,
    restricted to rows where ``keep`` holds; with ``weight``, each input row
    stands for that many readings (a histogram).  Use with other aggregates in
    the same ``agg`` and finish with ``statistics_from_moments``."""
    if weight is not None:
        w = F.col(weight)
        rows = F.sum(w if keep is None else F.when(keep, w))
        vals = F.sum(F.when(F.col(value).isNotNull() if keep is None else keep & F.col(value).isNotNull(), w))
        return [
            F.coalesce(rows, F.lit(0)).cast("long").alias("rows"),
            F.coalesce(vals, F.lit(0)).cast("long").alias("values"),
            *_limb_sums(value, keep, weight),
        ]
    rows = F.count(F.lit(1)) if keep is None else F.count_if(keep)
    vals = F.count(value) if keep is None else F.count(F.when(keep, F.col(value)))
    return [rows.alias("rows"), vals.alias("values"), *_limb_sums(value, keep)]


def _exact_moments() -> tuple[Column, Column]:
    """Recombine limb sums into the exact sum and ``values * sumsq - sum^2``."""
    def dec(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(_DEC)

    total = dec("_s1") * F.lit(65536).cast(_DEC) + dec("_s0")
    sumsq = dec("_q0")
    for k in range(1, 4):
        sumsq = sumsq + dec(f"_q{k}") * F.lit(1 << (16 * k)).cast(_DEC)
    spread = F.col("values").cast(_DEC) * sumsq - total * total
    return total, spread


def statistics_from_moments(agg: DataFrame, by: list[str]) -> DataFrame:
    """``rows``, ``values``, ``mean`` and ``stddev_pop`` from moment aggregates."""
    total, spread = _exact_moments()
    return agg.select(
        *by,
        "rows",
        "values",
        F.when(F.col("values") > 0, total.cast("double") / F.col("values")).alias("mean"),
        F.when(F.col("values") > 0, F.sqrt(spread.cast("double")) / F.col("values")).alias("stddev_pop"),
    )


def group_statistics(df: DataFrame, by: list[str], value: str = "value", weight: str | None = None) -> DataFrame:
    """Per group: ``rows``, ``values`` (non-NULL), ``mean`` and ``stddev_pop``.
    With ``weight``, each row stands for that many integer readings.

    Mean and deviation are NULL for a group without values; the deviation is 0
    for a single value.  Partial aggregation runs before the shuffle, so a group
    holding most of the rows costs one row per task in the exchange.
    """
    if _integral(df, value):
        stats = statistics_from_moments(df.groupBy(*by).agg(*moment_aggregates(value, weight=weight)), by)
    else:
        v = F.when(~F.isnan(F.col(value)), F.col(value).cast("double"))
        stats = df.groupBy(*by).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(v).alias("values"),
            F.avg(v).alias("mean"),
            F.stddev_pop(v).alias("stddev_pop"),
        )
    return stats


def scoring(stats: DataFrame, by: list[str], nulls: str = "propagate") -> DataFrame:
    """Mean and deviation per group, NULL for a group that is not scored."""
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}")
    usable = (F.col("values") > 1) & (F.col("stddev_pop") > 0)
    if nulls == "propagate":
        usable = usable & (F.col("values") == F.col("rows"))
    return stats.select(
        *by,
        F.when(usable, F.col("mean")).alias("_mean"),
        F.when(usable, F.col("stddev_pop")).alias("_sd"),
    )


def z_column(value: str = "value") -> Column:
    """The score of ``value`` against joined ``scoring`` columns."""
    return (F.col(value).cast("double") - F.col("_mean")) / F.col("_sd")


def zscore_global(df: DataFrame, nulls: str = "propagate", value: str = "value") -> DataFrame:
    """Add ``z_score`` against the whole table's statistics.

    The statistics are exactly one row, so they are broadcast: the table is
    read twice and never shuffled.
    """
    stats = scoring(group_statistics(df, [], value), [], nulls)
    scored = df.crossJoin(F.broadcast(stats))
    return scored.select(*df.columns, z_column(value).alias("z_score"))


def zscore_by_series(
    df: DataFrame, nulls: str = "propagate", value: str = "value", series: str = "series"
) -> DataFrame:
    """Add ``z_score`` against each series' own statistics.

    NULL series are never scored.  The statistics hold one row per series; they
    are counted and broadcast when within the limit (the usual case: servers
    are far fewer than readings), so the readings are not shuffled by series
    and a series holding a third of the rows costs nothing extra.
    """
    stats = scoring(group_statistics(df.filter(F.col(series).isNotNull()), [series], value), [series], nulls)
    return score_against(df, stats, value, series)


def score_against(
    df: DataFrame, scores: DataFrame, value: str = "value", series: str = "series", known_rows: int | None = None
) -> DataFrame:
    """Add ``z_score`` from per-series ``scoring`` rows computed elsewhere
    (``known_rows``: their count, when they are already materialized)."""
    joined = join_derived(df, scores, [series], "left", known_rows=known_rows)
    return joined.select(*df.columns, z_column(value).alias("z_score"))
