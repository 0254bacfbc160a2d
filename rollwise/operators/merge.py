"""Keeping a stored hourly rollup current.

``upsert_replace`` inserts new buckets and replaces every measure of a bucket
the batch holds, keeping the other stored buckets: re-running it with the same
batch changes nothing.  ``upsert_accumulate`` adds the batch's totals and
counts to the stored ones; it is not idempotent, so callers record what they
applied (see ``rollwise.plans.incremental``).

Both expect unique, non-NULL ``(series, bucket)`` keys on each side.  Keys are
unique, so neither join is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.measures import mean_or_zero
from rollwise.operators.joins import join_derived
from rollwise.sources.samples import ROLLUP_COLUMNS

KEY = ["series", "bucket"]
EXTREMES = ("replace", "merge")


def upsert_replace(stored: DataFrame, batch: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Every batch bucket with its batch measures, plus every stored bucket the
    batch lacks.  Nothing is deleted; stale buckets keep their old rows.

    ``batch_rows``: the batch's row count when it is already materialized,
    which spares counting its keys again before choosing the join.
    """
    kept = join_derived(stored.select(*ROLLUP_COLUMNS), batch.select(*KEY), KEY, "left_anti", known_rows=batch_rows)
    return kept.unionByName(batch.select(*ROLLUP_COLUMNS))


def _add_nullable(a, b):
    """``a + b`` where a NULL side adds nothing; NULL only when both are."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def upsert_accumulate(stored: DataFrame, batch: DataFrame, extremes: str = "replace") -> DataFrame:
    """Add ``batch`` onto ``stored``.

    A bucket in both gets summed totals and counts and ``average = total / n``
    (0 when ``n`` is 0).  ``extremes='replace'`` takes minimum and maximum from
    the batch alone; ``'merge'`` keeps the smaller minimum and larger maximum.
    A batch-only bucket follows the same rules with nothing stored; a
    stored-only bucket is unchanged.
    """
    if extremes not in EXTREMES:
        raise ValueError(f"extremes must be one of {EXTREMES}")
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in ROLLUP_COLUMNS[2:]])
    b = batch.select(
        *KEY, *[F.col(c).alias(f"b_{c}") for c in ROLLUP_COLUMNS[2:]], F.lit(True).alias("_b")
    )
    j = s.join(b, KEY, "full_outer")
    in_batch = F.col("_b").isNotNull()
    total = _add_nullable(F.col("s_total"), F.col("b_total")).cast("long")
    n = (F.coalesce(F.col("s_n"), F.lit(0)) + F.coalesce(F.col("b_n"), F.lit(0))).cast("long")
    if extremes == "replace":
        lo, hi = F.col("b_minimum"), F.col("b_maximum")
    else:
        lo = F.least(F.col("s_minimum"), F.col("b_minimum"))
        hi = F.greatest(F.col("s_maximum"), F.col("b_maximum"))
    return j.select(
        *KEY,
        F.when(in_batch, lo).otherwise(F.col("s_minimum")).alias("minimum"),
        F.when(in_batch, hi).otherwise(F.col("s_maximum")).alias("maximum"),
        F.when(in_batch, mean_or_zero(total, n)).otherwise(F.col("s_average")).alias("average"),
        F.when(in_batch, total).otherwise(F.col("s_total")).alias("total"),
        F.when(in_batch, n).otherwise(F.col("s_n")).alias("n"),
    )
