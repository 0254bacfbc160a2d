"""Incremental maintenance of the hourly table from landing batches.

Readings land in batches (``batch_id``, one per landed hour).  These jobs keep
the ids of the batches already applied as a sidecar of the hourly table's
staged entry, committed together with the rows they produced, so a rerun or a
restart after a stop applies each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.time import hour_bucket, in_months
from rollwise.operators import rollup
from rollwise.operators.joins import join_derived, materialize
from rollwise.plans.common import log, work_folder
from rollwise.plans.hourly import hourly_table
from rollwise.plans.hourly_store import merge_into_hourly, read_hourly
from rollwise.sources import samples as src
from rollwise.sources import staged

APPLIED = "applied_batches"


def _applied(spark: SparkSession, path: str) -> DataFrame:
    done = staged.read_sidecar(spark, path, APPLIED)
    return done if done is not None else spark.createDataFrame([], "batch_id long")


def batch_rollup(samples: DataFrame) -> DataFrame:
    """Rollup of several landing batches as if each were applied in turn by
    ``upsert_accumulate(..., extremes='replace')``: totals and counts add up,
    while minimum and maximum are those of the last batch (highest id) that
    touched the bucket.  One pass instead of one merge per batch."""
    rows = samples.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
    per_batch = rows.groupBy("series", hour_bucket("ts").alias("bucket"), "batch_id").agg(
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.sum("value").cast("long").alias("total"),
        F.count("value").alias("n"),
    )
    # A struct, so that readings without a batch id count as the earliest batch.
    last = F.max_by(F.struct("minimum", "maximum"), F.struct("batch_id"))
    return per_batch.groupBy("series", "bucket").agg(
        last.alias("_last"), F.sum("total").alias("total"), F.sum("n").alias("n")
    ).select(
        "series",
        "bucket",
        F.col("_last.minimum").alias("minimum"),
        F.col("_last.maximum").alias("maximum"),
        F.lit(None).cast("double").alias("average"),
        F.col("total").cast("long").alias("total"),
        F.col("n").cast("long").alias("n"),
    )


def pending_batches(spark: SparkSession, landed: DataFrame, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Readings of the batches not applied to the table at ``path`` yet, all ids
    applied once these are, and how many are new.

    The ids are listed first, from their column alone.  Their range then bounds
    the scan of the readings, so a run that finds one new batch does not read
    what earlier ones applied.
    """
    done = _applied(spark, path)
    ids = landed.select("batch_id").distinct()
    fresh, count = materialize(ids.join(done, ids["batch_id"].eqNullSafe(done["batch_id"]), "left_anti"))
    low, high, unnamed = fresh.agg(F.min("batch_id"), F.max("batch_id"), F.count_if(F.col("batch_id").isNull())).first()
    new = F.col("batch_id").between(low, high)
    if unnamed:
        new = new | F.col("batch_id").isNull()
    pending = join_derived(landed.where(new), done, ["batch_id"], "left_anti")
    return pending, done.unionByName(fresh), count


def incremental_batch_accumulate(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add every landing batch not yet applied onto the hourly table, in batch
    order, with minimum and maximum replaced by the batch's (the classic
    additive rule).  The applied batch ids commit with the table."""
    work = work_folder(spark, "incremental_batch_accumulate", work_dir)
    path = f"{work}/hourly"
    hourly_table(spark, data_dir, work)
    landed = src.landed_samples(spark, data_dir, extra=("batch_id",))
    pending, applied, count = pending_batches(spark, landed, path)
    log.info("incremental_batch_accumulate: %d new batches", count)
    if count:
        merge_into_hourly(
            spark, path, batch_rollup(pending), "accumulate", tag="accumulate",
            sidecars={APPLIED: applied}, extremes="replace",
        )
    return read_hourly(spark, path)


def incremental_rollup_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Recompute only the buckets that new landing batches touched, from all
    samples of those buckets, and upsert them.  The processed batch ids commit
    with the table, so a restart reprocesses nothing already committed."""
    work = work_folder(spark, "incremental_rollup_refresh", work_dir)
    path = f"{work}/hourly"
    hourly_table(spark, data_dir, work)
    landed = src.landed_samples(spark, data_dir, extra=("batch_id",))
    pending, applied, count = pending_batches(spark, landed, path)
    log.info("incremental_rollup_refresh: %d new batches", count)
    if count:
        touched, buckets = materialize(
            pending.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
            .select("series", hour_bucket("ts").alias("bucket"))
            .distinct()
        )
        # Calendar months: a few values for each year, late rows included.
        months = touched.select(F.year("bucket"), F.month("bucket")).distinct().collect()
        with_bucket = landed.where(in_months("ts", months)).withColumn("bucket", hour_bucket("ts"))
        in_touched = join_derived(with_bucket, touched, ["series", "bucket"], "left_semi", known_rows=buckets)
        fresh = rollup.hourly_rollup(in_touched.drop("bucket"))
        merge_into_hourly(
            spark, path, fresh, "replace", tag="refresh", sidecars={APPLIED: applied}
        )
    return read_hourly(spark, path)
