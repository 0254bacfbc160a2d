"""Hourly rollups, merges into the stored hourly table, and profiles.

The stored hourly table of a job lives in a staged table folder under the
job's work folder, partitioned by period (``rollwise.plans.hourly_store``), in
rollup layout (double averages, 64-bit totals and counts).  It starts as a
copy of ``compact_hourly`` when the folder holds no table yet; merges rewrite
only the periods they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators import audit, merge, outliers, rollup
from rollwise.plans.common import log, work_folder
from rollwise.plans.hourly_store import merge_into_hourly, read_hourly, replace_hourly, seed_hourly
from rollwise.sources import samples as src
from rollwise.sources import staged


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of the landed samples."""
    return rollup.hourly_rollup(src.landed_samples(spark, data_dir))


def profile_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day profile straight from the landed samples."""
    return rollup.profile_from_samples(src.landed_samples(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted profile of the stored hourly table."""
    return rollup.hour_of_day_profile(src.stored_hourly(spark, data_dir))


def rollup_with_configured_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup of the keyed store read and written under configured names."""
    samples = src.project_samples(src.keyed_table(spark, data_dir), "table_id", "sampletime", "samplevalue")
    return rollup.hourly_rollup(samples, names=rollup.CONFIGURED_ROLLUP_NAMES)


def upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh rollup of the keyed store merged into the stored hourly table."""
    batch = rollup.hourly_rollup(src.keyed_samples(spark, data_dir))
    return merge.upsert_replace(src.stored_hourly(spark, data_dir), batch)


def accumulate_merge_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh rollup of the landed samples added onto the stored table,
    widening minimum and maximum."""
    batch = rollup.hourly_rollup(src.landed_samples(spark, data_dir))
    return merge.upsert_accumulate(src.stored_hourly(spark, data_dir), batch, extremes="merge")


# Jobs that keep a stored hourly table ------------------------------------

def hourly_table(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The job's hourly table, created from ``compact_hourly`` if absent."""
    return seed_hourly(spark, f"{work}/hourly", lambda: src.stored_hourly(spark, data_dir))


def upsert_into_hourly(spark: SparkSession, data_dir: str, work: str, batch: DataFrame, tag: str) -> DataFrame:
    """Upsert ``batch`` into the job's hourly table by (series, bucket).

    Only the periods the batch touches are read and rewritten, as one committed
    patch.  Upserting the same batch again leaves the same table, so a rerun
    after a stop is safe.
    """
    hourly_table(spark, data_dir, work)
    merge_into_hourly(spark, f"{work}/hourly", batch, "replace", tag)
    return read_hourly(spark, f"{work}/hourly")


def hourly_rollup_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the landed rollup into the job's hourly table; reruns leave the same table."""
    work = work_folder(spark, "hourly_rollup_upsert", work_dir)
    batch = rollup.hourly_rollup(src.landed_samples(spark, data_dir))
    return upsert_into_hourly(spark, data_dir, work, batch, "upsert")


def hourly_rollup_accumulate(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the landed rollup onto the stored buckets of the same hour, with
    minimum and maximum taken from the new rollup alone (the classic additive
    rule).

    Accumulating twice would double totals, so the step is recorded with the
    table under the landing's id: a rerun with the same ``work_dir`` does not
    apply a landing again, and a new one is added.
    """
    work = work_folder(spark, "hourly_rollup_accumulate", work_dir)
    path = f"{work}/hourly"
    hourly_table(spark, data_dir, work)
    tag = f"accumulate.{src.landing_id(spark, data_dir, 'qos_samples')}"
    if tag not in staged.committed_tags(spark, path):
        batch = rollup.hourly_rollup(src.landed_samples(spark, data_dir))
        merge_into_hourly(spark, path, batch, "accumulate", tag, extremes="replace")
    return read_hourly(spark, path)


def rollup_full_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace the stored table with a fresh rollup, so buckets whose samples
    vanished disappear.  The old table stays readable until the new one is
    committed."""
    work = work_folder(spark, "rollup_full_refresh", work_dir)
    hourly_table(spark, data_dir, work)
    fresh = rollup.hourly_rollup(src.landed_samples(spark, data_dir))
    replace_hourly(fresh, f"{work}/hourly", tag="refresh")
    return read_hourly(spark, f"{work}/hourly")


def rollup_with_preview(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the landed rollup and show the first ten rows of the result."""
    table = hourly_rollup_upsert(spark, data_dir, work_dir)
    return audit.preview_rollup(table, 10)


def clean_rollup_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delete whole-table outliers at threshold 2, roll up and upsert.

    Each stage is committed before the next starts, and a committed stage is
    not redone on a rerun with the same ``work_dir``: the samples are cleaned
    once, and the upsert gives the same table however often it runs.
    """
    work = work_folder(spark, "clean_rollup_upsert", work_dir)
    return _clean_rollup_upsert(spark, data_dir, work, threshold=2, copy_samples=False)


def restart_safe_deployed_chain(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The deployed clean, roll up and upsert chain as a restartable job.

    Stages run in order, each committed before the next: load the samples,
    clean them, roll them up, upsert the hourly table.  Run it again with the
    same ``work_dir`` after a stop at any point and it resumes at the first
    uncommitted stage; the samples are never loaded twice.
    """
    work = work_folder(spark, "restart_safe_deployed_chain", work_dir)
    return _clean_rollup_upsert(spark, data_dir, work, threshold=2, copy_samples=True)


def _clean_rollup_upsert(
    spark: SparkSession, data_dir: str, work: str, threshold: float, copy_samples: bool
) -> DataFrame:
    landed, landing = src.landed_samples(spark, data_dir), src.landing_id(spark, data_dir, "qos_samples")
    samples = landed
    if copy_samples:
        samples = staged.run_once(spark, f"{work}/samples", f"load.{landing}", lambda: landed)

    def clean() -> DataFrame:
        cleaning = outliers.remove_outliers_global(samples, threshold)
        log.info("clean: %d rows flagged at threshold %s", cleaning.flagged_count(), threshold)
        return cleaning.cleaned

    cleaned = staged.run_once(spark, f"{work}/cleaned_samples", f"clean.{landing}", clean)
    batch = staged.run_once(spark, f"{work}/rollup", f"rollup.{landing}",
                            lambda: rollup.hourly_rollup(cleaned))
    hourly_table(spark, data_dir, work)
    if f"upsert.{landing}" not in staged.committed_tags(spark, f"{work}/hourly"):
        upsert_into_hourly(spark, data_dir, work, batch, f"upsert.{landing}")
    return read_hourly(spark, f"{work}/hourly")
