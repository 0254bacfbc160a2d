"""Jobs over catalog and staged tables: bulk loads, keyed appends, snapshots
and the profile table.

Catalog tables live in a database whose files sit in the job's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.operators import audit, outliers, rollup
from rollwise.operators.keyed_load import resolve_landed
from rollwise.plans.common import database_name, log, work_folder
from rollwise.session import task_count
from rollwise.sources import catalog
from rollwise.sources import samples as src
from rollwise.sources import staged

# Keyless samples table, columns in the order the load scripts use.
SAMPLES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("series", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("load_id", T.StringType()),
    ]
)
# Buckets, at least, of the samples table that reports group by server and time.
BUCKETS = 16

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("average_value", T.DoubleType()),
        T.StructField("series", T.IntegerType()),
    ]
)


def job_database(spark: SparkSession, work: str) -> str:
    """The job's catalog database, kept in its work folder."""
    db = database_name(work)
    catalog.ensure_database(spark, db, f"{work}/warehouse")
    return db


def load_samples(spark: SparkSession, table: str, rows: DataFrame, load: str) -> int:
    """Create the keyless samples table if absent, append ``rows`` with no key
    check and report the table's row count.

    Each load is a partition of its own, named ``load``.  One that is there
    already is left as it is, so a rerun adds no row twice.
    """
    catalog.create_table_if_absent(spark, table, SAMPLES_TABLE_SCHEMA, partition_by="load_id")
    if spark.sql(f"SHOW PARTITIONS {catalog.quote(table)} PARTITION (load_id = '{load}')").isEmpty():
        catalog.append_rows(rows.select("series", "value", "ts", F.lit(load).alias("load_id")), table)
    count = spark.table(table).count()
    log.info("%s holds %d rows", table, count)
    return count


def bulk_insert_samples(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append every landed reading to a keyless samples table, repeats and
    NULLs included."""
    work = work_folder(spark, "bulk_insert_samples", work_dir)
    table = f"{job_database(spark, work)}.samples"
    load_samples(spark, table, src.landed_samples(spark, data_dir), src.landing_id(spark, data_dir, "qos_samples"))
    return spark.table(table).select("series", "ts", "value")


def append_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy the keyed store into a keyless table and append the waiting batch
    without any key check."""
    work = work_folder(spark, "append_rows", work_dir)
    table = f"{job_database(spark, work)}.samples"
    for name in ("keyed_samples", "sample_batch"):
        load = f"{name}.{src.landing_id(spark, data_dir, name)}"
        load_samples(spark, table, src.keyed_samples(spark, data_dir, name), load)
    return spark.table(table).select("series", "ts", "value")


def append_keyed_samples(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the waiting batch to the keyed store under its primary key.

    The batch is checked against itself and the store first.  Any NULL,
    repeated or already stored key rejects the whole batch: the violations are
    written as a report and the store is left as it was.  Otherwise the batch
    commits as one staged append, so readers see all of it or none.
    """
    work = work_folder(spark, "append_keyed_samples", work_dir)
    store = f"{work}/keyed_store"
    stored = staged.run_once(spark, store, "seed", lambda: src.keyed_samples(spark, data_dir))
    batch = src.keyed_samples(spark, data_dir, "sample_batch")
    tag = f"batch.{src.landing_id(spark, data_dir, 'sample_batch')}"
    if tag in staged.committed_tags(spark, store):
        return staged.read(spark, store)
    violations = staged.run_once(
        spark, f"{work}/violations", tag, lambda: audit.validate_batch_keys(batch, stored)
    )
    problems = violations.count()
    if problems:
        log.warning("batch rejected: %d key violations", problems)
        for row in violations.groupBy("reason").count().collect():
            log.warning("  %s: %d", row["reason"], row["count"])
    else:
        staged.append(batch, store, tag=tag)
    return staged.read(spark, store)


def landed_to_keyed_store(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the landed readings into the keyed store, one for each server and time.

    The new readings and the rows that were not loaded become visible together:
    the latter are the table ``quarantine`` beside the load's rows.  A rerun finds
    the load there and changes nothing; a run that stops before the end leaves the
    store as it was.  Returns the whole store under its own column names.
    """
    work = work_folder(spark, "landed_to_keyed_store", work_dir)
    store = f"{work}/keyed_store"
    stored = staged.run_once(spark, store, "seed", lambda: src.keyed_samples(spark, data_dir))
    tag = f"landed.{src.landing_id(spark, data_dir, 'qos_samples')}"
    if tag not in staged.committed_tags(spark, store):
        load = resolve_landed(src.landed_samples(spark, data_dir, ("received_at", "batch_id")), stored)
        staged.append(load.new.select(*stored.columns), store, tag, {"quarantine": load.rejected})
        stored = staged.read(spark, store)
    return stored.select(F.col("series").alias("table_id"), F.col("value").alias("samplevalue"), F.col("ts").alias("sampletime"))


def quarantined_rows(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """What the latest load into the keyed store of ``work_dir`` left out, and why."""
    return staged.read_sidecar(spark, f"{work_dir.rstrip('/')}/keyed_store", "quarantine")


def snapshot_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replace ``original_data`` and ``cleaned_data`` with independent copies
    of the landed table and return both, tagged."""
    work = work_folder(spark, "snapshot_table", work_dir)
    db = job_database(spark, work)
    catalog.snapshot_table(src.landed_table(spark, data_dir), f"{db}.original_data", f"{db}.cleaned_data")
    parts = [
        spark.table(f"{db}.{name}").select(F.lit(name).alias("tag"), "*")
        for name in ("cleaned_data", "original_data")
    ]
    return parts[0].unionByName(parts[1])


def refresh_profile_table(spark: SparkSession, table: str, hourly: DataFrame) -> DataFrame:
    """Drop the profile table if it exists, recreate it and fill it from the
    hourly rollup, so no earlier rows survive."""
    profile = rollup.hour_of_day_profile(hourly)
    catalog.drop_table(spark, table, if_exists=True)
    catalog.create_table_if_absent(spark, table, PROFILE_SCHEMA)
    catalog.append_rows(profile, table)
    return spark.table(table)


def hour_of_day_profile_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the profile table from the stored hourly table."""
    work = work_folder(spark, "hour_of_day_profile_refresh", work_dir)
    db = job_database(spark, work)
    return refresh_profile_table(spark, f"{db}.profile", src.stored_hourly(spark, data_dir))


def snapshot_clean_profile(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Snapshot the landed samples twice, clean the ``cleaned_data`` copy per
    series at threshold 1, roll it up into the hourly table and rebuild the
    profile table from it.  ``original_data`` and the landed table stay as
    they were."""
    work = work_folder(spark, "snapshot_clean_profile", work_dir)
    db = job_database(spark, work)
    original, cleaned_name = f"{db}.original_data", f"{db}.cleaned_data"
    catalog.snapshot_table(src.landed_samples(spark, data_dir), original, cleaned_name)
    cleaning = outliers.remove_outliers_by_series(spark.table(cleaned_name), 1)
    log.info("snapshot_clean_profile: %d rows flagged", cleaning.flagged_count())
    catalog.overwrite_table(cleaning.cleaned, cleaned_name)
    catalog.overwrite_table(rollup.hourly_rollup(spark.table(cleaned_name)), f"{db}.hourly")
    return refresh_profile_table(spark, f"{db}.profile", spark.table(f"{db}.hourly"))


def summarize_cleaning(samples: DataFrame) -> DataFrame:
    """Per server: its readings, how many of them per-series cleaning at threshold 1
    removes, and the lowest, highest and mean reading of the rest.

    On a table bucketed by series and time no reading is shuffled.
    """
    keys = outliers.summarize_keys(samples)
    removed = (F.col("flagged") > 0) & F.col("ts").isNotNull()

    def kept(column: str):
        return F.when(~removed, F.col(column))

    return keys.groupBy("series").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(removed, F.col("rows"))), F.lit(0)).alias("removed"),
        F.min(kept("minimum")).alias("minimum"),
        F.max(kept("maximum")).alias("maximum"),
        F.try_divide(F.sum(kept("total")).cast("double"), F.sum(kept("n"))).alias("average"),
    )


def bucketed_cleaning_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Store the landed samples bucketed by server and time, and report from that
    copy what cleaning leaves of each server.  Later keyed reports on the table
    ``keyed_copy`` are spared the shuffle as well.

    One task groups one bucket, so a larger table gets more of them unless
    ``buckets`` sets their number."""
    work = work_folder(spark, "bucketed_cleaning_summary", work_dir)
    table = f"{job_database(spark, work)}.keyed_copy"
    samples = src.landed_samples(spark, data_dir)
    catalog.write_bucketed(samples, table, outliers.KEY, buckets or task_count(samples, BUCKETS))
    return summarize_cleaning(spark.table(table))
