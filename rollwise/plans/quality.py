"""Slices, counts and data-quality reports over the landed samples.

The slice parameters default to the standard audit checks: server 1, the
first hours of 2024 and the 30-50 band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.measures import out_of_band
from rollwise.functions.time import hour_bucket as bucket_of
from rollwise.operators import audit, rollup
from rollwise.operators.episodes import episodes
from rollwise.operators.outliers import delete_by_keys as delete_keys
from rollwise.sources import samples as src

SERIES = 1
FIRST_HOUR_END = "2024-01-01 01:00:00"
SECOND_HOUR = ("2024-01-01 01:00:00", "2024-01-01 01:55:00")
LOOKUP_BUCKET = "2024-01-01 00:00:00"


def read_samples_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed samples under the declared schema (the read fails on a
    missing or retyped column), as series, ts and value."""
    return src.landed_samples(spark, data_dir)


def project_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store's configured columns under role names."""
    return src.project_samples(src.keyed_table(spark, data_dir), "table_id", "sampletime", "samplevalue")


def filter_series(spark: SparkSession, data_dir: str, series=SERIES) -> DataFrame:
    """Landed samples of one server, repeats and NULL readings kept."""
    return audit.filter_series(src.landed_samples(spark, data_dir), series)


def filter_out_of_band(spark: SparkSession, data_dir: str, low: float = 30, high: float = 50) -> DataFrame:
    """Landed samples whose reading lies strictly outside the band."""
    return audit.filter_out_of_band(src.landed_samples(spark, data_dir), low, high)


def filter_before(spark: SparkSession, data_dir: str, series=SERIES, end: str = FIRST_HOUR_END) -> DataFrame:
    """One server's landed samples strictly before ``end``."""
    return audit.filter_before(src.landed_samples(spark, data_dir), series, end)


def filter_time_range(
    spark: SparkSession, data_dir: str, series=SERIES, start: str = SECOND_HOUR[0], end: str = SECOND_HOUR[1]
) -> DataFrame:
    """One server's landed samples in a range closed at both ends."""
    return audit.filter_time_range(src.landed_samples(spark, data_dir), series, start, end)


def sum_before(spark: SparkSession, data_dir: str, series=SERIES, end: str = FIRST_HOUR_END) -> DataFrame:
    """Sum of one server's readings strictly before ``end``."""
    return audit.sum_before(src.landed_samples(spark, data_dir), series, end)


def sum_time_range(
    spark: SparkSession, data_dir: str, series=SERIES, start: str = SECOND_HOUR[0], end: str = SECOND_HOUR[1]
) -> DataFrame:
    """Sum of one server's readings in a closed range."""
    return audit.sum_time_range(src.landed_samples(spark, data_dir), series, start, end)


def lookup_bucket(spark: SparkSession, data_dir: str, series=SERIES, bucket: str = LOOKUP_BUCKET) -> DataFrame:
    """Stored total and count of one server's hourly bucket: zero or one row."""
    return audit.lookup_bucket(src.stored_hourly(spark, data_dir), series, bucket)


def preview_rollup(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored buckets by server, then hour."""
    return audit.preview_rollup(src.stored_hourly(spark, data_dir), n)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four tables, every row counted."""
    readers = {
        "qos_samples": src.landed_table,
        "keyed_samples": src.keyed_table,
        "sample_batch": lambda s, d: src.keyed_table(s, d, "sample_batch"),
        "compact_hourly": src.hourly_table,
    }
    parts = [
        audit.count_rows(read(spark, data_dir)).select(F.lit(name).alias("table_name"), "row_count")
        for name, read in readers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_out_of_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings outside the band, every row counted."""
    return audit.count_out_of_band(src.landed_samples(spark, data_dir))


def count_out_of_band_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-band readings per server; clean servers report 0."""
    return audit.count_out_of_band_by_series(src.landed_samples(spark, data_dir))


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers present in the landed samples."""
    return audit.distinct_series(src.landed_samples(spark, data_dir))


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: rows, NULL readings and times, repeats, out-of-band and pre-2024 rows."""
    landed = src.landed_samples(spark, data_dir, extra=("received_at", "batch_id"))
    return audit.data_quality_counts(landed)


def duplicate_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-and-time keys held by several landed rows, with their distinct readings."""
    return audit.duplicate_sample_keys(src.landed_samples(spark, data_dir, ("batch_id",)))


def out_of_band_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and out-of-band readings per server and clock hour."""
    return rollup.out_of_band_hourly_counts(src.landed_samples(spark, data_dir))


def keyed_store_vs_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: keys in both tables, only stored, only landed, and disagreeing readings."""
    return audit.keyed_store_vs_landed(src.landed_samples(spark, data_dir), src.keyed_samples(spark, data_dir))


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed samples whose key is not in the keyed store."""
    keys = src.keyed_samples(spark, data_dir).select("series", "ts")
    return delete_keys(src.landed_samples(spark, data_dir), keys)


def validate_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations the waiting batch would cause in the keyed store."""
    batch = src.keyed_samples(spark, data_dir, "sample_batch")
    return audit.validate_batch_keys(batch, src.keyed_samples(spark, data_dir))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed sample with the start of its clock hour."""
    return src.landed_samples(spark, data_dir).withColumn("bucket", bucket_of("ts"))


def stale_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored buckets missing from, absent in or differing from a fresh rollup."""
    fresh = rollup.hourly_rollup(src.landed_samples(spark, data_dir))
    return audit.stale_bucket_report(src.stored_hourly(spark, data_dir), fresh)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late landed rows arrive, per server and lateness band."""
    return audit.late_arrival_report(src.landed_samples(spark, data_dir, extra=("received_at",)))


def keyed_store_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing 5-minute ticks per server in the keyed store."""
    return audit.keyed_store_gap_report(src.keyed_samples(spark, data_dir), 300)


def landed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings missing per server at the cadence it is set to report with."""
    cadence = spark.read.parquet(src.table_path(data_dir, "server_cadence"))
    cadence = cadence.select(F.col("server_id").alias("series"), "cadence_us")
    return audit.landed_gap_report(src.landed_samples(spark, data_dir), cadence)


def out_of_band_episodes(spark: SparkSession, data_dir: str, low: int = 30, high: int = 50) -> DataFrame:
    """Per server, the episodes during which its readings stayed outside the band:
    when each began and ended, and how far it went."""
    return episodes(src.landed_samples(spark, data_dir), out_of_band("value", low, high))
