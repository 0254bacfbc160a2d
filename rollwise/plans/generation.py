"""Synthetic load-test readings and the deployed generate, clean, roll up
chain.

The generated rows stand in for the landed samples: series, ts and value take
the types of ``qos_samples``' server, time and reading columns, whose declared
schema is checked, but none of its rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.measures import out_of_band
from rollwise.operators import merge, outliers, rollup
from rollwise.operators.zscore import group_statistics
from rollwise.plans.common import log, work_folder
from rollwise.plans.tables import job_database, load_samples
from rollwise.sources import catalog
from rollwise.sources import generate as gen
from rollwise.sources import samples as src

SEED = 42


def _sample_types(spark: SparkSession, data_dir: str) -> dict[str, str]:
    schema = src.landed_table(spark, data_dir).schema
    return {
        "series": schema["server_id"].dataType.simpleString(),
        "ts": schema["sampletime"].dataType.simpleString(),
        "value": schema["samplevalue"].dataType.simpleString(),
    }


def generate_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers 1-3, every 5 minutes of 2024, both bounds inclusive."""
    types = _sample_types(spark, data_dir)
    grid = gen.generate_time_grid(spark)
    return grid.select(F.col("series").cast(types["series"]).alias("series"), "tick",
                       F.col("ts").cast(types["ts"]).alias("ts"))


def generated_year(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The generated year typed like the landed samples' role columns."""
    types = _sample_types(spark, data_dir)
    rows = gen.generate_samples(gen.generate_time_grid(spark), seed=seed)
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in ("series", "ts", "value")])


def generate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings for the standard load-test grid, seed 42."""
    return generated_year(spark, data_dir)


def generated_distribution_check(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per series: rows, share outside the band, mean and population deviation
    of a generated year, to hold against the intended 0.1584, 42 and 14.674."""
    rows = generated_year(spark, data_dir, seed)
    stats = group_statistics(rows, ["series"])
    band = rows.groupBy("series").agg(F.count_if(out_of_band("value")).alias("_oob"))
    return stats.join(band, "series").select(
        "series",
        F.col("rows").alias("row_count"),
        (F.col("_oob") / F.col("rows")).alias("out_of_band_share"),
        "mean",
        "stddev_pop",
    )


def generate_year_samples(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create the samples table if absent and load a generated year into it."""
    work = work_folder(spark, "generate_year_samples", work_dir)
    table = f"{job_database(spark, work)}.samples"
    load_samples(spark, table, generated_year(spark, data_dir), f"seed{SEED}")
    return spark.table(table).select("series", "ts", "value")


def deployed_clean_rollup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Generate and store a year of samples, delete whole-table outliers at
    threshold 2 from the stored table, roll up and upsert into an empty hourly
    table.  Each stage starts after the previous one has committed."""
    work = work_folder(spark, "deployed_clean_rollup", work_dir)
    db = job_database(spark, work)
    samples_table, hourly_table = f"{db}.samples", f"{db}.hourly"
    # A rerun starts from a fresh year instead of adding a second one.
    catalog.overwrite_table(generated_year(spark, data_dir).select("series", "value", "ts"), samples_table)
    stored = spark.table(samples_table).select("series", "ts", "value")
    cleaning = outliers.remove_outliers_global(stored, 2)
    log.info("deployed_clean_rollup: %d rows flagged", cleaning.flagged_count())
    catalog.overwrite_table(cleaning.cleaned.select("series", "value", "ts"), samples_table)
    catalog.create_table_if_absent(spark, hourly_table, src.ROLLUP_SCHEMA)
    batch = rollup.hourly_rollup(spark.table(samples_table))
    catalog.overwrite_table(merge.upsert_replace(spark.table(hourly_table), batch), hourly_table)
    return spark.table(hourly_table)
