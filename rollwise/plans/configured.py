"""Clean, roll up and profile tables whose names and columns come from settings.

The stored tables keep their configured names from one run to the next, so other
tools can read them as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators import merge, outliers, rollup
from rollwise.plans.common import work_folder
from rollwise.sources import samples as src
from rollwise.sources import staged


@dataclass(frozen=True)
class Settings:
    """Table names, and for each table its columns by the role they play."""

    samples: str = "qos_samples"
    sample_columns: dict[str, str] = field(
        default_factory=lambda: {"series": "server_id", "ts": "sampletime", "value": "samplevalue"})
    cleaned: str = "cleaned_data"
    hourly: str = "compact_hourly"
    hourly_columns: dict[str, str] = field(default_factory=lambda: dict(rollup.CONFIGURED_ROLLUP_NAMES))
    profile: str = "hourly_profile"
    profile_columns: dict[str, str] = field(
        default_factory=lambda: {"hour_of_day": "Hours", "average_value": "average_value", "series": "Server"})
    threshold: float = 1

    def __post_init__(self):
        for columns in (self.sample_columns, self.hourly_columns, self.profile_columns):
            if len({name.lower() for name in columns.values()}) < len(columns):
                raise ValueError(f"two roles share a column name: {columns}")


def named(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Role columns under their configured names, in the order of the settings."""
    return df.select(*(df[role].alias(name) for role, name in columns.items()))


def roles(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Configured columns under the names of their roles."""
    missing = [name for name in columns.values() if name not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; have {df.columns}")
    return df.select(*(df[f"`{name}`"].alias(role) for role, name in columns.items()))


def configured_clean_rollup_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """Clean the samples, upsert their hourly rollup into the stored hourly table and
    rebuild the profile from it, all under the names in ``settings``.

    The tables are folders of ``work_dir`` named by the settings.  The hourly table
    starts as the stored rollup.  A step that is done for the present samples is not
    done again, so a stopped job goes on where it was.
    """
    settings = settings or Settings()
    work = work_folder(spark, "configured_clean_rollup_profile", work_dir)
    cleaned, hourly, profile = (f"{work}/{name}" for name in (settings.cleaned, settings.hourly, settings.profile))
    tag = f"samples.{src.landing_id(spark, data_dir, settings.samples)}"

    def clean() -> DataFrame:
        samples = roles(spark.read.parquet(src.table_path(data_dir, settings.samples)), settings.sample_columns)
        return named(outliers.remove_outliers_by_series(samples, settings.threshold).cleaned, settings.sample_columns)

    def upsert() -> DataFrame:
        fresh = rollup.hourly_rollup(roles(staged.read(spark, cleaned), settings.sample_columns))
        stored = roles(staged.read(spark, hourly), settings.hourly_columns)
        return named(merge.upsert_replace(stored, fresh), settings.hourly_columns)

    def rebuild() -> DataFrame:
        stored = roles(staged.read(spark, hourly), settings.hourly_columns)
        return named(rollup.hour_of_day_profile(stored), settings.profile_columns)

    staged.run_once(spark, cleaned, tag, clean)
    staged.run_once(spark, hourly, "seed", lambda: named(src.stored_hourly(spark, data_dir), settings.hourly_columns))
    staged.run_once(spark, hourly, tag, upsert)
    return staged.run_once(spark, profile, tag, rebuild)
