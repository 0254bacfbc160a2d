"""The configured job under names other than the usual ones, on made-up tables."""

from datetime import datetime, timedelta

import pytest

from rollwise.plans.configured import Settings, configured_clean_rollup_profile
from rollwise.sources import samples as src
from rollwise.sources import staged

T0 = datetime(2024, 1, 1)

OTHER = Settings(
    samples="readings", sample_columns={"series": "Host name", "ts": "At", "value": "Reading"}, cleaned="kept",
    hourly="per_hour", hourly_columns={
        "series": "Host", "bucket": "Hour", "minimum": "Low", "maximum": "High", "average": "Mean", "total": "Sum", "n": "N"},
    profile="day", profile_columns={"series": "Host", "hour_of_day": "H", "average_value": "Typical"}, threshold=3)


def test_tables_keep_their_configured_names_after_an_upsert(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    rows = [(1, T0 + timedelta(minutes=i), 40 + i % 3) for i in range(50)] + [(1, T0 + timedelta(minutes=50), 9000)]
    spark.createDataFrame(rows, "`Host name` int, At timestamp_ntz, Reading int").write.parquet(f"{data}/readings.parquet")
    stored = [(1, T0, 1, 2, 1.5, 3, 2), (1, T0 + timedelta(hours=24), 10, 10, 10.0, 10, 1), (2, T0, None, None, 0.0, None, 0)]
    spark.createDataFrame(stored, src.HOURLY_SCHEMA).write.parquet(f"{data}/compact_hourly.parquet")
    for _ in range(2):  # a rerun changes nothing
        profile = configured_clean_rollup_profile(spark, data, work, OTHER)
        total = sum(r[2] for r in rows[:-1])
        assert profile.columns == ["Host", "H", "Typical"]
        assert {tuple(r) for r in profile.collect()} == {(1, 0, (total + 10) / 51), (2, 0, None)}
    hourly = staged.read(spark, f"{work}/per_hour")
    assert hourly.columns == list(OTHER.hourly_columns.values())
    assert hourly.where("Host = 1").orderBy("Hour").first()["N"] == 50
    kept = staged.read(spark, f"{work}/kept")
    assert kept.columns == ["Host name", "At", "Reading"] and kept.count() == 50


def test_settings_that_cannot_work(spark, tmp_path):
    with pytest.raises(ValueError, match="share a column name"):
        Settings(profile_columns={"series": "x", "hour_of_day": "X", "average_value": "y"})
