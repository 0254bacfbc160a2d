"""Stored tables, landings and streams keep every row."""

import os
import shutil
from datetime import datetime, timedelta

import pytest
from rollwise.plans import hourly
from rollwise.sources import samples as src
from rollwise.streaming import jobs
from tests.golden import samples

T0 = datetime(2024, 1, 31, 22)


def landed(spark, folder, rows, mode="append"):
    """``rows`` (series, value, hour) as a landed table in ``folder``."""
    data = [(s, v, T0 + timedelta(hours=h), T0 + timedelta(hours=h), 1) for s, v, h in rows]
    spark.createDataFrame(data, src.LANDED_SCHEMA).coalesce(1).write.mode(mode).parquet(f"{folder}/qos_samples.parquet")


def test_stream_reads_files_much_older_than_the_newest(spark, tmp_path):
    for k in range(3):
        landed(spark, tmp_path, [(k, k, k)])
    folder = tmp_path / "qos_samples.parquet"
    old = sorted(folder.glob("*.parquet"))[0]
    os.utime(old, (os.path.getmtime(old) - 30 * 86400,) * 2)
    stream = jobs.landed_stream(spark, str(folder))
    query = (stream.writeStream.format("memory").queryName("old_files")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    count = spark.table("old_files").count()
    spark.catalog.dropTempView("old_files")
    assert count == 3


def test_each_landing_accumulates_once(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    spark.createDataFrame([], src.HOURLY_SCHEMA).write.parquet(f"{data}/compact_hourly.parquet")

    def totals():
        return [r.total for r in hourly.hourly_rollup_accumulate(spark, data, work).collect()]

    landed(spark, data, [(1, 10, 0)])
    assert totals() == totals() == [10]
    landed(spark, data, [(1, 5, 0)], mode="overwrite")
    assert totals() == totals() == [15]


def test_a_column_missing_from_one_file_is_an_error(spark, tmp_path):
    landed(spark, tmp_path, [(1, 10, 0)])
    path = f"{tmp_path}/qos_samples.parquet"
    spark.read.parquet(path).drop("samplevalue").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="missing column samplevalue"):
        src.landed_samples(spark, str(tmp_path))
