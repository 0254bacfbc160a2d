"""Keyed reports from a bucketed copy of the samples."""

from datetime import datetime, timedelta

from rollwise import session
from rollwise.plans import tables
from rollwise.sources import catalog, samples

T0 = datetime(2024, 5, 1)
SCHEMA = "series int, ts timestamp_ntz, value int"


def shuffled_by(df) -> list[str]:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


def test_summary_by_hand_and_without_a_shuffle_of_readings(spark, work_dir):
    steady = [(1, T0 + timedelta(minutes=i), 10 + 2 * (i % 2)) for i in range(20)]
    # The spike takes a second reading of its minute along; a spike without a time stays.
    rows = [*steady, (1, T0 + timedelta(days=1), 500), (1, T0 + timedelta(days=1), 11), (2, T0, None), (3, T0, 7),
            (3, T0 + timedelta(hours=1), 7), (None, T0, 5), (4, None, 90), *((4, T0 + timedelta(hours=i), 1) for i in range(9))]
    table = f"{tables.job_database(spark, work_dir)}.readings"
    readings = spark.createDataFrame(rows, SCHEMA)
    catalog.write_bucketed(readings, table, ["series", "ts"], 4)
    report = tables.summarize_cleaning(spark.table(table))
    expected = {(1, 22, 2, 10, 12, 11.0), (2, 1, 0, None, None, None), (3, 2, 0, 7, 7, 7.0), (4, 10, 0, 1, 90, 9.9)}
    assert set(map(tuple, report.collect())) == expected
    assert not [keys for keys in shuffled_by(report) if "ts#" in keys]
    assert [keys for keys in shuffled_by(tables.summarize_cleaning(readings)) if "ts#" in keys]

    catalog.write_bucketed(readings.where("series = 3"), table, ["series", "ts"], 4)
    assert spark.table(table).count() == 2


def test_a_larger_table_gets_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    rows = [(i % 3, i % 7, T0 + timedelta(minutes=i), T0 + timedelta(minutes=i), i // 10) for i in range(1000)]
    spark.createDataFrame(rows, samples.LANDED_SCHEMA).write.parquet(samples.table_path(str(tmp_path), "qos_samples"))

    def buckets(**given) -> tuple[str, list]:
        work = str(tmp_path / f"work{len(given)}")
        report = tables.bucketed_cleaning_summary(spark, str(tmp_path), work, **given)
        about = spark.sql(f"DESCRIBE FORMATTED {tables.job_database(spark, work)}.keyed_copy")
        return about.where("col_name = 'Num Buckets'").first()["data_type"], sorted(map(tuple, report.collect()))

    many, few = buckets(), buckets(buckets=2)
    assert (many[0], few[0]) == ("25", "2")
    assert many[1] == few[1] and sum(row[1] for row in many[1]) == 1000
