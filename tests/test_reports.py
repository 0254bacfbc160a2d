"""Lateness and gap reports on small made-up tables with edge rows."""

from datetime import datetime, timedelta
from decimal import Decimal

from rollwise import session
from rollwise.operators import audit, rollup
from tests.golden import samples

T0 = datetime(2024, 1, 1)


def test_lateness_bands(spark):
    rows = [
        (1, T0, T0 + timedelta(seconds=90)),                       # on time, at the limit
        (1, T0, T0 + timedelta(seconds=90, microseconds=1)),       # just late
        (1, T0, T0 + timedelta(hours=1)),
        (1, T0, T0 + timedelta(days=1)),
        (1, T0, T0 + timedelta(days=30)),
        (1, T0, T0 - timedelta(microseconds=500)),                 # stamped after landing
        (1, None, T0),
        (None, T0, T0),
    ]
    df = spark.createDataFrame(rows, "series int, ts timestamp_ntz, received_at timestamp_ntz")
    got = {(r["series"], r["band"]): r["row_count"] for r in audit.late_arrival_report(df).collect()}
    assert got == {
        (1, "on_time"): 1, (1, "minutes"): 2, (1, "hours"): 1, (1, "days"): 1,
        (1, "clock_ahead"): 1, (1, "no_time"): 1, (None, "on_time"): 1,
    }


def test_gap_report(spark):
    ticks = [0, 1, 2, 5, 9]  # five-minute ticks; 3, 4, 6, 7 and 8 are missing
    df = samples(spark, [(1, T0 + timedelta(minutes=5 * t), t) for t in ticks] + [(2, T0, 1), (2, None, 3)])
    got = {r["series"]: (r["expected"], r["present"], r["missing"]) for r in audit.keyed_store_gap_report(df).collect()}
    assert got == {1: (10, 5, 5), 2: (1, 1, 0)}


def test_rollup_keeps_decimal_totals(spark):
    df = spark.createDataFrame([(1, T0, Decimal("1.25")), (1, T0, Decimal("2.50"))],
                               "series int, ts timestamp_ntz, value decimal(10,2)")
    row = rollup.hourly_rollup(df).first()
    assert row["total"] == Decimal("3.75") and row["average"] == 1.875


def test_duplicate_keys_go_to_more_tasks_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    single = [(1, T0 + timedelta(minutes=i), i, i) for i in range(700)]
    hot = [(2, T0, i % 3 or None, i) for i in range(300)]
    df = spark.createDataFrame([*single, *hot, (1, T0, 0, 0), (None, T0, 1, 0), (None, T0, 1, 0)],
                               "series int, ts timestamp_ntz, value int, batch_id long")
    for rows in (df, df.drop("batch_id")):
        report = audit.duplicate_sample_keys(rows)
        assert set(map(tuple, report.collect())) == {(1, T0, 2, 1, False), (2, T0, 300, 2, True)}
        assert report.rdd.getNumPartitions() == 21


def test_quality_counts_shuffle_rows_once_unless_many_share_a_key(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    ddl = "series int, ts timestamp_ntz, value int, received_at timestamp_ntz, batch_id long"
    single = [(1, T0 + timedelta(minutes=i), 40, T0, i) for i in range(700)]
    odd = [
        (1, T0, 40, T0, 0),         # the first row again
        (1, T0, 99, T0, 0),         # its key with another reading
        (1, None, None, T0, 1), (1, None, None, T0, 1), (1, None, 20, T0, 1),
        (None, None, 51, T0, 1), (None, T0, 50, T0, 1), (None, T0, None, None, None),
    ]
    no_series = (None, 3, 1, 1, 0, 1, 1, 0)
    even = audit.data_quality_counts(spark.createDataFrame([*single, *odd], ddl))
    text = even._jdf.queryExecution().executedPlan().toString()
    assert (text.count("Exchange hashpartitioning"), text.count("REPARTITION_BY_NUM")) == (2, 1)
    assert set(map(tuple, even.collect())) == {(1, 705, 2, 3, 2, 2, 2, 0), no_series}
    # An unset clock: these are combined before their shuffle, so no task gets them all.
    hot = [(1, datetime(1970, 1, 1), 40, T0, i % 200) for i in range(400)]
    crowded = audit.data_quality_counts(spark.createDataFrame([*single, *odd, *hot], ddl))
    text = crowded._jdf.queryExecution().executedPlan().toString()
    assert (text.count("Exchange hashpartitioning"), text.count("REPARTITION_BY_NUM")) == (4, 1)
    assert set(map(tuple, crowded.collect())) == {(1, 1105, 2, 3, 202, 401, 2, 400), no_series}
    assert audit.data_quality_counts(spark.createDataFrame([], ddl)).collect() == []
