from pyspark.sql import functions as F

from rollwise.operators import merge, outliers, rollup
from rollwise.operators.zscore import group_statistics
from tests.golden import GOLDEN, samples, ts


def keys_of(df):
    return sorted((r["series"], r["ts"]) for r in df.select("series", "ts").collect())


def test_moments(spark):
    df = samples(spark, GOLDEN)
    g = group_statistics(df, []).first()
    assert g["mean"] == 62 and abs(g["stddev_pop"] - 25.6281) < 1e-4
    per = {r["series"]: r for r in group_statistics(df, ["series"]).collect()}
    assert per[1]["mean"] == 50 and abs(per[1]["stddev_pop"] - 23.1229) < 1e-4
    assert per[2]["mean"] == 80 and abs(per[2]["stddev_pop"] - 17.3205) < 1e-4


def test_global_outliers(spark):
    df = samples(spark, GOLDEN)
    got = keys_of(outliers.outliers_global(df, 1))
    want = sorted([(1, ts("2024-01-01 01:00")), (1, ts("2024-01-01 01:55")), (2, ts("2024-01-01 00:00")),
                   (2, ts("2024-01-01 00:05")), (2, ts("2024-01-01 00:10"))])
    assert got == want
    assert outliers.outliers_global(df, 2).count() == 0
    # No flagged rows: removal is a no-op rather than an error.
    assert outliers.remove_outliers_global(df, 2).cleaned.count() == 10


def test_series_outliers(spark):
    df = samples(spark, GOLDEN)
    assert keys_of(outliers.outliers_by_series(df, 1)) == [(1, ts("2024-01-01 01:00")), (2, ts("2024-01-01 01:00"))]
    assert keys_of(outliers.outliers_by_series(df, 2)) == [(1, ts("2024-01-01 01:00"))]


def test_rollup(spark):
    got = {
        (r["series"], r["bucket"]): (r["minimum"], r["maximum"], r["average"], r["total"], r["n"])
        for r in rollup.hourly_rollup(samples(spark, GOLDEN)).collect()
    }
    assert got == {
        (1, ts("2024-01-01 00:00")): (38, 42, 40.0, 120, 3),
        (1, ts("2024-01-01 01:00")): (30, 100, 65.0, 130, 2),
        (1, ts("2024-01-02 00:00")): (50, 50, 50.0, 50, 1),
        (2, ts("2024-01-01 00:00")): (90, 90, 90.0, 270, 3),
        (2, ts("2024-01-01 01:00")): (50, 50, 50.0, 50, 1),
    }


def test_profile_is_count_weighted(spark):
    r = rollup.hourly_rollup(samples(spark, GOLDEN))
    got = sorted(tuple(x) for x in rollup.hour_of_day_profile(r).collect())
    # A mean of hourly means would give 45 for series 1 at hour 0.
    assert got == [(0, 42.5, 1), (0, 90.0, 2), (1, 50.0, 2), (1, 65.0, 1)]
    direct = sorted(tuple(x) for x in rollup.profile_from_samples(samples(spark, GOLDEN)).collect())
    assert direct == got


def test_cleaned_profile(spark):
    cleaned = outliers.remove_outliers_by_series(samples(spark, GOLDEN), 1).cleaned
    got = sorted(tuple(x) for x in rollup.profile_from_samples(cleaned).collect())
    assert got == [(0, 42.5, 1), (0, 90.0, 2), (1, 30.0, 1)]


def test_upsert_replace_keeps_stale(spark):
    df = samples(spark, GOLDEN)
    stored = rollup.hourly_rollup(df)
    fresh = rollup.hourly_rollup(outliers.remove_outliers_by_series(df, 1).cleaned)
    got = {(r["series"], r["bucket"]): (r["minimum"], r["maximum"], r["average"], r["total"], r["n"])
           for r in merge.upsert_replace(stored, fresh).collect()}
    assert len(got) == 5
    assert got[(1, ts("2024-01-01 01:00"))] == (30, 30, 30.0, 30, 1)
    assert got[(2, ts("2024-01-01 01:00"))] == (50, 50, 50.0, 50, 1)


def test_accumulate_one_reading(spark):
    stored = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00"), 38, 42, 40.0, 120, 3)],
        "series int, bucket timestamp_ntz, minimum int, maximum int, average double, total long, n long",
    )
    batch = rollup.hourly_rollup(samples(spark, [(1, ts("2024-01-01 00:30"), 41)]))
    rep = merge.upsert_accumulate(stored, batch, "replace").first()
    assert (rep["minimum"], rep["maximum"], rep["average"], rep["total"], rep["n"]) == (41, 41, 40.25, 161, 4)
    mer = merge.upsert_accumulate(stored, batch, "merge").first()
    assert (mer["minimum"], mer["maximum"], mer["average"], mer["total"], mer["n"]) == (38, 42, 40.25, 161, 4)


def test_accumulate_onto_itself_doubles(spark):
    r = rollup.hourly_rollup(samples(spark, GOLDEN))
    got = {(x["series"], x["bucket"]): x for x in merge.upsert_accumulate(r, r).collect()}
    for x in r.collect():
        y = got[(x["series"], x["bucket"])]
        assert (y["total"], y["n"]) == (2 * x["total"], 2 * x["n"])
        assert (y["minimum"], y["maximum"], y["average"]) == (x["minimum"], x["maximum"], x["average"])


def test_accumulate_all_null_bucket(spark):
    stored = spark.createDataFrame([], "series int, bucket timestamp_ntz, minimum int, maximum int, average double, total long, n long")
    batch = rollup.hourly_rollup(samples(spark, [(1, ts("2024-01-01 00:30"), None)]))
    row = merge.upsert_accumulate(stored, batch).first()
    assert (row["minimum"], row["maximum"], row["average"], row["total"], row["n"]) == (None, None, 0.0, None, 0)


def test_window_of_hour_ignores_session_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York time, the session zone.
    r = rollup.hourly_rollup(samples(spark, [(1, ts("2024-03-10 02:30"), 5), (1, ts("2024-03-10 02:59:59.999999"), 7)]))
    assert [(x["bucket"], x["n"]) for x in r.collect()] == [(ts("2024-03-10 02:00"), 2)]


def test_all_null_bucket_rollup(spark):
    r = rollup.hourly_rollup(samples(spark, [(1, ts("2024-01-01 00:30"), None)])).first()
    assert (r["n"], r["total"], r["minimum"], r["average"]) == (0, None, None, None)


def test_outliers_keep_column_types(spark):
    df = outliers.outliers_by_series(samples(spark, GOLDEN), 1)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "timestamp_ntz", "int", "double"]
    assert df.filter(F.col("z_score").isNull()).count() == 0
