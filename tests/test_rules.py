"""Edge cases of scoring, removal and keyed appends."""

from datetime import datetime, timedelta

import pytest

from rollwise import session
from rollwise.operators import audit, outliers, rollup
from rollwise.operators.zscore import zscore_by_series
from tests.golden import samples

T0 = datetime(2024, 1, 1)


def series_of(spark, values):
    return samples(spark, [(1, T0 + timedelta(minutes=5 * i), v) for i, v in enumerate(values)])


def flagged(spark, values, nulls="propagate"):
    return sorted(r["value"] for r in outliers.outliers_by_series(series_of(spark, values), 1, nulls).collect())


def test_population_deviation(spark):
    # Sample deviation would flag none of these.
    assert flagged(spark, [0, 10, 20]) == [0, 20]


def test_two_points_sit_exactly_one_deviation_away(spark):
    assert flagged(spark, [10, 20]) == []
    assert flagged(spark, [1, 3]) == []


def test_constant_or_single_series_is_unscored(spark):
    assert flagged(spark, [7, 7, 7]) == []
    assert flagged(spark, [7]) == []
    z = zscore_by_series(series_of(spark, [7, 7, 7])).collect()
    assert all(r["z_score"] is None for r in z)


def test_null_reading_poisons_or_is_omitted(spark):
    values = [10, 10, 10, 100, None]
    assert flagged(spark, values, "propagate") == []
    assert flagged(spark, values, "omit") == [100]


def test_null_series_is_never_scored(spark):
    df = samples(spark, [(None, T0, 0), (None, T0 + timedelta(minutes=5), 100), (None, T0, 50)])
    assert all(r["z_score"] is None for r in zscore_by_series(df).collect())


def test_delete_by_key_removes_rows_sharing_a_flagged_key(spark):
    # Three normal readings plus a conflicting resend at 00:10.
    rows = [(1, T0, 10), (1, T0 + timedelta(minutes=5), 10), (1, T0 + timedelta(minutes=10), 10),
            (1, T0 + timedelta(minutes=10), 100)]
    result = outliers.remove_outliers_by_series(samples(spark, rows), 1)
    assert result.flagged_count() == 1
    assert result.cleaned.count() == 2


def test_null_keys_are_never_deleted(spark):
    rows = [(1, T0, 10), (1, T0 + timedelta(minutes=5), 12), (1, None, 100), (1, T0 + timedelta(minutes=10), 11)]
    result = outliers.remove_outliers_by_series(samples(spark, rows), 1)
    assert result.flagged_count() >= 1
    kept = [r["value"] for r in result.cleaned.collect()]
    assert 100 in kept


def test_flagged_report_is_ordered(spark):
    rows = [(s, T0 + timedelta(minutes=5 * i), v) for s, vals in ((1, [0, 10, 20]), (2, [0, 0, 10, 20, 20, 10]))
            for i, v in enumerate(vals)]
    report = outliers.remove_outliers_by_series(samples(spark, rows), 1).flagged_by_series().collect()
    assert [(r["series"], r["flagged"]) for r in report] == [(2, 4), (1, 2)]


def test_validate_batch_keys(spark):
    stored = samples(spark, [(1, T0, 1), (1, T0 + timedelta(minutes=5), 2)])
    batch = samples(spark, [
        (1, T0, 9),                              # already stored
        (1, T0 + timedelta(minutes=10), 3),      # repeated, identical rows
        (1, T0 + timedelta(minutes=10), 3),
        (None, T0, 4),                           # NULL key
        (2, T0, 5),                              # fine
    ])
    got = {(r["series"], r["ts"], r["reason"], r["row_count"]) for r in audit.validate_batch_keys(batch, stored).collect()}
    assert got == {
        (1, T0, "already_stored", 1),
        (1, T0 + timedelta(minutes=10), "repeated_in_batch", 2),
        (None, T0, "null_key", 1),
    }


def test_bad_null_mode(spark):
    with pytest.raises(ValueError):
        zscore_by_series(series_of(spark, [1, 2]), nulls="drop")


def test_rollup_of_cleaned_keys_shuffles_readings_once_unless_many_share_a_time(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    single = [(i % 3, T0 + timedelta(minutes=11 * i), 30 + i * 7 % 40) for i in range(900)]
    odd = [
        *single[:5], (0, T0, 500), (1, T0 + timedelta(minutes=11), 30),   # repeats and conflicts
        (4, T0, None), (4, T0, 3), (4, T0 + timedelta(hours=1), None),    # not scored
        (1, None, 40), (1, None, 500), (None, T0, 40), (5, datetime(1969, 12, 31, 23, 59), 1),
    ]
    # An unset clock: these are combined before their shuffle, so no task gets them all.
    hot = [(2, datetime(1970, 1, 1), 50)] * 700
    for rows, shuffles in ((single + odd, (1, 1)), (single + odd + hot, (3, 1)), ([], (1, 1))):
        df = samples(spark, rows)
        got = rollup.rollup_from_keys(outliers.cleaned_keys(df, by_day=True))
        # The statistics of each series are stored before; only what follows is planned here.
        text = got._jdf.queryExecution().executedPlan().toString()
        assert (text.count("Exchange hashpartitioning"), text.count("REPARTITION_BY_NUM")) == shuffles
        kept = rollup.hourly_rollup(outliers.remove_outliers_by_series(df).cleaned)
        assert sorted(map(str, got.collect())) == sorted(map(str, kept.collect()))
