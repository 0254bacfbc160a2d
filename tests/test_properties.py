"""Algebraic properties of the merges and the batch rollup."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollwise.operators import merge, rollup
from rollwise.plans.incremental import batch_rollup
from tests.golden import samples

T0 = datetime(2024, 1, 1)
rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 5 * 12 * 3 - 1), st.one_of(st.none(), st.integers(-1, 120))),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def as_samples(spark, rows):
    return samples(spark, [(s, T0 + timedelta(minutes=m), v) for s, m, v in rows])


def table(df):
    return sorted(tuple(r) for r in df.select("series", "bucket", "minimum", "maximum", "average", "total", "n").collect())


@SETTINGS
@given(rows=rows_strategy, cut=st.integers(0, 40))
def test_upsert_is_idempotent(spark, rows, cut):
    stored = rollup.hourly_rollup(as_samples(spark, rows[:cut] or rows))
    batch = rollup.hourly_rollup(as_samples(spark, rows[cut:] or rows))
    once = merge.upsert_replace(stored, batch)
    assert table(merge.upsert_replace(once, batch)) == table(once)


@SETTINGS
@given(rows=rows_strategy, cut=st.integers(0, 40))
def test_merged_extremes_do_not_depend_on_the_split(spark, rows, cut):
    full = [r for r in rows if r[2] is not None]
    if not full:
        return
    a, b = full[:cut], full[cut:]
    whole = rollup.hourly_rollup(as_samples(spark, full))
    empty = whole.limit(0)
    stored = rollup.hourly_rollup(as_samples(spark, a)) if a else empty
    batch = rollup.hourly_rollup(as_samples(spark, b)) if b else empty
    assert table(merge.upsert_accumulate(stored, batch, "merge")) == table(whole)


@SETTINGS
@given(rows=rows_strategy, batches=st.lists(st.integers(0, 3), min_size=40, max_size=40))
def test_batch_rollup_equals_applying_batches_in_turn(spark, rows, batches):
    landed = spark.createDataFrame(
        [(s, T0 + timedelta(minutes=m), v, batches[i]) for i, (s, m, v) in enumerate(rows)],
        "series int, ts timestamp_ntz, value int, batch_id long",
    )
    stored = rollup.hourly_rollup(as_samples(spark, rows[:3]))
    in_turn = stored
    for b in sorted(set(batches[: len(rows)])):
        part = landed.filter(landed.batch_id == b).drop("batch_id")
        in_turn = merge.upsert_accumulate(in_turn, rollup.hourly_rollup(part), "replace")
    at_once = merge.upsert_accumulate(stored, batch_rollup(landed), "replace")
    assert table(at_once) == table(in_turn)


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    from rollwise.operators.zscore import group_statistics, zscore_by_series
    from rollwise.sources import samples as src

    landed = src.landed_samples(spark, f"{data_root}/sf0.01")
    one = zscore_by_series(landed.repartition(1))
    many = zscore_by_series(landed.repartition(13, "ts"))
    key = ["series", "ts", "value", "z_score"]
    assert sorted(map(tuple, one.select(key).collect()), key=repr) == sorted(map(tuple, many.select(key).collect()), key=repr)
    a = group_statistics(landed.repartition(3), ["series"]).collect()
    b = group_statistics(landed.repartition(17, "value"), ["series"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
