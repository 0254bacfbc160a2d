"""Streams over a landing folder of made-up readings, with restarts."""

from datetime import datetime, timedelta

import pytest

from rollwise.operators import rollup
from rollwise.streaming import jobs
from tests.golden import samples

T0 = datetime(2024, 1, 1)


def landed_rows(batch, n=6, start=0):
    return [(s, 20 + (i * 7 + batch * 13) % 40, T0 + timedelta(minutes=5 * (i + start)), T0, batch)
            for s in (1, 2) for i in range(n)]


def land(spark, folder, batch, rows):
    """Write one landing file; files get increasing modification times, the
    order in which a file stream picks them up."""
    import glob
    import os

    before = set(glob.glob(f"{folder}/*.parquet"))
    df = spark.createDataFrame(rows, "server_id int, samplevalue int, sampletime timestamp_ntz, received_at timestamp_ntz, batch_id long")
    df.coalesce(1).write.mode("append").parquet(folder)
    for path in set(glob.glob(f"{folder}/*.parquet")) - before:
        stamp = 1_700_000_000 + 60 * batch
        os.utime(path, (stamp, stamp))


def table(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_append_and_rollup_survive_restarts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    all_rows = []
    for batch in range(4):
        rows = landed_rows(batch, start=batch * 3)
        if batch == 2:
            rows = rows + rows[:2]  # a batch landed with repeated rows
        all_rows += rows
        land(spark, landing, batch, rows)
        # Each call stops once the landed files are consumed: a restart.
        appended = jobs.sample_append(spark, landing, f"{work}/samples", f"{work}/cp1")
        hourly = jobs.hourly_rollup(spark, landing, f"{work}/hourly", f"{work}/cp2")
        counts = jobs.out_of_band_counts(spark, landing, f"{work}/oob", f"{work}/cp3")
    assert appended.count() == len(all_rows)
    expected = rollup.hourly_rollup(samples(spark, [(s, t, v) for s, v, t, _, _ in all_rows]))
    cols = ["series", "bucket", "minimum", "maximum", "total", "n"]
    assert table(hourly, cols) == table(expected, cols)
    oob = {s: sum(1 for x, v, *_ in all_rows if x == s and (v < 30 or v > 50)) for s in (1, 2)}
    assert {r["series"]: r["out_of_band"] for r in counts.collect()} == oob


def test_accumulate_applies_each_batch_once(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    empty = spark.createDataFrame([], "series int, bucket timestamp_ntz, minimum int, maximum int, average double, total long, n long")
    all_rows = []
    for batch in range(3):
        rows = landed_rows(batch, start=batch * 2)
        all_rows += rows
        land(spark, landing, batch, rows)
        # Compacting after every second patch must not change the result.
        out = jobs.accumulate(spark, landing, empty, f"{work}/hourly", f"{work}/cp", "merge", compact_after=2)
    expected = rollup.hourly_rollup(samples(spark, [(s, t, v) for s, v, t, _, _ in all_rows]))
    cols = ["series", "bucket", "minimum", "maximum", "total", "n"]
    assert table(out, cols) == table(expected, cols)


@pytest.mark.parametrize("trigger_bytes", [1, jobs.TRIGGER_BYTES])
def test_accumulate_with_replaced_extremes_applies_batches_in_turn(spark, tmp_path, trigger_bytes):
    from rollwise.operators import merge

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    empty = spark.createDataFrame([], "series int, bucket timestamp_ntz, minimum int, maximum int, average double, total long, n long")
    batches = [landed_rows(b, start=b) for b in range(3)]
    for b, rows in enumerate(batches):
        land(spark, landing, b, rows)
    out = jobs.accumulate(spark, landing, empty, f"{work}/hourly", f"{work}/cp", "replace", trigger_bytes=trigger_bytes)
    expected = empty
    for rows in batches:
        part = rollup.hourly_rollup(samples(spark, [(s, t, v) for s, v, t, _, _ in rows]))
        expected = merge.upsert_accumulate(expected, part, "replace")
    cols = ["series", "bucket", "minimum", "maximum", "average", "total", "n"]
    assert table(out, cols) == table(expected, cols)


@pytest.mark.parametrize("trigger_bytes", [1, jobs.TRIGGER_BYTES])
def test_watermark_closes_buckets_and_drops_late_rows(spark, tmp_path, trigger_bytes):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    hour = timedelta(hours=1)

    def reading(t, v, landed=None):
        return (1, v, t, landed or t, 0)

    # Hours 0-5 land on time; a reading for hour 0 lands at 09:00, long after
    # its bucket closed, and one for 00:20 lands just within the allowance.
    on_time = [reading(T0 + k * hour + timedelta(minutes=m), 10 * k + m) for k in range(6) for m in (0, 30)]
    land(spark, landing, 0, on_time + [reading(T0 + timedelta(minutes=20), 5, T0 + 2 * hour)])
    land(spark, landing, 1, [reading(T0 + timedelta(minutes=10), 999, T0 + 9 * hour)])
    land(spark, landing, 2, [reading(T0 + 9 * hour, 1)])
    out = jobs.rollup_with_watermark(spark, landing, f"{work}/hourly", f"{work}/cp", lateness="1 hour", trigger_bytes=trigger_bytes)
    got = {r["bucket"]: (r["n"], r["total"]) for r in out.collect()}
    # Closed hours hold exactly their on-time readings; the late 999 is dropped.
    assert got[T0] == (3, 0 + 30 + 5)
    assert all(got[T0 + k * hour] == (2, 2 * 10 * k + 30) for k in range(1, 6))
    assert 999 not in {r["maximum"] for r in out.collect()}
