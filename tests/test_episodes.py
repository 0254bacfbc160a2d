"""Episodes against a plain walk through each series, on made-up readings."""

import random
from datetime import datetime, timedelta

from rollwise import session
from rollwise.functions.measures import out_of_band
from rollwise.operators.episodes import episodes
from tests.golden import samples

T0 = datetime(2024, 3, 9)


def walk(rows):
    times = {}
    for series, ts, value in rows:
        if series is not None and ts is not None and value is not None:
            times.setdefault(series, {}).setdefault(ts, []).append(value)
    out = []
    for series, seen in times.items():
        run = []
        for ts in [*sorted(seen), None]:
            if ts is not None and any(v < 30 or v > 50 for v in seen[ts]):
                run.append(ts)
            elif run:
                values = [v for t in run for v in seen[t]]
                out.append((series, run[0], run[-1], len(run), min(values), max(values)))
                run = []
    return sorted(out)


def found(spark, rows):
    return sorted(tuple(r) for r in episodes(samples(spark, rows), out_of_band("value")).collect())


def test_same_episodes_as_a_walk(spark):
    draw, rows = random.Random(4), []
    for series in range(6):
        # From mostly in band to mostly out, so some episodes span several days.
        for tick in range(0, 400, 1 + series):
            value = draw.randint(51, 99) if draw.random() < series / 5 else draw.randint(30, 50)
            rows.append((series, T0 + timedelta(minutes=20 * tick), value))
    rows += draw.sample(rows, 60)
    rows += [(s, t, 10) for s, t, _ in draw.sample(rows, 9)]  # conflicting readings of one time
    rows += [(None, T0, 99), (1, None, 99), (1, T0 + timedelta(days=2), None)]
    assert found(spark, rows) == walk(rows)


def test_band_ends_days_without_readings_and_midnight(spark):
    day = timedelta(days=1)
    rows = [(1, T0, 30), (1, T0 + 3 * day, 51), (1, T0 + 9 * day - timedelta(microseconds=1), 52),
            (1, T0 + 9 * day, 29), (1, T0 + 12 * day, 50), (1, T0 + 12 * day + timedelta(hours=1), 7)]
    assert found(spark, rows) == [
        (1, T0 + 3 * day, T0 + 9 * day, 3, 29, 52),
        (1, T0 + 12 * day + timedelta(hours=1), T0 + 12 * day + timedelta(hours=1), 1, 7, 7)]
    assert found(spark, []) == []


def shuffles(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.count("Exchange hashpartitioning"), text.count("REPARTITION_BY_NUM"), text.count("Union")


def test_readings_are_shuffled_once_unless_many_share_a_time(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    single = [(i % 7, T0 + timedelta(hours=i), 20 + i % 40) for i in range(900)]
    even = episodes(samples(spark, single), out_of_band("value"))
    assert shuffles(even) == (2, 1, 0)  # the readings, then the runs that were found
    assert sorted(map(tuple, even.collect())) == walk(single)
    # An unset clock: these are combined before their shuffle, so no task gets them all.
    hot = [*single, *[(1, datetime(1970, 1, 1), 60 + i % 3) for i in range(500)]]
    crowded = episodes(samples(spark, hot), out_of_band("value"))
    assert shuffles(crowded) == (4, 1, 1)
    assert sorted(map(tuple, crowded.collect())) == walk(hot)
