from datetime import datetime, timedelta

import pandas as pd

from rollwise.plans.repeated import repeated_removal
from tests.golden import samples

T0 = datetime(2024, 1, 1)


def brute_force(rows, threshold=1.0):
    """Round after round in plain pandas, deleting by key."""
    cur = pd.DataFrame(rows, columns=["series", "ts", "value"])
    rounds = []
    for r in range(1, 1000):
        scored = cur[cur.series.notna()]
        st = scored.groupby("series").agg(n=("series", "size"), nv=("value", "count"), mean=("value", "mean"),
                                          sd=("value", lambda x: x.std(ddof=0)))
        ok = st[(st.nv == st.n) & (st.sd > 0) & (st.n > 1)]
        m = cur.merge(ok[["mean", "sd"]], left_on="series", right_index=True, how="left")
        flag = ((m.value - m["mean"]) / m.sd).abs().round(9) > threshold
        keys = {(s, t) for s, t, f in zip(m.series, m.ts, flag) if f and pd.notna(s) and pd.notna(t)}
        hit = [(s, t) in keys for s, t in zip(cur.series, cur.ts)]
        if not any(hit):
            break
        lost = cur[hit].groupby("series").size()
        fl = m[flag.values].groupby("series").size()
        rounds += [(r, int(s), int(fl.get(s, 0)), int(n)) for s, n in lost.items()]
        cur = cur[[not h for h in hit]]
    return list(map(tuple, cur.itertuples(index=False))), sorted(rounds)


def norm(rows):
    def clean(s, t, v):
        return (None if pd.isna(s) else int(s), None if pd.isna(t) else pd.Timestamp(t).to_pydatetime(), int(v))

    return sorted((clean(*r) for r in rows), key=repr)


def test_matches_brute_force_and_stops(spark):
    values = [40, 41, 39, 60, 20, 42, 38, 45, 35, 99, 0, 40, 41]
    rows = [(1, T0 + timedelta(minutes=5 * i), v) for i, v in enumerate(values)]
    rows += [(2, T0 + timedelta(minutes=5 * i), v) for i, v in enumerate([10, 10, 10, 30, 10])]
    # A far reading with no time: flagged every round, never deletable.
    rows += [(1, None, 100)]
    rows += [(None, T0, 500)]
    result = repeated_removal(samples(spark, rows), 1)
    remaining = [tuple(r) for r in result.remaining.collect()]
    rounds = sorted(tuple(r) for r in result.rounds.collect())
    want_rows, want_rounds = brute_force(rows)
    assert norm(remaining) == norm(want_rows)
    assert rounds == want_rounds
    assert repeated_removal(result.remaining, 1).rounds.count() == 0
