"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from importlib import resources

import duckdb
import pandas as pd

TABLES = ("qos_samples", "keyed_samples", "sample_batch", "compact_hourly", "server_cadence")


def sql_text(name: str) -> str:
    return resources.files("rollwise.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_datetime64().astype("datetime64[us]").astype("int64"))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    import datetime as dt

    if isinstance(v, dt.datetime):
        return _norm(pd.Timestamp(v))
    return (1, str(v))


def _normalized(df: pd.DataFrame) -> list[tuple]:
    def cell(x):
        return _norm(None if (not isinstance(x, str) and pd.isna(x)) else x)

    return [tuple(cell(x) for x in rec) for rec in df.itertuples(index=False, name=None)]


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    got = spark_rows(spark_df)
    want = duckdb_rows(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normalized(got), _normalized(want)
    if not ordered:
        g, w = sorted(g), sorted(w)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
