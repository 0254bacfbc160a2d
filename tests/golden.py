"""Small hand-made inputs with hand-worked answers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

SAMPLE_DDL = "series int, ts timestamp_ntz, value int"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


# Ten readings over two series and two days: the rollup, outlier and profile
# cases below were worked out by hand.
GOLDEN = [
    (1, ts("2024-01-01 00:00"), 40),
    (1, ts("2024-01-01 00:05"), 42),
    (1, ts("2024-01-01 00:55"), 38),
    (1, ts("2024-01-01 01:00"), 100),
    (1, ts("2024-01-01 01:55"), 30),
    (1, ts("2024-01-02 00:00"), 50),
    (2, ts("2024-01-01 00:00"), 90),
    (2, ts("2024-01-01 00:05"), 90),
    (2, ts("2024-01-01 00:10"), 90),
    (2, ts("2024-01-01 01:00"), 50),
]


def samples(spark: SparkSession, rows, ddl: str = SAMPLE_DDL) -> DataFrame:
    return spark.createDataFrame(rows, ddl)
