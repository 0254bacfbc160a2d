"""JDBC round trips against Derby running inside the Spark JVM, and the
declared-schema read."""

import uuid

import pytest
from rollwise.sources import samples as src

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_declared_schema_is_enforced(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, 2)], "server_id int, samplevalue long").write.parquet(path)
    with pytest.raises(ValueError, match="samplevalue"):
        src.read_declared(spark, path, src.LANDED_SCHEMA)


def test_missing_declared_column_fails(spark, tmp_path):
    path = str(tmp_path / "short.parquet")
    spark.createDataFrame([(1, 2)], "server_id int, samplevalue int").write.parquet(path)
    with pytest.raises(ValueError, match="missing column sampletime"):
        src.read_declared(spark, path, src.LANDED_SCHEMA)
