import uuid
from datetime import datetime

import pytest
from pyspark.sql import types as T

from rollwise.sources import catalog

SCHEMA = T.StructType([T.StructField("series", T.IntegerType()), T.StructField("ts", T.TimestampNTZType()),
                       T.StructField("value", T.IntegerType())])
T0 = datetime(2024, 1, 1)


@pytest.fixture()
def db(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, name, str(tmp_path / "wh"))
    return name


def rows(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=repr)


def test_create_only_when_absent(spark, db):
    table = f"{db}.s"
    assert catalog.create_table_if_absent(spark, table, SCHEMA)
    catalog.append_rows(spark.createDataFrame([(1, T0, 5)], SCHEMA), table)
    assert not catalog.create_table_if_absent(spark, table, SCHEMA)
    assert rows(spark, table) == [(1, T0, 5)]
    assert catalog.column_names(spark, table) == "series,ts,value"


def test_append_unique_is_all_or_nothing(spark, db):
    table = f"{db}.keyed"
    catalog.create_table_if_absent(spark, table, SCHEMA)
    catalog.append_rows(spark.createDataFrame([(1, T0, 5)], SCHEMA), table)
    bad = spark.createDataFrame([(2, T0, 1), (2, T0, 2), (3, T0, 3)], SCHEMA)
    violations = catalog.append_unique(bad, table, ["series", "ts"])
    assert [(r["series"], r["reason"], r["row_count"]) for r in violations.collect()] == [(2, "repeated_in_batch", 2)]
    assert rows(spark, table) == [(1, T0, 5)]
    stored_again = spark.createDataFrame([(1, T0, 9)], SCHEMA)
    assert catalog.append_unique(stored_again, table, ["series", "ts"]).first()["reason"] == "already_stored"
    null_key = spark.createDataFrame([(None, T0, 9)], SCHEMA)
    assert catalog.append_unique(null_key, table, ["series", "ts"]).first()["reason"] == "null_key"
    good = spark.createDataFrame([(2, T0, 1), (3, T0, 3)], SCHEMA)
    assert catalog.append_unique(good, table, ["series", "ts"]).count() == 0
    assert len(rows(spark, table)) == 3


def test_replace_truncate_drop(spark, db):
    table = f"{db}.s"
    catalog.overwrite_table(spark.createDataFrame([(1, T0, 5)], SCHEMA), table)
    # Replacing a table from itself stages the rows first.
    catalog.overwrite_table(spark.table(table).selectExpr("series", "ts", "value + 1 AS value"), table)
    assert rows(spark, table) == [(1, T0, 6)]
    copy = f"{db}.copy"
    catalog.snapshot_table(spark.table(table), copy)
    catalog.truncate_table(spark, table)
    assert spark.table(table).count() == 0 and catalog.column_names(spark, table) == "series,ts,value"
    assert rows(spark, copy) == [(1, T0, 6)]
    catalog.drop_table(spark, copy)
    catalog.drop_table(spark, copy, if_exists=True)
    with pytest.raises(Exception):
        catalog.drop_table(spark, copy)
