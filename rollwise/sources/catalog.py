"""Catalog tables: create, append, replace, snapshot, truncate and drop.

Tables are Parquet tables in a Spark database.  Replacing a table never writes
over the files a job is reading: the new rows go to a staging table first,
which is then renamed into place.  This assumes a single writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.operators.joins import join_derived, materialize


def quote(name: str) -> str:
    """Quote a possibly database-qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database (at ``location`` when given) unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows ``name``."""
    return spark.catalog.tableExists(name)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, partition_by: str | None = None) -> bool:
    """Create an empty Parquet table with ``schema`` unless ``name`` exists.
    An existing table keeps its rows and schema.  Returns True when created."""
    if table_exists(spark, name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING parquet{partitioned}")
    return True


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows by column name, with no key check: duplicates stay."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name)


def append_unique(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Append ``df`` to ``name`` under a primary key on ``keys``.

    The batch is checked against itself and the table first; any NULL,
    repeated or already stored key rejects the whole batch and nothing is
    written.  Returns the violations (one row per offending key and reason,
    with how many batch rows hold it); no rows means the batch was appended.
    """
    spark = df.sparkSession
    stored = spark.table(name).select(*keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    def reason(text: str):
        return F.lit(text).alias("reason")

    nulls = df.filter(any_null).select(*keys, reason("null_key"), F.lit(1).cast("long").alias("row_count"))
    counted = df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = counted.filter(F.col("row_count") > 1).select(*keys, reason("repeated_in_batch"), "row_count")
    already = join_derived(stored, counted, keys, "inner").select(*keys, reason("already_stored"), "row_count")
    violations, found = materialize(nulls.unionByName(repeated).unionByName(already))
    if found == 0:
        append_rows(df, name)
    return violations


def overwrite_table(df: DataFrame, name: str) -> None:
    """Make ``df`` the whole content of ``name``, creating it if absent.

    ``df`` may read ``name`` itself: the rows are fully written to a staging
    table before the old table is dropped and the staging table renamed.
    """
    spark = df.sparkSession
    db, _, table = name.rpartition(".")
    staging = f"{db + '.' if db else ''}{table}__staging_{uuid.uuid4().hex[:8]}"
    df.write.format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(name)}")


def write_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int) -> None:
    """Store ``df`` as the table ``name``, with the rows of a key in one bucket.

    Grouping or joining the table by all of ``keys`` then needs no shuffle of its
    rows.  Buckets can't be split, so this suits keys with few rows each.
    """
    rows = df.repartition(buckets, *keys)
    rows.write.format("parquet").bucketBy(buckets, *keys).mode("overwrite").saveAsTable(name)


def snapshot_table(source: DataFrame, *targets: str) -> None:
    """Replace each target with an independent copy of ``source``.

    Each copy is written out, so later changes to the source or to one copy
    leave the others as they were (a view would not be independent).
    """
    for target in targets:
        overwrite_table(source, target)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row and keep the schema."""
    spark.sql(f"TRUNCATE TABLE {quote(name)}")


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Remove a table; without ``if_exists`` a missing table is an error."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{quote(name)}")


def column_names(spark: SparkSession, name: str) -> str:
    """The table's column names, comma-separated, in order."""
    return ",".join(spark.table(name).columns)
