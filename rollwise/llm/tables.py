"""Intermediate tables in the cluster's shared folder, and joins back to texts."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.session import new_work_dir

# Lets Spark delete a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# The folders that this process wrote, by the DataFrame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and reread it.

    What follows starts from files that every executor can read, so a lost
    executor costs no more than its running tasks, and nothing upstream is
    computed twice.  The shuffle files behind the table are no longer needed
    once it is written, so they do not add up over the steps of a job.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, 'llm')}/{name}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``materialise`` returned and that nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def attach(docs: DataFrame, found: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the columns of ``found`` (one row for each key) packed into
    the struct ``_found``; null where there is no row or the key is null.

    The struct keeps the new columns apart from any the documents have.
    """
    values = [c for c in found.columns if c != key]
    packed = found.select(F.col(key).alias("_key"), F.struct(*values).alias("_found"))
    return docs.join(packed, docs[key] == packed["_key"], "left").drop("_key")


def text_key() -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64("text")


def match_rows(docs: DataFrame, found: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, beside its row of ``found`` as the
    struct ``found``.

    ``found`` has one row for each ``text_key`` and value of the columns ``keys``; a
    null key matches a null key.  The structs keep columns of the same name apart,
    whatever the documents bring.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_key().alias("of_text"))
    facts = found.select(F.struct("*").alias("found"))
    same = F.col("of_text") == F.col("found.text_key")
    for key in keys:
        same &= F.col(f"doc.{key}").eqNullSafe(F.col(f"found.{key}"))
    return rows.join(facts, same, how).select("doc", "found")
