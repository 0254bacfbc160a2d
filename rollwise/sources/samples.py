"""The four metric tables and their role columns.

Operators work on *samples* with role names ``series``, ``ts`` and ``value``
and on *hourly rollups* with ``series, bucket, minimum, maximum, average,
total, n``.  These readers map the stored column names onto those roles.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLLUP_COLUMNS = ("series", "bucket", "minimum", "maximum", "average", "total", "n")

# Declared schemas of the stored tables.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("server_id", T.IntegerType()),
        T.StructField("samplevalue", T.IntegerType()),
        T.StructField("sampletime", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
KEYED_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.IntegerType()),
        T.StructField("samplevalue", T.IntegerType()),
        T.StructField("sampletime", T.TimestampNTZType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("server", T.IntegerType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("minimum", T.IntegerType()),
        T.StructField("maximum", T.IntegerType()),
        T.StructField("average", T.FloatType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("sample_count", T.IntegerType()),
    ]
)
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("series", T.IntegerType()),
        T.StructField("bucket", T.TimestampNTZType()),
        T.StructField("minimum", T.IntegerType()),
        T.StructField("maximum", T.IntegerType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("total", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


# Files whose schema is read at the same time.
FOOTERS_AT_ONCE = 16


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and fail unless each of its files has every declared
    column with the declared type.

    Spark takes a table's schema from one file and reads a column that another
    file lacks as NULL.  So the footer of every file is consulted, several at a
    time; no rows are read.
    """
    df = spark.read.parquet(path)
    files = df.inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, files if len(files) > 1 else [])
        for file, found in zip(files, schemas, strict=False):
            _check_declared(file, found, schema)
    _check_declared(path, df.schema, schema)
    return df.select(*[F.col(f.name) for f in schema.fields])


def _check_declared(path: str, actual: T.StructType, schema: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))


def landing_id(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A short name for the present contents of tables: it changes when their
    files do, so a step recorded under it runs once for each landing."""
    digest = hashlib.sha256()
    for name in names:
        root = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
            digest.update(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()[:16]


def project_samples(df: DataFrame, series: str, time: str, value: str) -> DataFrame:
    """Pick the series, time and value columns by configured name and give them
    their role names.  Names are matched exactly as given."""
    missing = [c for c in (series, time, value) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; have {df.columns}")
    return df.select(
        F.col(f"`{series}`").alias("series"),
        F.col(f"`{time}`").alias("ts"),
        F.col(f"`{value}`").alias("value"),
    )


def landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``qos_samples`` as stored: readings in landing order, with batch ids."""
    return read_declared(spark, table_path(data_dir, "qos_samples"), LANDED_SCHEMA)


def landed_samples(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``qos_samples`` as samples, optionally keeping landing columns."""
    df = landed_table(spark, data_dir)
    return df.select(
        F.col("server_id").alias("series"),
        F.col("sampletime").alias("ts"),
        F.col("samplevalue").alias("value"),
        *[F.col(c) for c in extra],
    )


def keyed_table(spark: SparkSession, data_dir: str, name: str = "keyed_samples") -> DataFrame:
    """The keyed store (or a batch for it) with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), KEYED_SCHEMA)


def keyed_samples(spark: SparkSession, data_dir: str, name: str = "keyed_samples") -> DataFrame:
    """The keyed store (or a batch for it) as samples."""
    return project_samples(keyed_table(spark, data_dir, name), "table_id", "sampletime", "samplevalue")


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``compact_hourly`` with its stored names and types."""
    return read_declared(spark, table_path(data_dir, "compact_hourly"), HOURLY_SCHEMA)


def stored_rollup(hourly: DataFrame) -> DataFrame:
    """A stored hourly table in rollup roles: 32-bit averages widened to double,
    totals and counts to 64 bits."""
    return hourly.select(
        F.col("server").alias("series"),
        F.col("hour_start").alias("bucket"),
        F.col("minimum"),
        F.col("maximum"),
        F.col("average").cast("double").alias("average"),
        F.col("total").cast("long").alias("total"),
        F.col("sample_count").cast("long").alias("n"),
    )


def stored_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """``compact_hourly`` in rollup roles."""
    return stored_rollup(hourly_table(spark, data_dir))
