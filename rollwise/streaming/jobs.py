"""Streaming appends, rollups and counts with exactly-once results.

Two sink patterns keep restarts from losing or doubling rows:

* the Parquet file sink, whose commit log admits each micro-batch once;
* ``foreachBatch`` into a staged table (``rollwise.sources.staged``), where the
  entry written for micro-batch ``k`` is tagged ``epoch<k>``; hourly tables are
  partitioned by period and a micro-batch rewrites only the periods it touches.  A micro-batch
  replayed after a restart finds its tag committed and is skipped, so even the
  additive merge is applied once.

Late rows: landed readings may arrive weeks late and every row counts, so the
rollup and count jobs keep their aggregation state without a watermark (the
state holds one row per bucket or series).  ``rollup_with_watermark`` is the
bounded-state variant that closes buckets after a lateness allowance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.functions.measures import mean_or_null, out_of_band
from rollwise.functions.time import hour_bucket
from rollwise.operators import rollup
from rollwise.plans.hourly_store import compact_hourly, merge_into_hourly, read_hourly, seed_hourly
from rollwise.plans.incremental import batch_rollup
from rollwise.sources import samples as src
from rollwise.sources import staged

# Landing files, oldest first, that one micro-batch takes at most.  It always
# takes one file at least.
TRIGGER_BYTES = 16 << 30
# Patches a stream lets pile up on its hourly table before folding them into
# a new base, which keeps the listing each reader does short.
COMPACT_AFTER = 100
# Spark skips landing files this much older than the newest one it has seen.
# Every reading counts, however late, so the limit lies beyond any outage.
MAX_FILE_AGE = "36500d"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for one stream, sharing the cluster and catalog.

    A new stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts; every micro-batch
    then touches all of them.  The child session sets it to
    ``state_partitions`` (default: the cluster's parallelism) without
    changing the caller's session.  A restarted stream keeps the number its
    checkpoint recorded.
    """
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    return child


def landed_stream(spark: SparkSession, landing: str, trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """The landing folder as a stream of samples with their landing columns."""
    raw = (
        spark.readStream.schema(src.LANDED_SCHEMA)
        .option("maxBytesPerTrigger", trigger_bytes)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )
    return raw.select(
        F.col("server_id").alias("series"),
        F.col("sampletime").alias("ts"),
        F.col("samplevalue").alias("value"),
        "received_at",
        "batch_id",
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def _once_per_epoch(path: str, apply: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``apply(batch, epoch)`` as the
    table's next entry unless that epoch already committed."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        tag = f"epoch{epoch}"
        if tag in staged.committed_tags(spark, path):
            return
        staged.replace(apply(batch, epoch), path, tag=tag)

    return handle


def _merge_once_per_epoch(
    path: str, how: str, extremes: str = "replace", compact_after: int = COMPACT_AFTER
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges the micro-batch's rollup rows
    into the period-partitioned hourly table at ``path``, once per epoch, and
    compacts the table once ``compact_after`` patches have piled up.
    Compaction leaves the rows unchanged, so a replayed epoch is still
    recognised by its tag and skipped."""

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        tag = f"epoch{epoch}"
        if tag in staged.committed_tags(spark, path):
            return
        merge_into_hourly(spark, path, batch, how, tag, extremes=extremes)
        if staged.live_patches(spark, path) >= compact_after:
            compact_hourly(spark, path, tag=f"compact.epoch{epoch}")

    return handle


def sample_append(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Append landed readings to the keyless samples table at ``table`` through
    the file sink.  Every source row lands exactly once across restarts."""
    rows = landed_stream(stream_session(spark), landing, trigger_bytes).select("series", "ts", "value")
    _run(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def hourly_rollup(
    spark: SparkSession, landing: str, table: str, checkpoint: str, compact_after: int = COMPACT_AFTER,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Keep the hourly rollup current: each micro-batch emits the buckets it
    changed, whole, and they replace their rows in the table."""
    stream = landed_stream(stream_session(spark), landing, trigger_bytes)
    buckets = (
        stream.filter(F.col("series").isNotNull() & F.col("ts").isNotNull())
        .groupBy("series", hour_bucket("ts").alias("bucket"))
        .agg(
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.sum("value").cast("long").alias("total"),
            F.count("value").alias("n"),
        )
        .withColumn("average", mean_or_null("total", "n"))
        .select(*src.ROLLUP_COLUMNS)
    )

    sink = _merge_once_per_epoch(table, "replace", compact_after=compact_after)
    _run(buckets.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return read_hourly(spark, table)


def accumulate(
    spark: SparkSession, landing: str, stored: DataFrame, table: str, checkpoint: str, extremes: str = "merge",
    compact_after: int = COMPACT_AFTER, trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Add each micro-batch's hourly rollup onto the stored hourly table.

    The table starts as ``stored``.  ``extremes='merge'`` widens minimum and
    maximum; ``'replace'`` takes them from the latest landing batch
    (``batch_id``) that touched the bucket, the classic additive rule.  Neither
    depends on how many landing files a micro-batch takes, as long as files
    land in batch order and none splits a batch.
    """
    seed_hourly(spark, table, lambda: stored.select(*src.ROLLUP_COLUMNS))
    stream = landed_stream(stream_session(spark), landing, trigger_bytes)
    merge_batch = _merge_once_per_epoch(table, "accumulate", extremes, compact_after)
    roll_up = batch_rollup if extremes == "replace" else rollup.hourly_rollup

    def add(batch: DataFrame, epoch: int) -> None:
        merge_batch(roll_up(batch), epoch)

    _run(stream.writeStream.foreachBatch(add), checkpoint)
    return read_hourly(spark, table)


def out_of_band_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       low: float = 30, high: float = 50, trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Running count per series of readings outside the band."""
    counts = (
        landed_stream(stream_session(spark), landing, trigger_bytes)
        .filter(F.col("series").isNotNull())
        .groupBy("series")
        .agg(F.count_if(out_of_band("value", low, high)).alias("out_of_band"))
    )
    schema = "series int, out_of_band long"

    def upsert(batch: DataFrame, epoch: int) -> DataFrame:
        current = staged.read(batch.sparkSession, table, T.StructType.fromDDL(schema))
        kept = current.join(batch.select("series"), "series", "left_anti")
        return kept.unionByName(batch)

    _run(counts.writeStream.outputMode("update").foreachBatch(_once_per_epoch(table, upsert)), checkpoint)
    return staged.read(spark, table, T.StructType.fromDDL(schema))


def rollup_with_watermark(
    spark: SparkSession, landing: str, table: str, checkpoint: str, lateness: str = "1 hour",
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Hourly rollup that closes a bucket ``lateness`` after its end and drops
    rows that land later than that.

    A row counts when it landed (``received_at``) no later than its bucket's
    end plus ``lateness``; this rule depends only on the row, not on how rows
    fall into micro-batches.  The event-time watermark, with the same
    allowance, closes buckets: each is emitted once, through the file sink,
    and its state is dropped, so state stays bounded.  The watermark needs a
    zoned event time, so the wall-clock time is read as UTC for it; buckets
    themselves are computed on the wall clock.
    """
    allowance = F.expr(f"INTERVAL {lateness}")
    stream = landed_stream(stream_session(spark), landing, trigger_bytes).filter(
        F.col("series").isNotNull() & F.col("ts").isNotNull()
    )
    bucket = hour_bucket("ts")
    on_time = stream.filter(F.col("received_at") <= bucket + F.expr("INTERVAL 1 HOUR") + allowance)
    event = F.make_timestamp(
        F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.minute("ts"),
        F.date_part(F.lit("SECOND"), F.col("ts")), F.lit("UTC"),
    )
    closed = (
        on_time.withColumn("event_time", event)
        .withWatermark("event_time", lateness)
        .groupBy("series", F.window("event_time", "1 hour"), bucket.alias("bucket"))
        .agg(
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            F.sum("value").cast("long").alias("total"),
            F.count("value").alias("n"),
        )
        .withColumn("average", mean_or_null("total", "n"))
        .select(*src.ROLLUP_COLUMNS)
    )
    _run(closed.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)
