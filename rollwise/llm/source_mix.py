"""Mix the documents of several sources to target shares of the words.

Each source gets a word budget.  Whole epochs of the source come first; what is
left of the budget is filled by weighted sampling without replacement: each
document draws an exponential key divided by its quality weight, and documents
are taken in the order of their keys until the budget is spent.  The document
that crosses the budget gives its leading words only, so a source meets its
target to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise, text_key
from rollwise.llm.text_arrays import find_words, from_arrow, mix, prefix_sums, range_hashes, slices

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

# Documents of a source are ordered within buckets of about this many.
BUCKET_ROWS = 20_000

DRAWS = "doc_id bigint, source string, text_key bigint, size bigint, quality double, sample_key double"


def draw_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Size in words and sampling key of each document.

    The quality weight is the share of letters in the text in hundredths, between
    0.05 and 1.
    The draw is a hash of the id, the text and the seed, so reruns agree.
    """
    letters = np.zeros(256, np.int64)
    letters[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = 1
    visible = np.ones(256, np.int64)
    visible[list(b" \t\n\x0b\x0c\r")] = 0

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0).cast(pa.int64()).fill_null(-1)).astype(np.uint64)
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))]
            for _, texts in slices(from_arrow(batch.column(3))):
                total = [np.concatenate([[0], np.cumsum(t[texts.data])])[texts.offsets] for t in (letters, visible)]
                share = np.diff(total[0]) / np.maximum(1, np.diff(total[1]))
                hashes = range_hashes(prefix_sums(texts.data), texts.offsets[:-1], texts.offsets[1:])
                parts.append((find_words(texts).counts(), hashes, np.clip(share.round(2), 0.05, 1.0)))
            sizes, hashes, quality = (np.concatenate(p) for p in zip(*parts, strict=True))
            random = mix(mix(ids + np.uint64(seed)) ^ hashes)
            uniform = ((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *batch.columns[1:3], pa.array(sizes, pa.int64()),
                 pa.array(quality), pa.array(-np.log(uniform) / quality)],
                names=["doc_id", "source", "text_key", "size", "quality", "sample_key"],
            )

    return docs.select("doc_id", "source", text_key().alias("text_key"), "text").mapInArrow(draw, DRAWS)


def source_qualities(drawn: DataFrame) -> DataFrame:
    """(weighed_source, qualities): how many documents of a source have each weight,
    of which there are under a hundred."""
    counted = drawn.groupBy("source", "quality").agg(F.count("*").alias("n"))
    return counted.groupBy(F.col("source").alias("weighed_source")).agg(
        F.array_sort(F.collect_list(F.struct("quality", "n"))).alias("qualities"))


def share_below(sample_key: Column, qualities: Column) -> Column:
    """The share of a source's documents whose key is expected to be smaller.

    A key is exponential with the document's weight as its rate, so the source's
    keys follow a mixture of as many distributions as it has weights.
    """
    below = F.aggregate(
        qualities, F.lit(0.0), lambda total, q: total + q["n"] * (1 - F.exp(-sample_key * q["quality"])))
    return below / F.aggregate(qualities, F.lit(0.0), lambda total, q: total + q["n"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target of each source from ``sizes`` (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of the whole corpus.  None gets more than ``max_epochs`` times its
    own words; the excess goes to the others by weight.  Ordered by the level at
    which each source is full, running sums show which sources are full at the
    final level.  The windows below see one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    ranked = ranked.withColumn("full", F.lit(float(max_epochs)) * F.col("source_size"))
    ranked = ranked.withColumn("level", F.col("full") / F.col("weight"))
    everything = Window.partitionBy()
    upto = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    poured = F.sum("full").over(upto) + F.col("level") * (weight - F.sum("weight").over(upto))
    ranked = ranked.withColumn("is_full", poured <= total).withColumn("total", total)
    held = F.sum(F.when(F.col("is_full"), F.col("full")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return ranked.select(
        "source", "source_size", "source_rows",
        F.when(F.col("is_full"), F.col("full")).otherwise((F.col("total") - held) * F.col("weight") / open_weight)
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Words taken from each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size, source_size, target, taken (words, repeats
    counted) and text_key, which tells apart texts that share a doc_id.  Running sums are taken within
    buckets of the sampling key, and the buckets' own sums carry them on, so a
    source of any size is spread over many tasks.

    Null and empty texts have size 0 and are never taken; a null source is a
    source of its own and comes last.  Repeated rows count as documents of
    their own.  Other columns are not read.  An empty table gives an empty mix.
    """
    drawn = materialise(draw_keys(docs, seed), "draws")
    targets = source_targets(drawn, weights, max_epochs)
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = (
        targets.withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.col("source_rows") / bucket_rows))
        .withColumnRenamed("source", "of_source")
    )
    # Buckets follow the order of the keys and get about as many documents each.
    bucket = F.floor(share_below(F.col("sample_key"), F.col("qualities")) * F.col("buckets"))
    targets = targets.join(source_qualities(drawn), F.col("of_source").eqNullSafe(F.col("weighed_source")))
    placed = (
        drawn.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("bucket", bucket).drop("qualities")
    )
    before = Window.partitionBy("in_source").orderBy("in_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        placed.groupBy(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"))
        .agg(F.sum("size").alias("words"))
        .select("in_source", "in_bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    )
    within = (
        Window.partitionBy("source", "bucket").orderBy("sample_key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sampled = placed.join(
        sums, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))
    ).withColumn("start", F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    return sampled.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + part).cast("bigint").alias("taken"), "text_key",
    )
