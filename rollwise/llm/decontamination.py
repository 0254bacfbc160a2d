"""Find benchmark items in documents, exact or lightly changed.

Only windows as long as an item are compared with it.  A window must share four
fifths of an item's five-word shingles to be similar, so the shared shingles
tell where windows may lie and lose none.  Each window and item then gets a
SimHash fingerprint.  Fingerprints are cut into one block more than the radius:
two of them within the radius agree on at least one block, so a join on blocks
finds all of them.  Pairs within the radius are verified on the shingles
themselves, weighted by how often each occurs.

All steps are Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise
from rollwise.operators.joins import join_derived

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Two windows with a similarity of 0.8 differ in 10 of 63 bits on average with
# a deviation of 3, so the radius leaves out about one such pair in 5,000.
RADIUS = 20
BLOCK_BITS = 3
BITS = BLOCK_BITS * (RADIUS + 1)


def shingled(table: DataFrame, key: str) -> DataFrame:
    """(key, shingles): hashes of the five-word runs of each text, in order.

    Words are runs of letters and digits in lower case.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def shingle(i: Column) -> Column:
        return F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS)))

    starts = F.slice(F.sequence(F.lit(0), F.size("words")), 1, F.greatest(F.lit(0), F.size("words") - SHINGLE_WORDS + 1))
    return (
        table.where(F.col(key).isNotNull() & F.col("text").isNotNull())
        .select(key, words.alias("words")).select(key, F.transform(starts, shingle).alias("shingles"))
    )


def fingerprint(shingles: Column) -> Column:
    """Each bit is the majority of that bit over all shingles."""

    def majority(bit: Column) -> Column:
        votes = F.aggregate(
            shingles, F.lit(0),
            lambda total, h: total + (F.call_function("shiftright", h, bit).bitwiseAND(F.lit(1)) * 2 - 1).cast("int"),
        )
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0))

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), majority)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda all_bits, bit: all_bits.bitwiseOR(bit))


def _blocks(code: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(RADIUS)),
        lambda k: F.struct(
            k.alias("block"),
            F.call_function("shiftright", code, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("value"),
        ),
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over joint occurrences of all shingles."""

    def occurrences(shingles: Column, h: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == h))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0),
        lambda total, h: total + F.least(occurrences(a, h), occurrences(b, h)),
    )
    return shared / (F.size(a) + F.size(b) - shared)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Pairs of ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word (where the most similar window starts,
    from 0), n_words and similarity, one row for each pair of ids.  Documents
    without an item have no row.

    Null ids and null texts are left out on both sides, and so are texts of
    under five words.  Rows that repeat an id count together.  Other columns
    are not read.  If either table is empty, so is the result.
    """
    items = materialise(
        shingled(benchmark, "item_id")
        .withColumn("size", F.size("shingles")).withColumn("item_code", fingerprint(F.col("shingles")))
        .withColumnRenamed("shingles", "item_shingles"),
        "items",
    )
    places = items.select("item_id", "size", F.posexplode("item_shingles").alias("item_at", "shingle"))
    texts = shingled(docs, "doc_id")
    # The outer form keeps Spark from testing the array for rows before it is
    # built, which would split the text again for every shingle.
    found = texts.select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle"))
    shared = join_derived(found, places, ["shingle"], "inner")
    spans = (
        shared.groupBy("doc_id", "item_id", "size")
        .agg(F.collect_set("item_at").alias("held"), F.collect_set(F.col("at") - F.col("item_at")).alias("starts"))
        .where(F.size("held") >= min_similarity * F.col("size"))
        .select("doc_id", "size", F.explode("starts").alias("start"))
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    )
    start = F.greatest(F.col("span.start"), F.lit(0))
    windows = materialise(
        join_derived(texts, spans, ["doc_id"], "inner")
        .select("doc_id", "shingles", F.explode("spans").alias("span"))
        .select("doc_id", start.alias("start"), F.col("span.size").alias("size"),
                F.slice("shingles", start + 1, F.col("span.size") + F.col("span.start") - start).alias("window"))
        .withColumn("code", fingerprint(F.col("window"))),
        "windows",
    )
    near = (
        windows.select("doc_id", "start", "size", "code", F.inline(_blocks(F.col("code"))))
        .join(items.select("item_id", "size", "item_code", F.inline(_blocks(F.col("item_code")))),
              ["size", "block", "value"])
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= RADIUS)
        .select("doc_id", "start", "size", "item_id").distinct()
    )
    verified = (
        near.join(windows, ["doc_id", "start", "size"]).join(items, ["item_id", "size"])
        .select("doc_id", "item_id", "start", "size",
                weighted_similarity(F.col("window"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    best = F.max(F.struct("similarity", -F.col("start"), "size")).alias("best")
    return verified.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"),
        (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words"), "best.similarity",
    )
