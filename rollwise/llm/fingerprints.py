"""Fingerprints of texts that add up from those of their paragraphs.

Every paragraph hashes to a wide vector of small numbers, and a text's fingerprint
is their sum, each number modulo a power of two.  The order of the paragraphs does
not matter, and a paragraph can be put in or taken out by adding or subtracting its
vector, without reading the rest of the text.

One part of the vector hashes the paragraph as a whole, so texts with other
paragraphs have other fingerprints.  The other part counts, for each bit of a hash,
the word pairs of the paragraph that have it.  Of these counts half the pairs is what
chance gives; texts that share pairs stray from it alike, and how alike estimates the
likeness of the texts.

Everything here is a column expression; no Python runs for a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise

# Four numbers modulo 2**14 share a bigint.  A spare bit above each takes the carry
# of an addition until it is masked out.
LANES, WIDTH = 4, 15
MODULUS = 1 << (WIDTH - 1)
ONES = sum(1 << (WIDTH * i) for i in range(LANES))
MASK = ONES * (MODULUS - 1)

# A fingerprint is the number of word pairs, then the numbers that hash whole
# paragraphs, then the counts of each bit of the pairs' hashes.
WHOLE = 4
COUNTS = WIDTH
SIZE_MASK = (1 << 59) - 1
LAYOUT = [(SIZE_MASK, 1), *[(MASK, ONES)] * (WHOLE + COUNTS)]

# So many neighbouring ids are put in order together.
NEIGHBOURS = 512

# Rows of two numbers that one task may put in order.
SORTED_IN_ONE_TASK = 1_000_000


def _sum(hashes: Column, parts: list) -> Column:
    """For each of ``parts`` the sum over ``hashes``, lane by lane."""
    names = [f"s{i}" for i in range(len(parts))]
    zero = F.struct(*(F.lit(0).cast("bigint").alias(n) for n in names))
    total = F.aggregate(hashes, zero, lambda so_far, h: F.struct(*(
        (so_far[n] + part(h)).bitwiseAND(F.lit(MASK)).alias(n) for n, part in zip(names, parts, strict=True))))
    return F.transform(F.array(total), lambda t: F.array(*(t[n] for n in names)))[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of bigint; null is an empty text."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    whole = _sum(paragraphs, [lambda p, i=i: F.xxhash64(p, F.lit(i)).bitwiseAND(F.lit(MASK)) for i in range(WHOLE)])

    def pairs(paragraph: Column) -> Column:
        words = F.array(F.array_remove(F.split(paragraph, " "), ""))
        return F.transform(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))[0]

    # Pairs are hashed once, then summed up and counted.
    both = F.transform(F.array(F.flatten(F.transform(paragraphs, pairs))), lambda hashes: F.concat(
        F.array(F.size(hashes).cast("bigint")), whole,
        _sum(hashes, [lambda h, i=i: F.shiftright(h, i).bitwiseAND(F.lit(ONES)) for i in range(COUNTS)])))
    return both[0]


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return F.array(*((a[i] + b[i]).bitwiseAND(F.lit(mask)) for i, (mask, _) in enumerate(LAYOUT)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``."""
    return F.array(*(
        (a[i] + (F.lit(mask) - b[i]) + ones).bitwiseAND(F.lit(mask)) for i, (mask, ones) in enumerate(LAYOUT)))


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 15, "0")), "")


def _strays(print_: Column) -> Column:
    """How far each count is from half the pairs, twice over."""
    lanes = F.flatten(F.transform(F.slice(print_, 2 + WHOLE, COUNTS), lambda x: F.array(*(
        F.shiftright(x, WIDTH * i).bitwiseAND(F.lit(MODULUS - 1)) for i in range(LANES)))))
    return F.transform(lanes, lambda x: F.pmod(2 * x - print_[0] + MODULUS, F.lit(2 * MODULUS)) - MODULUS)


def likeness(a: Column, b: Column) -> Column:
    """About the share of word pairs that two texts have in common, from 0 to 1.

    Unlike texts come out at 0 to about 0.2; equal fingerprints at exactly 1.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)

    strays = F.array(F.struct(_strays(a).alias("a"), _strays(b).alias("b")))
    cosine = F.transform(strays, lambda s: F.try_divide(
        dot(s["a"], s["b"]), F.sqrt(dot(s["a"], s["a"]) * dot(s["b"], s["b"]))))[0]
    cosine = F.coalesce(cosine, F.lit(0.0))  # no pairs, nothing in common
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def _next_firsts(firsts: DataFrame) -> DataFrame:
    """(bucket, next): the smallest id of the bucket after each of ``firsts`` (bucket, first)."""
    if firsts.count() <= SORTED_IN_ONE_TASK:
        return firsts.select("bucket", F.lead("first").over(Window.orderBy("bucket")).alias("next"))
    wider = F.expr(f"bucket div {NEIGHBOURS}")
    above = _next_firsts(materialise(firsts.groupBy(wider.alias("bucket")).agg(F.min("first").alias("first")), "firsts"))
    inside = F.lead("first").over(Window.partitionBy("wider").orderBy("bucket"))
    return (
        firsts.withColumn("wider", wider).withColumn("inside", inside)
        .join(above.select(F.col("bucket").alias("wider"), F.col("next").alias("above")), "wider", "left")
        .select("bucket", F.coalesce("inside", "above").alias("next"))
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, print, next_text, next_print): each text with that of the next
    document by ascending doc_id, and after the last with the first one's.

    Only texts move, and only once: to those of neighbouring ids.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows without an id have no neighbours and are spread by their text.
    named = docs.withColumn("bucket", F.coalesce(F.expr(f"doc_id div {NEIGHBOURS}"), F.xxhash64("text")))
    firsts = materialise(named.where("doc_id is not null").groupBy("bucket").agg(F.min("doc_id").alias("first")), "firsts")
    after = _next_firsts(firsts).join(firsts.agg(F.min("first").alias("least")), how="left").select(
        "bucket", F.coalesce("next", "least").alias("doc_id"))
    after = materialise(after, "next_ids")
    heads = materialise(
        docs.join(after, "doc_id").groupBy("bucket").agg(F.min("text").alias("text"))
        .select("bucket", F.lit(True).alias("named"), F.col("text").alias("head"), fingerprint(F.col("text")).alias("head_print")),
        "heads")
    order = Window.partitionBy("bucket", "named").orderBy("doc_id", "text")
    return (
        named.withColumn("named", F.col("doc_id").isNotNull()).withColumn("print", fingerprint(F.col("text")))
        .withColumn("next", F.when(F.col("named"), F.lead(F.struct("text", "print")).over(order)))
        .join(heads, ["bucket", "named"], "left")
        .select("doc_id", "text", "print", F.coalesce("next.text", "head").alias("next_text"),
                F.coalesce("next.print", "head_print").alias("next_print"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text), before and after an edit that
    replaces the last quarter of each text by the start of the next document's.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited and to the next text.

    Null texts are empty.  Rows that share a doc_id follow each other by their text.
    A row without a doc_id has no next document: its edit only cuts, and its
    near_next is null.  A single document is its own next one.  Other columns are
    not read.  An empty table gives an empty result.
    """
    size = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 4)"),
                      F.coalesce(F.expr("left(next_text, cast(length(text) div 4 as int))"), F.lit("")))
    marked = with_next_text(docs).withColumn("edited", edited).withColumn("edited_print", fingerprint(F.col("edited")))
    return marked.select(
        "doc_id", size.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
