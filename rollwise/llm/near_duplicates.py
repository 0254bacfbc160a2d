"""Group documents whose word shingles largely agree.

One hash function orders all shingles, and each document keeps its smallest
values, the bottom-k sketch.  Documents with the same shingle set are one class
from the start.  Inverted lists of the retained values bring classes together:
in every list the members are first held against one leader, the class that
shares most of its values.  The joint sketch of a pair estimates its similarity,
and what may reach the threshold is verified on the full shingle sets.

That joins most groups.  Where a list still holds several groups, two members
may be alike without being like the leader, so the members outside the list's
largest group are compared with all others, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.components import connected_components
from rollwise.llm.tables import attach, materialise
from rollwise.llm.text_arrays import Texts, from_arrow, lower_ascii, shingle_sets, slices
from rollwise.operators.joins import join_derived

SHINGLE_WORDS = 5
MIN_PERCENT = 80

SKETCH_SIZE = 32

# Of the values in a joint sketch, a pair above the threshold shares four
# fifths on average; it shares less than this part once in ten million pairs.
LEAST_SHARED = 0.4

# Shingles in a block of documents that one task compares: 8 MB of hashes.
BLOCK_SHINGLES = 1 << 20


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch) for each row of ``docs``.

    ``set_key`` is a 128-bit digest of the whole shingle set.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(from_arrow(batch.column(1))):
                sets = shingle_sets(Texts(lower_ascii(texts.data), texts.offsets), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)).cast(pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s[:size].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>"
    )


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, id, leader) for ``classes`` (id, sketch): the lists each class is
    in, with the leader of each list.

    A pair above the threshold shares many retained values, so the rarest ones
    of each class suffice as its index entries: leaving out one value less than
    it must share loses no pair.  Values that one class alone has lead nowhere,
    and a class with too many of them has no partner.
    """
    values = classes.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    # Written before the join, so that Spark can split a very common value.
    rare = materialise(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "shared_values")
    needed = F.ceil(F.col("size") * LEAST_SHARED)
    own = F.col("size") - F.size("shared")
    lists = materialise(
        values.join(rare, "value").groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
        .where(F.size("shared") >= needed)
        .select("id", F.size("shared").alias("n_shared"),
                F.explode(F.slice("shared", F.lit(1), F.col("size") - needed + 1 - own)).alias("entry"))
        .select("id", "n_shared", F.col("entry.value").alias("value")),
        "lists",
    )
    top = F.max(F.struct("n_shared", -F.col("id"))).alias("top")
    leader = lists.groupBy("value").agg(top).select("value", (-F.col("top.col2")).alias("leader"))
    return materialise(lists.join(materialise(leader, "leaders"), "value").select("value", "id", "leader"), "led_lists")


def estimate(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Similarity from two sketches: the shared part of the joint sketch."""
    # Hashes order as unsigned numbers; flipping the sign bit keeps that order.
    flip = F.lit(-(1 << 63))
    joint = F.slice(F.array_sort(F.transform(F.array_union(a, b), lambda x: x.bitwiseXOR(flip))), 1, size)
    shared = F.transform(F.array_intersect(a, b), lambda x: x.bitwiseXOR(flip))
    return F.size(F.array_intersect(joint, shared)) / F.size(joint)


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the whole shingle sets, as bytes, of the documents in
    ``ids`` (doc_id)."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(from_arrow(batch.column(1))):
                sets = shingle_sets(Texts(lower_ascii(texts.data), texts.offsets), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["id", "shingles"],
                )

    return join_derived(docs.select("doc_id", "text"), ids, ["doc_id"], "left_semi").mapInArrow(
        whole_sets, "id bigint, shingles binary")


def verified_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of ids that reach the threshold on full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], names=["a", "b"])

    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")
    )


def links_in_block(strays: pd.DataFrame, members: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links from ``strays`` to ``members`` (id, component, shingles) of other
    components, one for each component that a stray reaches."""
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    ids, components = members["id"].to_numpy(), members["component"].to_numpy()
    for stray, component, own in zip(strays["id"], strays["component"], strays["shingles"], strict=True):
        own = np.frombuffer(own, np.uint64)
        first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        n = last - first
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[places], minlength=len(sets))
        alike = (100 * shared >= percent * (len(own) + sizes - shared)) & (components != component)
        _, one_each = np.unique(components[alike], return_index=True)
        yield from ((stray, other) for other in ids[alike][one_each])


def links_past_leaders(
    docs: DataFrame, lists: DataFrame, components: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links (a, b) between members of a list that its leader has not joined.

    ``lists`` is (value, id, leader) and ``components`` is (node, component) of
    the links found with leaders.  A list whose members are one component needs
    no work.  In each other list, the members outside the largest component are
    the strays; blocks of them meet blocks of all members.
    """
    grouped = (
        lists.where("id != leader").join(components, F.col("id") == F.col("node"), "left")
        .select("value", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = materialise(
        grouped.groupBy("value", "component").agg(F.count("*").alias("n"))
        .groupBy("value").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1").select("value", F.col("top.component").alias("largest")),
        "mixed_lists",
    )
    open_rows = materialise(grouped.join(mixed, "value"), "open_lists")
    sets = materialise(full_sets(docs, open_rows.select(F.col("id").alias("doc_id")).distinct(), words), "open_sets")
    stray = F.col("component") != F.col("largest")
    size = F.octet_length("shingles") / 8
    sized = open_rows.join(sets.select("id", size.alias("size")).dropDuplicates(["id"]), "id")
    blocks = materialise(
        sized.groupBy("value").agg(
            F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
            F.ceil(F.sum(F.when(stray, F.col("size"))) / BLOCK_SHINGLES).cast("int").alias("stray_blocks")),
        "blocks",
    )
    placed = open_rows.join(blocks, "value")

    def own_block(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every_block(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    columns = ["value", "id", "component"]
    meeting = placed.where(stray).select(
        *columns, F.lit(True).alias("stray"), own_block("stray_blocks").alias("i"), every_block("blocks").alias("j")
    ).unionByName(placed.select(
        *columns, F.lit(False).alias("stray"), own_block("blocks").alias("j"), every_block("stray_blocks").alias("i")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        strays, members = block[block["stray"]], block[~block["stray"]]
        found = links_in_block(strays, members, percent) if len(strays) and len(members) else ()
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meeting.join(sets.dropDuplicates(["id"]), "id").groupBy("value", "i", "j").applyInPandas(
        compare, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked when they share ``percent`` of their joint distinct
    ``words``-word shingles.  ``component_id`` is the smallest doc_id that a
    document reaches over links, and that document is the one kept.

    Null and empty texts have no shingles and link with nothing.  A null doc_id
    links with nothing, has no component and is kept.  Rows that repeat a doc_id
    are one node.  Other columns are not read.  An empty table gives an empty
    result.
    """
    found = materialise(sketches(docs, words), "sketches")
    classes = materialise(
        found.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key").agg(F.min(F.struct("doc_id", "sketch")).alias("first"), F.count("*").alias("n"))
        .select("set_key", F.col("first.doc_id").alias("id"), F.col("first.sketch").alias("sketch"), "n"),
        "classes",
    )
    sketch_of = classes.select("id", "sketch")
    lists = inverted_lists(sketch_of)
    likely = (
        lists.where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
        .join(sketch_of.toDF("a", "of_a"), "a").join(sketch_of.toDF("b", "of_b"), "b")
        .where(estimate(F.col("of_a"), F.col("of_b")) >= LEAST_SHARED).select("a", "b").distinct()
    )
    led = connected_components(verified_links(docs, materialise(likely, "pairs"), words, percent))
    links = led.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        links_past_leaders(docs, lists, led, words, percent))
    # Copies hang on their class; only classes of several rows need a place for them.
    same = (
        found.where("n_shingles > 0 and doc_id is not null")
        .join(classes.where("n > 1").select("set_key", "id"), "set_key")
        .where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    )
    groups = connected_components(links.unionByName(same))
    component = F.coalesce(F.col("_found.component"), F.col("doc_id"))
    return attach(found.select("doc_id", "n_shingles"), groups.withColumnRenamed("node", "doc_id")).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
