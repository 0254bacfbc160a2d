"""Ranked search for a set of items over all documents, term owner by term owner.

The postings of each term are split into blocks of documents, so a frequent term
is no larger task than a rare one.  Terms have owners: the rarest terms belong to
the first, the most frequent ones to the last.  A bundle of items visits the
owners in turn and carries its accumulators, the scores so far of each item's
documents in a block, and every owner adds what its terms contribute.

What the later owners can still add to an item has a bound.  A document that stays
below its block's tenth best score even with all of that is dropped on the way,
which never changes the result.

Scores are 64-bit integers, so they do not depend on the order of the additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.bit_filter import BitFilter, bit_filter
from rollwise.llm.tables import materialise
from rollwise.llm.text_arrays import Texts, find_words, from_arrow, lower_ascii, slices, word_hashes

TOP = 10
BUNDLE_ITEMS = 256

# A block has at most so many documents, and about so many terms or one longer document.
BLOCK_DOCS = 4096
BLOCK_TERMS = 2_000_000

# Owners take the terms that up to this share of all documents hold; one more takes the rest.
OWNER_SHARES = (0.001, 0.01, 0.1)

# A term contributes less than this times its weight, however often it occurs.
MOST_PER_WEIGHT = 1_000_000

# Letters, digits and everything beyond ASCII make up terms.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

ACCUMULATORS = "bundle bigint, block bigint, slots binary, docs binary, scores binary, bounds binary"


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each term's hash, and how many terms each text has."""
    texts = Texts(lower_ascii(texts.data), texts.offsets)
    words = find_words(texts, SEPARATORS)
    return word_hashes(texts, words), words.counts()


def _binaries(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """``values[first[i]:first[i + 1]]`` as bytes, for each i."""
    offsets = (first * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def index_items(items: DataFrame) -> DataFrame:
    """(bundle, slot, item_id, term, n): the terms of each item, which is one slot of a bundle."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in slices(from_arrow(batch.column(1))):
                terms, sizes = _terms(texts)
                item = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((terms, item))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(terms[order].view(np.int64)) != 0) | (np.diff(item[order]) != 0)
                at = np.flatnonzero(new)
                n, own = np.diff(np.append(at, len(order))), item[order[at]]
                place = number + own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place // BUNDLE_ITEMS), pa.array((place % BUNDLE_ITEMS).astype(np.int32)),
                     batch.column(0).slice(start, len(sizes)).take(pa.array(own)),
                     pa.array(terms[order[at]].view(np.int64)), pa.array(n)],
                    names=["bundle", "slot", "item_id", "term", "n"])
                number += len(sizes)

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(index, f"bundle bigint, slot int, item_id {id_type}, term bigint, n bigint")


def index_documents(docs: DataFrame, asked: BitFilter) -> DataFrame:
    """Postings (block, term, df, docs, counts, sizes) of the terms in ``asked``, and
    for each block a row without a term that has its doc_ids, ``filled`` documents
    with a term and ``total`` terms."""
    schema = ("block bigint, term bigint, df bigint, docs binary, counts binary, sizes binary, "
              "doc_ids array<bigint>, filled bigint, total bigint")
    names = [part.split()[0] for part in schema.split(", ")]

    def block(number: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays([part[0] for part in parts])
        sizes, terms, held = (np.concatenate(x) for x in list(zip(*parts, strict=True))[1:])
        # In the order of their ids, so that places decide between equal scores.
        order = np.asarray(pa.compute.sort_indices(ids)).astype(np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ids, by_place = ids.take(pa.array(order)), sizes[order]
        terms, own = np.unique(terms, return_inverse=True)
        doc = place[np.repeat(np.arange(len(held)), held)]
        postings, counts = np.unique(own * len(order) + doc, return_counts=True)
        own, doc = postings // len(order), postings % len(order)
        first = np.searchsorted(own, np.arange(len(terms) + 1))
        n = len(terms)
        empty = pa.array([None], pa.binary())
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, number)), pa.array(terms.view(np.int64)), pa.array(np.diff(first)),
            _binaries(doc.astype(np.int32), first), _binaries(counts.astype(np.int32), first),
            _binaries(by_place[doc].astype(np.int32), first), pa.nulls(n, pa.list_(pa.int64())),
            *(pa.nulls(n, pa.int64()) for _ in range(2))], names=names)
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), *(pa.nulls(1, pa.int64()) for _ in range(2)), empty, empty, empty,
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, parts, n_docs, n_terms = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for start, texts in slices(from_arrow(batch.column(1))):
                terms, sizes = _terms(texts)
                wanted = asked.has(terms)
                held = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[wanted], minlength=len(sizes))
                first = np.concatenate([[0], np.cumsum(held)])
                terms = terms[wanted]
                for low in range(0, len(sizes), BLOCK_DOCS):
                    part = slice(low, min(low + BLOCK_DOCS, len(sizes)))
                    size = part.stop - low
                    if parts and n_docs + size > BLOCK_DOCS:
                        yield from block(number, parts)
                        number, parts, n_docs, n_terms = number + 1, [], 0, 0
                    own = terms[first[low]:first[part.stop]]
                    parts.append((batch.column(0).slice(start + low, size), sizes[part], own, held[part]))
                    n_docs, n_terms = n_docs + size, n_terms + len(own)
                    if n_terms >= BLOCK_TERMS:
                        yield from block(number, parts)
                        number, parts, n_docs, n_terms = number + 1, [], 0, 0
        if parts:
            yield from block(number, parts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, schema)


def _owner(n_docs: int):
    """The owner of a term by the documents that hold it."""
    return sum((F.when(F.col("df") > share * n_docs, 1).otherwise(0) for share in OWNER_SHARES), F.lit(0))


def ask_owners(items: DataFrame, postings: DataFrame, n_docs: int) -> DataFrame:
    """(owner, bundle, term, weight, asking): what each owner is asked for.

    ``asking`` has a row (slot, n, bound) for each item with the term; ``bound`` is
    the most that later owners can add to the item's score.
    """
    held = postings.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (F.lit(2.0) * F.col("df") + 1))).cast("bigint")
    found = items.join(held, "term").select("bundle", "slot", "term", "n", weight.alias("weight"), _owner(n_docs).alias("owner"))
    most = F.col("n") * F.col("weight") * MOST_PER_WEIGHT
    later = found.groupBy("bundle", "slot").agg(F.array(*(
        F.coalesce(F.sum(F.when(F.col("owner") > k, most)), F.lit(0)) for k in range(len(OWNER_SHARES) + 1))).alias("later"))
    return found.join(later, ["bundle", "slot"]).groupBy("owner", "bundle", "term", "weight").agg(
        F.collect_list(F.struct("slot", "n", F.col("later")[F.col("owner")].alias("bound"))).alias("asking"))


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, the first ones if equal."""
    places = np.flatnonzero(scores)
    if len(places) > top:
        least = np.partition(scores[places], -top)[-top]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")][:top]


def visit_owner(carried: DataFrame, asked: DataFrame, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The accumulators after one owner has added what its terms contribute."""

    def visit(key: tuple, before: pa.Table, found: pa.Table) -> pa.Table:
        width = BLOCK_DOCS
        scores = np.zeros((BUNDLE_ITEMS, width), np.int64)
        bounds = np.zeros(BUNDLE_ITEMS, np.int64)
        for row in before.to_pylist():
            at = (np.frombuffer(row[c], np.int32) for c in ("slots", "docs"))
            scores[tuple(at)] = np.frombuffer(row["scores"], np.int64)
            bounds = np.frombuffer(row["bounds"], np.int64).copy()
        for row in found.to_pylist():
            docs, counts, sizes = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("docs", "counts", "sizes"))
            long = 25 + 75 * sizes * n_docs // n_terms
            gain = row["weight"] * (1_000_000_000 * counts // (1000 * counts + 8 * long))
            for item in row["asking"]:
                scores[item["slot"], docs] += item["n"] * gain
                bounds[item["slot"]] = item["bound"]
        for slot in np.flatnonzero(scores.any(1)):
            # The tenth best document only gains from here on.
            best = _best(scores[slot], top)
            if len(best) == top:
                scores[slot, scores[slot] + bounds[slot] < scores[slot, best[-1]]] = 0
        slots, docs = np.nonzero(scores)
        return pa.table({
            "bundle": [key[0].as_py()], "block": [key[1].as_py()], "slots": [slots.astype(np.int32).tobytes()],
            "docs": [docs.astype(np.int32).tobytes()], "scores": [scores[slots, docs].tobytes()], "bounds": [bounds.tobytes()]})

    return carried.groupBy("bundle", "block").cogroup(asked.groupBy("bundle", "block")).applyInArrow(visit, ACCUMULATORS)


def block_results(carried: DataFrame, top: int) -> DataFrame:
    """(bundle, slot, block, place, score): the best documents of each item in each block."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slots, docs, scores = (np.frombuffer(row[c], t) for c, t in (
                    ("slots", np.int32), ("docs", np.int32), ("scores", np.int64)))
                first = np.searchsorted(slots, np.arange(BUNDLE_ITEMS + 1))
                picked = np.concatenate([a + _best(scores[a:b], top) for a, b in zip(first[:-1], first[1:], strict=True)])
                n = len(picked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["bundle"])), pa.array(slots[picked]), pa.array(np.full(n, row["block"])),
                     pa.array(docs[picked]), pa.array(scores[picked])], names=["bundle", "slot", "block", "place", "score"])

    return carried.mapInArrow(select, "bundle bigint, slot int, block bigint, place int, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, highest first and equal
    scores by ascending doc_id.  A document scores for each term of the item, more
    if the term is rare or frequent in the document, and less if that is long.

    Only A-Z is put in lower case.  Null and empty texts have no terms: such items
    find nothing and such documents are not found.  Rows that share an item_id are
    one item with the terms of their distinct texts.  Repeated documents are found
    one by one; a null doc_id comes last among equals.  Other columns are not read.
    An empty table gives an empty result.
    """
    one_each = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    items = materialise(index_items(one_each), "items")
    index = materialise(index_documents(docs, bit_filter(items, F.col("term"))), "index")
    blocks, postings = index.where("term is null"), index.where("term is not null")
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    asked = materialise(ask_owners(items, postings, n_docs), "asked")
    carried = docs.sparkSession.createDataFrame([], ACCUMULATORS)
    for owner in range(len(OWNER_SHARES) + 1):
        own = postings.select("block", "term", "docs", "counts", "sizes").join(asked.where(F.col("owner") == owner), "term")
        carried = materialise(visit_owner(carried, own, n_docs, n_terms, top), "accumulators")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        block_results(carried, top)
        .join(blocks.select("block", "doc_ids"), "block")
        .join(items.select("bundle", "slot", "item_id").distinct(), ["bundle", "slot"])
        .select("item_id", F.col("doc_ids")[F.col("place")].alias("doc_id"), "score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("item_id", "rank", "doc_id", "score")
    )
