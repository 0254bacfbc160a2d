"""Remove byte strings that occur earlier in the corpus, whatever their length.

A suffix array finds repeated substrings by sorting all suffixes, with their
order induced from that of a few sampled ones.  Here the samples decide on their
own as much as they can.  In every window of 100 bytes the smallest hash of 32
consecutive bytes is the window's seed, so equal windows have equal seeds at
equal places.  Neighbouring windows mostly share one seed and form a run, and
only runs travel through Spark's external sort and joins:

1. A run whose seed occurs once holds no repeated window.
2. Runs of equal bytes are one class; all but the first repeat in full.
3. Where several classes share a seed, their windows may agree in part.  Only
   for the first run of each such class are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import attach, materialise, release
from rollwise.llm.text_arrays import SLICE_BYTES, Texts, from_arrow, prefix_sums, range_hashes, slices
from rollwise.operators.joins import join_derived

WINDOW_BYTES = 100
SEED_BYTES = 32

# The low bits of a seed's rank hold its place, which also breaks ties to the left.
_PLACE = np.uint64((1 << 24) - 1)

RUNS = "seed bigint, content bigint, doc_id bigint, at int, size int"


def pieces(texts: Texts, window: int) -> Iterator[tuple[int, int, Texts]]:
    """(first text, its first byte, texts) in slices; a very long text comes in
    parts that overlap by one byte less than a window."""
    for first, part in slices(texts):
        if len(part.data) <= 2 * SLICE_BYTES:
            yield first, 0, part
            continue
        for start in range(0, len(part.data) - window + 1, SLICE_BYTES):
            data = part.data[start:start + SLICE_BYTES + window - 1]
            yield first, start, Texts(data, np.array([0, len(data)]))


def find_runs(texts: Texts, window: int, seed: int) -> list[np.ndarray]:
    """Runs of windows with one seed: text, first byte, bytes, seed and content."""
    n = len(texts.data)
    if n < window:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    sums = prefix_sums(texts.data)
    at = np.arange(n - seed + 1)
    seeds = range_hashes(sums, at, at + seed)
    least, width, wanted = (seeds & ~_PLACE) | at.astype(np.uint64), 1, window - seed + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE).astype(np.int64)
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:len(place)]
    whole = np.flatnonzero(at[:len(place)] + window <= ends)
    own = place[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (own[1:] != own[:-1]) | (whole[1:] != whole[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(whole))[:len(first)] - 1
    start, end = whole[first], whole[last] + window
    doc = np.searchsorted(texts.offsets, start, "right") - 1
    return [doc, start - texts.offsets[doc], end - start, seeds[own[first]], range_hashes(sums, start, end)]


def seed_runs(docs: DataFrame, window: int, seed: int) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0).cast(pa.int64()))
            for first, start, texts in pieces(from_arrow(batch.column(1)), window):
                doc, at, size, seeds, content = find_runs(texts, window, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first + doc]),
                     pa.array((start + at).astype(np.int32)), pa.array(size.astype(np.int32))],
                    names=["seed", "content", "doc_id", "at", "size"],
                )

    return docs.mapInArrow(sample, RUNS)


def single_windows(docs: DataFrame, window: int) -> DataFrame:
    """(content, doc_id, at) of each window within the ``runs`` of ``docs``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = from_arrow(batch.column(1)), np.asarray(batch.column(0).cast(pa.int64()))
            for i, runs in enumerate(batch.column(2)):
                at, size = (np.asarray(runs.values.field(k)).astype(np.int64) for k in (0, 1))
                n = size - window + 1
                starts = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                low = starts.min()
                data = texts.data[texts.offsets[i] + low:texts.offsets[i] + starts.max() + window]
                content = range_hashes(prefix_sums(data), starts - low, starts - low + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content.view(np.int64)), pa.array(np.full(len(starts), ids[i])),
                     pa.array(starts.astype(np.int32))],
                    names=["content", "doc_id", "at"],
                )

    return docs.mapInArrow(expand, "content bigint, doc_id bigint, at int")


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """(doc_id, spans): the bytes of each document that an earlier place has.

    A span is a start and a size, packed in one number; spans may overlap.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    runs = seed_runs(docs, window, seed)
    # Written before the join, so that Spark can split a seed with very many runs.
    again = materialise(runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "seeds")
    runs = materialise(runs.join(again, "seed"), "runs")
    release(again)
    place = F.struct("doc_id", "at", "size")
    classes = materialise(
        runs.groupBy("seed", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")), "classes")
    later = materialise(
        runs.join(classes.where("n > 1").select("seed", "content", "first"), ["seed", "content"])
        .where(place != F.col("first")).select("doc_id", "at", "size"), "later_runs")
    release(runs)
    mixed = classes.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    unclear = (
        classes.join(mixed, "seed").select("first.*")
        .groupBy("doc_id").agg(F.collect_list(F.struct("at", "size")).alias("runs"))
    )
    windows = materialise(
        single_windows(join_derived(docs, unclear, ["doc_id"], "inner").select("doc_id", "text", "runs"), window),
        "windows",
    )
    release(classes)
    place = F.struct("doc_id", "at")
    first = materialise(
        windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("content", "first"),
        "first_windows",
    )
    partly = windows.join(first, "content").where(place != F.col("first")).select(
        "doc_id", "at", F.lit(window).alias("size"))
    packed = F.shiftleft(F.col("at").cast("bigint"), 16) + F.col("size")
    spans = materialise(
        later.unionByName(partly).groupBy("doc_id").agg(F.collect_list(packed).alias("spans")), "spans")
    release(windows, first, later)
    return spans


def merge_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that packed spans cover."""
    spans = np.sort(spans)
    starts, ends = spans >> 16, np.maximum.accumulate((spans >> 16) + (spans & 0xFFFF))
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) for each row of ``docs`` (doc_id, text).

    A byte goes if a string of ``window`` bytes around it also starts earlier:
    in a document with a smaller doc_id, or further left in the same one.
    ``kept`` holds the remaining bytes, which may cut through a character.

    Null texts are empty.  A null doc_id is never earlier or later than others,
    so its row stays whole.  Rows that repeat a doc_id and text are the same
    place and lose the same bytes.  Other columns are not read.  An empty table
    gives an empty result.
    """

    @F.pandas_udf("kept binary, n_spans int")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(text, spans, strict=True):
            if t is None or s is None:
                rows.append((None, 0))
                continue
            data, at, parts = t.encode(), 0, []
            starts, ends = merge_spans(np.asarray(s, np.int64))
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                parts.append(data[at:start])
                at = end
            rows.append((b"".join([*parts, data[at:]]), len(starts)))
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    text = F.coalesce("text", F.lit(""))
    marked = attach(docs.select("doc_id", text.alias("text")), repeated_spans(docs, window, seed))
    touched = F.when(F.col("_found").isNotNull(), F.col("text"))
    return marked.select("doc_id", "text", cut(touched, "_found.spans").alias("cut")).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.col("cut.n_spans").cast("bigint").alias("n_spans"),
        F.coalesce("cut.kept", F.encode("text", "UTF-8")).alias("kept"),
    )
