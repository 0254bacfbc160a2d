"""The phrases of each language whose words belong together most.

A phrase of two or three words scores how often it occurs against how often its
parts do, at the cut where that is least.  Phrases grow from their prefixes, best
first.  A phrase occurs no more often than its prefix, so a pair's count over that
of its first word bounds the score of everything that grows from it, and its count
over that of its last word everything that ends in it.  Pairs are expanded down to
a floor for each language.  A language is settled once as many phrases as wanted
survive at its floor or above, because whatever was not expanded scores less;
otherwise its floor is lowered.

Words are known by 64-bit hashes, which include their language, until the results
are spelt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.bit_filter import BitFilter, bit_filter
from rollwise.llm.tables import materialise
from rollwise.llm.text_arrays import (
    Texts,
    Words,
    find_words,
    from_arrow,
    join_hashes,
    lower_ascii,
    mix,
    prefix_sums,
    range_hashes,
    slices,
    word_hashes,
)

LEAST_COUNT = 10
TOP = 2000

# A phrase goes if a longer one around it is at least this much as frequent, in per cent.
ABSORBED_AT = 50

# Tasks add up the runs of about this many words before Spark does.
CHUNK_WORDS = 2_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Texts, Words, np.ndarray, np.ndarray]]:
    """Languages, texts in lower case, their words, and each word's hash and piece."""
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    for batch in batches:
        langs, all_texts = batch.column(0), from_arrow(batch.column(1))
        for start, texts in slices(all_texts):
            n = len(texts.offsets) - 1
            own = langs.slice(start, n)
            texts = Texts(lower_ascii(texts.data), texts.offsets)
            words = find_words(texts, b" \t" + BREAKS)
            names = from_arrow(own)
            # Mixed once more, as a language may be named like a word of another one.
            language = mix(range_hashes(prefix_sums(names.data), names.offsets[:-1], names.offsets[1:]))
            keys = mix(word_hashes(texts, words) ^ np.repeat(language, words.counts()))
            piece = np.cumsum(is_break[texts.data])[words.starts] + np.repeat(np.arange(n), words.counts())
            yield own, texts, words, keys, piece


def _spell(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = texts.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def count_words(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n) for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def chunk() -> pa.RecordBatch:
            keys, langs, spelt, n = zip(*parts, strict=True)
            keys, at, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            n = np.bincount(same, np.concatenate(n)).astype(np.int64)
            columns = [pa.concat_arrays(x).take(pa.array(at)).cast(pa.string()) for x in (langs, spelt)]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *columns, pa.array(n)], names=["key", "lang", "word", "n"])

        for langs, texts, words, keys, _ in _slices(batches):
            keys, at, n = np.unique(keys, return_index=True, return_counts=True)
            doc = np.searchsorted(words.first, at, "right") - 1
            parts.append((keys, langs.take(pa.array(doc)), _spell(texts, words.starts[at], words.ends[at]), n))
            size += len(keys)
            if size >= CHUNK_WORDS:
                yield chunk()
                parts, size = [], 0
        if parts:
            yield chunk()

    counted = docs.mapInArrow(count, "key bigint, lang string, word string, n bigint")
    return counted.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def count_runs(docs: DataFrame, n: int, wanted: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """(w0, w1, ..., a) for the runs of ``n`` words within pieces that ``wanted``
    picks by their keys, if there are enough of them."""
    columns = [f"w{i}" for i in range(n)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def chunk() -> pa.RecordBatch:
            runs = np.concatenate(parts)
            together = runs[:, 0]
            for i in range(1, n):
                together = join_hashes(np.stack([together, runs[:, i]], 1).ravel(), 2)[::2]
            _, at, a = np.unique(together, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(runs[at, i].view(np.int64)) for i in range(n)), pa.array(a)], names=[*columns, "a"])

        for _, _, _, keys, piece in _slices(batches):
            last = len(keys) - n + 1
            if last <= 0:
                continue
            at = np.flatnonzero(piece[:last] == piece[n - 1:])
            words = [keys[at + i] for i in range(n)]
            parts.append(np.stack(words, 1)[wanted(words)])
            size += len(parts[-1])
            if size >= CHUNK_WORDS:
                yield chunk()
                parts, size = [], 0
        if size:
            yield chunk()

    counted = docs.mapInArrow(count, ", ".join(f"{c} bigint" for c in [*columns, "a"]))
    return counted.groupBy(*columns).agg(F.sum("a").alias("a")).where(F.col("a") >= LEAST_COUNT)


def _pair_key(a, b):
    """One key for two words, for numpy arrays."""
    return a ^ (b << np.uint64(1))


def _pair_column(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.shiftleft(b, 1))


def _cut_score(left: str, right: str) -> Column:
    """Exact for counts of up to 13 digits."""
    a, left, right = (f"cast({x} as decimal(13, 0))" for x in ("a", left, right))
    return F.expr(f"(1000000BD * {a} * {a}) div ({left} * {right})").cast("bigint")


def count_pairs(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, w0, w1, a, f0, f1, score, ahead, behind): ``ahead`` bounds the scores
    of phrases that begin with the pair, ``behind`` of those that end with it."""
    often = words.where(F.col("n") >= LEAST_COUNT)
    frequent = bit_filter(often, F.col("key"))
    pairs = count_runs(docs, 2, lambda w: frequent.has(w[0]) & frequent.has(w[1]))
    for i in range(2):
        named = often.select(F.col("key").alias(f"w{i}"), F.col("n").alias(f"f{i}"), *(["lang"] if i == 0 else []))
        pairs = pairs.join(named, f"w{i}")
    return pairs.select("lang", "w0", "w1", "a", "f0", "f1", _cut_score("f0", "f1").alias("score"),
                        F.expr("1000000 * a div f0").alias("ahead"), F.expr("1000000 * a div f1").alias("behind"))


def score_floors(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, floor): a score that about ``wanted`` pairs reach, 0 if fewer exist."""
    bins = pairs.groupBy("lang", F.floor(F.log2(F.col("score") + 1) * 8).alias("bin")).agg(
        F.count("*").alias("n"), F.min("score").alias("least"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("bin"))
    reached = bins.withColumn("so_far", F.sum("n").over(best_first))
    return reached.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("so_far") >= wanted, F.col("least"))), F.lit(0)).alias("floor"))


def grow_pairs(docs: DataFrame, pairs: DataFrame, floors: DataFrame) -> DataFrame:
    """(w0, w1, w2, a) for every phrase that can reach its language's floor, or
    that can absorb a pair that does."""
    pairs = pairs.join(floors, "lang")
    key = _pair_column("w0", "w1")
    good, opens, closes = (bit_filter(pairs.where(F.col(c) >= F.col("floor")), key) for c in ("score", "ahead", "behind"))

    def wanted(words: list[np.ndarray]) -> np.ndarray:
        front, back = _pair_key(words[0], words[1]), _pair_key(words[1], words[2])
        return (opens.has(front) & closes.has(back)) | good.has(front) | good.has(back)

    return count_runs(docs, 3, wanted)


def surviving_phrases(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """(lang, w0, w1, w2, a, l, r, score) without pairs that a longer phrase absorbs."""
    front = pairs.select("lang", "w0", "w1", "f0", F.col("a").alias("front"))
    back = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("f1").alias("f2"), F.col("a").alias("back"))
    cuts = [F.struct(_cut_score(x, y).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r"))
            for k, x, y in ((1, "f0", "back"), (2, "front", "f2"))]
    longer = triples.join(front, ["w0", "w1"]).join(back, ["w1", "w2"])
    absorbs = [longer.where(100 * F.col("a") >= ABSORBED_AT * F.col(part)).select(F.col(x).alias("w0"), F.col(y).alias("w1"))
               for part, x, y in (("front", "w0", "w1"), ("back", "w1", "w2"))]
    longer = longer.withColumn("cut", F.least(*cuts)).select("lang", "w0", "w1", "w2", "a", "cut.l", "cut.r", "cut.score")
    kept = pairs.join(absorbs[0].unionByName(absorbs[1]).distinct(), ["w0", "w1"], "left_anti")
    return longer.unionByName(kept.select(
        "lang", "w0", "w1", F.lit(None).cast("bigint").alias("w2"), "a", F.col("f0").alias("l"), F.col("f1").alias("r"), "score"))


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts), n (all words of the language) and score, by score, then a, then
    phrase.  Phrases stay within a sentence part and have two or three words.

    Words are in lower case (A-Z).  A null lang is ``und``; null and empty texts
    have no words.  Repeated rows count each time.  Other columns are not read.
    An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = materialise(count_words(docs), "words")
    pairs = materialise(count_pairs(docs, words), "pairs")
    wanted = 2 * top
    while True:
        floors = materialise(score_floors(pairs, wanted), "floors")
        triples = materialise(grow_pairs(docs, pairs, floors), "triples")
        found = surviving_phrases(pairs, triples).join(floors, "lang").where("score >= floor")
        found = materialise(found, "phrases")
        settled = found.groupBy("lang").agg(F.count("*").alias("found"))
        if floors.where("floor > 0").join(settled, "lang", "left").where(
                F.coalesce("found", F.lit(0)) < top).isEmpty():
            break
        wanted *= 4
    spelt = found
    for i in range(3):
        spelt = spelt.join(words.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"t{i}")), f"w{i}", "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("phrase", F.concat_ws(" ", "t0", "t1", "t2")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
