"""Remove passages of three or more lines that an earlier document has.

Every run of three consecutive lines is hashed.  The first place of each hash
in the corpus stays; at all later places the three lines are marked, and
overlapping marks merge, so a long repeated passage goes as a whole while a
single repeated line stays.

A line counts sentence by sentence, so that a long passage is found wherever its
line breaks are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import match_rows, materialise, text_key
from rollwise.llm.text_arrays import Texts, find_words, from_arrow, join_hashes, slices, word_hashes

WINDOW_LINES = 3

# Sentences in a row that are shorter than this in all, and not on lines of their
# own, say too little to be a copied passage.
MIN_BYTES = 100

# A line ends at its break, a sentence at the space after its full stop.
_ENDS = re.compile(r"(\n|(?<=[.!?]) )")


def _sentence_breaks(texts: Texts) -> np.ndarray:
    """The bytes of ``texts`` with a line break after every sentence."""
    data = texts.data.copy()
    after_stop = 1 + np.flatnonzero(np.isin(data[:-1], list(b".!?")) & (data[1:] == 32))
    data[after_stop[~np.isin(after_stop, texts.offsets)]] = 10
    return data


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, line, window): a hash for each run of ``lines`` non-empty
    lines or sentences; ``line`` counts both."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(from_arrow(batch.column(2))):
                found = find_words(Texts(_sentence_breaks(texts), texts.offsets), b"\n")
                runs = join_hashes(word_hashes(texts, found), lines)
                doc = np.repeat(np.arange(len(found.first) - 1), found.counts())
                line = np.arange(len(doc)) - found.first[doc]
                n, last = len(runs), len(doc) - len(runs)
                breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
                long = found.ends[last:] - found.starts[:n] >= MIN_BYTES
                own_lines = breaks[found.starts[last:]] - breaks[found.ends[:n]] >= lines - 1
                whole = np.flatnonzero((doc[:n] == doc[last:]) & (long | own_lines))
                rows = pa.array(start + doc[whole])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()).take(rows), batch.column(1).take(rows),
                     pa.array(line[whole].astype(np.int32)), pa.array(runs[whole].view(np.int64))],
                    names=["doc_id", "text_key", "line", "window"],
                )

    return docs.where("doc_id is not null").select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        hash_lines, "doc_id bigint, text_key bigint, line int, window bigint"
    )


def repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, starts): the windows of each document that came up earlier."""
    windows = materialise(line_windows(docs, lines), "line_windows")
    place = F.struct("doc_id", "text_key", "line")
    # Written before the join, so that Spark can split a very common window.
    first = materialise(
        windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last")).select("window", "first"),
        "first_windows",
    )
    return (
        windows.join(first, "window").where(place != F.col("first"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("starts"))
    )


def _without(text: str, starts: np.ndarray, lines: int) -> tuple[str, int]:
    """The text without its marked lines and sentences, and how many those are."""
    marked = {int(start) + i for start in starts for i in range(lines)}
    parts = [*_ENDS.split(text), ""]
    kept, n, gap = [], -1, ""
    for line, end in zip(parts[::2], parts[1::2], strict=True):
        n += line != ""
        if line == "" or n not in marked:
            kept += [gap, line]
            gap = end
        elif kept and end == "\n":
            gap = end
    return "".join(kept), len(marked)


def mark_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with the struct ``deduplicated``
    of ``remove_repeated_lines``."""

    @F.pandas_udf("text string, n_removed int")
    def remove(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if t is None or s is None else _without(t, s, lines) for t, s in zip(text, starts, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    marked = match_rows(docs, repeated_lines(docs, lines), ["doc_id"])
    return marked.select("doc", remove("doc.text", "found.starts").alias("deduplicated"))


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text), with the struct column
    ``deduplicated`` (text, n_removed), which replaces a column of that name.
    ``n_removed`` counts lines and sentences.

    Earlier means a smaller doc_id, or an earlier line of the same document.
    Texts of under three lines or sentences have no windows and stay as they
    are, as do null texts and rows without a doc_id.  Rows that repeat a doc_id
    and text are the same place, so both stay; rows that share only the doc_id
    are documents of their own.  An empty table gives an empty result.
    """
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "deduplicated"]
    return mark_repeated_lines(docs, lines).select(*own, "deduplicated")
