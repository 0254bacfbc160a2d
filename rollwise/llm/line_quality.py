"""Clean documents line by line, then reject those that lose too much.

Rules judge single lines: running text ends sentences with punctuation, while
menus, shouted slogans, rows of symbols and site notices do not belong in a
corpus.  A document that keeps most of its words goes on without its failed
lines; one that was mostly such lines is rejected as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.text_arrays import (
    WHITE_SPACE,
    find_words,
    from_arrow,
    join_hashes,
    slices,
    word_hashes,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"

# Phrases of site notices; a short line with one of them is boilerplate.
BOILERPLATE = re.compile(
    r"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|sign up for our newsletter|share this (?:page|article)|enable javascript|skip to (?:main )?content",
    re.IGNORECASE,
)
NOTICE_WORDS = 30

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, n_lines bigint, n_failed_lines bigint, "
          "clean_text string")

# A menu with one entry on each line: this many lines in a row that have few words
# and don't end like a sentence.
MENU_LINES = 6
MENU_WORDS = 4

# Running text of so many words has some punctuation.
PLAIN_WORDS = 20
LISTED_WORDS = 8

_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？।؟،]")
_SEPARATORS = re.compile(r"(?:^|\s)[|>»•·/]+(?=\s|$)")
_SYMBOL_RUNS = re.compile(r"[#*$%&|<>]{2,}")
_SHOUTED_ENDS = re.compile(r"!{2,}")


def line_fails(line: str) -> str | None:
    """The rule that a line breaks by itself: navigation, punctuation, shouting or
    boilerplate; None for a line to keep."""
    words = line.split()
    n = len(words)
    if n >= 3 and 4 * len(_SEPARATORS.findall(line)) >= n:
        return "navigation"
    if n >= 3 and 4 * len(_SYMBOL_RUNS.findall(line)) >= n:
        return "punctuation"
    if n >= 3 and line.isupper() and (n >= LISTED_WORDS or 4 * len(_SHOUTED_ENDS.findall(line)) >= n):
        return "shouting"
    if n >= LISTED_WORDS and not _PUNCTUATION.search(line):
        if 5 * sum(word[0].isupper() for word in words) >= 3 * n:
            return "navigation"
        if n >= PLAIN_WORDS:
            return "punctuation"
    if n <= NOTICE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def menu_lines(lines: list[str]) -> set[int]:
    """Places of the lines that make up a menu; blank lines don't interrupt one."""
    menus, run = set(), []
    for i, line in enumerate([*lines, "."]):
        line = line.rstrip()
        if line and (_PUNCTUATION.match(line[-1]) or len(line.split()) > MENU_WORDS):
            if len(run) >= MENU_LINES:
                menus.update(run)
            run = []
        elif line:
            run.append(i)
    return menus


def _repeated_words(runs: np.ndarray) -> int:
    """Words covered by three-word windows that occur twice or more."""
    if len(runs) < 2:
        return 0
    _, group, n = np.unique(runs, return_inverse=True, return_counts=True)
    if n.max() < 2:
        return 0
    covered = np.zeros(len(runs) + 2, bool)
    again = n[group] > 1
    for shift in range(3):
        covered[shift:shift + len(runs)] |= again
    return int(covered.sum())


def _judge(text: str, n_words: int, repeated: int) -> tuple:
    lines, seen = text.split("\n"), set()
    menus = menu_lines(lines) if len(lines) >= MENU_LINES else ()
    kept, words_left, duplicates, failed, n_lines = [], 0, 0, 0, 0
    for i, line in enumerate(lines):
        if not line or line.isspace() and not line.encode().split():
            kept.append(line)
            continue
        n_lines += 1
        duplicates += line in seen
        seen.add(line)
        if i in menus or line_fails(line):
            failed += 1
        else:
            kept.append(line)
            words_left += len(line.encode().split())
    base_failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    lost = n_words - words_left > MAX_LOST_SHARE * n_words
    return duplicates, base_failed, not base_failed and not lost, n_lines, failed, "\n".join(kept)


def judge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, verdict and cleaned text of each (doc_id, text)."""
    for batch in batches:
        rows = []
        for _, texts in slices(from_arrow(batch.column(1))):
            words = find_words(texts)
            runs = join_hashes(word_hashes(texts, words), 3)
            skipped = np.zeros(256, bool)
            skipped[list(WHITE_SPACE)] = True
            skipped[0x80:0xC0] = True  # later bytes of a character
            symbol = np.zeros(256, bool)
            symbol[list(SYMBOLS)] = True
            chars = np.concatenate([[0], np.cumsum(~skipped[texts.data])])[texts.offsets]
            symbols = np.concatenate([[0], np.cumsum(symbol[texts.data])])[texts.offsets]
            for i, (start, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                repeated = _repeated_words(runs[start:max(start, end - 2)])
                verdict = _judge(texts.text(i).decode(), end - start, repeated)
                rows.append((end - start, int(chars[i + 1] - chars[i]), int(symbols[i + 1] - symbols[i]),
                             verdict[0], repeated, *verdict[1:]))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] * 2 + [pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=[part.split()[0] for part in SCHEMA.split(", ")],
        )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Counts, verdict and cleaned text for each row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space.  ``base_failed`` marks
    documents of under 50 words and those in which over half of the words lie
    in repeated three-word windows.  ``kept`` is false for these and for
    documents that lose over half of their words with the failed lines.

    A null or empty text has no words and is not kept.  Repeated rows each get
    their own result, a null doc_id stays null, other columns are not read, and
    an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(judge_lines, SCHEMA)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``clean_lines`` keeps, with their cleaned text.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    Null and empty texts go, rows without a doc_id are judged like all others,
    and repeated rows each stay or go.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        """The cleaned text of a document to keep, null for one to reject."""
        rows = pa.table({"doc_id": pa.nulls(len(texts), pa.int64()), "text": pa.array(texts, pa.string())})
        judged = pa.Table.from_batches(judge_lines(iter(rows.to_batches())))
        return pc.if_else(judged["kept"], judged["clean_text"], None).to_pandas()

    # Spark repeats a deterministic function wherever its result is used.
    judged = docs.withColumn("text", cleaned.asNondeterministic()("text")).where(F.col("text").isNotNull())
    sizes = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return judged.withColumns(sizes) if sizes else judged
