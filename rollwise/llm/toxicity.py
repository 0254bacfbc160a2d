"""Score texts for toxicity after undoing disguised spellings.

A disguised word such as ``1d10t``, ``s t u p i d`` or ``looooser`` is taken for
the output of a noisy channel.  Every character that can stand for letters opens
alternatives, which form a lattice, and the Viterbi algorithm finds the path
that a character language model of the corpus finds likeliest.  Among letters that
stand alone, every space may be real or part of the disguise.

The restored words then give evidence: how much more often a word, or the stem
it starts with, occurs in toxic than in other labelled documents.  One such word
can make a text toxic, so its strongest words count, and a logistic regression
turns their evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise
from rollwise.llm.text_arrays import from_arrow, slices

# Labelled documents used for training, about; more would not change a thing
# that this few weights can express.
TRAINING_ROWS = 20_000

# Letters that a character may stand for in a disguised word; an empty string
# drops the character.
STANDS_FOR = {
    "0": ("o",), "1": ("i", "l"), "2": ("z",), "3": ("e",), "4": ("a",), "5": ("s",), "6": ("g", "b"), "7": ("t",),
    "8": ("b",), "9": ("g",), " ": ("", " "),
    "@": ("a",), "$": ("s",), "!": ("i", "l"), "+": ("t",), "|": ("l", "i"), "€": ("e",),
    "*": ("", "a", "e", "i", "o", "u"), ".": ("",), "-": ("",), "_": ("",), "'": ("",), ",": ("",),
}

ORDER = 4
ALPHABET = 28  # a word's edge, a-z, any other letter
EVIDENCE = 3  # strongest words of a document that count
STEMS = (4, 5, 6)
PRIOR_ROWS = 3.0

# Words that a task remembers the spellings of.
REMEMBERED = 200_000

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "…“”„«»‘’–—¿¡"
_OPENING, _CLOSING = "\"'([{“„«‘¿¡", ".,;:?!\"')]}…”»’"
_LETTER, _SUBSTITUTE = re.compile(r"[^\W\d_]"), re.compile(r"[0-9@$!+|€*]")
_DRAWN_OUT = re.compile(r"[^\W\d_][._\-']+[^\W_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[ ._*\-]{1,3}[^\W_]){2,}(?!\w)")
_GAPS = re.compile(r"[ ._*\-]+")


def character_counts(docs: DataFrame) -> np.ndarray:
    """Counts of four characters in a row over all texts, as a flat table."""
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET**ORDER, np.int64)
        for batch in batches:
            for _, texts in slices(from_arrow(batch.column(0))):
                code = np.concatenate([np.zeros(ORDER - 1, np.int64), codes[texts.data], [0]])
                size = len(code) - ORDER + 1
                gram = sum(code[i:i + size] * ALPHABET**(ORDER - 1 - i) for i in range(ORDER))
                total += np.bincount(gram, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found, table = rows.toArrow(), np.zeros(ALPHABET**ORDER)
    if found.num_rows:
        table[np.asarray(found["gram"])] = np.asarray(found["n"])
    return table


class Restorer:
    """Finds the likeliest plain spelling of a disguised word."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape((ALPHABET,) * ORDER)
        share = np.full(ALPHABET, 1 / ALPHABET)
        for order in range(ORDER):  # each order leans on the one below
            lower = table.sum(axis=tuple(range(ORDER - 1 - order)))
            share = (lower + 5 * share) / (lower.sum(-1, keepdims=True) + 5)
        self.log = np.log(share).astype(np.float32)
        self._spellings: dict[str, tuple[str, ...]] = {}

    @staticmethod
    def _code(letter: str) -> int:
        if letter == " ":
            return 0
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def restore(self, word: str) -> str:
        """The likeliest spelling of a word, or of several if it has spaces."""
        # For each state the cost of its best path, and the path as (before, last).
        paths: dict[tuple[int, ...], tuple[float, tuple | None]] = {(0,) * (ORDER - 1): (0.0, None)}
        for run in re.finditer(r"(.)\1*", word):
            letter, n = run[1], len(run[0])
            options = STANDS_FOR.get(letter, (letter,))
            # A drawn-out letter was written once or twice.
            times = (n,) if n < 3 else (1, 2)
            following: dict[tuple[int, ...], tuple[float, tuple | None]] = {}
            for option in dict.fromkeys(o * k for o in options for k in times):
                dropped = 0.0 if option or letter == " " else 2.0
                for state, (cost, path) in paths.items():
                    for added in option:
                        code = self._code(added)
                        cost -= float(self.log[(*state, code)])
                        state = (*state[1:], code)
                    cost += dropped
                    if state not in following or cost < following[state][0]:
                        following[state] = (cost, (path, option) if option else path)
            paths = following
        _, path = min(((cost - float(self.log[(*state, 0)]), path) for state, (cost, path) in paths.items()),
                      key=lambda end: end[0])
        parts = []
        while path:
            path, option = path
            parts.append(option)
        return "".join(reversed(parts))

    def words(self, token: str) -> tuple[str, ...]:
        """A token's word as written, and what it is restored to if it looks disguised."""
        found = self._spellings.get(token)
        if found is None:
            if len(self._spellings) >= REMEMBERED:
                self._spellings.clear()
            found = self._spellings[token] = self._read(token)
        return found

    def _read(self, token: str) -> tuple[str, ...]:
        if " " in token:
            return token.replace(" ", ""), *self.restore(token).split()
        plain, core = token.strip(_EDGES), token.lstrip(_OPENING).rstrip(_CLOSING)
        if not (_DRAWN_OUT.search(core) or _SUBSTITUTE.search(core) and _LETTER.search(core)):
            return (plain,)
        return plain, self.restore(core), self.restore(plain)


def tokens(text: str) -> set[str]:
    """The words of a text, and its runs of single letters with a space after each."""
    text = text.lower()
    found = set(text.split())
    for run in _SPACED.finditer(text):
        if not run[0].replace(" ", "").isdigit():
            found.add(_GAPS.sub(" ", run[0]))
    return found


def features(word: str) -> list[str]:
    """The word and the stems it starts with."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) > n)] if len(word) > 2 else []


def _document_features(restorer: Restorer, text: str) -> set[str]:
    return {f for token in tokens(text) for word in restorer.words(token) for f in features(word)}


def _evidence(toxic: float, other: float, share: float) -> float:
    """Log-odds that a feature adds to the share of toxic documents."""
    chance = (toxic + PRIOR_ROWS * share) / (toxic + other + PRIOR_ROWS)
    return math.log(chance / (1 - chance)) - math.log(share / (1 - share))


def feature_counts(training: DataFrame, restorer: Restorer) -> dict[str, tuple[int, int]]:
    """Toxic and other documents with each feature that three toxic ones have.

    The training rows are bounded, and so is what returns.
    """

    def counter(known: frozenset[str] | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    own = _document_features(restorer, text or "")
                    found.update(own if known is None else own & known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["f", "n"])
        return count

    def counted(rows: DataFrame, known: frozenset[str] | None, least: int) -> dict[str, int]:
        sums = rows.select("text").mapInArrow(counter(known), "f string, n bigint").groupBy("f").agg(F.sum("n").alias("n"))
        return {row.f: row.n for row in sums.where(F.col("n") >= least).toLocalIterator()}

    toxic = counted(training.where("toxic = 1"), None, 3)
    other = counted(training.where("toxic = 0"), frozenset(toxic), 1)
    return {f: (n, other.get(f, 0)) for f, n in toxic.items()}


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic regression, by Newton's method with a small ridge."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(bend, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) are the rows to learn from; about
    ``training_rows`` of them are used, chosen by a hash of the id.  Scores lie
    between 0 and 1 and depend on nothing but the text.

    Null and empty texts have no evidence and score low.  Labels with nulls,
    without a document or with both classes for one id are left out.  Repeated
    rows are scored one by one, a null doc_id stays null, and other columns are
    not read.  Without labels of both classes every text scores 0.  An empty
    table gives an empty result.
    """
    restorer = Restorer(character_counts(docs))
    labels = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    )
    n_labels = labels.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, training_rows / max(1, n_labels)))
    training = materialise(docs.select("doc_id", "text").join(labels.where(chosen), "doc_id"), "training")
    n_toxic, n_rows = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    learnt = 0 < n_toxic < n_rows
    share = n_toxic / n_rows if learnt else 0.5
    counts = feature_counts(training, restorer) if learnt else {}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Evidence of training rows, each without its own part in the counts."""
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = {}
                for token in tokens(text or ""):
                    own = [_evidence(counts[f][0] - toxic, counts[f][1] - 1 + toxic, share)
                           for word in restorer.words(token) for f in features(word) if f in counts]
                    found[token] = max(own, default=0.0)
                rows.append([float(toxic), _strongest(found.values())])
            columns = np.array(rows).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.T], names=["y", "x"])

    weights = np.zeros(2)
    if learnt:
        measured = training.select("text", "toxic").mapInArrow(measure, "y double, x double").toArrow()
        weights = _fit(np.asarray(measured["x"]), np.asarray(measured["y"]))
    evidence = {f: e for f, n in counts.items() if (e := _evidence(*n, share)) > 0}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for i, text in enumerate(batch.column(1)):
                own = tokens(text.as_py() or "")
                if len(known) > 400_000:
                    known.clear()
                for token in own.difference(known):
                    known[token] = max((evidence.get(f, 0.0) for w in restorer.words(token) for f in features(w)),
                                       default=0.0)
                found[i] = _strongest(map(known.__getitem__, own))
            chance = 1 / (1 + np.exp(-(weights[0] * found + weights[1]))) if learnt else found * 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(chance)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def _strongest(evidence: Iterable[float]) -> float:
    """The evidence of the strongest words together, on the scale of one word."""
    return math.log(1 + sum(math.exp(e) for e in sorted((e for e in evidence if e > 0), reverse=True)[:EVIDENCE]))
