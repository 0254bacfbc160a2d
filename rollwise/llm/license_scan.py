"""Find licence notices in files through a positional index of rare words.

Each template is a known wording.  Its words are indexed by position, and the
rarest of them in the scanned corpus serve as anchors.  Only a file that holds
an anchor is looked at again: each occurrence proposes where the template would
start, the other words vote on that start by their relative positions, and the
template's key phrases must then stand there word for word.

A template may miss a fifth of its words.  It has one anchor more than that, so
no match can do without all of its anchors, and the index loses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.text_arrays import from_arrow


class Template(NamedTuple):
    label: str
    wording: str
    keys: tuple[str, ...] = ()


# The short phrases must match in full; they are counted as base mentions.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Opening words of common licence notices, with the words that tell them apart.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met", ("source and binary forms",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("gpl-2.0", "licensed under the gnu general public license version 2",
             ("general public license version 2",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             ("general public license version 3",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
             "with or without fee is hereby granted", ("with or without fee",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software and associated documentation files", ("free of charge",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)

MISSING_SHARE = 0.2

SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double")

# Lower-case A-Z, keep 0-9, a-z and all bytes of other letters, blank the rest.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, float]:
    """Inverse document frequency of every template word over all documents.

    Only the templates' own words are counted, so what returns is as small as
    the templates, however large the corpus.
    """
    vocabulary = frozenset(w for t in templates for w in words_of(t.wording.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            texts = from_arrow(batch.column(0))
            for i in range(batch.num_rows):
                n += 1
                for word in vocabulary.intersection(words_of(texts.text(i))):
                    found[word] += 1
        words = sorted(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*words, b""], pa.binary()), pa.array([*(found[w] for w in words), n], pa.int64())],
            names=["word", "n"],
        )

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    found = {bytes(word): n for word, n in counts.collect()}
    total = found.pop(b"", 0)
    return {w: math.log((total + 1) / (found.get(w, 0) + 1)) for w in vocabulary}


class Index:
    """Templates by their anchor words, for lookups in one file at a time."""

    def __init__(self, weights: dict[bytes, float], phrases: tuple[Template, ...], notices: tuple[Template, ...]):
        self.weights = weights
        self.base = len(phrases)
        self.labels = [t.label for t in (*phrases, *notices)]
        self.words = [words_of(t.wording.encode()) for t in (*phrases, *notices)]
        self.keys = [[words_of(k.encode()) for k in t.keys] for t in (*phrases, *notices)]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            spare = 0 if t < self.base else int(MISSING_SHARE * len(words))
            rarest = sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))
            for i in rarest[:spare + 1]:
                self.postings.setdefault(words[i], []).append((t, i))
        self.anchors = frozenset(self.postings)

    def matches(self, file: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, start word, weighted share of its words in place)."""
        starts = set()
        present = self.anchors.intersection(file)
        for word in sorted(present, key=lambda w: -self.weights[w]):
            at = -1
            for _ in range(file.count(word)):
                at = file.index(word, at + 1)
                starts.update((t, at - i) for t, i in self.postings[word])
        out = []
        for t, start in sorted(starts):
            words = self.words[t]
            there = [0 <= start + i < len(file) and file[start + i] == w for i, w in enumerate(words)]
            if len(words) - sum(there) > (0 if t < self.base else int(MISSING_SHARE * len(words))):
                continue
            region = file[max(0, start):start + len(words)]
            if all(any(region[i:i + len(k)] == k for i in range(len(region))) for k in self.keys[t]):
                total = sum(self.weights[w] for w in words)
                held = sum(self.weights[w] for w, x in zip(words, there, strict=True) if x)
                out.append((t, start, held / total if total else 1.0))
        return out


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), in two passes over the texts.

    ``n_base`` counts all places of the phrases, ``first_word`` and
    ``last_word`` are the first and last of them (null without any), and
    ``labels`` adds what the longer notices say.  ``score`` is the best match's
    share of its template's words, weighted by rarity; 0 without a match.

    A null or empty text has no words and no labels.  Repeated rows each get
    their own result, a null doc_id stays null, other columns are not read, and
    an empty table gives an empty result.
    """
    weights = word_weights(docs, (*phrases, *notices))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(weights, phrases, notices)
        for batch in batches:
            texts, rows = from_arrow(batch.column(1)), []
            for i in range(batch.num_rows):
                file = words_of(texts.text(i))
                found = index.matches(file) if not index.anchors.isdisjoint(file) else []
                places = [start for t, start, _ in found if t < index.base]
                rows.append((
                    len(file), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted({index.labels[t] for t, _, _ in found if t < index.base})),
                    ",".join(sorted({index.labels[t] for t, _, _ in found})),
                    min(1.0, max((share for _, _, share in found), default=0.0)),
                ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
