"""A hidden Markov language model over words.

Latent states emit words.  Every word that training texts have twice or more has
emissions of its own; words seen once or never fall into classes by their last
byte, and within its class a word has the probability of its smoothed count.  So
every text has an exact probability that sums to one over all texts.

Texts are kept in blocks, whose tokens are numbers of the block's own words.  The
vocabulary is cut into ranges of word hashes, one row of packed numbers each, and a
range sends every block the emissions of that block's words only, so neither a task
nor the driver holds the vocabulary.

Training repeats Baum-Welch over whole texts: each block gives the expected counts
of its words and Spark adds them up.  Scoring runs the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.tables import materialise, release
from rollwise.llm.text_arrays import Texts, find_words, from_arrow, lower_ascii, mix, slices, word_hashes, xxhash64

STATES = 4
ROUNDS = 4
SMOOTHING = 0.1

# Words with this many occurrences in the training texts have their own emissions.
LEAST_COUNT = 2

# How a word divides over the states leans on how all words do, as much as this
# many occurrences would.
PRIOR_COUNT = 1.0

# A block has about this many tokens, or a single longer text.
BLOCK_TOKENS = 4_000_000

# Texts of a block are worked on in groups of about this many tokens, and long
# texts in pieces of PIECE tokens side by side.
GROUP_TOKENS = 500_000
PIECE = 512

# A range of words is in about this many places of all blocks' vocabularies.
RANGE_WORDS = 500_000

CLASSES = 256
END = np.uint64(0)

BLOCK_SCHEMA = ("block bigint, doc_ids array<bigint>, trains array<boolean>, sizes array<int>, tokens binary, "
                "kinds array<tinyint>, words array<bigint>, counts array<int>")


RANGE_SCHEMA = ("part bigint, blocks array<bigint>, sizes array<bigint>, places binary, n binary, expected binary, "
                "sums array<double>")
EXPECTED_TYPES = {"part": pa.int64(), "block": pa.int64(), "found": pa.binary(), "rest": pa.list_(pa.float64())}


class Model(NamedTuple):
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states)
    classes: np.ndarray  # (states, classes): emissions of the classes
    share: np.ndarray  # (states,): part of all words that each state emits
    norm: np.ndarray  # (states,): turns a word's counts into its emissions


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, and the first token of each text.

    A text's last token is its end, with a hash and a class of its own.
    """
    lower = Texts(lower_ascii(texts.data), texts.offsets)
    words = find_words(lower)
    first = words.first + np.arange(len(words.first))
    at = np.arange(len(words.starts)) + np.repeat(np.arange(len(first) - 1), words.counts())
    hashes, kinds = np.full(first[-1], END), np.zeros(first[-1], np.uint8)
    hashes[at] = word_hashes(lower, words)
    kinds[at] = lower.data[words.ends - 1]
    return hashes, kinds, first


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte planes: the upper ones, mostly zeros, take no room once compressed."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def encode_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Blocks of texts: the tokens as numbers of the block's distinct words, and
    for each of these its hash, class and occurrences in training texts."""

    def block(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids = pa.concat_arrays([part[0] for part in parts])
        trains, sizes, hashes, kinds = (np.concatenate(x) for x in list(zip(*parts, strict=True))[1:])
        words, at, seen = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(seen[np.repeat(trains, sizes)], minlength=len(words))
        row = [number, ids, pa.array(trains), pa.array(sizes.astype(np.int32)), _pack(seen), pa.array(kinds[at].view(np.int8)),
               pa.array(words.view(np.int64)), pa.array(counts.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) if isinstance(x, pa.Array) else pa.array([x])
             for x in row], names=[part.split()[0] for part in BLOCK_SCHEMA.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ids, trains = batch.column(0), np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool)
            for start, texts in slices(from_arrow(batch.column(1))):
                hashes, kinds, first = tokens(texts)
                n = len(first) - 1
                parts.append((ids.slice(start, n), trains[start:start + n], np.diff(first), hashes, kinds))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield block(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield block(number, parts)

    trains = F.coalesce(is_training, F.lit(False)).alias("trains")
    return docs.select(F.col("doc_id").cast("bigint"), "text", trains).mapInArrow(encode, BLOCK_SCHEMA)


def _by_word(packed: bytes, states: int) -> np.ndarray:
    """(states, words) from packed 32-bit floats."""
    return np.frombuffer(packed, np.float32).reshape(states, -1)


def word_ranges(blocks: DataFrame, bits: int, states: int, least_count: int) -> DataFrame:
    """The vocabulary, one row for each range of word hashes (their top ``bits``).

    A row has each word's occurrences in training texts (``n``), its first
    ``expected`` counts by state, and ``places``: which of the range's words each
    block has, in the order of the block.  ``counted`` are the words and
    occurrences of the range, then those of its rare words by class.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                words, kinds, counts = (batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in (1, 2, 3))
                ranges = words.view(np.uint64) >> np.uint64(64 - bits) if bits else np.zeros(len(words), np.uint64)
                own, first = np.unique(ranges, return_index=True)
                ends = [*first[1:], len(words)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.astype(np.int64)), pa.array(np.full(len(own), number)),
                     *(pa.array([x[a:b].tobytes() for a, b in zip(first, ends, strict=True)]) for x in (words, kinds, counts))],
                    names=["part", "block", "words", "kinds", "counts"])

    def merge(lists: pa.Table) -> pa.Table:
        words, kinds, counts = (
            np.frombuffer(b"".join(lists[c].to_pylist()), t)
            for c, t in (("words", np.uint64), ("kinds", np.uint8), ("counts", np.int32)))
        sizes = np.array([len(x) // 8 for x in lists["words"].to_pylist()], np.int32)
        words, at, places = np.unique(words, return_index=True, return_inverse=True)
        n = np.bincount(places, counts, len(words)).astype(np.int64)
        # States start from the same word frequencies, each a little off.
        noise = 0.5 + np.stack([xxhash64(words, s) >> np.uint64(11) for s in range(states)]).astype(float) / 2.0**53
        rare = (n > 0) & (n < least_count)
        kinds = kinds[at][rare]
        counted = np.concatenate([
            [(n > 0).sum(), n.sum()], np.bincount(kinds, minlength=CLASSES), np.bincount(kinds, n[rare], CLASSES)])
        expected = n * noise / noise.sum(0)
        return pa.table({
            "part": lists["part"][:1], "blocks": [lists["block"].to_pylist()], "sizes": [sizes.tolist()],
            "places": [places.astype(np.int32).tobytes()], "n": [n.tobytes()],
            "expected": [expected.astype(np.float32).tobytes()], "sums": [_own_sums(n, expected, least_count)],
            "counted": [counted.astype(float)]})

    lists = blocks.select("block", "words", "kinds", "counts").mapInArrow(
        cut, "part bigint, block bigint, words binary, kinds binary, counts binary")
    return lists.groupBy("part").applyInArrow(merge, RANGE_SCHEMA + ", counted array<double>")


def _own_sums(n: np.ndarray, expected: np.ndarray, least_count: int) -> np.ndarray:
    """What a range's own words add to the sums that the model needs: expected counts
    by state, the same with each word's weight, and the weights."""
    own = n >= least_count
    weight = n[own] / (n[own] + PRIOR_COUNT)
    return np.concatenate([expected[:, own].sum(1), expected[:, own] @ weight, [weight.sum() * PRIOR_COUNT]])


def _added(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """Arrays of ``size`` numbers added up by Spark."""
    found = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros(size)
    out[np.asarray(found["at"])] = np.asarray(found["x"])
    return out


class Pieces:
    """Token sequences side by side: first tokens, then second ones, and so on,
    the longest sequence first."""

    def __init__(self, starts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[self.order], sizes[self.order]
        self.active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), "right")
        self.first = np.concatenate([[0], np.cumsum(self.active)])
        self.rank = np.arange(self.first[-1]) - np.repeat(self.first[:-1], self.active)
        self.tokens = starts[self.rank] + np.repeat(np.arange(len(self.active)), self.active)
        self.last = self.first[sizes - 1] + np.arange(len(sizes))

    def steps(self) -> list[tuple[int, int]]:
        return list(zip(self.first[:-1].tolist(), self.active.tolist(), strict=True))


def _passages(move: np.ndarray, emitted: np.ndarray, pieces: Pieces) -> np.ndarray:
    """For each piece (to, from, piece): the weight of ending in one state after
    another state came before the piece."""
    states = len(move)
    now = np.repeat(np.eye(states)[:, :, None], len(pieces.order), 2)
    for at, n in pieces.steps():
        ahead = (move.T @ now[:, :, :n].reshape(states, -1)).reshape(states, states, n) * emitted[:, None, at:at + n]
        now[:, :, :n] = ahead / ahead.sum((0, 1))
    out = np.empty_like(now)
    out[:, :, pieces.order] = now
    return out


class Recursion:
    """Forward probabilities of whole texts, and the expected counts they give.

    ``emit`` (states, words) are emissions, ``seen`` the words of all texts in a
    row and ``sizes`` the tokens of each text, at least one.  Texts over one piece
    are cut; the states at each cut follow from the passages through whole pieces,
    so the results are those of the uncut text.
    """

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, seen: np.ndarray, sizes: np.ndarray):
        self.move, self.emit, self.seen = move, emit, seen
        parts = -(-sizes // PIECE)
        self.text = np.repeat(np.arange(len(sizes)), parts)
        self.head = np.cumsum(parts) - parts  # first piece of each text
        number = np.arange(len(self.text)) - self.head[self.text]
        starts = (np.cumsum(sizes) - sizes)[self.text] + PIECE * number
        lengths = np.minimum(PIECE, sizes[self.text] - PIECE * number)
        self.number = number
        # States before each piece, and what follows it says about its last state.
        self.before = np.zeros((len(move), len(number)))
        self.behind = np.ones((len(move), len(number)))
        self._join_pieces(start, starts, lengths, parts)
        self.pieces = pieces = Pieces(starts, lengths)
        self.emitted = np.take(emit, seen[pieces.tokens], 1)
        self.forward, scale = np.empty_like(self.emitted), np.empty(len(pieces.tokens))
        now = np.where(number == 0, start[:, None], move.T @ self.before)[:, pieces.order]
        for at, n in pieces.steps():
            now = (move.T @ now[:, :n] if at else now) * self.emitted[:, at:at + n]
            scale[at:at + n] = now.sum(0)
            now /= scale[at:at + n]
            self.forward[:, at:at + n] = now
        text = self.text[pieces.order][pieces.rank]
        self.log_likelihood = np.bincount(text, np.log(scale), len(sizes))

    def _join_pieces(self, start: np.ndarray, starts: np.ndarray, lengths: np.ndarray, parts: np.ndarray) -> None:
        cut = np.flatnonzero(parts[self.text] > 1)
        if not len(cut):
            return
        pieces = Pieces(starts[cut], lengths[cut])
        emitted = np.take(self.emit, self.seen[pieces.tokens], 1)
        passages = np.empty((len(self.move), len(self.move), len(self.text)))
        passages[:, :, cut] = _passages(self.move, emitted, pieces)
        # First pieces have no state before them.
        opening = np.flatnonzero(parts > 1)
        heads = Pieces(starts[self.head[opening]], lengths[self.head[opening]])
        now = np.repeat(start[:, None], len(opening), 1)[:, heads.order]
        emitted = np.take(self.emit, self.seen[heads.tokens], 1)
        for at, n in heads.steps():
            now = (self.move.T @ now if at else now) * emitted[:, at:at + n]
            now /= now.sum(0)
        self.before[:, self.head[opening[heads.order]] + 1] = now
        for k in range(2, int(parts.max())):
            at = self.head[parts > k] + k
            ahead = np.einsum("tfn,fn->tn", passages[:, :, at - 1], self.before[:, at - 1])
            self.before[:, at] = ahead / ahead.sum(0)
        for k in range(int(parts.max()) - 2, -1, -1):
            at = self.head[parts > k + 1] + k
            back = np.einsum("tfn,tn->fn", passages[:, :, at + 1], self.behind[:, at + 1])
            self.behind[:, at] = back / back.sum(0)

    def expected_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts (states,), moves (states, states) and words (states, words)."""
        pieces, move = self.pieces, self.move
        backward = np.empty_like(self.forward)
        backward[:, pieces.last] = self.behind[:, pieces.order]
        steps = pieces.steps()
        for (at, _), (later, n) in zip(steps[-2::-1], steps[:0:-1], strict=True):
            back = move @ (self.emitted[:, later:later + n] * backward[:, later:later + n])
            backward[:, at:at + n] = back / back.sum(0)
        state = self.forward * backward
        state /= state.sum(0)
        words = np.stack([np.bincount(self.seen[pieces.tokens], s, self.emit.shape[1]) for s in state])
        opens = self.number[pieces.order] == 0
        n = len(opens)
        # States before each token but a text's first.
        follows = np.arange(n, len(pieces.tokens))
        earlier = self.forward[:, follows - np.repeat(pieces.active[:-1], pieces.active[1:])]
        earlier = np.concatenate([self.before[:, pieces.order[~opens]], earlier], 1)
        follows = np.concatenate([np.flatnonzero(~opens), follows])
        ahead = self.emitted[:, follows] * backward[:, follows]
        earlier /= (earlier * (move @ ahead)).sum(0)
        return state[:, :n][:, opens].sum(1), move * (earlier @ ahead.T), words


def _groups(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Runs of whole texts of about GROUP_TOKENS tokens: their texts and tokens."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        first = int(ends[start] - sizes[start])
        end = max(start + 1, int(np.searchsorted(ends, first + GROUP_TOKENS, "right")))
        yield slice(start, end), slice(first, int(ends[end - 1]))
        start = end


def _lean(n, expected, share):
    """Expected counts of a word seen ``n`` times, leant on the states' share of all words."""
    return n * (expected + PRIOR_COUNT * share) / (n + PRIOR_COUNT)


def _model(start: np.ndarray, move: np.ndarray, of_class: np.ndarray, classes: np.ndarray, sums: np.ndarray) -> Model:
    """The model that expected counts give; those of a word add up to its occurrences."""
    states = len(start)
    share = sums[:states] + classes.sum(1) + SMOOTHING
    share /= share.sum()
    leant = _lean(of_class, classes, share[:, None])
    norm = sums[states:-1] + share * sums[-1] + leant.sum(1)
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), leant / norm[:, None], share, norm)


def first_model(ranges: DataFrame, of_class: np.ndarray, states: int) -> Model:
    key = np.arange(CLASSES, dtype=np.uint64) * np.uint64(states) + np.arange(states, dtype=np.uint64)[:, None]
    classes = 0.5 + (mix(key) >> np.uint64(11)).astype(float) / 2.0**53
    move = np.full((states, states), 0.2 / states) + np.eye(states) * 0.8
    return _model(np.ones(states), move, of_class, of_class * classes / classes.sum(0), _added(ranges, "sums", 2 * states + 1))


def block_emissions(ranges: DataFrame, model: Model, least_count: int) -> DataFrame:
    """(block, part, emit, n): what the words of each block that are in one range
    emit, not a number for words that share the emissions of their class."""
    states = len(model.start)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, blocks, sizes, places, n, expected = (batch.column(k)[row].as_py() for k in range(6))
                n, places = np.frombuffer(n, np.int64), np.frombuffer(places, np.int32)
                emit = (_lean(n, _by_word(expected, states), model.share[:, None]) / model.norm[:, None]).astype(np.float32)
                emit[:, n < least_count] = np.nan
                end = 0
                for block, size in zip(blocks, sizes, strict=True):
                    own, end = places[end:end + size], end + size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x]) for x in (block, part, emit[:, own].tobytes(), n[own].tobytes())],
                        names=["block", "part", "emit", "n"])

    return ranges.select("part", "blocks", "sizes", "places", "n", "expected").mapInArrow(
        look_up, "block bigint, part bigint, emit binary, n binary")


def _emissions(classes: np.ndarray, kinds: np.ndarray, own: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Emissions (states, words) of a block's words, which of them share those of
    their class, and the ranges in the order of the words."""
    own = own.sort_by("part")
    emit = np.concatenate([_by_word(x, len(classes)) for x in own["emit"].to_pylist()], 1).astype(float)
    shared = np.isnan(emit[0])
    emit[:, shared] = np.take(classes, kinds[shared], 1)
    return emit, shared, own


def _values(block: pa.Table, name: str) -> np.ndarray:
    """The array of a block's only row."""
    return block[name][0].values.to_numpy(zero_copy_only=False)


def baum_welch(blocks: DataFrame, ranges: DataFrame, model: Model, of_class: np.ndarray,
               least_count: int) -> tuple[DataFrame, Model]:
    """One round: expected counts from every training text, added up for each range.

    The new ranges replace the given ones, which are deleted.
    """
    start, move, classes = model[:3]
    states = len(start)

    def expect(block: pa.Table, own: pa.Table) -> pa.Table:
        if not block.num_rows:  # a block without training texts
            return pa.table({c: pa.array([], t) for c, t in EXPECTED_TYPES.items()})
        kinds, trains = _values(block, "kinds").view(np.uint8), _values(block, "trains").astype(bool)
        sizes = _values(block, "sizes").astype(np.int64)
        seen, sizes = _unpack(block["tokens"][0].as_py())[np.repeat(trains, sizes)], sizes[trains]
        emit, shared, own = _emissions(classes, kinds, own)
        starts, moves, found = np.zeros(states), np.zeros((states, states)), np.zeros_like(emit)
        for texts, part in _groups(sizes):
            counts = Recursion(start, move, emit, seen[part], sizes[texts]).expected_counts()
            for total, more in zip((starts, moves, found), counts, strict=True):
                total += more
        by_class = np.stack([np.bincount(kinds[shared], x[shared], CLASSES) for x in found])
        rest = np.concatenate([starts[:, None], moves.T, by_class], 1).ravel()
        ends = np.cumsum([len(x) // 8 for x in own["n"].to_pylist()])
        found = [x.astype(np.float32).tobytes() for x in np.split(found, ends[:-1], 1)]
        n = len(found)
        return pa.table({
            "part": pa.array([*own["part"].to_pylist(), None], pa.int64()), "block": pa.array([*own["block"].to_pylist(), None], pa.int64()),
            "found": pa.array([*found, None], pa.binary()), "rest": pa.array([*[None] * n, rest], pa.list_(pa.float64()))})

    def add(row: pa.Table, counts: pa.Table) -> pa.Table:
        blocks, sizes, places, n = (row[c][0].as_py() for c in ("blocks", "sizes", "places", "n"))
        n, places = np.frombuffer(n, np.int64), np.frombuffer(places, np.int32)
        first = dict(zip(blocks, np.cumsum(sizes) - sizes, strict=True))
        expected = np.zeros((states, len(n)))
        for block, found in zip(counts["block"].to_pylist(), counts["found"].to_pylist(), strict=True):
            found = _by_word(found, states)
            # A block has each word once.
            expected[:, places[first[block]:first[block] + found.shape[1]]] += found
        new = {"expected": [expected.astype(np.float32).tobytes()], "sums": [_own_sums(n, expected, least_count)]}
        return pa.table({c: new.get(c, row[c]) for c in row.column_names})

    learning = blocks.where(F.exists("trains", lambda t: t)).select("block", "trains", "sizes", "tokens", "kinds")
    found = materialise(
        learning.groupBy("block").cogroup(block_emissions(ranges, model, least_count).groupBy("block"))
        .applyInArrow(expect, "part bigint, block bigint, found binary, rest array<double>"), "expected_counts")
    rest = _added(found.where("part is null"), "rest", states * (1 + states + CLASSES)).reshape(states, -1)
    added = materialise(
        ranges.drop("counted").groupBy("part").cogroup(found.where("part is not null").select("part", "block", "found").groupBy("part"))
        .applyInArrow(add, RANGE_SCHEMA), "ranges")
    release(found, ranges)
    return added, _model(rest[:, 0] + 1, rest[:, 1:1 + states].T + 1, of_class, rest[:, 1 + states:],
                          _added(added, "sums", 2 * states + 1))


def score_texts(
    docs: DataFrame,
    is_training: Column,
    states: int = STATES,
    rounds: int = ROUNDS,
    least_count: int = LEAST_COUNT,
) -> DataFrame:
    """Train on the rows where ``is_training`` holds, and score all rows.

    Returns doc_id, n_tokens, n_known (tokens with a training count),
    train_tokens, base_score (independent words by smoothed counts) and score
    (the hidden Markov model), both as log10 probabilities of the whole text.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    each text ends with an end token, so null and empty texts have one token.
    Repeated rows are scored one by one, a null doc_id stays null, and other
    columns are not read.  Without training rows every word is unknown.  An
    empty table gives an empty result.
    """
    blocks = materialise(encode_texts(docs, is_training), "blocks")
    n_words = blocks.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    bits = max(0, n_words // RANGE_WORDS).bit_length()
    ranges = materialise(word_ranges(blocks, bits, states, least_count), "ranges")
    counted = _added(ranges, "counted", 2 * CLASSES + 2)
    n_distinct, n_train = (int(x) for x in counted[:2])
    of_class = SMOOTHING + counted[2 + CLASSES:] + SMOOTHING * counted[2:2 + CLASSES]
    model = first_model(ranges, of_class, states)
    for _ in range(rounds if n_train else 0):
        ranges, model = baum_welch(blocks, ranges, model, of_class, least_count)

    start, move, classes = model[:3]
    total = float(np.log10(n_train + SMOOTHING * (n_distinct + 1)))

    def score(block: pa.Table, own: pa.Table) -> pa.Table:
        kinds, sizes = _values(block, "kinds").view(np.uint8), _values(block, "sizes").astype(np.int64)
        seen = _unpack(block["tokens"][0].as_py())
        emit, shared, own = _emissions(classes, kinds, own)
        n = np.frombuffer(b"".join(own["n"].to_pylist()), np.int64)
        base = np.log10(n + SMOOTHING)
        # A word's part of its class.
        emit[:, shared] *= ((n + SMOOTHING) / of_class[kinds])[shared]
        first = np.cumsum(sizes) - sizes
        hidden = [Recursion(start, move, emit, seen[part], sizes[texts]).log_likelihood for texts, part in _groups(sizes)]
        return pa.table({
            "doc_id": block["doc_ids"][0].values, "n_tokens": sizes,
            "n_known": np.add.reduceat((n > 0)[seen].astype(np.int64), first),
            "base_score": np.add.reduceat(base[seen], first) - sizes * total,
            "score": np.concatenate(hidden) / np.log(10)})

    scored = blocks.select("block", "doc_ids", "sizes", "tokens", "kinds").groupBy("block").cogroup(
        block_emissions(ranges, model, least_count).groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
