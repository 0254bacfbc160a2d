"""Operators against brute force, round trips and held-out rows, on small
documents made up here, with nulls, empty and long texts, ties and repeats."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwise.llm import (
    chat_format,
    decontamination,
    hidden_markov,
    license_scan,
    line_dedup,
    line_quality,
    near_duplicates,
    repeated_bytes,
    source_mix,
    stages,
    text_arrays,
    toxicity,
)

COLUMNS = "doc_id bigint, text string, source string, n_chars bigint, kept string, size string, starts string"
WORDS = [a + b for a in ("ta", "lo", "mi", "ra", "nu", "é") for b in ("ben", "dor", "fix", "gul", "han", "ß")]


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    lines = [" ".join(draw.choices(WORDS, k=12)) + "." for _ in range(words // 12)]
    return "\n".join(lines)


def edited(text: str, seed: int, changes: int) -> str:
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


TEXTS = [
    *(prose(i) for i in range(6)),
    prose(0), edited(prose(1), 1, 2), edited(prose(1), 2, 12), prose(2) + "\n" + prose(3, 60),
    None, "", " \n\t ", "one two", "one two", "x" * 700, prose(99, 6000), "ab " * 90,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use for their own."""
    rows = [(i, t, f"s{i % 4}" if i % 4 else None, len(t or ""), "k", "s", "w") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(0), "s1", 1, None, None, None)], COLUMNS).cache()


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


OPERATORS = {
    "licences": license_scan.scan_licenses,
    "quality": line_quality.clean_lines,
    "mix": source_mix.mix_sources,
    "lines": line_dedup.remove_repeated_lines,
    "bytes": repeated_bytes.remove_repeated_bytes,
    "likelihood": lambda d: hidden_markov.score_texts(d, F.lit(True), rounds=1),
    "groups": near_duplicates.group_near_duplicates,
    "toxicity": lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row_and_none_for_an_empty_table(docs, name):
    assert len(OPERATORS[name](docs).collect()) == docs.count()
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("stage", [stages.keep_quality, stages.remove_repeated_lines, stages.keep_one_of_each_group])
def test_stages_keep_columns(spark, docs, stage):
    assert stage(spark, docs, "").columns == docs.columns
    assert stage(spark, docs.limit(0), "").collect() == []


def test_mixing_stage_replaces_columns_of_its_own_name(spark, unique):
    mixed = stages.mix_to_targets(spark, unique, "")
    assert mixed.columns == [*(c for c in unique.columns if c != "size"), "size", "taken"]
    assert {r.doc_id: r.size for r in mixed.collect()}[0] == len(words(TEXTS[0]))


def test_quality_stage_judges_each_text_once(spark, docs):
    plan = stages.keep_quality(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_quality_stage_keeps_clean_documents_and_drops_menus(spark):
    menu = " | ".join(WORDS * 3)  # made up: a navigation bar
    rows = [(1, prose(1)), (2, menu), (3, prose(2) + "\n" + menu[:60]), (4, None)]
    kept = stages.keep_quality(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert {r.doc_id: r.text for r in kept} == {1: prose(1), 3: prose(2)}


def test_lines_fail_by_shape_and_not_by_given_marks():
    menu = [f"Entry {w}" for w in WORDS]  # made up, like the lines below
    assert line_quality.menu_lines(["A title", "One sentence ends here.", *menu, "", "Last"]) == {*range(2, 38), 39}
    assert line_quality.menu_lines(["roses are red", "violets are blue,"] * 9) == set()
    fails = {
        "Home Products Pricing About Contact Careers Press Legal": "navigation",
        "EVERYTHING MUST GO TODAY AND ONLY TODAY SO HURRY": "shouting",
        " ".join(WORDS): "punctuation",
        "The Lord of Two Towers": None,
        "what she said then, he did not hear": None,
        "1 2 3 4 5 6 7 8 9": None,
    }
    assert {line: line_quality.line_fails(line) for line in fails} == fails


def test_page_of_menu_entries_is_rejected(spark):
    pages = [(1, "\n".join(f"Entry {w}" for w in WORDS)), (2, " ".join(w.title() for w in WORDS + WORDS[::-1])), (3, prose(1))]
    judged = line_quality.clean_lines(spark.createDataFrame(pages, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {1: (False, False), 2: (False, False), 3: (False, True)}


def test_quality_counts(unique):
    for row in line_quality.clean_lines(unique).collect():
        text = TEXTS[row.doc_id] or ""
        found = words(text)
        runs, covered = Counter(zip(found, found[1:], found[2:], strict=False)), set()
        for i in range(len(found) - 2):
            if runs[tuple(found[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)))


def test_licence_places_and_notices(spark):
    texts = {
        1: "Released under the MIT License, not the Apache\nLicense. The mit license!",
        2: "Licensed under the Apache License, Version 2.0 (the word license alone says nothing)",
        3: "This is licensed under our GNU General Public License, version 3.",
        4: "apache and license apart", 5: None,
    }
    found = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (3, 3, 10)
    assert found[1].base_labels == "apache,mit"
    assert found[2].labels == "apache,apache-2.0"
    assert found[3].base_labels == "gpl" and "gpl-3.0" in found[3].labels
    assert (found[4].n_base, found[4].labels, found[4].first_word) == (0, "", None)
    assert found[5].n_words == 0


def test_mix_meets_targets_to_the_word(unique):
    rows = source_mix.mix_sources(unique, bucket_rows=2).collect()
    again = source_mix.mix_sources(unique.repartition(5), bucket_rows=3).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size + 1e-6


def test_repeated_lines_go_but_single_ones_stay(spark):
    passage, line = "a b\nc d\ne f\ng h", "a b"
    rows = [(1, "start\n" + passage), (2, f"{passage}\nown end"), (3, line), (4, "x\nc d\ny")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.deduplicated.text for r in out} == {1: rows[0][1], 2: "own end", 3: line, 4: "x\nc d\ny"}


def test_repeated_bytes(unique):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[i] = (bytes(b for b, c in zip(data, covered, strict=True) if not c), len(re.findall(b"\1+", covered)))
    found = repeated_bytes.remove_repeated_bytes(unique).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == expected


def test_very_long_text_is_cut_in_overlapping_pieces(monkeypatch, unique):
    whole = repeated_bytes.find_runs
    texts = repeated_bytes.Texts(*_as_texts(prose(5, 3000) * 2))
    monkeypatch.setattr(repeated_bytes, "SLICE_BYTES", 1000)
    parts = list(repeated_bytes.pieces(texts, 100))
    windows = set()
    for _, start, part in parts:
        _, at, size, _, _ = whole(part, 100, 32)
        for a, s in zip(at, size, strict=True):
            windows |= {start + int(a) + i for i in range(int(s) - 99)}
    assert windows == set(range(len(texts.data) - 99))


def _as_texts(text):
    import numpy as np

    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def near_duplicates_by_brute_force(texts, n):
    """(set size, smallest id reached, kept) for each id of ``texts``."""
    sets = {}
    for i, text in texts.items():
        w = words(lower(text))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicate_groups(unique, n):
    found = near_duplicates.group_near_duplicates(unique, words=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == (
        near_duplicates_by_brute_force(dict(enumerate(TEXTS)), n))


@pytest.mark.parametrize("block", [500, 1 << 20])
def test_near_duplicates_that_are_not_like_the_leader(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    # Copies of copies: each is like the one before it, but not like the first.
    texts = {0: prose(7)}
    for i in range(1, 60):
        texts[i] = edited(texts[max(0, i - 1 - i % 3)], i, 2 + i % 4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = near_duplicates.group_near_duplicates(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == (
        near_duplicates_by_brute_force(texts, 4))


def test_benchmark_items_are_found_exact_and_changed(spark):
    item = prose(50, 96).replace("\n", " ")
    rows = [(1, prose(1) + " " + item.title() + " " + prose(2)), (2, edited(item, 3, 1)), (3, prose(3)), (4, None),
            (5, item[:len(item) // 2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].similarity == 1 and found[1, 7].first_word == 120
    assert decontamination.find_benchmark_items(docs, items.limit(0)).collect() == []


def test_conversations_read_back(spark):
    # Made up to clash with the template.
    said = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s>", "", None, "a\nb", "<s>user\nx</s>", "<", "[/INST"]
    rows = [(c, t, role, said[(c + t) % len(said)])
            for c in range(8) for t, role in enumerate(("system", "user", "assistant", None, "user", "a%0A\nb"))]
    rows += [rows[0], (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    out = chat_format.format_conversations(table).withColumn("turns", chat_format.parse(F.col("formatted"))).collect()
    for row in out:
        source = sorted((t or 0, r or "", x or "") for c, t, r, x in rows if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in source]
        assert "".join(s.text for s in row.segments) == row.formatted
        assert sum(s.loss for s in row.segments) == sum(r == "assistant" for _, r, _ in source)
    assert chat_format.format_conversations(table.limit(0)).collect() == []


def test_likelihood_base_and_gain_on_held_out_texts(spark):
    half = len(WORDS) // 2

    def topic(i):  # each text keeps to one half of the words
        own = WORDS[:half] if i % 2 else WORDS[half:]
        return " ".join(random.Random(i).choices(own, k=80))

    docs = spark.createDataFrame([(i, topic(i)) for i in range(200)], "doc_id bigint, text string")
    found = hidden_markov.score_texts(docs, F.col("doc_id") % 10 != 0, states=2, rounds=12).collect()
    counts = Counter(w for i in range(200) if i % 10 for w in [*topic(i).split(), None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row in found:
        base = sum(math.log10((counts[w] + 0.1) / total) for w in [*topic(row.doc_id).split(), None])
        assert row.base_score == pytest.approx(base)
    held_out = [r for r in found if r.doc_id % 10 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 15 * len(held_out)


def test_likelihood_learns_words_that_are_a_small_part_of_the_corpus(spark):
    def topic(i, sets):  # two sets of 300 words with the same endings
        draw = random.Random(i)
        return " ".join(f"{draw.choice(sets)}{draw.randrange(300)}x" for _ in range(60))

    rows = [*((i, topic(i, "ab"[i % 2])) for i in range(220)), *((1000 + i, topic(i, "ab")) for i in range(20)),
            *((2000 + i, "filler " * 100_000) for i in range(15))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scored = hidden_markov.score_texts(docs, F.expr("doc_id < 200 or doc_id >= 2000"), states=3, rounds=15)
    gain = {r.doc_id: r.score - r.base_score for r in scored.collect()}
    assert sum(gain[i] for i in range(200, 220)) > sum(gain[i] for i in range(1000, 1020)) + 5 * 20


def test_likelihood_of_a_long_text_does_not_depend_on_its_pieces(monkeypatch):
    draw = np.random.default_rng(1)
    start, move, emit = (x / x.sum(-1, keepdims=True) for x in (draw.random(3), draw.random((3, 3)), draw.random((3, 9))))
    sizes = np.array([1, 50, 7, 8, 22, 14])
    seen = draw.integers(0, 9, sizes.sum())
    whole = hidden_markov.Recursion(start, move, emit, seen, sizes)
    monkeypatch.setattr(hidden_markov, "PIECE", 7)
    cut = hidden_markov.Recursion(start, move, emit, seen, sizes)
    assert cut.log_likelihood == pytest.approx(whole.log_likelihood)
    for a, b in zip(cut.expected_counts(), whole.expected_counts(), strict=True):
        assert a == pytest.approx(b)
    # By hand for one text.
    state = start * emit[:, seen[1]]
    for word in seen[2:51]:
        state = state @ move * emit[:, word]
    assert whole.log_likelihood[1] == pytest.approx(math.log(state.sum()))
    assert whole.expected_counts()[1].sum() == pytest.approx(sizes.sum() - len(sizes))


def test_disguised_words_score_like_plain_ones(spark):
    rude = ["blortik", "snargle", "fumdrip"]  # invented insults
    rows = [(i, edited(prose(i, 48), i, 1) + (f" {rude[i % 3]} {rude[(i + 1) % 3]}" if i % 4 == 0 else ""))
            for i in range(240)]
    new = ["you b1ortik", "s n a r g l e here", "what a fuuuumdrip", "snargle", prose(500, 48), None]
    docs = spark.createDataFrame([*rows, *((1000 + i, t) for i, t in enumerate(new))], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [found[1000 + i] >= 0.3 for i in range(6)] == [True] * 4 + [False] * 2


def test_spaces_and_edges_are_part_of_what_is_decoded():
    text = ("you are a stupid person and what a moron they are trash " * 50 + "kill hate fat ass die big dog ") * 20
    codes = [0, 0, 0, *(ord(c) - 96 if c != " " else 0 for c in text)]
    counts = np.zeros(toxicity.ALPHABET**toxicity.ORDER)
    for gram in zip(*(codes[i:] for i in range(toxicity.ORDER)), strict=False):
        counts[int(sum(c * toxicity.ALPHABET**(toxicity.ORDER - 1 - i) for i, c in enumerate(gram)))] += 1
    restorer = toxicity.Restorer(counts)
    # Made up: insults in disguise.
    said = {
        "you are a s t u p i d person": "stupid", "y o u a r e t r a s h": "trash", "what a  m  o  r  0  n!": "moron",
        "so f a t": "fat", "an a$$": "ass", "di3!": "die", "i hat3 it": "hate", "(kil1)": "kill", "bi9 d06": "dog",
        "s-t-u-p-i-d": "stupid", "stuuuuupid": "stupid",
    }
    for text, word in said.items():
        assert word in {w for token in toxicity.tokens(text) for w in restorer.words(token)}, text
    assert restorer.restore("s t u p i d " * 20_000).split() == ["stupid"] * 20_000


def test_digest_of_a_set_does_not_depend_on_its_place(unique):
    found = near_duplicates.sketches(unique, 5).where("doc_id in (0, 6)").collect()
    assert found[0].set_key == found[1].set_key
    assert len(found[0].set_key) == hashlib.blake2b(digest_size=16).digest_size


def test_hash_is_that_of_spark(spark):
    values = np.array([0, 1, 2**63 - 1, 7**20 % 2**62], np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values], "v bigint").select(F.xxhash64("v", F.lit(3)))
    assert text_arrays.xxhash64(values, 3).view(np.int64).tolist() == [r[0] for r in table.collect()]
