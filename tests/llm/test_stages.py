"""Pipeline stages on small documents made up here: what each keeps and removes,
with null and repeated ids and columns named like the operators' own."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollwise.llm import line_dedup, source_mix, stages

WORDS = [a + b for a in ("ta", "lo", "mi", "ra", "nu", "ke") for b in ("ben", "dor", "fix", "gul", "han", "sil")]


def sentences(seed, n):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=12)) + "." for _ in range(n)]


def deduplicated(spark, rows):
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    return sorted((r.doc_id, r.deduplicated.text) for r in out)


def test_passage_is_found_wherever_its_line_breaks_are(spark):
    passage, own = sentences(1, 5), sentences(2, 4)
    rows = [
        (1, " ".join([own[0], *passage, own[1]])),
        (2, "\n".join([own[2], *passage]) + "\n\n" + own[3]),
        (3, " ".join(["Start.", *passage[:3]]) + "\nEnd"),
        (4, " ".join(passage[:2])),
    ]
    assert deduplicated(spark, rows) == [
        (1, rows[0][1]), (2, own[2] + "\n\n" + own[3]), (3, "Start.\nEnd"), (4, rows[3][1])]


def test_short_sentences_in_a_row_are_no_passage(spark):
    rows = [(1, "Yes. No. Thanks. " + sentences(1, 1)[0]), (2, "Yes. No. Thanks. " + sentences(2, 1)[0]), (3, " \na. \n\nb")]
    assert deduplicated(spark, rows) == rows


def test_rows_that_share_only_their_id_are_documents_of_their_own(spark):
    rows = [(1, "a x\nb x\nc x"), (2, "a x\nb x\nc x\nown"), (2, "u1 x\nu2 x\nu3 x\nu4 x"), (None, "a x\nb x\nc x")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(r.deduplicated.text for r in out) == Counter([rows[0][1], "own", rows[2][1], rows[3][1]])


def test_line_stage_keeps_columns_of_any_name(spark):
    names = ["_found", "_key", "deduplicated", "found", "doc", "of_text", "text_key", "starts"]
    docs = spark.createDataFrame([(i, "a\nb\nc", 5) for i in (1, 2)], "doc_id bigint, text string, n_chars bigint")
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    rows = stages.remove_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, rows)) == [(1, "a\nb\nc", 5, *names), (2, "", 0, *names)]
    mixed = stages.mix_to_targets(spark, docs.withColumn("source", F.lit("s")), "")
    assert mixed.columns == [*docs.columns, "source", "size", "taken"]
    assert [tuple(r)[3:11] for r in mixed.collect()] == [tuple(names)] * 2


def targets_by_hand(sizes):
    """Words of each source: pour by weight, take off what is above three times a
    source's own words, pour that again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, rest, unfilled = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while rest > 1e-6 and unfilled:
        share = rest / sum(weight[s] for s in unfilled)
        for s in unfilled:
            target[s] += share * weight[s]
        rest = sum(max(0.0, target[s] - 3 * sizes[s]) for s in order)
        target = {s: min(t, 3.0 * sizes[s]) for s, t in target.items()}
        unfilled = {s for s in unfilled if target[s] < 3 * sizes[s]}
    return target


@pytest.fixture(scope="module")
def mixed_docs(spark):
    draw, rows = random.Random(5), []
    for i in range(300):
        source = draw.choice(["big"] * 12 + ["small", "tiny", None, "b", "c"])
        rows.append((i if i % 7 else None, source, " ".join(draw.choices(WORDS, k=draw.randrange(60)))))
    rows += [(500, "big", "one two"), (500, "big", "three " * 90), (501, "c", "same text"), (501, "c", "same text")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string").cache()


def test_targets_equal_an_independent_calculation(mixed_docs):
    rows, sizes = source_mix.mix_sources(mixed_docs).collect(), defaultdict(int)
    for r in mixed_docs.collect():
        sizes[r.source] += len(r.text.split())
    expected = targets_by_hand(sizes)
    assert {r.source for r in rows} == set(expected)
    assert all(r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source] for r in rows)


def test_mixing_stage_keeps_rows_without_an_id_and_tells_texts_apart(spark, mixed_docs):
    rows = stages.mix_to_targets(spark, mixed_docs, "").collect()
    assert all(r.size == len(r.text.split()) and 0 < r.taken <= 3 * r.size for r in rows)
    taken, targets = defaultdict(int), {r.source: r.target for r in source_mix.mix_sources(mixed_docs).collect()}
    for r in rows:
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 2 for s, t in targets.items())
    assert any(r.doc_id is None for r in rows)


def test_buckets_of_a_source_of_poor_texts_fill_evenly(spark):
    texts = [("12 34 5- " * 9 + "abc", 3000), ("12 " * 9 + "words here", 1000)]
    docs = spark.createDataFrame(
        [(i, "numbers", text) for text, n in texts for i in range(n)], "doc_id bigint, source string, text string")
    drawn = source_mix.draw_keys(docs, 0).join(source_mix.source_qualities(source_mix.draw_keys(docs, 0)))
    share = source_mix.share_below(F.col("sample_key"), F.col("qualities"))
    counts = [r["count"] for r in drawn.groupBy(F.floor(share * 10)).count().collect()]
    assert len(counts) == 10 and max(counts) < 500
