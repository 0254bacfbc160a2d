import random

import pytest
from pyspark.sql import functions as F

from rollwise.llm import phrases
from tests.llm import brute_force

SYLLABLES = ["ta", "lo", "Mi", "ra", "é"]
SCHEMA = "lang string, text string, word string, n int"


def made_up_rows(n=300):
    """Texts with set phrases, one language named like a word, nulls and repeats."""
    draw, rows = random.Random(3), []
    for i in range(n):
        words = [draw.choice(SYLLABLES) + draw.choice(SYLLABLES) for _ in range(40)]
        for _ in range(6):
            words.insert(draw.randrange(40), draw.choice(["of the moon", "kon tiki, raft", "zu\tzu zu zu", "kon raft.Of the"]))
        rows.append((["tata", "lo", None][i % 3] if i % 7 else "lo", " ".join(words), "x", 1))
    return [*rows, rows[0], ("tata", None, None, None), ("lo", "", None, 1), ("empty", " ,", None, 1)]


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_same_phrases_as_brute_force(spark, top):
    rows = made_up_rows()
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), top).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute_force.phrases([r[:2] for r in rows], top))


def test_empty_table_and_chunks_of_any_size(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(90), SCHEMA)
    assert phrases.mine_phrases(docs.limit(0)).collect() == []
    whole = phrases.mine_phrases(docs, 20).collect()
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 50)
    assert sorted(phrases.mine_phrases(docs, 20).collect()) == sorted(whole)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_001, 3_000_000_019, 3_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(phrases._cut_score("l", "r")).first()[0] == 10**6 * a * a // (left * right)


def test_language_that_needs_a_lower_floor(spark):
    # Frequent pairs that longer phrases absorb take the first places before they go.
    rows = [("x", f"a{i} b{i} c{i}") for i in range(60) for _ in range(10)]
    rows += [("x", f"d{i} e{i}, d{i}, e{i}") for i in range(30) for _ in range(12)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = phrases.mine_phrases(docs, 80)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force.phrases(rows, 80))
    assert found.where(F.col("score") < 10**6).count() == 20
