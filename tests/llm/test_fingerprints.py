import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rollwise.llm import fingerprints


def prose(seed, lines=12):
    draw = random.Random(seed)
    return "\n".join(" ".join(f"w{draw.randrange(400)}" for _ in range(9)) for _ in range(lines))


def print_of(spark, *texts):
    table = spark.createDataFrame([texts], ", ".join(f"t{i} string" for i in range(len(texts))))
    return table.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in table.columns))


def test_paragraphs_can_be_reordered_added_and_taken_out(spark):
    lines = prose(1).split("\n")
    table = print_of(spark, "\n".join(lines), "\n".join(reversed(lines)), "\n".join(lines[:5]), "\n".join(lines[5:]), None, "")
    row = table.select(
        F.col("t0") == F.col("t1"), fingerprints.add(F.col("t2"), F.col("t3")) == F.col("t0"),
        fingerprints.subtract(F.col("t0"), F.col("t3")) == F.col("t2"), F.col("t4") == F.col("t5"), F.col("t0") != F.col("t2")).first()
    assert all(row)


def test_likeness_follows_shared_text(spark):
    whole = prose(2, 40)
    half = whole[:len(whole) // 2] + prose(3, 40)[:len(whole) // 2]
    table = print_of(spark, whole, whole, half, prose(4, 40), "", None)
    near = table.select(*(fingerprints.likeness(F.col("t0"), F.col(f"t{i}")) for i in range(1, 5)),
                        fingerprints.likeness(F.col("t4"), F.col("t5"))).first()
    assert near[0] == near[4] == 1 and 0.3 < near[1] < 0.75 and near[2] < 0.3 and near[3] == 0


@pytest.mark.parametrize("neighbours,in_one_task", [(4096, 10**6), (8, 10**6), (3, 2)])
def test_edits_take_the_start_of_the_next_text(spark, monkeypatch, neighbours, in_one_task):
    monkeypatch.setattr(fingerprints, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(fingerprints, "SORTED_IN_ONE_TASK", in_one_task)
    ids = [-40, -3, -1, 0, 1, 2, 5, 8, 9, 30, 31, 700, 10**15]
    texts = [prose(i, i % 7) for i in range(len(ids))]
    texts[3:6] = [None, "é" * 9, "x" * 40_000]
    rows = [(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, (None, "no id", None, None)], "doc_id bigint, text string, next string, bucket string")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.repartition(4)).collect()}
    assert len(found) == len(ids) + 1 and found[None].near_next is None
    for i, own in enumerate(texts):
        own, following, row = own or "", texts[(i + 1) % len(texts)] or "", found[ids[i]]
        quarter = len(own) // 4
        edited = own[:len(own) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.fingerprint == row.edited_fingerprint) == (own == edited)


def test_repeated_rows_and_tables_of_none_and_one(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "e")], "doc_id bigint, text string")
    assert sorted(r.near_next for r in fingerprints.compare_with_edits(docs).collect()) == [0, 0, 1]
    assert fingerprints.compare_with_edits(docs.limit(0)).collect() == []
    assert fingerprints.compare_with_edits(docs.where("doc_id = 2")).first().near_next == 1
