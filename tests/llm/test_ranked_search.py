import random

from rollwise.llm import ranked_search
from tests.llm import brute_force

DOCS = "doc_id bigint, text string, term string, block int"
ITEMS = "item_id bigint, text string, slot int"


def made_up(seed, n, size):
    draw = random.Random(seed)
    return [" ".join(f"W{int(draw.paretovariate(0.6))}" if draw.random() < 0.9 else "é_ß x-1"
                     for _ in range(draw.randrange(size))) for _ in range(n)]


def rows_of(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_same_ranking_as_brute_force(spark, monkeypatch):
    texts = made_up(1, 400, 60)
    docs = [(i, t, None, 1) for i, t in enumerate(texts)]
    docs += [(1000 + i, texts[5], "t", 0) for i in range(30)]  # equal scores
    docs += [(2000, None, None, None), (2001, "", "", 0), (None, texts[7], None, 1), (2002, "w1 " * 30_000, None, 1), docs[9]]
    items = [(i, t, 0) for i, t in enumerate(made_up(2, 40, 25))]
    items += [(100, texts[5], 1), (101, None, 1), (102, "none-such", 1), (103, "w1 W1 w2", 1)]
    want = sorted(brute_force.search([d[:2] for d in docs], [i[:2] for i in items]), key=str)
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert rows_of(ranked_search.search(docs.repartition(3), items)) == want
    # Many small blocks and bundles.
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 32)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 7)
    assert rows_of(ranked_search.search(docs, items)) == want


def test_rows_that_share_an_item_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue fox"), (3, "sea")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "red", 0), (7, "red", 1), (7, "blue", 0), (None, "sea", 0)], ITEMS)
    found = ranked_search.search(docs, items)
    assert {(r.item_id, r.doc_id) for r in found.collect()} == {(7, 1), (7, 2), (None, 3)}
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
