"""Ranked search, against scores of every document for every item."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from tests.llm.test_phrase_index import words
from tillwatch.llm import query_blocks, ranked_search


def plain(docs, items, k):
    """The same result from scoring all documents for all items."""
    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    n, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            malus = 10 + 90 * bag.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in set(words(text)) & bag.keys()}
            score = sum(w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * malus)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(found, key=repr)


# Made up for the test.
DOCS = [(1, "a b c"), (2, "a b c"), (3, "A a a a d"), (4, None), (5, ""), (6, "b É é"), (None, "a b c"), (7, "z " * 50 + "a"), (8, "d"), (2, "d d"), (9, "c c b b a a")]
ITEMS = [(1, "a a d"), (2, "b C"), (2, "é"), (3, None), (4, "nowhere"), (None, "z"), (5, "a b c d É z")]


@pytest.mark.parametrize("k", [1, 2, 3, 20])
@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_all(spark, monkeypatch, k, small):
    if small:
        monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 10)
        monkeypatch.setattr(query_blocks, "BLOCK_CHARS", 130)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as segment").repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "1 as rank")
    got = sorted((tuple(r) for r in ranked_search.search(docs, items, k).collect()), key=repr)
    assert got == plain(DOCS, ITEMS, k)


def test_equals_scoring_all_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 100_000)
    folder = os.path.join(data_root, "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    got = sorted((tuple(r) for r in ranked_search.search(docs, items).collect()), key=repr)
    assert got == plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
