"""Phrase search, against a plain comparison of every place of every text."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tillwatch.llm import phrase_index, query_blocks
from tillwatch.sources.workspace import Workspace


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(docs, items, width, slack):
    """Per document: its words, the hit places and the items found with and without slack."""
    found = []
    for doc_id, text in docs:
        doc, hit, exact, near = words(text), set(), set(), set()
        for item_id, item in items:
            item = words(item)
            for k in range(max(len(item) - width, 0) + 1 if item else 0):
                window = item[k : k + width]
                for start in range(-slack, len(doc) + slack):
                    places = range(start, start + len(window))
                    if start >= 0 and doc[start : start + len(window)] == window:
                        hit.update(places)
                        exact.add(item_id)
                    if all(w in doc[max(p - slack, 0) : max(p + slack + 1, 0)] for p, w in zip(places, window)):
                        near.add(item_id)
        found.append((doc_id, len(doc), len(hit), *(sorted(s - {None}) for s in (exact, near))))
    return sorted(found, key=repr)


# Made up for the test.
DOCS = [
    (1, "a b c d e f g"), (1, "a b c d e f g"), (2, None), (3, ""), (4, "x A, b. C-d x e f"), (5, "a b b c d"), (6, "É é école a b c ÉCOLE b"),
    (None, "b c d e"), (7, "c d"), (8, "a a a a a a"), (9, "a"), (10, "b"), (11, "e d c b a"),
]
ITEMS = [(1, "a b c d"), (1, "d e f g"), (2, "c d e"), (3, None), (4, "..."), (None, "école a b"), (5, "a a a"), (6, "B"), (12, "c d")]


@pytest.mark.parametrize("width,slack", [(3, 0), (3, 1), (4, 2), (10, 1)])
@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_search(spark, monkeypatch, width, slack, small):
    if small:
        # Many segments, blocks of queries and rounds of candidates give the same result.
        monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 12)
        monkeypatch.setattr(phrase_index, "CHECKED", 3)
        monkeypatch.setattr(query_blocks, "BLOCK_CHARS", 100)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 as row", "'x' as segment").repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "1 as doc_id")
    got = sorted((tuple(r) for r in phrase_index.contamination(docs, items, width, slack).collect()), key=repr)
    assert got == plain(DOCS, ITEMS, width, slack)


def test_equals_plain_search_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) < 1500").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.contamination(docs, items).collect()}
    want = {}
    parts = [(i, [tuple(w[k : k + 10]) for k in range(max(len(w) - 10, 0) + 1)]) for i, w in ((i, words(t)) for i, t in items.collect()) if w]
    for doc_id, text in docs.collect():
        doc, hit, found = words(text), set(), set()
        starts = {}
        for k in range(len(doc)):
            starts.setdefault(tuple(doc[k : k + 10]), []).append(k)
        for item, windows in parts:
            for window in windows:
                for k in starts.get(window, []):
                    hit.update(range(k, k + 10))
                    found.add(item)
        want[doc_id] = (len(doc), len(hit), sorted(found))
    assert got == want
    assert any(w[1] for w in want.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in phrase_index.contamination(docs, items).collect()] == [0, 0, 0]


def test_segments_are_held_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 12)
    kept = []
    keep = Workspace.keep
    monkeypatch.setattr(Workspace, "keep", lambda *args, **more: kept.append(keep(*args, **more)) or kept[-1])
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").coalesce(1)
    phrase_index.contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in kept[0].inputFiles()]
    assert max(f.num_rows for f in files) > 1
    assert all(f.row_group(k).num_rows == 1 for f in files for k in range(f.num_row_groups))
