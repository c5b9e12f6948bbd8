"""Exact and near duplicates against brute force over small documents made up for the test."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillwatch.llm.exact_dedup import exact_duplicates
from tillwatch.llm.simhash import fingerprint, near_duplicates, tile_links

SCHEMA = "doc_id long, text string, row long, rest string, fingerprint string"


def documents(spark):
    """Copies, near copies, blank and long texts, nulls, repeated rows and columns named like the operators' own."""
    draw = random.Random(5)
    words = ["river", "Stone", "lamp", "été", "cloud", "seven", "paper", "north"]
    base = [" ".join(draw.choices(words, k=k)) for k in (3, 4, 40, 400, 6000)]
    texts = [*base, *base, base[3] + " end", base[3].replace(" ", "\n\t", 5), base[2].upper(), "", " ", None, "\n", "x" * 5000, "x" * 5001, "\x1c", " "]
    rows = [(100 - i, t, 1, "r", "f") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base[0], 1, None, None), (None, "alone", 2, None, None)]


def test_exact_duplicates_match_a_plain_grouping(spark):
    rows = documents(spark)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), first_bytes=16).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    assert len(got) == len(rows)
    want = {(i, min((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == want
    # One row of each text stays, also where a row is repeated.
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rows = documents(spark)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [slow_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group)), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=str) == want


def test_tiles_find_every_link():
    import numpy as np

    draw = np.random.default_rng(2)
    left = draw.integers(0, 1 << 63, 900).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(60, draw.integers(0, 8), replace=False)) for _ in left], np.uint64)
    right = left ^ flips
    a, b = tile_links(left, right, 4)
    joined = {}

    def top(x):
        while joined.get(x, x) != x:
            x = joined[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        joined[max(top(x), top(y))] = min(top(x), top(y))
    for x, y in zip(left.tolist(), right.tolist()):
        assert (top(x) == top(y)) == ((x ^ y).bit_count() <= 4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert fingerprint(None, 4) == 0


def test_a_chain_of_links_is_one_group(spark):
    from tillwatch.operators.components import connected_components
    from tillwatch.sources.workspace import Workspace

    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1000, 1300).select(F.lit(999).cast("long").alias("a"), F.col("id").alias("b"))
    roots = connected_components(chain.union(star), Workspace(spark, "test")).groupBy("root").count().collect()
    assert {(r.root, r["count"]) for r in roots} == {(1, 199), (999, 300)}
