"""Mixing, tokens, secrets, quality, neighbours and archives on small rows made up for the test."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm import bpe, mixing, posting_lists, quality, secret_scan, warc

DOCS = "doc_id long, text string, source string, size long, target double"


def test_each_source_comes_near_its_target(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(1, 60), f"s{min(i % 7, 3)}", 9, 0.5) for i in range(1500)]
    rows += [(5000, None, "s1", None, None), (5001, "", None, 1, 1.0), (5002, "a b", None, 1, 1.0), (None, "c", "s2", 1, 1.0), rows[0]]
    got = mixing.mix(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    again = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(got, key=str) == sorted(again, key=str) and len(got) == len(rows)
    # Shares by weight, with what a full source can't give shared anew.
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if s in full else weight[s] * unit for s in full or open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    for s in names:
        own = [r for r in got if r.source == s]
        assert all(r.source_size == sizes[s] and math.isclose(r.target, target[s], abs_tol=1e-6) for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= max((r.size for r in own), default=0) / 2 + 1e-6
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def test_tokens_equal_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts = ["", " ", None, "Don't <|endoftext|> stop", "ΑΣ Σ ß İ é é", "x" * 3000, "a\x1cb c\x85d", "12½ !!?? 世界🎉", "ab" * 31 + "," + "c" * 64]
    tokens = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    for row in bpe.decode(tokens, path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.text == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize(
    "text,found",
    [
        # None of these is a real credential.
        ("password=b7db7aa4a5", ["password=b7db7aa4a5"]),
        ("key = 'Ab12Cd34Ef56'\nmy_password = key", ["Ab12Cd34Ef56"]),
        ("a = 'q1W2e3R4t5'\nb = a\nclient.secret: b", ["q1W2e3R4t5"]),
        ('apiKey = "Zx9" + "Qw8eRt7yU"', ["Zx9", "Qw8eRt7yU"]),
        ("token_url = 'https://example.org/a1b2c3'", []),
        ("colour = 'Ab12Cd34Ef56'", []),
        ("The secret: nobody knows", ["secret: nobody"]),
        ("SMTP_PASS=QwErTyUiOpAsDf\nSMTP_HOST=mail", ["QwErTyUiOpAsDf"]),
        ("smtp:\n  pass: QwErTyUiOpAsDf==\n", ["QwErTyUiOpAsDf=="]),
        ("db_pwd = other = 'Ab12Cd34Ef56'\nmy_pwd = other", ["Ab12Cd34Ef56"]),
        ("db_pwd = key2 = 'Ab12Cd34Ef56'\nmy_pwd = key2", ["Ab12Cd34Ef56"]),
        ("smtp_pass = readPassFrom(file)\nSMTP_PASS=${OTHER_PASS}", []),
        ("AKIA" + "Q" * 16 + " " + "0f" * 12, ["AKIA" + "Q" * 16, "0f" * 12]),
        ("", []),
    ],
)
def test_secrets(text, found):
    assert [text[a:b] for a, b, _ in secret_scan.secrets(text)] == found


def test_secret_scan_keeps_every_row(spark):
    rows = [(1, None, 3), (2, "é password=abcdef", 3), (2, "é password=abcdef", 3), (None, "", 3)]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int")).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in got) == [(0, []), (1, []), (2, [(2, 17, "assign")]), (2, [(2, 17, "assign")])]


def test_quality_on_held_out_documents(spark):
    draw = random.Random(4)
    words = ["the", "river", "runs", "past", "old", "mills", "and", "quiet", "towns"]
    rows, labels = [], []
    for i in range(900):
        text = " ".join(draw.choices(words, k=draw.randint(5, 80))).capitalize() + "."
        bad = i % 4 == 0
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text))
        labels += [(i, int(not bad), None)] if i % 2 or bad and i % 3 else []
    labels += [(3, None, 1), (None, 1, 0), (99999, 1, 0)]
    docs = spark.createDataFrame([*rows, (2000, None), (2001, ""), (None, "x")], "doc_id long, text string")
    model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"), quality.is_held_out(F.col("doc_id")).alias("held_out")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert len(held) > 100 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == (r.doc_id % 4 != 0) for r in held) / len(held) > 0.95
    none = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), none)).collect()} == {0.5}


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 3000)] + 0.5 * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]  # one vector many times
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(9000, None, 1), (9020, [0.0] * 16, 1), (9040, [None, *[1.0] * 15], 1), (9060, [float("nan")] * 16, 1), (9080, [1.0], 1), (9100, [], 1), (None, [1.0] * 16, 1)]
    schema = "vec_id long, embedding array<float>, rank int"
    got = posting_lists.nearest_neighbours(spark.createDataFrame([*rows, *odd, rows[0]], schema), F.col("vec_id") % 50 == 0, 10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 50)) and all(len(f) == len(set(f)) == 10 for f in found.values())
    exact = vectors.astype(float)
    hits = 0
    for query, near in found.items():
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9
    few = posting_lists.nearest_neighbours(spark.createDataFrame(rows[:3], schema), F.col("vec_id") == 0, 10).collect()
    assert [r["rank"] for r in few] == [1, 2]
    assert posting_lists.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://example.org/{i % 5}?q=a b%20\n", f"<p>été {i % 40}</p>" * (i % 3)) for i in range(300)]
    rows += [(-5, None, None), (None, "http://example.org/none", "<p>x</p>"), (400, "no address", "y" * 300_000)]
    folder = tempfile.mkdtemp(prefix="archives-")
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, sha1 string")
    manifest = warc.write_archives(pages.repartition(3), folder, shard_ids=100, file_bytes=4000)
    assert sorted(os.listdir(folder)) == sorted(os.path.basename(r.file) for r in manifest.collect())
    got = warc.read_archives(spark, manifest).collect()
    first = {}
    for page_id, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    want = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        earlier = None if page_id is None or first[html or ""] == page_id else first[html or ""]
        want.append((page_id, url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if earlier is not None else "response", earlier, None if earlier is not None else payload))
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((w[:6] for w in want), key=str)
    assert {(r.page_id, bytes(r.payload)) for r in got if r.payload is not None} == {(w[0], w[6]) for w in want if w[6] is not None}
    # A second run gives the same files.
    again = warc.write_archives(pages, tempfile.mkdtemp(prefix="archives-"), shard_ids=100, file_bytes=4000)
    assert sorted((os.path.basename(r.file), r.records, r.bytes) for r in again.collect()) == sorted((os.path.basename(r.file), r.records, r.bytes) for r in manifest.collect())
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), folder)).count() == 0
