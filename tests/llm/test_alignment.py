"""Alignment of two tokenizers, against a plain walk over the tokens of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwatch.llm import alignment
from tillwatch.llm.bpe import byte_symbols


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(rows, files):
    """The same result from nested loops over spans of bytes."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte = {s: i for i, s in enumerate(byte_symbols())}

    def spans(ids, spelled):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(spelled(i))))
            at = found[-1][2]
        return found

    def of_a(i):
        return bytes(byte[c] for c in a.id_to_token(i))

    def of_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    texts, counts = [], Counter()
    for doc_id, text in rows:
        left, right = spans(a.encode(" " + text, add_special_tokens=False).ids, of_a) if text else [], spans(b.encode(text), of_b) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(of_a(i) for i, *_ in left) != whole or b"".join(of_b(i) for i, *_ in right) != whole:
            left, right = [], []
        links = [(x, y) for x, s, e in left for y, f, g in right if s < g and f < e]
        counts.update(links)
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start < e <= cut) for side in (left, right)))
            start = cut
        texts.append((doc_id, len(left), len(right), groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return sorted(
        ((d, n, m, len(g), len(k), sum(counts[p] == most[p[1]] for p in k), sum(counts[p] for p in k), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, n, m, g, k in texts),
        key=repr,
    )


# Made up for the test: special tokens as plain text, a character that B spells differently, broken spacing.
ODD = [
    (1, "The cat sat on the mat."), (1, "The cat sat on the mat."), (2, None), (3, ""), (4, " "), (5, "<|endoftext|></s> <0x41>"), (6, "a ▁ b"),
    (7, "naïve  façade\n\n\tﬁn 北京 🙂🙂"), (None, "no id, the cat"), (8, "supercalifragilistic" * 40), (9, "x\x00y"), (10, "the the the the"),
]


def test_equals_plain_walk(spark, files):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id").selectExpr("*", "'x' as block", "1 as total").repartition(3)
    got = sorted((tuple(r) for r in alignment.align_tokens(docs, *files).collect()), key=repr)
    assert got == plain(ODD, files)


def test_blocks_do_not_change_the_result(spark, files, data_root, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("doc_id % 9 = 0 and length(text) < 3000")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20_000)
    got = sorted((tuple(r) for r in alignment.align_tokens(docs, *files).collect()), key=repr)
    assert got == plain(rows, files)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, *files).collect() == []
