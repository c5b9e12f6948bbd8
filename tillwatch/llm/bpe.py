"""Byte-pair encoding and decoding with a published vocabulary.

Reads a tokenizer file with lower-casing, word ends and byte-level symbols. The
words of a batch that are new are encoded together: a row of a matrix holds a
short word's parts side by side and a second matrix the rank of each adjacent
pair. In a turn, every row finds its lowest rank, the boundary there goes, and
the ranks on both sides are looked up again. Long words follow the same order
with a heap, as scanning their ranks again and again would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import in_batches

#: Longest word, in bytes, that goes through the matrices.
SHORT = 64
#: Words whose ids are remembered between texts.
REMEMBERED = 600_000
#: White space to Unicode and to the tokenizer; Python's str.split also splits at U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NONE = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes with the tokenizer file whose contents are ``spec`` (JSON text)."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = [""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        keys = np.array([a * len(self.tokens) + b for a, b, _ in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([m for _, _, m in pairs], np.int32)
        pattern = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern.replace(r"\s", SPACE))
        self.spaces = re.compile(f"[{SPACE}]+")
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each adjacent pair; ``NONE`` where it never merges. Negative ids are no parts."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def short_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of similar length, as little-endian 32-bit integers."""
        length = np.array([len(w) for w in words])
        width = int(length.max())
        column = np.arange(width)
        filled = column < length[:, None]
        raw = np.zeros(filled.shape, np.uint8)
        raw[filled] = np.frombuffer(b"".join(words), np.uint8)
        parts = np.where(filled, self.inner[raw], -1)
        rows = np.arange(len(words))
        parts[rows, length - 1] = self.last[raw[rows, length - 1]]
        parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        live = rows
        ids, scores = parts.copy(), ranks
        while len(live):
            at = scores.argmin(1)
            here = np.arange(len(live))
            lowest = scores[here, at]
            ended = lowest == NONE
            if ended.any():
                parts[live[ended]] = ids[ended]
                live, ids, scores, at, lowest = live[~ended], ids[~ended], scores[~ended], at[~ended], lowest[~ended]
                here = np.arange(len(live))
                if not len(live):
                    break
            ids[here, at] = self.merged[lowest]
            later = column[None, :] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            scores[:, :-1] = np.where(later[:, :-1], scores[:, 1:], scores[:, :-1])
            scores[:, -1] = NONE
            scores[here, at] = self.rank(ids[here, at], ids[here, at + 1])
            back = np.flatnonzero(at > 0)
            scores[back, at[back] - 1] = self.rank(ids[back, at[back] - 1], ids[back, at[back]])
        flat, count = parts[parts >= 0].astype("<u4").tobytes(), 4 * (parts >= 0).sum(1).cumsum()
        return [flat[a:b] for a, b in zip([0, *count.tolist()], count.tolist())]

    def long_word(self, word: bytes) -> bytes:
        """The ids of one word: lowest rank first, leftmost among equals, from a heap."""
        ids = self.inner[np.frombuffer(word, np.uint8)].copy()
        ids[-1] = self.last[word[-1]]
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(r, i, int(ids[i]), int(ids[i + 1])) for i, r in enumerate(self.rank(ids[:-1], ids[1:]).tolist()) if r != NONE]
        heapq.heapify(heap)
        ids = ids.tolist()
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            near = [(x, y) for x, y in ((before[i], i), (i, after[i])) if x >= 0 and y >= 0]
            if near:
                found = self.rank(np.array([ids[x] for x, _ in near]), np.array([ids[y] for _, y in near])).tolist()
                for (x, y), r in zip(near, found):
                    if r != NONE:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``, texts without white space, and of the words in them."""
        split = {c: self.pieces.findall(c) for c in chunks if not c.isalpha()}
        words = {c for c in chunks if c.isalpha()}
        words.update(p for pieces in split.values() for p in pieces)
        coded = sorted(((w.encode(), w) for w in words - self.known.keys()), key=lambda x: len(x[0]))
        start = 0
        while start < len(coded) and len(coded[start][0]) <= SHORT:
            # Similar lengths share a matrix, of bounded size.
            most = min(SHORT, len(coded[start][0]) * 3 // 2 + 1)
            end = start
            while end < len(coded) and len(coded[end][0]) <= most and end - start < 1 << 16:
                end += 1
            self.known.update(zip([w for _, w in coded[start:end]], self.short_words([b for b, _ in coded[start:end]])))
            start = end
        self.known.update((w, self.long_word(b)) for b, w in coded[start:])
        self.known.update((c, b"".join([self.known[p] for p in pieces])) for c, pieces in split.items())

    def chunks(self, text: str) -> list[str]:
        """``text`` normalised and cut at white space; special tokens stay whole."""
        found = []
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                found.append(part)
                continue
            part = unicodedata.normalize("NFC", part)
            # Each letter is lowered alone: no final form of sigma.
            part = part.replace("Σ", "σ").lower()
            plain = not re.search("[\x1c-\x1f]", part)
            found += part.split() if plain else filter(None, self.spaces.split(part))
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        for t, i in self.special.items():
            self.known[t] = np.array([i], "<u4").tobytes()
        split = [self.chunks(t) for t in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            self.learn(new)
        for chunks in split:
            yield b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, joined by a space."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path of a tokenizer file,
    read on the driver. Returns doc_id and ids, one row per row of ``docs``, where
    ids holds little-endian unsigned 32-bit integers. The spelling of a special
    token in a text becomes that token. Null and empty texts have no ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(spec.value)
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.slice(k, 1024)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield from in_batches(zip(part.column(0).to_pylist(), codec.encode(texts)), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` (doc_id, ids as ``encode`` returns them) with the decoded text as ``text``."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = tokens.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(spec.value)
        for batch in batches:
            rows = ((i.as_py(), b.as_py() or b"") for i, b in zip(batch.column(0), batch.column(1)))
            yield from in_batches(((i, b, codec.decode(b)) for i, b in rows), schema)

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")
