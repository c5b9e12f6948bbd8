"""How the tokens of two tokenizers line up, text by text and over a whole corpus.

Both tokenizers cut the same bytes, so their tokens are compared by where they end.
A task works on blocks of documents held as Arrow columns: token lists are flattened
next to the number of their document, running sums of token lengths give the ends,
and a hash join on the ends finds where both tokenizers cut a document. Pairs of
overlapping tokens are counted per document and per block with grouped aggregates.
Spark adds the counts of all blocks and hands each block the totals of its own pairs,
so nobody holds the pairs of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.bpe import byte_symbols
from tillwatch.sources.workspace import Workspace

#: Bytes of text that a task aligns at a time; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20
#: Characters of text that go to a tokenizer at a time, and of the stretches whose tokens a task remembers.
CALL_SIZE, KNOWN_SIZE = 1 << 18, 8 << 20

#: A single space between two words. No token of either tokenizer reaches across its left side.
GAP = re.compile("(?<=[^\\s\u180e]) (?=[^\\s\u180e])")

PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
ALIGNED = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
     ("groups_sha256", pa.string()), ("links", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(PAIR))]
)
ALIGNED_SQL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links binary, times binary, pairs array<struct<a: int, b: int, n: long>>"
)
SCORED_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def cut_blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows whose sizes add up to ``limit`` at most, or of one larger row."""
    start, total = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > start and total + size > limit:
            yield start, k
            start, total = k, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


class Aligner:
    """Aligns a byte-level tokenizer (A, JSON text) with a sentence-piece model (B, its bytes)."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already.
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.known_a, self.known_b, self.size = {}, {}, 0
        byte = {s: b for b, s in enumerate(byte_symbols())}
        special = {t["content"] for t in json.loads(tokenizer)["added_tokens"]}
        vocab = self.a.get_vocab()
        tokens = [b""] * (1 + max(vocab.values()))
        for token, i in vocab.items():
            tokens[i] = token.encode() if token in special else bytes(byte[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        # Texts can be cut before a space only if no piece holds one after another character.
        self.apart = not any(re.search("[^▁]▁", p) for p in pieces)
        pieces = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes_a, self.bytes_b = pa.array(tokens, pa.large_binary()), pa.array(pieces, pa.large_binary())
        # Each id as it is written in a list of groups: within its side, and at the side's end.
        self.written = pa.array([f"{i}{mark}" for many, marks in ((tokens, ",|"), (pieces, ",;")) for mark in marks for i in range(len(many))], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text by A, which gets the leading space from us, and by B, which adds it.

        Texts are cut before single spaces, and each distinct stretch is encoded once.
        """
        cut = [GAP.split(t) if t else [] for t in texts] if self.apart else [[t] if t else [] for t in texts]
        if self.size > KNOWN_SIZE:
            self.known_a, self.known_b, self.size = {}, {}, 0
        new = [p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in self.known_a]
        for start, end in cut_blocks(np.array([len(p) for p in new]), CALL_SIZE):
            part = new[start:end]
            for p, a, b in zip(part, self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False), self.b.encode(part, num_threads=1)):
                self.known_a[p], self.known_b[p] = array("i", a.ids).tobytes(), array("i", b).tobytes()
        self.size += sum(map(len, new))
        return lists(cut, self.known_a), lists(cut, self.known_b)

    def align(self, doc_ids: pa.Array, texts: list[str], block: int) -> pa.RecordBatch:
        """One row per text, with its links as numbers of the block's pairs, which the first row holds."""
        n = len(texts)
        ids_a, ids_b = self.encode(texts)
        same = spells(ids_a, self.bytes_a, texts) & spells(ids_b, self.bytes_b, texts)
        a, b = Side(ids_a, self.bytes_a, same), Side(ids_b, self.bytes_b, same)

        # Where both cut. Both sides spell the same bytes, so an end in the block stands for a document and an end in it.
        cuts = pa.table({"end": a.end, "doc": a.doc}).join(pa.table({"end": b.end}), "end", join_type="inner", use_threads=False)
        cut_doc, cut = cuts["doc"].to_numpy(), np.sort(cuts["end"].to_numpy())
        group_a, group_b = np.searchsorted(cut, a.end), np.searchsorted(cut, b.end)

        # A's tokens meet B's from the one that holds their first byte to the one that holds their last.
        first = np.searchsorted(b.end, a.end - a.length, "right")
        met = np.searchsorted(b.end, a.end) - first + 1
        at_a = np.repeat(np.arange(len(met)), met)
        at_b = np.arange(len(at_a)) + np.repeat(first - np.cumsum(met) + met, met)
        links = pa.table({"doc": a.doc[at_a], "pair": a.id[at_a].astype(np.int64) << 32 | b.id[at_b]})
        links = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        coded = pc.dictionary_encode(links["pair"]).combine_chunks()
        number, pair = coded.indices.to_numpy().astype(np.int32), coded.dictionary.to_numpy()
        times = links["count_all"].to_numpy()
        totals = pa.table({"number": number, "n": times}).group_by("number", use_threads=False).aggregate([("n", "sum")]).sort_by("number")
        pairs = pa.StructArray.from_arrays([pa.array((pair >> 32).astype(np.int32)), pa.array((pair & 0xFFFFFFFF).astype(np.int32)), totals["n_sum"].combine_chunks()], fields=list(PAIR))

        doc = links["doc"].to_numpy()
        order = np.argsort(doc, kind="stable")
        edges = np.searchsorted(doc[order], np.arange(n + 1))
        number, times = number[order], times[order].astype(np.int32)
        columns = [
            pa.array(np.full(n, block)), doc_ids, a.counts(n), b.counts(n), pa.array(np.bincount(cut_doc, minlength=n)), pa.array(np.bincount(a.doc, met, n).astype(np.int64)),
            pa.array(self.digests(a, b, group_a, group_b, n), pa.string()),
            *(pa.array([v[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:])], pa.binary()) for v in (number, times)),
            pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * n, pa.int32()), pairs),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=ALIGNED)

    def digests(self, a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, n: int) -> list[str]:
        """The SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2``; empty without tokens."""
        place_a = np.arange(len(a.id)) + np.searchsorted(group_b, group_a, "left")
        place_b = np.arange(len(b.id)) + np.searchsorted(group_a, group_b, "right")
        codes = np.empty(len(a.id) + len(b.id), np.int64)
        codes[place_a] = a.id + len(self.bytes_a) * ends_run(group_a)
        codes[place_b] = b.id + len(self.bytes_b) * ends_run(group_b) + 2 * len(self.bytes_a)
        text, offsets = joined(self.written.take(pa.array(codes)))
        edges = offsets[np.concatenate([[0], np.cumsum(np.bincount(a.doc, minlength=n) + np.bincount(b.doc, minlength=n))])].tolist()
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])]


class Side:
    """The tokens that one tokenizer gives a block of texts, of those that ``same`` marks."""

    def __init__(self, ids: pa.Array, table: pa.Array, same: np.ndarray):
        doc, flat = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids).to_numpy()
        kept = same[doc]
        self.doc, self.id = doc[kept], flat[kept]
        self.length = pc.binary_length(table).to_numpy()[self.id]
        self.end = pc.cumulative_sum(pa.array(self.length, pa.int64())).to_numpy()

    def counts(self, n: int) -> pa.Array:
        return pa.array(np.bincount(self.doc, minlength=n))


def lists(cut: list[list[str]], known: dict[str, bytes]) -> pa.Array:
    """The ids of each text, from those of its stretches."""
    ids = [b"".join(map(known.__getitem__, parts)) for parts in cut]
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def joined(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all ``values`` in a row, and where each begins, with the end of the last."""
    _, offsets, data = values.buffers()
    return memoryview(data or b"").cast("B"), np.frombuffer(offsets, np.int64)[: len(values) + 1]


def spells(ids: pa.Array, table: pa.Array, texts: list[str]) -> np.ndarray:
    """Whether the bytes of each text's tokens are a space and the text itself; never for empty texts."""
    data, offsets = joined(table.take(pc.list_flatten(ids)))
    edges = offsets[ids.offsets.to_numpy()].tolist()
    return np.array([bool(t) and data[x:y] == b" " + t.encode() for t, x, y in zip(texts, edges, edges[1:])], bool)


def ends_run(group: np.ndarray) -> np.ndarray:
    """Whether each value is the last of its run of equal values."""
    return np.append(group[1:] != group[:-1], True)[: len(group)]


def align_tokens(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Align the tokens of two tokenizers over every text of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level tokenizer file (A), ``model`` that of a
    sentence-piece model (B); both are read on the driver. Returns one row per row of
    ``docs``: doc_id; n_a and n_b, its tokens; n_groups, the parts into which common
    ends cut it; n_links, its pairs of overlapping tokens; count_sum, the sum over
    them of how often their two ids overlap in the whole corpus; n_best, how many
    link a token of B to an id of A that no other one exceeds in that count; and
    groups_sha256. Texts that are null or empty, or that a tokenizer doesn't spell
    exactly (it may replace characters), have zeros and an empty digest, and add to
    no count. Repeated rows count each time. An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as spec, open(model, "rb") as pieces:
        files = context.broadcast((spec.read(), pieces.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, end in cut_blocks(sizes, BLOCK_BYTES):
                part = batch.slice(start, end - start)
                yield aligner.align(part.column(0), [t or "" for t in part.column(1).to_pylist()], block)
                block += 1

    work = Workspace(docs.sparkSession, "alignment")
    blocks = work.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED_SQL), "blocks")
    pairs = blocks.select(F.col("block").alias("owner"), F.posexplode("pairs").alias("number", "pair")).select("owner", "number", "pair.*")
    totals = work.keep(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "totals")
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    marked = totals.join(best, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    known = pairs.drop("n").join(marked, ["a", "b"]).select("owner", "number", "total", "best")

    def scored(texts: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        number = counts["number"].to_numpy()
        total[number], best[number] = counts["total"].to_numpy(), counts["best"].to_numpy()
        n_best, count_sum = [], []
        for links, times in zip(texts["links"], texts["times"]):
            number, times = np.frombuffer(links.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int32)
            n_best.append(int(best[number] @ times))
            count_sum.append(int(total[number] @ times))
        found = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        found = found.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return found.append_column("groups_sha256", texts["groups_sha256"])

    return blocks.drop("pairs").groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(scored, SCORED_SQL)
