"""Where phrases of given items occur in a corpus: an inverted index with positions.

``build_index`` cuts the corpus into segments and stores for each the list of places
of every term. ``find_phrases`` looks for all windows of some words of the items: in
each segment a window starts from the places of its rarest term, moved back to where
the window would begin, and keeps those that the lists of its other terms, moved back
in the same way, share, next rarest first. A slack lets terms stand a few places off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.alignment import cut_blocks
from tillwatch.llm.query_blocks import query_blocks
from tillwatch.llm.words import number_words
from tillwatch.sources.workspace import Workspace

#: Bytes of text in a segment; a longer document is a segment of its own.
SEGMENT_BYTES = 8 << 20
#: Candidate places that are checked at a time.
CHECKED = 1 << 20

INDEX = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())), ("ends", pa.binary()), ("places", pa.binary())])
INDEX_SQL = "segment long, doc_ids array<long>, n_words array<long>, terms array<string>, ends binary, places binary"
FOUND = pa.schema([("row", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND_SQL = "row long, item_id long, start long, end long"


def build_index(docs: DataFrame) -> DataFrame:
    """The segments of an index over every word of ``docs`` (doc_id, text).

    Each row has the segment's documents with their numbers of words, and its terms
    with their places: positions of 32 bits in the segment's run of words, those of a
    term together and in order, up to its entry in ``ends``. Null texts have no words.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 20
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, end in cut_blocks(sizes, SEGMENT_BYTES):
                part = batch.slice(start, end - start)
                words, counts, terms = number_words(part.column(1).to_pylist())
                places = np.argsort(words, kind="stable").astype(np.int32)
                ends = np.bincount(words, minlength=len(terms)).cumsum().astype(np.int32)
                values = [segment, part.column(0).to_pylist(), counts, terms, ends.tobytes(), places.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, INDEX.types)], schema=INDEX)
                segment += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, INDEX_SQL)


def indexed_documents(index: DataFrame) -> DataFrame:
    """The documents of ``index``: row, a number of their own, doc_id and n_words."""
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("at", "doc"))
    return docs.select((F.shiftleft("segment", 32) + F.col("at")).alias("row"), F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))


class Phrases:
    """The windows of ``width`` words of some items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[int | None, str]], width: int):
        words, counts, self.terms = number_words([text for _, text in items])
        self.item_ids = pa.array([item for item, _ in items], pa.int64())
        rows, owners, start = [], [], 0
        for item, n in enumerate(counts.tolist()):
            for k in range(start, start + max(n - width, 0) + 1 if n else start):
                rows.append(np.pad(words[k : min(k + width, start + n)], (0, max(width - n, 0)), constant_values=-1))
                owners.append(item)
            start += n
        table = np.array(rows, np.int32).reshape(-1, width)
        # Windows that items share are searched for once.
        self.windows, which = np.unique(table, axis=0, return_inverse=True) if len(table) else (table, np.zeros(0, np.int64))
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.owner_ends = np.bincount(which.ravel(), minlength=len(self.windows)).cumsum()
        self.lengths = (self.windows >= 0).sum(1)


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, batch: pa.RecordBatch, k: int):
        segment, n_words, terms, ends, places = (column[k] for column in batch.columns)
        self.first_row = segment.as_py() << 32
        self.terms = terms.values
        self.ends = np.frombuffer(ends.as_buffer(), np.int32).astype(np.int64)
        self.places = np.frombuffer(places.as_buffer(), np.int32)
        self.doc_ends = n_words.values.to_numpy().cumsum()
        self.counts = np.diff(self.ends, prepend=0)
        # Which list holds each place: asking it whether a place is in a term's list takes one step.
        self.holder = np.empty(len(self.places), np.int32)
        self.holder[self.places] = np.repeat(np.arange(len(self.ends), dtype=np.int32), self.counts)

    def search(self, phrases: Phrases, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Occurrences as arrays of window, document and first place, a bounded number at a time."""
        known = pc.fill_null(pc.index_in(phrases.terms, self.terms), -1).to_numpy(zero_copy_only=False)
        windows = np.where(phrases.windows >= 0, np.append(known, -1)[phrases.windows], -2)
        window = np.flatnonzero((windows != -1).all(1))
        if not len(window):
            return
        windows = windows[window]
        counts = np.where(windows >= 0, np.append(self.counts, 0)[windows], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        rarest, tried = order[:, 0], np.arange(-slack, slack + 1)
        term = windows[np.arange(len(window)), rarest]
        sizes = self.counts[term] * len(tried)
        ends = sizes.cumsum()
        for low in range(0, int(ends[-1]), CHECKED):
            candidate = np.arange(low, min(low + CHECKED, int(ends[-1])))
            owner = np.searchsorted(ends, candidate, "right")
            turn = candidate - (ends - sizes)[owner]
            place = self.places[(self.ends - self.counts)[term[owner]] + turn // len(tried)].astype(np.int64)
            doc = np.searchsorted(self.doc_ends, place, "right")
            begin = place - rarest[owner] + tried[turn % len(tried)]
            for k in range(1, windows.shape[1]):
                column = order[owner, k]
                wanted = windows[owner, column]
                held = wanted == -2
                for off in tried:
                    at = begin + column + off
                    inside = (at >= np.append(0, self.doc_ends)[doc]) & (at < self.doc_ends[doc])
                    held |= inside & (self.holder[np.where(inside, at, 0)] == wanted)
                owner, begin, doc = owner[held], begin[held], doc[held]
            yield window[owner], doc, begin


def find_phrases(index: DataFrame, items: DataFrame, work: Workspace, width: int = 10, slack: int = 0, name: str = "found") -> DataFrame:
    """Where windows of ``width`` consecutive words of ``items`` (item_id, text) occur in ``index``.

    With a slack, every word may stand that many places from its own, in the same
    document. Returns row (see ``indexed_documents``), item_id, and start and end, the
    words covered, counted from the document's first, end exclusive; windows of an
    item that overlap give one span. Every row of ``items`` is searched for, in blocks,
    each over the whole index. Null texts have no words and are never found.
    """
    found = None
    for number, block in enumerate(query_blocks(items.select(F.col("item_id").cast("long"), "text"))):
        phrases = index.sparkSession.sparkContext.broadcast(Phrases(block, width))

        def matches(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            wanted = phrases.value
            for batch in batches:
                for k in range(len(batch)):
                    segment = Segment(batch, k)
                    for window, doc, begin in segment.search(wanted, slack):
                        yield spans(segment, wanted, window, doc, begin)

        part = work.keep(index.select("segment", "n_words", "terms", "ends", "places").mapInArrow(matches, FOUND_SQL), f"{name}_{number}")
        found = part if found is None else found.unionByName(part)
    return index.sparkSession.createDataFrame([], FOUND_SQL) if found is None else found


def spans(segment: Segment, phrases: Phrases, window: np.ndarray, doc: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
    """Occurrences of windows as spans of their items, overlapping ones joined."""
    owners = np.diff(phrases.owner_ends, prepend=0)[window]
    each = np.repeat(np.arange(len(window)), owners)
    item = phrases.owners[phrases.owner_ends[window[each]] - owners[each] + np.arange(len(each)) - np.repeat(owners.cumsum() - owners, owners)]
    first = np.append(0, segment.doc_ends)[doc[each]]
    size = segment.doc_ends[doc[each]] - first
    start = np.maximum(begin[each] - first, 0)
    end = np.minimum(begin[each] - first + phrases.lengths[window[each]], size)
    order = np.lexsort((end, start, doc[each], item))
    item, doc, start, end = item[order], doc[each][order], start[order], end[order]
    # All windows of an item are equally long, so an occurrence can only meet the one before it.
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True)[: len(new)]
    return pa.RecordBatch.from_arrays([pa.array(v) for v in (segment.first_row + doc[new], phrases.item_ids.take(pa.array(item[new])), start[new], end[last])], schema=FOUND)


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 1) -> DataFrame:
    """How much of each document repeats passages of ``items`` (item_id, text).

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, the
    words inside any exact occurrence of ``width`` consecutive words of an item, the
    ascending item_ids found so, and near_item_ids, those found when each word may
    stand ``slack`` places off. Items without an id count as hits but aren't listed.
    Null texts have no words. Empty tables give no rows, or documents without hits.
    """
    work = Workspace(docs.sparkSession, "phrases")
    index = work.keep(build_index(docs), "index", large_rows=True)
    exact = find_phrases(index, items, work, width, name="exact")
    near = find_phrases(index, items, work, width, slack, "near")
    # Spans of different items may overlap: each adds what reaches beyond all before it.
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    added = exact.select("row", "item_id", (F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))).alias("added"))

    def ids(name: str):
        return F.array_sort(F.collect_set("item_id")).alias(name)

    hits = added.groupBy("row").agg(F.sum(F.greatest("added", F.lit(0))).alias("n_hit"), ids("item_ids"))
    close = near.groupBy("row").agg(ids("near_item_ids"))
    none = F.array().cast("array<long>")
    return indexed_documents(index).join(hits, "row", "left").join(close, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), *(F.coalesce(c, none).alias(c) for c in ("item_ids", "near_item_ids"))
    )
