"""The best documents for each query text, term at a time with few accumulators.

An index holds, for segments of the corpus, which documents have each term and how
often. Within a segment a query reads the lists of its terms, rarest first, and keeps
a running score, an accumulator, for each document met. Once the terms still to come
couldn't lift a new document to the k-th best score known, no more accumulators are
made; those that exist go on to exact scores. A task carries each query's best scores
from segment to segment, so later ones start with a high bar.

A term's weight falls with the number of documents that hold it, and its share in a
score grows ever more slowly with its occurrences, the more so in long documents.
Scores are integers, so they are equal whatever the order of adding them.
"""

from __future__ import annotations

import math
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
SEGMENT_BYTES = 12 << 20
#: Parts in which a query's results from all tasks are merged first.
SLICES = 64

INDEX = pa.schema(
    [("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())), ("ends", pa.binary()), ("docs", pa.binary()), ("times", pa.binary())]
)
INDEX_SQL = "segment long, doc_ids array<long>, n_terms array<long>, terms array<string>, ends binary, docs binary, times binary"
BEST = pa.schema([("item", pa.int64()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()), ("score", pa.int64())])
BEST_SQL = "item long, item_id long, doc_id long, row long, score long"


def build_index(docs: DataFrame) -> DataFrame:
    """The segments of an index of how often each term occurs in each row of ``docs`` (doc_id, text).

    The lists of a segment's terms lie one after the other in ``docs`` (documents,
    numbered within the segment) and ``times``, each up to its entry in ``ends``; all
    three hold integers of 32 bits. Null texts have no terms.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 20
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, end in cut_blocks(sizes, SEGMENT_BYTES):
                part = batch.slice(start, end - start)
                words, counts, terms = number_words(part.column(1).to_pylist())
                keys = words * np.int64(len(counts)) + np.repeat(np.arange(len(counts)), counts)
                keys, times = np.unique(keys, return_counts=True)
                ends = np.searchsorted(keys, np.arange(1, len(terms) + 1) * len(counts))
                lists = [v.astype(np.int32).tobytes() for v in (ends, keys % len(counts), times)]
                values = [segment, part.column(0).to_pylist(), counts, terms, *lists]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, INDEX.types)], schema=INDEX)
                segment += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, INDEX_SQL)


class Queries:
    """The distinct terms of some items, and each item's as numbers of these."""

    def __init__(self, items: list[tuple[int | None, str]]):
        words, counts, self.terms = number_words([text for _, text in items])
        self.ids = [item for item, _ in items]
        self.wanted = [np.unique(part) for part in np.split(words, counts.cumsum()[:-1])]


class Best:
    """The best documents of one item so far."""

    def __init__(self, k: int):
        self.k = k
        self.score, self.doc_id, self.row = (np.zeros(0, np.int64) for _ in range(3))
        self.no_id = np.zeros(0, bool)

    def bar(self) -> int:
        """The score that a further document must reach."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray, no_id: np.ndarray, row: np.ndarray) -> None:
        parts = [np.concatenate(p) for p in ((self.score, score), (self.doc_id, doc_id), (self.no_id, no_id), (self.row, row))]
        order = np.lexsort((parts[3], parts[1], parts[2], -parts[0]))[: self.k]
        self.score, self.doc_id, self.no_id, self.row = (p[order] for p in parts)


class Segment:
    """One row of the index, with what each of the queries' terms adds to its documents' scores."""

    def __init__(self, batch: pa.RecordBatch, at: int, queries: Queries, documents: int, length: int):
        segment, doc_ids, n_terms, terms, ends, docs, times = (column[at] for column in batch.columns)
        ids = doc_ids.values
        self.no_id = ids.is_null().to_numpy(zero_copy_only=False)
        self.doc_id = ids.fill_null(0).to_numpy()
        self.row = (segment.as_py() << 32) + np.arange(len(ids))
        malus = 10 + 90 * n_terms.values.to_numpy() * documents // length
        known = pc.fill_null(pc.index_in(queries.terms, terms.values), -1).to_numpy(zero_copy_only=False)
        ends = np.append(np.frombuffer(ends.as_buffer(), np.int32).astype(np.int64), 0)
        last = np.where(known >= 0, ends[known], 0)
        sizes = np.where(known >= 0, last - ends[known - 1], 0)
        self.ends = sizes.cumsum()
        self.starts = self.ends - sizes
        taken = np.arange(int(self.ends[-1]) if len(self.ends) else 0) + np.repeat(last - self.ends, sizes)
        self.docs = np.frombuffer(docs.as_buffer(), np.int32)[taken]
        often = np.frombuffer(times.as_buffer(), np.int32)[taken].astype(np.int64)
        self.share = 1_000_000_000 * often // (1000 * often + 8 * malus[self.docs])
        self.most = np.zeros(len(sizes), np.int64)
        listed = np.flatnonzero(sizes)
        if len(listed):
            self.most[listed] = np.maximum.reduceat(self.share, self.starts[listed])

    def rank(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add to ``best`` what this segment has for a query of ``terms``, given rarest first."""
        reach = (weights * self.most[terms])[::-1].cumsum()[::-1].tolist()
        score, met = np.zeros(len(self.row), np.int64), np.zeros(len(self.row), bool)
        bar, creating = best.bar(), True
        if not reach or reach[0] < bar:
            return
        for term, weight, left in zip(terms.tolist(), weights.tolist(), reach):
            docs, share = self.docs[self.starts[term] : self.ends[term]], self.share[self.starts[term] : self.ends[term]]
            if creating:
                partial = score[met]
                if len(partial) >= best.k:
                    bar = max(bar, int(np.partition(partial, -best.k)[-best.k]))
                creating = left >= bar
            if creating:
                met[docs] = True
            else:
                held = met[docs]
                docs, share = docs[held], share[held]
            score[docs] += weight * share
        good = np.flatnonzero(met & (score >= bar))
        if len(good):
            best.add(score[good], self.doc_id[good], self.no_id[good], self.row[good])


def document_counts(index: DataFrame, queries: Queries) -> np.ndarray:
    """In how many documents of the whole ``index`` each term of ``queries`` occurs."""
    shared = index.sparkSession.sparkContext.broadcast(queries.terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, ends in zip(*batch.columns):
                known = pc.fill_null(pc.index_in(shared.value, terms.values), -1).to_numpy(zero_copy_only=False)
                sizes = np.diff(np.frombuffer(ends.as_buffer(), np.int32), prepend=0)
                total += np.where(known >= 0, np.append(sizes, 0)[known], 0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "documents"])

    found = np.zeros(len(queries.terms), np.int64)
    parts = index.select("terms", "ends").mapInArrow(counted, "term long, documents long")
    # One row for each term of one block of queries.
    for term, documents in parts.groupBy("term").agg(F.sum("documents")).collect():
        found[term] = documents
    return found


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only; equal
    scores go by doc_id, rows without one last. A term counts once in an item however
    often it is repeated. Every document is indexed and every item searched for, in
    blocks, each over the whole index. Null texts have no terms. Rows of ``items`` that
    share an id are ranked apart. Empty tables give an empty result.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "ranked_search")
    index = work.keep(build_index(docs), "index", large_rows=True)
    lengths = index.select(F.explode("n_terms").alias("n"))
    documents, length = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = spark.createDataFrame([], BEST_SQL)
    if not documents:
        return ranked(found, k)
    for number, block in enumerate(query_blocks(items.select(F.col("item_id").cast("long"), "text"))):
        queries = Queries(block)
        holding = document_counts(index, queries)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        plans = [terms[np.argsort(holding[terms], kind="stable")] for terms in (t[holding[t] > 0] for t in queries.wanted)]
        shared = spark.sparkContext.broadcast((queries, plans, weights))

        def best_of_task(batches: Iterator[pa.RecordBatch], shared=shared, first=number << 32) -> Iterator[pa.RecordBatch]:
            queries, plans, weights = shared.value
            best = [Best(k) for _ in plans]
            for batch in batches:
                for at in range(len(batch)):
                    segment = Segment(batch, at, queries, documents, length)
                    for plan, found in zip(plans, best):
                        segment.rank(plan, weights[plan], found)
            for item, (item_id, found) in enumerate(zip(queries.ids, best)):
                n = len(found.score)
                columns = [np.full(n, first + item), pa.array([item_id] * n, pa.int64()), pa.array(found.doc_id, mask=found.no_id), found.row, found.score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=BEST)

        found = found.unionByName(work.keep(index.mapInArrow(best_of_task, BEST_SQL), f"best_{number}"))
    return ranked(found, k)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best of what all tasks found: first within slices of each item's rows, then of those."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "row"]
    for keys in (["item", F.pmod("row", F.lit(SLICES))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
