"""Near duplicates by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; bit i is set if more than half of the hashes of a
text's word shingles have it set. Two texts are linked if their fingerprints
differ in few bits. Distinct fingerprints are cut into tiles by their number of
set bits. That number can't differ by more than the radius between linked
fingerprints, so only tiles with close counts meet; inside a pair of tiles the
same test on the counts of each quarter skips most blocks before numpy compares
the rest bit by bit. Each pair of tiles returns its links as a forest, one link
for each fingerprint at most, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.components import connected_components
from tillwatch.sources.workspace import Workspace

SEED = 42
#: Fingerprints in a tile, on average at most, and in a block inside a tile.
TILE, BLOCK = 1 << 16, 256
#: Shingles hashed before their bits are counted, which bounds memory for long texts.
RUN = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included.

    A-Z count as lower case and words are split at blanks and line breaks. A text
    of fewer words is one shingle; a null, empty or blank text has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends[:-words]]
    ends = ends[words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(ends), RUN):
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts[k : k + RUN], ends[k : k + RUN])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a``-``b`` among ``n`` nodes as one link from each node to its component's smallest."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    node = np.flatnonzero(root != np.arange(n))
    return node, root[node]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles (uint64) that differ in at most ``radius`` bits.

    Blocks hold fingerprints with similar bit counts in each quarter. Where the
    counts of two blocks are further apart than ``radius`` in sum, no bits are
    compared.
    """

    def blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        quarters = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(quarters.T)
        cuts = np.arange(0, len(values), BLOCK)
        return order, np.minimum.reduceat(quarters[order], cuts), np.maximum.reduceat(quarters[order], cuts)

    both = np.concatenate([left, right])
    (lo, low, high), (ro, rlow, rhigh) = blocks(left), blocks(right)
    a, b, held = [], [], 0
    for i in range(len(low)):
        apart = np.maximum(0, np.maximum(rlow - high[i], low[i] - rhigh)).sum(1)
        rows = lo[i * BLOCK : (i + 1) * BLOCK]
        for j in np.flatnonzero(apart <= radius):
            columns = ro[j * BLOCK : (j + 1) * BLOCK]
            x, y = np.nonzero(np.bitwise_count(left[rows][:, None] ^ right[columns]) <= radius)
            if len(x):
                a.append(rows[x])
                b.append(columns[y] + len(left))
                held += len(x)
        if held > 1 << 22:
            node, root = forest(np.concatenate(a), np.concatenate(b), len(both))
            a, b, held = [node], [root], 0
    if not a:
        return both[:0], both[:0]
    node, root = forest(np.concatenate(a), np.concatenate(b), len(both))
    return both[node], both[root]


def fingerprint_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """A forest (columns a, b) that connects distinct fingerprints within ``radius`` bits."""
    spark = distinct.sparkSession
    bits = F.bit_count("fingerprint")
    # One count for each number of set bits, 65 at most, tells how many tiles there are.
    sizes = {r[0]: -(-r[1] // tile) for r in distinct.groupBy(bits).count().collect()}
    tiles = [(p, k) for p in sorted(sizes) for k in range(sizes[p])]
    meets = [(p, k, f"{p}.{k}-{q}.{m}", s) for p, k in tiles for q, m in tiles if (p, k) <= (q, m) and q - p <= radius for s in (0, 1)]
    meets = [(p, k, pair, 0) if s == 0 else (*map(int, pair.split("-")[1].split(".")), pair, 1) for p, k, pair, s in meets]
    plan = spark.createDataFrame(meets, "bits int, part int, pair string, side int")
    counts = F.create_map(*[F.lit(v) for item in (sizes or {0: 1}).items() for v in item])
    dealt = distinct.select("fingerprint", bits.alias("bits")).withColumn("part", F.pmod(F.xxhash64("fingerprint"), counts[F.col("bits")]).cast("int"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        values, side = group["fingerprint"].to_numpy(np.int64).view(np.uint64), group["side"].to_numpy()
        a, b = tile_links(values[side == 0], values[side == 1], radius) if 0 < side.sum() < len(side) else (values[:0], values[:0])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.join(plan, ["bits", "part"]).select("pair", "side", "fingerprint").groupBy("pair").applyInPandas(linked, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The fingerprint and near-duplicate group of every document.

    ``docs`` needs doc_id and text. Returns one row per row of ``docs``: doc_id,
    fingerprint (16 lower-case hex digits) and component_id, the smallest doc_id
    among documents reachable over links of at most ``radius`` differing bits.
    Null, empty and blank texts share fingerprint 0 and are linked like any
    other. Rows that repeat a doc_id get the same group; a null doc_id never
    names a group, unless it has no other. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.keep(fingerprints(docs, words), "fingerprints")
    distinct = work.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = work.keep(fingerprint_links(distinct.select("fingerprint"), radius), "links")
    roots = connected_components(links, work)
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = work.keep(rooted.join(groups, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(found, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
