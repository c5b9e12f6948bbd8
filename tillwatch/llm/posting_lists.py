"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are cut into lists of equal size around centroids. A vector near a border
goes to several lists, so a search needs fewer of them. The centroids fit in memory
and are linked to their neighbours; walking this graph finds the lists closest to
a vector. A search reads those whose distance is within a ratio of the closest
one; sampled vectors tell which ratio finds enough of the true neighbours. The largest inner product is the smallest distance once every vector gets one
more coordinate that makes all lengths equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace

#: Vectors the centroids are fitted to, at most, and those of them around each centroid.
SAMPLE, LEAF = 20_000, 64
#: Links of each centroid in the graph, and centroids kept in view, at least, while walking it.
LINKS, BEAM = 24, 32
#: A vector goes to lists within this ratio of its closest centroid's distance, at most so many.
BORDER, COPIES = 1.01, 4
#: Share of the nearest sampled vectors that the searches of so many others must find.
AIM, TRIED = 0.88, 256
#: Lists that every search reads, however far.
FEWEST = 8
#: Vectors or queries of a list that one task holds.
BLOCK = 4096


def halves(vectors: np.ndarray, rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """``rows`` cut into equal halves again and again, along the line between two means, until small."""
    if len(rows) <= leaf:
        return [rows]
    own = vectors[rows]
    spread = own - own.mean(0)
    a = own[(spread**2).sum(1).argmax()]
    b = own[((own - a) ** 2).sum(1).argmax()]
    for _ in range(8):
        side = own @ (b - a)
        order = np.argsort(side, kind="stable")
        low, high = order[: len(rows) // 2], order[len(rows) // 2 :]
        a, b = own[low].mean(0), own[high].mean(0)
    return halves(vectors, rows[low], leaf) + halves(vectors, rows[high], leaf)


class CentroidGraph:
    """Centroids linked to their nearest ones, for searches that look at few of them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        self.links = np.empty((count, min(LINKS, count)), int)
        for k in range(0, count, 1024):
            distance = self.between(centroids[k : k + 1024], np.arange(count)[None, :])
            self.links[k : k + 1024] = np.argsort(distance, 1, kind="stable")[:, : self.links.shape[1]]
        # Entry points spread over all centroids, from which every walk starts.
        self.entries = np.unique(np.linspace(0, count - 1, min(count, 32)).astype(int))

    def between(self, vectors: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroids in its row of ``columns``."""
        if len(columns) == 1:
            c = self.centroids[columns[0]]
            return (vectors**2).sum(1)[:, None] - 2 * vectors @ c.T + (c**2).sum(1)
        return ((self.centroids[columns] - vectors[:, None]) ** 2).sum(2)

    def nearest(self, vectors: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest centroids found for each vector, nearest first, with squared distances."""
        count, rows = len(self.centroids), np.arange(len(vectors))
        width = min(max(width, BEAM), count)
        view = np.repeat(self.entries[None, :], len(vectors), 0)
        distance = self.between(vectors, self.entries[None, :])
        seen = np.zeros((len(vectors), count), bool)
        seen[:, self.entries] = True
        expanded = np.zeros(view.shape, bool)
        while True:
            order = np.argsort(distance, 1, kind="stable")[:, :width]
            view, distance, expanded = (np.take_along_axis(x, order, 1) for x in (view, distance, expanded))
            waiting = ~expanded & np.isfinite(distance)
            live = np.flatnonzero(waiting.any(1))
            if not len(live):
                return view, np.maximum(distance, 0)
            pick = waiting[live].argmax(1)
            expanded[live, pick] = True
            next_ones = np.zeros((len(vectors), self.links.shape[1]), int)
            further = np.full(next_ones.shape, np.inf)
            next_ones[live] = self.links[view[live, pick]]
            fresh = ~seen[rows[:, None], next_ones]
            fresh[np.setdiff1d(rows, live)] = False
            seen[rows[:, None], next_ones] |= fresh
            further[live] = self.between(vectors[live], next_ones[live]) if len(live) > 1 else ((self.centroids[next_ones[live]] - vectors[live][:, None]) ** 2).sum(2)
            further[~fresh] = np.inf
            view, distance = np.c_[view, next_ones], np.c_[distance, further]
            expanded = np.c_[expanded, np.zeros(further.shape, bool)]


def bordering(distance: np.ndarray) -> np.ndarray:
    """Which lists a vector goes to, given squared distances to its nearest centroids."""
    near = distance <= distance[:, :1] * BORDER**2 + 1e-12
    near[:, COPIES:] = False
    return near


def search_reach(points: np.ndarray, lifted: np.ndarray, graph: CentroidGraph, k: int) -> tuple[float, int]:
    """The distance ratio up to which lists must be read, and how many these are at most.

    Some of the ``points`` search the others: for each true neighbour, the closest list
    that holds it tells how far the search had to go.
    """
    some = points[:TRIED]
    nearness = some @ points.T
    nearness[np.arange(len(some)), np.arange(len(some))] = -np.inf
    wanted = np.argsort(-nearness, 1, kind="stable")[:, : min(k, len(points) - 1)]
    if not wanted.size:
        return 1.0, 1
    distance = np.sqrt(np.maximum(0, graph.between(np.c_[some, np.zeros(len(some))], np.arange(len(graph.centroids))[None, :])))
    ratio = distance / np.maximum(distance.min(1, keepdims=True), 1e-12)
    found, which = np.unique(wanted, return_inverse=True)
    lists, away = graph.nearest(lifted[found])
    which = which.reshape(wanted.shape)
    needed = np.where(bordering(away)[which], ratio[np.arange(len(some))[:, None, None], lists[which]], np.inf).min(2)
    reach = float(np.quantile(needed, AIM))
    return reach, int((ratio <= reach).sum(1).max())


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are searched
    against all other rows. Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision; ties go to the smaller vec_id. Null and zero
    vectors, those with null or non-finite components, those of another length than
    most, and those without an id take no part. Rows that repeat an id and a vector
    count once. With at most ``k`` other vectors, all are returned.

    Equal vectors are searched once, and of each such group only the ``k + 1``
    smallest ids can be among the neighbours, so no group is ever held in full.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "neighbours")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = work.keep(rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))), "vectors")
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = common["length"]
    rows = rows.where(F.size("vector") == length)
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    groups = rows.select("vector", "vec_id").withColumn("place", F.rank().over(smallest)).where(F.col("place") <= k + 1)
    groups = work.keep(groups.groupBy("vector").agg(F.min("vec_id").alias("first"), F.array_sort(F.collect_set("vec_id")).alias("ids")), "groups")
    queries = work.keep(rows.where("is_query").select("vec_id", "vector").distinct().join(groups.select("vector", "first"), "vector").select("vec_id", "first"), "queries")

    fitted = groups.select("vector").orderBy(F.xxhash64("first"), "first").limit(sample).toPandas()
    points = np.stack(fitted["vector"].to_numpy())
    longest = groups.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]

    def lifted(own: np.ndarray) -> np.ndarray:
        return np.c_[own, np.sqrt(np.maximum(0, longest - (own**2).sum(1)))]

    high = lifted(points)
    centroids = CentroidGraph(np.stack([high[r].mean(0) for r in halves(high, np.arange(len(high)), LEAF)]))
    reach, width = search_reach(points, high, centroids, k)
    graph = spark.sparkContext.broadcast(centroids)

    # A few lists hold k others even where they are small.
    fewest = FEWEST + 4 * k // LEAF

    def in_lists(search: bool):
        """Deals vectors to their lists: a query to all within reach, others to few."""

        def dealt(batches):
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    part = batch.iloc[start : start + 1024]
                    own = np.stack(part["vector"].to_numpy())
                    if search:
                        lists, distance = graph.value.nearest(np.c_[own, np.zeros(len(own))], max(width, fewest))
                        near = distance <= distance[:, :1] * reach**2 + 1e-12
                        near[:, :fewest] = True
                    else:
                        lists, distance = graph.value.nearest(lifted(own))
                        near = bordering(distance)
                    row, column = np.nonzero(near & np.isfinite(distance))
                    yield pd.DataFrame({"list": lists[row, column], "first": part["first"].to_numpy()[row], "search": search})

        return dealt

    schema = "list int, first long, search boolean"
    searched = groups.join(queries.select("first").distinct(), "first", "left_semi")
    dealt = groups.select("first", "vector").mapInPandas(in_lists(False), schema).union(searched.select("first", "vector").mapInPandas(in_lists(True), schema))
    dealt = work.keep(dealt, "dealt")
    # One row for each list: how many blocks its members and its queries fill.
    blocks = dealt.groupBy("list").agg(*[F.greatest(F.lit(1), F.ceil(F.count_if(c) / BLOCK)).cast("int").alias(n) for n, c in (("members", ~F.col("search")), ("searches", F.col("search")))])
    own_block = F.pmod(F.xxhash64("first"), F.when(F.col("search"), F.col("searches")).otherwise(F.col("members"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("search"), F.col("members")).otherwise(F.col("searches")) - 1)
    meeting = dealt.join(blocks, "list").select("list", "first", "search", own_block.alias("own"), F.explode(others).alias("other"))
    member_block = F.when(F.col("search"), F.col("other")).otherwise(F.col("own")).alias("member_block")
    search_block = F.when(F.col("search"), F.col("own")).otherwise(F.col("other")).alias("search_block")
    meeting = meeting.join(groups, "first").select("list", member_block, search_block, "search", "first", "vector", "ids")

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["search"].to_numpy()
        members, searches = group[~asks], group[asks]
        if not len(members) or not len(searches):
            return pd.DataFrame({"first": [], "vec_id": [], "score": []})
        held, own = np.stack(members["vector"].to_numpy()), np.stack(searches["vector"].to_numpy())
        most = min(k + 1, len(held))
        found = []
        for start in range(0, len(own), 256):
            some = own[start : start + 256]
            rough = some @ held.T
            # A little below the last place, so that rounding drops no tie.
            limit = np.partition(rough, len(held) - most, 1)[:, len(held) - most]
            row, column = np.nonzero(rough >= (limit - 1e-9 * (1 + np.abs(limit)))[:, None])
            # Summed row by row, equal vectors get equal scores wherever they are.
            found.append(pd.DataFrame({"first": searches["first"].to_numpy()[start + row], "vec_id": members["ids"].to_numpy()[column], "score": (some[row] * held[column]).sum(1)}))
        pairs = pd.concat(found).explode("vec_id").sort_values(["first", "score", "vec_id"], ascending=[True, False, True])
        return pairs.groupby("first").head(k + 1)

    pairs = meeting.groupBy("list", "member_block", "search_block").applyInPandas(compared, "first long, vec_id long, score double")
    best = Window.partitionBy("first").orderBy(F.desc("score"), "vec_id")
    top = pairs.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    top = top.groupBy("first").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("found"))
    # A query leaves itself out; the rest is in order already.
    own = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = queries.withColumnRenamed("vec_id", "query_id").join(top, "first").select("query_id", F.posexplode(own).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.below")).alias("score"))
