"""Mix sources to target weights by dependent rounding.

Every document of a source starts with the same fractional number of copies,
the source's target over its size. Pivotal rounding turns the fractions into
whole copies: of two documents with fractional copies, words move at random from
one to the other until one has a whole number of copies and the other carries
the rest. Words never appear or vanish in a step, so a source ends at its target
but for the one document left over, while every document keeps its expected
share.

The pairs form a reduction tree: documents are folded in small hashed groups,
each group hands one leftover to the next level, and so on until one is left in
each source. Groups have about ``GROUP`` members however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace

#: Documents folded together in one group of the reduction tree, on average.
GROUP = 200

WORD = r"[^\x20\x09-\x0D]+"

#: One step of pivotal rounding. ``s`` holds the document that carries a fraction
#: (``doc_id``, ``size``, ``words`` it would take) and the documents ``done``; ``x``
#: comes next. Upwards, ``s`` gains words from ``x``; downwards, it gives some.
_STEP = """
(s, x) -> CASE
  WHEN s.size IS NULL THEN named_struct('doc_id', x.doc_id, 'size', x.size, 'words', x.words, 'done', s.done)
  WHEN {draw} * (least(s.size - s.words, x.words) + least(s.words, x.size - x.words)) < least(s.words, x.size - x.words)
  THEN CASE
    WHEN s.words + x.words >= s.size
    THEN named_struct('doc_id', x.doc_id, 'size', x.size, 'words', s.words + x.words - s.size,
                      'done', array_append(s.done, named_struct('doc_id', s.doc_id, 'size', s.size, 'copies', 1)))
    ELSE named_struct('doc_id', s.doc_id, 'size', s.size, 'words', s.words + x.words,
                      'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'size', x.size, 'copies', 0)))
  END
  WHEN s.words + x.words >= x.size
  THEN named_struct('doc_id', s.doc_id, 'size', s.size, 'words', s.words + x.words - x.size,
                    'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'size', x.size, 'copies', 1)))
  ELSE named_struct('doc_id', x.doc_id, 'size', x.size, 'words', s.words + x.words,
                    'done', array_append(s.done, named_struct('doc_id', s.doc_id, 'size', s.size, 'copies', 0)))
END
"""

_START = """named_struct('doc_id', CAST(NULL AS BIGINT), 'size', CAST(NULL AS BIGINT), 'words', CAST(NULL AS DOUBLE),
'done', CAST(array() AS ARRAY<STRUCT<doc_id: BIGINT, size: BIGINT, copies: INT>>))"""


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """The words each source should give to the mix.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words by weight; a source gives at most ``most``
    times its own words, and what it can't give is shared anew among the others.
    With sources ordered by how soon they reach that limit, the final share per
    unit of weight is the largest of the shares found by taking more and more of
    them as full. The result has one row per source, so its windows stay small.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    fuller = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    per_weight = left / F.sum("weight").over(onwards)
    return (
        sources.withColumn("weight", weight)
        .withColumn("per_weight", per_weight)
        .withColumn("target", F.least(limit, F.max("per_weight").over(everything) * F.col("weight")))
        .select("source", "source_size", "members", "target")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 7,
) -> DataFrame:
    """How many words each document gives to the mix.

    ``docs`` needs doc_id, text and source. Returns doc_id, source, size,
    source_size, target, copies and taken (copies times size), one row per row
    of ``docs``. Null and empty texts have size 0 and give nothing; null is a
    source of its own; rows that repeat a doc_id count as separate documents; an
    empty table gives an empty result. The draw depends on ``seed``, ids and
    texts alone, so a rerun gives the same mix. Texts help to spread rows that
    lack an id or share one over the groups.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.keep(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark")), "sizes")
    targets = work.keep(source_targets(sized, weights, share, most), "targets")
    sized, side = sized.alias("d"), targets.alias("t")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(side, F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "size", "mark", "d.source", "source_size", "target", "members", F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    fractional = (F.col("part") > 0) & (F.col("size") > 0)
    ready = rated.where(~fractional).select("doc_id", "source", "size", "source_size", "target", F.col("whole").alias("copies"))
    level = rated.where(fractional).withColumn("words", F.col("size") * F.col("part")).drop("part")
    largest = targets.agg(F.max("members")).first()[0] or 0
    parts, depth = [ready], 0
    source = ["source", "source_size", "target", "whole"]
    while True:
        draw = f"(shiftrightunsigned(xxhash64({seed}, {depth}, s.doc_id, s.size, x.doc_id, x.size), 11) / 9007199254740992D)"
        folded = work.keep(
            level.withColumn("members", F.ceil(F.col("members") / GROUP))
            .groupBy(*source, "members", F.pmod(F.xxhash64(F.lit(seed + depth), "doc_id", "mark"), "members").alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "words")), asc=False).alias("items"))
            .select(*source, "members", F.col("group").alias("mark"), F.expr(f"aggregate(items, {_START}, {_STEP.format(draw=draw)})").alias("fold")),
            f"level_{depth}",
        )
        parts.append(
            folded.select(*source, F.explode("fold.done").alias("d")).select(
                "d.doc_id", "source", "d.size", "source_size", "target", (F.col("whole") + F.col("d.copies")).alias("copies")
            )
        )
        level = folded.select("fold.doc_id", "fold.size", "mark", *source, "members", "fold.words")
        depth, largest = depth + 1, -(-largest // GROUP)
        if largest <= 1:
            break
    # The one document left in each source takes the nearer whole number of copies.
    last = F.col("whole") + F.when(F.col("words") * 2 >= F.col("size"), 1).otherwise(0)
    parts.append(level.select("doc_id", "source", "size", "source_size", "target", last.alias("copies")))
    mixed = parts[0]
    for part in parts[1:]:
        mixed = mixed.unionByName(part)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))
