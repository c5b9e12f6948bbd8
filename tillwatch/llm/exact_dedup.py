"""Exact duplicates by radix partitioning, most significant bytes first.

All documents start in one group. Each round splits every group by the next
bytes of its texts; a document leaves as soon as it is alone in its group, and a
group is finished when its texts have ended, which makes them equal byte for
byte. No digest decides equality. The number of bytes compared in a round grows
eightfold, so even texts of gigabytes take few rounds, and only documents that
still share everything so far with another one are read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.workspace import Workspace

#: Bytes compared in the first round, and how much that grows from round to round.
FIRST_BYTES, GROWTH = 512, 8


def normalised(text: Column) -> Column:
    """``text`` with each run of blanks and line breaks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """Group documents whose texts are equal after ``normalised``.

    ``docs`` needs doc_id and text. Returns one row per row of ``docs``: doc_id,
    keep_id (the group's smallest doc_id), group_size, kept and text_sha256 (of
    the normalised text, for other systems). Null texts equal empty ones. One
    row of a group is kept: that with the smallest doc_id, null ids last; where
    rows repeat that id, one of them. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "exact_dedup")
    text = normalised(F.col("text"))
    open_rows = work.keep(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"), F.lit(0).cast("long").alias("group"), F.col("text").cast("binary").alias("rest")),
        "round_0",
    )
    done, width, turn = [], first_bytes, 0
    while True:
        turn += 1
        digit = [F.col("group"), F.expr(f"substring(rest, 1, {width})").alias("digit"), (F.length("rest") <= width).alias("ended")]
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
        groups = open_rows.groupBy(*digit).agg(first.alias("first"), F.count("*").alias("group_size"))
        rest = F.when((F.col("group_size") > 1) & ~F.col("ended"), F.expr(f"substring(rest, {width + 1})"))
        split = work.keep(
            open_rows.select("doc_id", "row", "text_sha256", "rest", *digit)
            .join(groups, ["group", "digit", "ended"])
            .select("doc_id", "row", "text_sha256", F.col("first.row").alias("group"), F.col("first.doc_id").alias("keep_id"), "group_size", rest.alias("rest")),
            f"round_{turn}",
        )
        if turn == 1:
            work.drop("round_0")
        done.append(split.where(F.col("rest").isNull()))
        open_rows = split.where(F.col("rest").isNotNull()).select("doc_id", "row", "text_sha256", "group", "rest")
        if open_rows.isEmpty():
            break
        width *= GROWTH
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("group")).alias("kept"), "text_sha256")
