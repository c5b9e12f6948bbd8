"""From raw documents to token ids for training a language model.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), where
``docs`` has the columns of the documents table, and works on all that the step
before kept. ``run`` applies them to ``<data_dir>/documents.parquet``, with each
step's result written to the cluster's shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm import bpe, exact_dedup, jobs, mixing, quality, simhash
from tillwatch.sources.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Rows are judged one by one."""
    model = quality.learn_quality(docs, jobs.table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each distinct text, that with the smallest doc_id."""
    found = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id", "text_sha256").alias("kept")
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    same = F.col("id").eqNullSafe(F.col("kept.doc_id")) & (F.col("digest") == F.col("kept.text_sha256"))
    return rows.join(found, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id.

    Rows are numbered first, so those without an id or with a shared one are told
    apart; a group none of whose rows has an id keeps one of them.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row"))
    rows = Workspace(spark, "near_copies").keep(numbered, "rows")
    found = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), words=4, radius=4)
    ids = rows.select("number", F.col("row.doc_id").alias("id"))
    groups = found.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of the words.

    A document taken twice gives two rows. Rows that share id, source and number of
    words give the same to the mix, so it doesn't matter which of them is taken.
    """
    number = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("size")).alias("number")
    mixed = mixing.mix(docs).select("doc_id", "source", "size", "copies", number).where("copies > 0").alias("m")
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = sized.select("row", "doc_id", "source", "size", number).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.source").eqNullSafe(F.col("m.source"))
    same &= (F.col("d.size") == F.col("m.size")) & (F.col("d.number") == F.col("m.number"))
    return rows.join(mixed, same).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row, with their number."""
    tokens = bpe.encode(docs, jobs.tokenizer_file())
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
