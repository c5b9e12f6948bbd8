"""Jobs over whole tables of a corpus folder: documents, labels, pages, embeddings and benchmark.

Each takes (spark, data_dir), reads ``<table>.parquet`` there and returns a
DataFrame with one row per document or page, or per neighbour found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    alignment,
    bpe,
    exact_dedup,
    html_extract,
    mixing,
    phrase_index,
    posting_lists,
    quality,
    ranked_search,
    secret_scan,
    simhash,
    url_filter,
    warc,
)
from tillwatch.sources.storage import run_folder

#: Sites decided by hand, with all their subdomains.
BLOCKED_SITES = ("net/", "example.com/de/")
ALLOWED_SITES = ("example.net/en/", "org/fr/")

#: Score from which a text counts as good.
GOOD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file, by default the lower-casing word tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address, joined words split as the documents use them."""
    model = url_filter.default_model(url_filter.word_frequencies(table(spark, data_dir, "documents")))
    return url_filter.judge_addresses(table(spark, data_dir, "pages"), BLOCKED_SITES, ALLOWED_SITES, model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract_text(table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of 1.5 times the corpus, sources weighing 5, 2, 1 in turn."""
    return mixing.mix(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    tokenizer = tokenizer_file()
    decoded = bpe.decode(bpe.encode(table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document as ``kind:start:end``, with counts and a digest of those found by pattern."""
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return posting_lists.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a classifier trained on the documents not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.learn_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same shingles of four words."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words=4, radius=4)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    manifest = warc.write_archives(table(spark, data_dir, "pages"), run_folder(spark, "archives"))
    return warc.read_archives(spark, manifest, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    return alignment.align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that a benchmark item holds too."""
    found = phrase_index.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)
