"""The corpus pipeline on documents made up for the test, with nulls, repeats and clashing columns."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    good = "The river runs past the old mill and into a quiet town number {}. People there like to read books."
    rows = [(i, good.format(i) + " More words follow here." * (i % 7), f"s{i % 3}", 1, "x") for i in range(60)]
    rows += [(100 + i, rows[i][1], "s1", 1, "x") for i in range(10)]
    rows += [(200 + i, "BUY!! NOW!! CHEAP!! " * 20 + str(i), "s2", 1, "x") for i in range(20)]
    rows += [rows[5], (300, None, None, None, None), (301, "", "s0", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, quality_score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(60)] + [(200 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality"](spark, docs, str(tmp_path))
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(200, 220))
    exact = stages["exact_copies"](spark, docs, str(tmp_path))
    assert exact.columns == docs.columns
    assert sorted(r.doc_id for r in exact.collect()) == [*range(60), *range(200, 220), 300]
    near = stages["near_copies"](spark, docs, str(tmp_path))
    assert near.columns == docs.columns and near.where("doc_id between 100 and 110").count() == 0
    mixed = stages["mix"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and mixed.count() > 0
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() > 0 and tokens.where("n_tokens * 4 <> octet_length(ids)").count() == 0
    assert os.path.isdir(tmp_path / "documents.parquet")


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    """Near copies that lack an id, or share one with another group's first, still leave one document a group."""
    stages = dict(corpus_pipeline.STAGES)
    text = "the old bridge over the river was closed for repairs on monday and nobody in the town knew when it would open again " * 8
    other = "a recipe for bread needs flour water salt and yeast and some patience while the dough rests in a warm place " * 8
    rows = [(None, f"{text} {i}", "a") for i in range(30)] + [(7, f"{other} {i}", "b") for i in range(5)] + [(3, f"{other} x", "b"), (7, "one more text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = stages["near_copies"](spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text[:5]) for r in kept.collect()) == [(0, "the o"), (3, "a rec"), (7, "one m")]
    # Rows that share id and source give to the mix by their own length.
    shared = spark.createDataFrame([(1, "word " * n, s) for s in "abc" for n in (1, 10, 100, 1000) for _ in range(40)], docs.schema)
    mixed = stages["mix"](spark, shared, str(tmp_path)).selectExpr("source", "size(split(trim(text), ' ')) AS n")
    taken = dict(mixed.groupBy("source").sum("n").collect())
    # Sources weigh 5, 2 and 1, and none gives more than twice its own 44,440 words.
    assert all(abs(taken[s] - 44_440 * part) <= 500 for s, part in {"a": 2, "b": 5 / 3, "c": 5 / 6}.items())
    for name in ("exact_copies", "near_copies", "mix", "tokens"):
        assert stages[name](spark, docs.limit(0), str(tmp_path)).count() == 0
