"""Stages that turn raw documents into training sequences."""

from __future__ import annotations

import corpus_pipeline
from adtally.llm import quality


def test_one_document_of_each_group_stays(spark):
    given = [(1, "a b c"), (5, "a b c"), (5, "x y z"), (7, "x y z"), (None, "p q r"), (None, "p q r"), (9, "k l m"), (9, "k l m"), (None, "a b c")]
    docs = spark.createDataFrame([(*row, 5) for row in given], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a b c", 1), ("k l m", 9), ("p q r", None), ("x y z", 5)]


def test_labels_of_the_documents_at_hand_are_used(spark, tmp_path):
    docs = spark.createDataFrame([(n, f"text {n}", 6) for n in range(4)], "doc_id long, text string, n_chars long")
    labels = spark.range(2000).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    assert quality.fit_quality(docs, labels, fit_rows=4).fitted
    labels.where("doc_id > 10").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 4


def test_a_column_named_like_the_score_is_kept(spark, tmp_path):
    docs = spark.createDataFrame([(n, f"good text {n}", 11, f"own {n}") for n in range(8)], "doc_id long, text string, n_chars long, quality_score string")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema and kept.count() > 0 and all(r.quality_score == f"own {r.doc_id}" for r in kept.collect())
