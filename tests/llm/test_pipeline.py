"""The corpus stages one after the other, on small rows and on a data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        if name in ("language identification", "line deduplication"):
            assert docs.count() >= 0.8 * before, name
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} <= set(texts)
    assert docs.filter("n_tokens > 0 and round_trip").count() == docs.count() > 0


def test_wrong_language_labels_are_put_right(spark, data_dir):
    """Every twentieth label is deliberately made wrong for the test."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("length(text) > 200")
    right = {r.doc_id: r.lang for r in docs.collect()}
    wrong = docs.withColumn("lang", F.when(F.col("doc_id") % 20 == 0, F.when(F.col("lang") == "en", "fr").otherwise("en"))
                            .otherwise(F.col("lang")))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, wrong, "").collect()}
    changed = [i for i in right if i % 20 == 0]
    assert len(changed) > 20 and sum(got[i] == right[i] for i in changed) >= 0.9 * len(changed)


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_odd_documents(spark, tmp_path):
    """Made-up rows with nulls in every column, repeated rows and texts without words."""
    text = "plain words that make a text " * 20
    rows = [(1, text, "en", "a", 5), (1, text, "en", "a", 5), (2, None, None, None, None), (3, "", "en", None, 0),
            (4, text + "more", None, None, None), (None, "another text of some words", "en", "b", 3), (5, "... 1", "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids <= {1, 4, None} and ids
