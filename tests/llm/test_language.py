"""Language identification: accuracy on texts held out, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from carecascade.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def made_up_texts(spark, count: int):
    """Random words over two alphabets, made up for the test."""
    draw, rows = np.random.default_rng(1), []
    for i in range(count):
        letters = ["abcdeth", "ßäöuvwk"][i % 2]
        words = ["".join(draw.choice(list(letters), 5)) for _ in range(1 + i * 37 % 300)]
        rows.append((i, " ".join(words), ["en", "de"][i % 2], "x"))
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id")
    right = got.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert got.count() == docs.count()


def test_odd_texts(spark):
    model = language.train(made_up_texts(spark, 80))
    rows = [(1, None, "en", "x"), (2, "", "en", "x"), (3, "12 .. ٣ !", None, "x"), (4, "ßäöu " * 50_000, None, "x"),
            (5, "TETHA BED", None, "x"), (5, "TETHA BED", None, "x")]
    got = language.identify(spark.createDataFrame(rows, SCHEMA), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "de", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_nothing_is_recognised(spark):
    docs = made_up_texts(spark, 4).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(docs, language.train(docs)).collect()} == {"und"}
