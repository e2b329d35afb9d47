"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes what the one before kept, and is written as Parquet before the
next begins, so a failed run can be seen stage by stage.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm import bpe, language, lines, mixing, simhash
from carecascade.llm.tables import WORD, read_table
from carecascade.session import output_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with the language its text is in, whatever label it came with.

    The network learns from the labels of all documents, so single wrong ones are
    put right.  Documents without text or without any letter are dropped, and all
    are if none has a label to learn from.
    """
    found = language.identify(docs, language.train(docs)).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line runs that earlier documents have already; a document that loses all its text goes."""
    shorter = lines.without_repeated_runs(docs)
    return shorter.filter((F.size("deleted_lines") == 0) | F.col("text").rlike(WORD)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that the sources have their target weights."""
    return mixing.drawn_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    vocabulary = bpe.default_vocabulary()
    both = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return both.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``, each written to a folder of this run and read again."""
    docs, out = read_table(spark, folder, "documents"), f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
