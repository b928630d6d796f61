"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before it
kept.  All stages but the last return the columns of ``documents``, others that
``docs`` has included, whatever they are called.  Every stage takes null ids,
languages and sources, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import queries
from cohortlens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are not written in a language, null and empty texts included."""
    return queries.keep_known_languages(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops toxic documents; without labels nothing counts as toxic."""
    return queries.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest id.
    Texts without words are copies of each other."""
    return queries.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps what fits the target weights, each document once at most.  Documents
    without a language or source are groups of their own."""
    return queries.mix_documents(docs, budget_share=0.8, max_epochs=1, epoch_col="_epoch").drop("_epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens, one row per piece.  A
    null text is its end token only."""
    pieces = queries.pack(docs, queries.tokenizer_path(), sequence_tokens=2048, end_id=1)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [("language", keep_known_languages), ("toxicity", drop_toxic), ("near copies", drop_near_copies),
          ("mix", mix_to_weights), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written out before
    the next stage reads it, so a failure repeats one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
