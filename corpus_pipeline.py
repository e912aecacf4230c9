"""Turns raw documents into token ids for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.  All
but the last return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rillflow.llm import bpe_words, decontamination, kneser_ney, secrets, simhash
from rillflow.llm.tables import shared_folder
from rillflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model of trusted text finds too surprising."""
    judged = kneser_ney.judge(docs, kneser_ney.trusted_documents(spark, tables_dir))
    return judged.where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, decontamination.benchmark_items(spark, tables_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return secrets.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces each text by its token ids."""
    return bpe_words.encode(docs, bpe_words.tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_test_items),
    ("secret scan", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
