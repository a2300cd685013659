"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return
documents with their columns, whatever further ones there are and however they are named. An empty
table gives empty results. ``run`` writes every stage's result to the shared folder and
reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from bahi.llm import exact_dedup, language, mixing, near_dedup, packing
from bahi.session import shared_dir


def _short_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand at a time: Spark's usual ten thousand are a large buffer in every task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; a null text and one without letters have none."""
    _short_batches(spark)
    return language.with_known_language(docs, language.learn_dictionaries(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, told apart by id and text, so repeated ids do no harm."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates. A document without id is never dropped."""
    _short_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and documents of smaller sources up to a quarter of them twice."""
    return mixing.mix_sources(docs, repetitions=1.25, names=("__pass", "__order")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in windows of 2048."""
    _short_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = f"{shared_dir(spark)}/bahi/pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
