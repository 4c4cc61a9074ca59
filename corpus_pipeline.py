"""From raw documents to tokens: clean, drop near duplicates, mask personal data, mix sources, encode.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import line_quality, mixing, order_minhash, pii, word_bpe
from lapsewise.llm.texts import read_documents
from lapsewise.session import scratch_path


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes failing lines, and the documents that the quality rules reject."""
    return line_quality.filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return pii.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the documents in an order that keeps sources at their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes each document; ``decoded`` is the text that its ids stand for."""
    return word_bpe.encode_documents(docs, word_bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("personal data", mask_personal_data),
    ("source mix", mix),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; intermediate results go to the shared checkpoint folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
