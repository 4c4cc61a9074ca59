"""The training-data operators bound to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and covers its whole table.  The folder with
the tokenizer files comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import (
    backoff_lm,
    hilbert_shards,
    lattice_dedup,
    line_quality,
    mixing,
    order_minhash,
    pii,
    resampling,
    source_divergence,
    token_store,
    toxicity,
    warc,
    word_bpe,
)
from lapsewise.llm.texts import read_documents
from lapsewise.session import scratch_path


def _spec(name: str) -> str:
    return word_bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_quality.measure(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus predicts each document."""
    return backoff_lm.score(read_documents(spark, data_dir))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along a curve through source, language and length."""
    docs = read_documents(spark, data_dir)
    placed = hilbert_shards.assign_shards(docs, hilbert_shards.document_dims(docs), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_place")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_digest(read_documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, and returns what the files hold for each document."""
    path = scratch_path(spark, "token-store")
    token_store.write_store(read_documents(spark, data_dir), path, _spec("byte_bpe_50k.json"))
    return token_store.store_index(spark, path)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return order_minhash.near_duplicates(read_documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors of the same label."""
    return lattice_dedup.near_duplicates(read_documents(spark, data_dir, "embeddings"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return word_bpe.token_digest(word_bpe.encode_documents(read_documents(spark, data_dir), _spec("word_bpe_49k.json")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading order of all documents that keeps each source at its target weight."""
    return mixing.mix_sources(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by models trained on the labelled ones."""
    docs = read_documents(spark, data_dir)
    return toxicity.score(docs, toxicity.train(docs, read_documents(spark, data_dir, "labels")))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives, and returns what the archives hold for each page."""
    path = scratch_path(spark, "web-archive")
    warc.write_archives(read_documents(spark, data_dir, "pages"), path)
    found = warc.read_archives(spark, path, payloads=False).filter("problem IS NULL")
    number = lambda c: warc.page_id(c).cast("long")
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence.audit(read_documents(spark, data_dir))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents drawn for their likeness to the benchmark texts."""
    return resampling.resample(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
