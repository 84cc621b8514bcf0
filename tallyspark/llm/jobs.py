"""The document and vector operators as jobs of (spark, folder of tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (byte_dedup, language_model, licenses, near_dedup, packing, phrase_dedup, pieces, quality,
                            toxicity, vector_dedup, warc)
from tallyspark.session import require_shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that one fifth of the labels is held out of."""
    return toxicity.held_out_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(read(spark, folder, "documents"), model)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return packing.pack_documents(read(spark, folder, "documents"), word_tokenizer_file())


def recurring_phrases_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    words = F.regexp_replace(F.btrim("text", F.lit(quality.SPACES)), r"[\x20\x09-\x0D]+", " ")
    return phrase_dedup.remove_recurring_phrases(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_dedup.link_near_vectors(read(spark, folder, "embeddings"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that start earlier."""
    return byte_dedup.remove_repeated_bytes(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles or more."""
    return near_dedup.link_near_duplicates(read(spark, folder, "documents"), percent=85)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, by a model that one seventh is held out of."""
    return language_model.score_language(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality.judge_quality(read(spark, folder, "documents")).drop("distance")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's WARC record as it reads back from the archives that it was written to."""
    archives = f"{require_shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    return warc.read_records(warc.write_archives(read(spark, folder, "pages"), archives), archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
