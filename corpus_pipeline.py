"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables) over all that the one
before it kept. All but the last return the columns of `documents`; the last says
where every token of the remaining text stands. run() applies them in turn
and keeps each stage's rows as a table in the shared folder of the session.

A null text counts as empty. Quality rules drop empty and very short texts. Rows without a doc_id are judged
for toxicity alone and pass the next three stages as they are; where rows share a doc_id, the quality
rules drop all of them if one fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import jobs, near_dedup, packing, phrase_dedup, quality, toxicity
from tallyspark.session import require_shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the table `labels`."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, jobs.read(spark, folder, "labels")))


def without_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule or are outliers of their language and source."""
    poor = quality.judge_quality(docs).where("not kept").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_dedup.link_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_recurring_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; every document stays."""
    cut = phrase_dedup.remove_recurring_phrases(docs).withColumn("length", F.length("text").cast("long"))
    return cut.select(*(F.col(c) if c in ("doc_id", "text") else F.col("length").alias(c) if c == "n_chars"
                        else F.col(f"rest.`{c}`") for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, jobs.word_tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_low_quality),
    ("near duplicates", without_near_duplicates),
    ("recurring passages", without_recurring_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = jobs.read(spark, folder, "documents")
    tables = f"{require_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{tables}/{k}")
        docs = spark.read.parquet(f"{tables}/{k}")
    return docs
