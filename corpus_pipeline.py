"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the columns of the documents table; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.bpe import encode_texts
from ledgerlake.llm.decontamination import without_leaks
from ledgerlake.llm.exact_dedup import without_duplicates
from ledgerlake.llm.quality import learned_scorer
from ledgerlake.llm.simhash import without_near_duplicates
from ledgerlake.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = learned_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(score("text") >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written under spark.checkpoint.dir before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
