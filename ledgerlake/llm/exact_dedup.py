"""Exact de-duplication by merging sorted runs of text digests in a tree.

Every input partition first reduces its own rows to one run: a row per
distinct digest with the smallest identifier and the number of rows. Runs of
``fan_in`` neighbouring partitions then merge, level by level, until one run
per digest is left, and the winners travel back down the same tree. No merge
sees more than ``fan_in`` rows of one digest, so a text that makes up a third
of the corpus loads no task more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import checkpointed, identified

#: Digest, and an independent hash and length that verify it at every merge.
DIGEST = ["digest", "check_hash", "check_length"]


def normalised(text: F.Column) -> F.Column:
    """Each run of blanks becomes one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_columns(text: F.Column) -> list[F.Column]:
    plain = normalised(text)
    return [F.unhex(F.sha2(plain, 256)).alias("digest"), F.xxhash64(plain).alias("check_hash"), F.length(plain).alias("check_length")]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Mark which row stays of each group of equal texts.

    Texts are equal when they are identical after replacing each run of blanks
    by one space; null counts as empty. The smallest id stays (an id that is
    null only if no other is there). Rows that repeat both id and text are all
    returned, and one of them is kept. Columns: doc_id, keep_id, group_size,
    kept, text_sha256.
    """
    rows = checkpointed(
        identified(docs, id_col, text_col).select(
            "doc_id", *digest_columns(F.col("text")), F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")
        )
    )
    widest = rows.agg(F.max("run")).first()[0] or 0
    winner = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = [rows.groupBy("run", *DIGEST).agg(F.min(winner).alias("keep"), F.count("*").alias("group_size"))]
    while widest:
        up = (F.col("run") / fan_in).cast("int").alias("run")
        runs.append(runs[-1].groupBy(up, *DIGEST).agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size")))
        widest //= fan_in
    known = runs.pop().filter("group_size > 1")
    while runs:
        below = runs.pop().select(F.col("run").alias("below"), (F.col("run") / fan_in).cast("int").alias("run"), *DIGEST)
        known = below.join(known, ["run", *DIGEST]).drop("run").withColumnRenamed("below", "run")
    return rows.join(known, ["run", *DIGEST], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias("__id"), F.unhex("text_sha256").alias("__digest")
    )
    tagged = docs.withColumns({"__id": F.col(id_col), "__digest": F.unhex(F.sha2(normalised(F.col(text_col)), 256))})
    same = tagged["__id"].eqNullSafe(kept["__id"]) & (tagged["__digest"] == kept["__digest"])
    return tagged.join(kept, same, "left_semi").dropDuplicates(["__id", "__digest"]).drop("__id", "__digest")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, for all documents."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
