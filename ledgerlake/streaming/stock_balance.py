"""Incremental stock balance from arriving inventory ledger files.

The batch job ``inventory_balance`` recomputes on hand from the whole
ledger. When ledger exports arrive as new files, this Structured Streaming
job applies each micro-batch instead:

1. exact repeats are removed within the batch and against every entry
   already applied (an anti join on the entry id with the applied-id table);
2. the new entries are summed per (product, warehouse) - a partial
   aggregation, so a hot product does not skew the shuffle;
3. the sums are added to the previous balance version with a full outer
   join, and the result is written as a new version.

Each micro-batch writes into folders named after its batch id and switches
a small pointer file last, so a batch that is replayed after a failure
rewrites the same folders and the published balance never mixes versions.
Late, back-dated entries are applied like any other: nothing is dropped by
a watermark, because stock must count every movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import money as M
from ..sources import files, schemas

POINTER = "CURRENT"


def _read_pointer(spark: SparkSession, state_dir: str) -> int | None:
    text = files.read_text(spark, f"{state_dir}/{POINTER}")
    return int(text) if text else None


def current_balance(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest published on-hand balance, or None before the first batch."""
    version = _read_pointer(spark, state_dir)
    if version is None:
        return None
    return spark.read.parquet(f"{state_dir}/balance/batch={version}")


def apply_ledger_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one micro-batch of ledger entries to the balance (foreachBatch)."""
    spark = batch.sparkSession
    published = _read_pointer(spark, state_dir)
    if published is not None and batch_id <= published:
        return
    entries = batch.dropDuplicates(["inventory_ledger_entry_id"])
    applied_path = f"{state_dir}/applied"
    if published is not None and files.exists(spark, applied_path):
        applied = spark.read.parquet(applied_path).filter(F.col("batch") <= published).select("inventory_ledger_entry_id")
        entries = entries.join(applied, "inventory_ledger_entry_id", "left_anti")
    entries.select("inventory_ledger_entry_id").write.mode("overwrite").parquet(f"{applied_path}/batch={batch_id}")
    new_ids = spark.read.parquet(f"{applied_path}/batch={batch_id}")
    delta = (
        entries.join(new_ids, "inventory_ledger_entry_id", "left_semi")
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity").alias("_delta"))
    )
    previous = current_balance(spark, state_dir)
    if previous is None:
        merged = delta.select("product_id", "warehouse_id", F.col("_delta").cast(M.DEC).alias("on_hand_quantity"))
    else:
        merged = previous.join(
            delta,
            previous["product_id"].eqNullSafe(delta["product_id"]) & previous["warehouse_id"].eqNullSafe(delta["warehouse_id"]),
            "full",
        ).select(
            F.coalesce(previous["product_id"], delta["product_id"]).alias("product_id"),
            F.coalesce(previous["warehouse_id"], delta["warehouse_id"]).alias("warehouse_id"),
            (M.coalesce0(previous["on_hand_quantity"]) + M.coalesce0(delta["_delta"])).cast(M.DEC).alias("on_hand_quantity"),
        )
    merged.write.mode("overwrite").parquet(f"{state_dir}/balance/batch={batch_id}")
    files.write_text(spark, f"{state_dir}/{POINTER}", str(batch_id))


def start_stock_balance_stream(
    spark: SparkSession,
    ledger_dir: str,
    state_dir: str,
    checkpoint_location: str,
    files_per_batch: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet ledger files from ``ledger_dir`` into the balance kept
    under ``state_dir``. With ``available_now`` the query processes what is
    there and stops; otherwise it keeps polling for new files."""
    source = (
        spark.readStream.schema(schemas.reading_schema("inventory_ledger_entry"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(ledger_dir)
    )
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: apply_ledger_batch(df, batch_id, state_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
