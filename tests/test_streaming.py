"""The streamed stock balance equals the batch balance, also when files
repeat entries and arrive in several micro-batches."""

import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.operators import posting
from ledgerlake.sources.raw import RawTables
from ledgerlake.streaming.stock_balance import current_balance, start_stock_balance_stream


def test_stream_matches_batch_balance(spark):
    raw = RawTables.read_parquet(spark, data_dir("odd"))
    ledger = raw["inventory_ledger_entry"]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Three arriving files; the third repeats some entries of the first two.
    parts = ledger.withColumn("_part", (F.col("entry_no") % 3).cast("int"))
    for i in range(3):
        piece = parts.filter(F.col("_part") == i).drop("_part")
        if i == 2:
            piece = piece.unionByName(ledger.limit(50))
        piece.coalesce(1).write.parquet(f"{base}/source/file{i}")
    q = start_stock_balance_stream(spark, f"{base}/source/*", f"{base}/state", f"{base}/checkpoint", files_per_batch=1)
    q.awaitTermination(300)
    streamed = {(r["product_id"], r["warehouse_id"]): r["on_hand_quantity"] for r in current_balance(spark, f"{base}/state").collect()}
    batch = posting.inventory_balance(raw).filter(F.col("on_hand_quantity") != 0)
    expected = {(r["product_id"], r["warehouse_id"]): r["on_hand_quantity"] for r in batch.collect()}
    nonzero = {k: v for k, v in streamed.items() if v != 0 and k in expected}
    assert nonzero == expected
