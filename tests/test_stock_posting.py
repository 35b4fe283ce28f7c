"""Posting receipts, transfers, openings and write-offs: re-posting the
lines rebuilt from the ledger gives back the ledger's own entries."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.operators import posting, staging
from ledgerlake.sources.raw import RawTables

from collections import Counter


def bag(df):
    return Counter(tuple(r) for r in df.collect())
COLS = ["entry_type", "document_type", "document_no", "document_line_no", "posting_date", "product_id",
        "warehouse_id", "quantity", "remaining_quantity", "transfer_pair_id"]


def _ledger(raw, types):
    return raw.unique("inventory_ledger_entry").filter(F.col("entry_type").isin(*types))


def test_receipts_round_trip(spark):
    raw = RawTables.read_parquet(spark, data_dir("sf0.01"))
    reposted = posting.post_purchase_receipts(staging.stg_purchase_receipt_line(raw))
    original = _ledger(raw, ["purchase_receipt"])
    assert bag(reposted.select(*COLS)) == bag(original.select(*COLS))
    costs = raw.unique("value_entry").groupBy("inventory_ledger_entry_id").agg(F.sum("cost_amount_actual").alias("c"))
    want = original.join(costs, "inventory_ledger_entry_id", "left").select(
        "document_no", "document_line_no", F.coalesce(F.col("c"), F.lit(0)).cast("decimal(38,4)").alias("c")
    )
    got = reposted.select("document_no", "document_line_no", F.col("cost_amount_actual").alias("c"))
    assert bag(want) == bag(got)


def test_complete_transfers_round_trip(spark):
    raw = RawTables.read_parquet(spark, data_dir("sf0.01"))
    lines = staging.stg_warehouse_transfer_line(raw).filter(
        (F.col("leg_count") == 2) & F.col("from_warehouse_id").isNotNull() & F.col("to_warehouse_id").isNotNull()
    )
    reposted = posting.post_transfers(lines).select(*COLS)
    original = _ledger(raw, ["transfer_out", "transfer_in"]).join(lines.select("transfer_pair_id"), "transfer_pair_id", "left_semi")
    # Pairs whose legs do not net to zero are not complete transfers.
    balanced = original.groupBy("transfer_pair_id").agg(F.sum("quantity").alias("q")).filter("q = 0").select("transfer_pair_id")
    a = reposted.join(balanced, "transfer_pair_id", "left_semi").select(*COLS)
    b = original.join(balanced, "transfer_pair_id", "left_semi").select(*COLS)
    got, want = bag(a), bag(b)
    assert sum(got.values()) > 0 and got == want


def test_openings_and_write_offs(spark):
    # Made-up opening and write-off lines.
    openings = spark.createDataFrame(
        [("P1", "W1", dt.date(2023, 9, 1), D("5"), D("2.5"), "OB-1"), ("P2", "W1", dt.date(2023, 9, 1), D("0"), D("1"), "OB-2")],
        "product_id string, warehouse_id string, posting_date date, quantity decimal(18,4), unit_cost decimal(18,4), document_no string",
    )
    rows = posting.post_opening_balances(openings).collect()
    assert len(rows) == 1 and rows[0]["quantity"] == 5 and rows[0]["cost_amount_actual"] == D("12.5")
    adj = spark.createDataFrame(
        [("ADJ-1", 10000, "P1", "W1", dt.date(2026, 1, 1), D("2"), D("2.5"))],
        "document_no string, line_no int, product_id string, warehouse_id string, posting_date date, quantity decimal(18,4), unit_cost decimal(18,4)",
    )
    w = posting.post_negative_adjustments(adj).collect()[0]
    assert w["quantity"] == -2 and w["remaining_quantity"] == 0 and w["cost_amount_actual"] == D("-5")
