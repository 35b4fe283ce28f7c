"""The inventory ledger as the documents post it, and what the stored ledger
posts differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.frames import conform, union_all
from ..functions.keys import dense_index
from ..sources.raw import RawTables
from .facts import lookup
from .posting import sales_movements

POSTED_LEDGER = (
    "entry_type string, source_entity_id string, document_type string, document_no string, document_line_no int, "
    "posting_date date, product_id string, warehouse_id string, quantity decimal(18,4), remaining_quantity decimal(18,4), "
    "transfer_pair_id string, cost_amount_actual decimal(38,4), sales_amount_actual decimal(38,4), discount_amount decimal(38,4)"
)


def _moves(lines: DataFrame, source_id: str, document_type: Column, document_no: str, *extra: Column) -> DataFrame:
    return lines.select(
        F.col(source_id).alias("source_entity_id"),
        document_type.alias("document_type"),
        F.col(document_no).alias("document_no"),
        F.col("line_no").alias("document_line_no"),
        "posting_date",
        "product_id",
        *extra,
    )


def post_ledger(raw: RawTables) -> DataFrame:
    """Post openings, receipts, invoices, credit memos, transfers and
    adjustments as ledger entries with their cost, sales and discount.

    ``raw`` holds the stock documents beside the sales documents. Receipts
    are valued at their own cost, everything else at standard cost, signed
    like the value that moves. Lines without a header, lines of unknown
    products, adjustments of 0 and negative openings post nothing.
    """
    sales = sales_movements(raw).withColumns(
        {
            "_valued_quantity": F.when(F.col("entry_type") == "sale", F.col("_valued_quantity")).otherwise(-F.col("_valued_quantity")),
            "_unit_cost": F.lit(None).cast("decimal(18,4)"),
            "transfer_pair_id": F.lit(None).cast("string"),
        }
    ).drop("remaining_quantity")
    headers = raw.unique("purchase_receipt_header").select("purchase_receipt_id", "receipt_no", "warehouse_id", "posting_date")
    receipts = _moves(
        raw.unique("purchase_receipt_line").join(headers, "purchase_receipt_id"),
        "purchase_receipt_line_id", F.lit("purchase_receipt"), "receipt_no",
        F.lit("purchase_receipt").alias("entry_type"), F.col("warehouse_id"), F.col("quantity"), F.col("unit_cost").alias("_unit_cost"),
    )
    leg = lambda kind, place, quantity: F.struct(F.lit(kind).alias("entry_type"), F.col(place).alias("warehouse_id"), quantity.alias("quantity"))
    both = F.array(leg("transfer_out", "from_warehouse_id", -F.col("quantity")), leg("transfer_in", "to_warehouse_id", F.col("quantity")))
    transfers = _moves(
        raw.unique("warehouse_transfer_line"), "transfer_line_id", F.lit("warehouse_transfer"), "transfer_no",
        F.col("transfer_line_id").alias("transfer_pair_id"), F.inline(both),
    )
    counted = raw.unique("stock_adjustment").filter((F.col("quantity") > 0) | ((F.col("quantity") < 0) & (F.col("document_type") != "opening_balance")))
    adjustments = _moves(
        counted, "stock_adjustment_id", F.col("document_type"), "document_no",
        F.when(F.col("quantity") > 0, "positive_adjustment").otherwise("negative_adjustment").alias("entry_type"), F.col("warehouse_id"), F.col("quantity"),
    )
    moves = sales
    for part in (receipts, transfers, adjustments):
        moves = moves.unionByName(part, allowMissingColumns=True)
    products = raw.unique("product").select("product_id", "standard_unit_cost")
    valued = F.coalesce("_valued_quantity", "quantity")
    out = moves.join(lookup(products), "product_id").withColumns(
        {
            "remaining_quantity": F.greatest(F.col("quantity"), M.zero()),
            "cost_amount_actual": M.money_times(valued, F.coalesce("_unit_cost", "standard_unit_cost")),
            "sales_amount_actual": M.coalesce0(F.col("_sales_amount")),
            "discount_amount": M.coalesce0(F.col("_discount_amount")),
        }
    )
    return conform(out, POSTED_LEDGER)


def numbered_entries(posted: DataFrame) -> DataFrame:
    """Posted entries with entry numbers from 1 by posting date and document,
    and ids made from them."""
    order = ["posting_date", "document_type", "document_no", "document_line_no", "entry_type", "source_entity_id"]
    number = F.lpad(F.col("entry_no").cast("string"), 12, "0")
    return dense_index(posted, order, "entry_no").withColumns(
        {"inventory_ledger_entry_id": F.concat(F.lit("ILE-"), number), "value_entry_id": F.concat(F.lit("VE-"), number)}
    )


LEDGER_FAULTS = (
    "document_type string, document_no string, document_line_no int, entry_type string, issue string, "
    "expected_entries bigint, posted_entries bigint, expected_quantity decimal(38,4), posted_quantity decimal(38,4), "
    "expected_cost decimal(38,4), posted_cost decimal(38,4)"
)


def audit_ledger(raw: RawTables) -> DataFrame:
    """Document lines whose entries in the stored ledger differ from what the
    documents post: entries missing, unexpected or doubled, and wrong
    quantities or costs. Lines that agree are left out."""
    line = ["document_type", "document_no", "document_line_no", "entry_type"]
    costs = raw.unique("value_entry").groupBy("inventory_ledger_entry_id").agg(F.sum("cost_amount_actual").alias("cost"))
    stored = raw.unique("inventory_ledger_entry").join(costs, "inventory_ledger_entry_id", "left")
    sides = {"expected": post_ledger(raw).withColumn("cost", F.col("cost_amount_actual")), "posted": stored}
    own = lambda side, column: F.when(F.col("_side") == side, F.col(column))
    rows = union_all([df.select(*line, "quantity", F.col("cost").cast(M.DEC).alias("cost"), F.lit(side).alias("_side")) for side, df in sides.items()])
    totals = rows.groupBy(*line).agg(
        *[F.count_if(F.col("_side") == side).alias(f"{side}_entries") for side in sides],
        *[M.sum0(own(side, "quantity")).alias(f"{side}_quantity") for side in sides],
        *[M.sum0(own(side, "cost")).alias(f"{side}_cost") for side in sides],
    )
    apart = lambda what: F.abs(F.col(f"expected_{what}") - F.col(f"posted_{what}"))
    issue = (
        F.when(F.col("posted_entries") == 0, "not_posted")
        .when(F.col("expected_entries") == 0, "no_document")
        .when(F.col("expected_entries") != F.col("posted_entries"), "entry_count")
        .when(apart("quantity") > 0.000001, "quantity")
        .when(apart("cost") > 0.02, "cost")
    )
    return conform(totals.withColumn("issue", issue).filter("issue is not null"), LEDGER_FAULTS)
