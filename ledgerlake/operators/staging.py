"""Staging: clean projections and header/line flattening of the raw layer.

Staged tables are lazy DataFrames over the raw entities with exact repeats
removed. The sales-document stage unions invoice lines with negated credit
memo lines, the one signed table every sales measure reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import DEFAULT_SNAPSHOT_DATE
from ..functions.frames import conform
from ..sources.raw import RawTables
from . import posting

# Canonical spellings of the customer groups.
CUSTOMER_GROUPS = ("Key Account", "Growth", "Standard", "Long Tail")

STAGED_CUSTOMER = (
    "customer_id string, customer_no string, customer_name string, customer_group string, "
    "country_code string, postal_region string, salesperson_id string, payment_terms_code string, "
    "blocked_flag boolean, created_date date"
)


def canonical_customer_group(col) -> F.Column:
    """Trim the group and, when it names a known group in any case, use that
    group's canonical spelling."""
    trimmed = F.trim(col)
    out = trimmed
    for group in reversed(CUSTOMER_GROUPS):
        out = F.when(F.lower(trimmed) == F.lit(group.lower()), F.lit(group)).otherwise(out)
    return out


def stg_customer(raw: RawTables) -> DataFrame:
    """Customers with exact repeats removed and groups in one spelling.
    Differing versions of one customer id are all kept."""
    df = raw.unique("customer_master").withColumn(
        "customer_group", canonical_customer_group(F.col("customer_group"))
    )
    return conform(df, STAGED_CUSTOMER)


STAGED_PRODUCT = (
    "product_id string, product_no string, product_name string, product_category_id string, "
    "base_unit_of_measure string, standard_sales_price decimal(18,4), standard_unit_cost decimal(18,4), "
    "preferred_supplier_id string, replenishment_lead_time_days int, discontinued_flag boolean, "
    "created_date date, category_code string, category_name string"
)


def stg_product(raw: RawTables) -> DataFrame:
    """Products with the code and name of their (leaf) category; products
    pointing at no category are left out."""
    cats = raw.unique("product_category").select("product_category_id", "category_code", "category_name")
    df = raw.unique("product").join(cats, "product_category_id")
    return conform(df, STAGED_PRODUCT)


STAGED_ORDER_LINE = (
    "sales_order_line_id string, sales_order_id string, line_no int, product_id string, "
    "warehouse_id string, ordered_quantity decimal(18,4), shipped_quantity decimal(18,4), "
    "invoiced_quantity decimal(18,4), outstanding_quantity decimal(18,4), unit_price decimal(18,4), "
    "line_discount_pct decimal(9,4), line_discount_amount decimal(18,4), net_line_amount decimal(18,4), "
    "promised_delivery_date date, line_status string, order_no string, customer_id string, "
    "order_date date, salesperson_id string, currency_code string, order_status string"
)


def stg_sales_order_line(raw: RawTables) -> DataFrame:
    """Order lines flattened with their header; lines without a header are
    left out and a NULL warehouse is kept."""
    headers = raw.unique("sales_order_header").select(
        "sales_order_id",
        "order_no",
        "customer_id",
        "order_date",
        "salesperson_id",
        "currency_code",
        F.col("status").alias("order_status"),
    )
    df = raw.unique("sales_order_line").join(headers, "sales_order_id")
    return conform(df, STAGED_ORDER_LINE)


STAGED_DOCUMENT_LINE = (
    "document_type string, document_id string, document_no string, posting_date date, "
    "customer_id string, salesperson_id string, line_no int, product_id string, warehouse_id string, "
    "quantity_signed decimal(38,4), gross_sales_signed decimal(38,4), discount_signed decimal(38,4), "
    "net_sales_signed decimal(38,4), source_order_no string, source_order_line_no int"
)


def invoice_salesperson_by_number(raw: RawTables) -> DataFrame:
    """Salesperson per invoice number (the smallest invoice id's, should a
    number ever repeat), for crediting returns to the original seller."""
    return (
        raw.unique("sales_invoice_header")
        .groupBy("invoice_no")
        .agg(F.min_by("salesperson_id", "sales_invoice_id").alias("_invoice_salesperson_id"))
    )


def stg_sales_document_line(raw: RawTables) -> DataFrame:
    """Invoice and credit memo lines as one signed table.

    Invoice lines (those with a header) keep their amounts. Credit memos
    become negative lines: quantity, gross (= net + discount), discount and
    net are negated; the salesperson is the original invoice's (NULL when
    the cited invoice does not exist); ``source_order_no`` holds the cited
    invoice number.
    """
    headers = raw.unique("sales_invoice_header").select(
        "sales_invoice_id", "invoice_no", "posting_date", "customer_id", "salesperson_id"
    )
    inv = raw.unique("sales_invoice_line").join(headers, "sales_invoice_id")
    invoices = inv.select(
        F.lit("invoice").alias("document_type"),
        F.col("sales_invoice_id").alias("document_id"),
        F.col("invoice_no").alias("document_no"),
        "posting_date",
        "customer_id",
        "salesperson_id",
        "line_no",
        "product_id",
        "warehouse_id",
        F.col("quantity").cast(M.DEC).alias("quantity_signed"),
        F.col("gross_line_amount").cast(M.DEC).alias("gross_sales_signed"),
        F.col("discount_amount").cast(M.DEC).alias("discount_signed"),
        F.col("net_line_amount").cast(M.DEC).alias("net_sales_signed"),
        "source_order_no",
        "source_order_line_no",
    )
    sellers = invoice_salesperson_by_number(raw)
    memos = raw.unique("sales_credit_memo").join(
        sellers, F.col("original_invoice_no") == F.col("invoice_no"), "left"
    )
    credits = memos.select(
        F.lit("credit_memo").alias("document_type"),
        F.col("sales_credit_memo_id").alias("document_id"),
        F.col("credit_memo_no").alias("document_no"),
        "posting_date",
        "customer_id",
        F.col("_invoice_salesperson_id").alias("salesperson_id"),
        "line_no",
        "product_id",
        "warehouse_id",
        (-F.col("return_quantity").cast(M.DEC)).alias("quantity_signed"),
        (-(F.col("net_credit_amount").cast(M.DEC) + F.col("discount_amount").cast(M.DEC))).alias("gross_sales_signed"),
        (-F.col("discount_amount").cast(M.DEC)).alias("discount_signed"),
        (-F.col("net_credit_amount").cast(M.DEC)).alias("net_sales_signed"),
        F.col("original_invoice_no").alias("source_order_no"),
        F.col("original_invoice_line_no").alias("source_order_line_no"),
    )
    return conform(invoices.unionByName(credits), STAGED_DOCUMENT_LINE)


STAGED_MOVEMENT = (
    "inventory_ledger_entry_id string, entry_no bigint, product_id string, warehouse_id string, "
    "posting_date date, entry_type string, quantity_signed decimal(18,4), remaining_quantity decimal(18,4), "
    "document_type string, document_no string, document_line_no int, source_entity_type string, "
    "source_entity_id string, transfer_pair_id string"
)


def stg_inventory_movement(raw: RawTables) -> DataFrame:
    """Ledger entries, exact repeats removed, quantity named quantity_signed."""
    df = raw.unique("inventory_ledger_entry").withColumnRenamed("quantity", "quantity_signed")
    return conform(df, STAGED_MOVEMENT)


STAGED_VALUE_MOVEMENT = (
    "value_entry_id string, value_entry_no bigint, inventory_ledger_entry_id string, posting_date date, "
    "entry_type string, cost_amount_actual decimal(18,4), sales_amount_actual decimal(18,4), "
    "discount_amount decimal(18,4), document_type string, document_no string, document_line_no int, "
    "product_id string, warehouse_id string"
)


def stg_value_movement(raw: RawTables) -> DataFrame:
    """Value entries with the product and warehouse of their ledger entry;
    value entries without a ledger entry are left out."""
    ledger = raw.unique("inventory_ledger_entry").select("inventory_ledger_entry_id", "product_id", "warehouse_id")
    df = raw.unique("value_entry").join(ledger, "inventory_ledger_entry_id")
    return conform(df, STAGED_VALUE_MOVEMENT)


def stg_inventory_balance(raw: RawTables, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """The stock balance grid at the snapshot date."""
    return posting.inventory_balance(raw, snapshot_date)


STAGED_RECEIPT_LINE = (
    "receipt_no string, line_no int, product_id string, warehouse_id string, posting_date date, "
    "quantity decimal(18,4), receipt_cost decimal(38,4), unit_cost double"
)


def stg_purchase_receipt_line(raw: RawTables) -> DataFrame:
    """Purchase receipt lines rebuilt from their ledger entries and values.

    receipt cost = the entry's value-entry costs (0 without any); unit cost
    = receipt cost / quantity, NULL for a zero quantity.
    """
    receipts = raw.unique("inventory_ledger_entry").filter(F.col("entry_type") == "purchase_receipt")
    costs = (
        raw.unique("value_entry")
        .groupBy("inventory_ledger_entry_id")
        .agg(F.sum("cost_amount_actual").alias("_cost"))
    )
    df = receipts.join(costs, "inventory_ledger_entry_id", "left").select(
        F.col("document_no").alias("receipt_no"),
        F.col("document_line_no").alias("line_no"),
        "product_id",
        "warehouse_id",
        "posting_date",
        "quantity",
        M.coalesce0(F.col("_cost")).alias("receipt_cost"),
    )
    df = df.withColumn("unit_cost", M.ratio(F.col("receipt_cost"), F.col("quantity")))
    return conform(df, STAGED_RECEIPT_LINE)


STAGED_TRANSFER_LINE = (
    "transfer_pair_id string, transfer_no string, line_no int, product_id string, posting_date date, "
    "from_warehouse_id string, to_warehouse_id string, quantity decimal(38,4), leg_count bigint"
)


def stg_warehouse_transfer_line(raw: RawTables) -> DataFrame:
    """Transfer lines rebuilt from their two ledger legs.

    Document fields come from the out leg, or from the in leg when the out
    leg is missing; the quantity is the amount shipped out (or received when
    nothing was shipped); ``leg_count`` shows pairs that are incomplete.
    """
    legs = raw.unique("inventory_ledger_entry").filter(
        F.col("entry_type").isin("transfer_out", "transfer_in") & F.col("transfer_pair_id").isNotNull()
    )
    leg = F.struct("entry_no", "document_no", "document_line_no", "product_id", "posting_date", "warehouse_id", "quantity")
    pairs = legs.groupBy("transfer_pair_id").agg(
        F.min(F.when(F.col("entry_type") == "transfer_out", leg)).alias("_out"),
        F.min(F.when(F.col("entry_type") == "transfer_in", leg)).alias("_in"),
        F.count(F.lit(1)).alias("leg_count"),
    )
    main = F.coalesce(F.col("_out"), F.col("_in"))
    df = pairs.select(
        "transfer_pair_id",
        main["document_no"].alias("transfer_no"),
        main["document_line_no"].alias("line_no"),
        main["product_id"].alias("product_id"),
        main["posting_date"].alias("posting_date"),
        F.col("_out.warehouse_id").alias("from_warehouse_id"),
        F.col("_in.warehouse_id").alias("to_warehouse_id"),
        F.when(F.col("_out").isNotNull(), -F.col("_out.quantity"))
        .otherwise(F.col("_in.quantity"))
        .alias("quantity"),
        "leg_count",
    )
    return conform(df, STAGED_TRANSFER_LINE)
