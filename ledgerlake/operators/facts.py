"""Star-schema facts: sales lines, order lines, stock movements, stock snapshot.

Each fact resolves natural keys to the dimensions' surrogate keys with inner
joins, so rows that do not resolve (a credit citing an unknown invoice has
no salesperson; an order line without a warehouse) are left out; the row
count and control-total checks expose them.

The dimensions are small next to the facts. One of up to ``LOOKUP_ROWS`` rows is
broadcast, so that the wide fact rows are not shuffled once more for each
dimension and a customer or product that carries a large share of all lines
causes no skew. For larger ones Spark decides (AQE), with skewed partitions split.

Each builder writes its sorted rows to ``sorted_dir`` to number them; the
folder is no longer needed once the returned fact is written elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import date_key
from ..functions.frames import conform, union_all
from ..functions.keys import dense_index


#: Rows up to which a dimension is broadcast to resolve keys: about 50 MB of names and keys.
LOOKUP_ROWS = 1_000_000


def lookup(dimension: DataFrame) -> DataFrame:
    """The written ``dimension`` for joins that resolve its keys, broadcast unless it is large."""
    return F.broadcast(dimension) if dimension.count() <= LOOKUP_ROWS else dimension


def _dim(df: DataFrame, natural: str, key: str, *extra: str) -> DataFrame:
    return df.select(F.col(natural).alias(f"_{natural}"), key, *extra)


def _numbered(rows: DataFrame, schema: str, order_by: list[str], sorted_dir: str | None) -> DataFrame:
    """``rows`` as the fact ``schema`` declares, with its first column numbered in ``order_by`` order."""
    key, *columns = [c.split()[0] for c in schema.split(", ")]
    needed = rows.select(*dict.fromkeys([*columns, *order_by]))
    return conform(dense_index(needed, order_by, key, folder=sorted_dir), schema)


def sales_cogs(value_entries: DataFrame) -> DataFrame:
    """Cost of goods sold per sales document line, from value entries.

    Invoice values are filed under 'sales_invoice', credit values under
    'sales_credit_memo'; both are summed per (document, line), so a line
    with two value entries counts both.
    """
    typed = value_entries.filter(F.col("document_type").isin("sales_invoice", "sales_credit_memo"))
    return (
        typed.withColumn(
            "_doc_type",
            F.when(F.col("document_type") == "sales_invoice", F.lit("invoice")).otherwise(F.lit("credit_memo")),
        )
        .groupBy("_doc_type", "document_no", "document_line_no")
        .agg(F.sum("cost_amount_actual").alias("_cogs"))
    )


FACT_SALES = (
    "sales_fact_key bigint, date_key int, customer_key bigint, product_key bigint, warehouse_key bigint, "
    "salesperson_key bigint, source_document_type string, source_document_id string, "
    "source_document_no string, source_line_no int, quantity_signed decimal(38,4), "
    "gross_sales_signed decimal(38,4), discount_signed decimal(38,4), net_sales_signed decimal(38,4), "
    "cogs_signed decimal(38,4)"
)


def fact_sales(
    doc_lines: DataFrame,
    value_entries: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    dim_salesperson: DataFrame,
    sorted_dir: str | None = None,
) -> DataFrame:
    """One signed row per invoice or credit memo line that resolves in all
    five dimensions, with its cost of goods sold (0 when no value entry)."""
    cogs = sales_cogs(value_entries)
    lines = doc_lines.join(
        cogs,
        (doc_lines["document_type"] == cogs["_doc_type"])
        & (doc_lines["document_no"] == cogs["document_no"])
        & (doc_lines["line_no"] == cogs["document_line_no"]),
        "left",
    ).select(doc_lines["*"], M.coalesce0(F.col("_cogs")).alias("cogs_signed"))
    f = (
        lines.join(_dim(dim_date, "full_date", "date_key"), F.col("posting_date") == F.col("_full_date"))
        .join(_dim(dim_customer, "customer_id", "customer_key"), F.col("customer_id") == F.col("_customer_id"))
        .join(_dim(dim_product, "product_id", "product_key"), F.col("product_id") == F.col("_product_id"))
        .join(_dim(dim_warehouse, "warehouse_id", "warehouse_key"), F.col("warehouse_id") == F.col("_warehouse_id"))
        .join(
            _dim(dim_salesperson, "salesperson_id", "salesperson_key"),
            F.col("salesperson_id") == F.col("_salesperson_id"),
        )
    )
    f = f.select(
        "posting_date",
        "date_key",
        "customer_key",
        "product_key",
        "warehouse_key",
        "salesperson_key",
        F.col("document_type").alias("source_document_type"),
        F.col("document_id").alias("source_document_id"),
        F.col("document_no").alias("source_document_no"),
        F.col("line_no").alias("source_line_no"),
        "quantity_signed",
        "gross_sales_signed",
        "discount_signed",
        "net_sales_signed",
        "cogs_signed",
    )
    order = ["posting_date", "source_document_no", "source_line_no", "source_document_type", "source_document_id"]
    return _numbered(f, FACT_SALES, order, sorted_dir)


FACT_SALES_ORDER = (
    "sales_order_fact_key bigint, order_date_key int, promised_delivery_date_key int, customer_key bigint, "
    "product_key bigint, warehouse_key bigint, salesperson_key bigint, sales_order_id string, "
    "order_no string, sales_order_line_id string, line_no int, order_status string, line_status string, "
    "ordered_quantity decimal(18,4), shipped_quantity decimal(18,4), invoiced_quantity decimal(18,4), "
    "outstanding_quantity decimal(18,4), net_order_amount decimal(18,4)"
)


def fact_sales_order(
    order_lines: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    dim_salesperson: DataFrame,
    sorted_dir: str | None = None,
) -> DataFrame:
    """One row per order line, keyed by order date and promised date (the
    calendar plays both roles) and the four other dimensions."""
    od = dim_date.select(F.col("full_date").alias("_od"), F.col("date_key").alias("order_date_key"))
    pd_ = dim_date.select(F.col("full_date").alias("_pd"), F.col("date_key").alias("promised_delivery_date_key"))
    f = (
        order_lines.join(od, F.col("order_date") == F.col("_od"))
        .join(pd_, F.col("promised_delivery_date") == F.col("_pd"))
        .join(_dim(dim_customer, "customer_id", "customer_key"), F.col("customer_id") == F.col("_customer_id"))
        .join(_dim(dim_product, "product_id", "product_key"), F.col("product_id") == F.col("_product_id"))
        .join(_dim(dim_warehouse, "warehouse_id", "warehouse_key"), F.col("warehouse_id") == F.col("_warehouse_id"))
        .join(
            _dim(dim_salesperson, "salesperson_id", "salesperson_key"),
            F.col("salesperson_id") == F.col("_salesperson_id"),
        )
        .withColumn("net_order_amount", F.col("net_line_amount"))
    )
    return _numbered(f, FACT_SALES_ORDER, ["order_date", "order_no", "line_no", "sales_order_line_id"], sorted_dir)


FACT_INVENTORY_MOVEMENT = (
    "inventory_movement_fact_key bigint, date_key int, product_key bigint, warehouse_key bigint, "
    "inventory_ledger_entry_id string, entry_no bigint, entry_type string, document_type string, "
    "document_no string, document_line_no int, source_entity_type string, source_entity_id string, "
    "transfer_pair_id string, quantity_signed decimal(18,4), actual_cost_amount decimal(38,4), "
    "inventory_value_movement_signed decimal(38,4)"
)

# Entry types that raise and lower the stock value.
STOCK_VALUE_IN = ("purchase_receipt", "positive_adjustment", "transfer_in")
STOCK_VALUE_OUT = ("sale", "negative_adjustment", "transfer_out")


def stock_value_movement(entry_type, quantity, cost) -> F.Column:
    """Signed stock value change of a ledger entry from its actual cost.

    Value entries use their own sign convention (a sale's cost is positive,
    every return's negative), so the movement takes the cost's magnitude
    and signs it by the entry type; a return adds value only when goods came
    back into stock.
    """
    magnitude = F.abs(cost)
    return (
        F.when(entry_type.isin(*STOCK_VALUE_IN), magnitude)
        .when(entry_type.isin(*STOCK_VALUE_OUT), -magnitude)
        .when((entry_type == "sales_return") & (quantity > 0), magnitude)
        .otherwise(M.zero())
    )


def fact_inventory_movement(
    movements: DataFrame,
    value_entries: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    sorted_dir: str | None = None,
) -> DataFrame:
    """One row per ledger entry resolving to date, product and warehouse,
    with its actual cost (sum of its value entries, 0 when none)."""
    costs = value_entries.groupBy("inventory_ledger_entry_id").agg(
        F.sum("cost_amount_actual").alias("_cost")
    )
    f = (
        movements.join(costs, "inventory_ledger_entry_id", "left")
        .join(_dim(dim_date, "full_date", "date_key"), F.col("posting_date") == F.col("_full_date"))
        .join(_dim(dim_product, "product_id", "product_key"), F.col("product_id") == F.col("_product_id"))
        .join(_dim(dim_warehouse, "warehouse_id", "warehouse_key"), F.col("warehouse_id") == F.col("_warehouse_id"))
        .withColumn("actual_cost_amount", M.coalesce0(F.col("_cost")))
    )
    f = f.withColumn(
        "inventory_value_movement_signed",
        stock_value_movement(F.col("entry_type"), F.col("quantity_signed"), F.col("actual_cost_amount")),
    )
    return _numbered(f, FACT_INVENTORY_MOVEMENT, ["entry_no", "inventory_ledger_entry_id"], sorted_dir)


FACT_INVENTORY_SNAPSHOT = (
    "inventory_snapshot_fact_key bigint, date_key int, product_key bigint, warehouse_key bigint, "
    "on_hand_quantity decimal(38,4), reserved_quantity decimal(38,4), available_quantity decimal(38,4), "
    "unit_cost_at_snapshot decimal(18,4), inventory_value_standard_cost decimal(38,4)"
)


def fact_inventory_snapshot(
    balance: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    sorted_dir: str | None = None,
) -> DataFrame:
    """One row per product and warehouse at the snapshot date, valued at
    standard cost (on hand x cost, to 4 decimals; negative stock gives a
    negative value)."""
    f = (
        balance.join(_dim(dim_date, "full_date", "date_key"), F.col("snapshot_date") == F.col("_full_date"))
        .join(
            _dim(dim_product, "product_id", "product_key", F.col("standard_unit_cost").alias("unit_cost_at_snapshot")),
            F.col("product_id") == F.col("_product_id"),
        )
        .join(_dim(dim_warehouse, "warehouse_id", "warehouse_key"), F.col("warehouse_id") == F.col("_warehouse_id"))
    )
    f = f.withColumn(
        "inventory_value_standard_cost",
        F.round(M.times(F.col("on_hand_quantity"), F.col("unit_cost_at_snapshot"), "decimal(19,4)"), 4),
    )
    return _numbered(f, FACT_INVENTORY_SNAPSHOT, ["product_id", "warehouse_id"], sorted_dir)


REJECTED_ROWS = (
    "fact string, document_type string, source_id string, line_no int, unresolved array<string>, net_amount decimal(38,4)"
)


def rejected_rows(star: Mapping[str, DataFrame], documents: DataFrame, order_lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Staged lines that the facts leave out, each with the dimensions in
    which its value is NULL or unknown and the amount it carries.

    With the rows of its fact, these are all staged rows.
    """
    place = [("product", "product_id"), ("warehouse", "warehouse_id")]
    people = [("customer", "customer_id"), *place, ("salesperson", "salesperson_id")]
    staged = [
        ("fact_sales", documents, [("date", "posting_date"), *people], F.col("document_type"), "document_id", "line_no", F.col("net_sales_signed")),
        ("fact_sales_order", order_lines, [("date", "order_date"), ("date", "promised_delivery_date"), *people],
         F.lit("sales_order"), "sales_order_line_id", "line_no", F.col("net_line_amount")),
        ("fact_inventory_movement", movements, [("date", "posting_date"), *place],
         F.col("document_type"), "inventory_ledger_entry_id", "document_line_no", F.lit(None)),
    ]
    parts = []
    for fact, rows, needed, document_type, source_id, line_no, amount in staged:
        flags = []
        for name, column in needed:
            known = "full_date" if name == "date" else column
            keys = star[f"dim_{name}"].select(F.col(known).alias(f"_{column}"))
            rows = rows.join(keys, F.col(column) == F.col(f"_{column}"), "left")
            flags.append(F.when(F.col(f"_{column}").isNull(), name))
        parts.append(
            rows.select(
                F.lit(fact).alias("fact"), document_type.alias("document_type"), F.col(source_id).alias("source_id"), F.col(line_no).alias("line_no"),
                F.array_distinct(F.array_compact(F.array(*flags))).alias("unresolved"), amount.cast(M.DEC).alias("net_amount"),
            ).filter(F.size("unresolved") > 0)
        )
    return conform(union_all(parts), REJECTED_ROWS)
