"""Document posting: from sales documents to priced lines, totals and ledgers.

These are the deterministic table-to-table steps of an ERP posting run:
price order lines, post invoices and credit memos, roll line amounts up to
document headers, rescale amounts to a revenue target, derive the signed
stock movements and their values, and compute the stock balance grid.

Amounts are rounded half away from zero to cents in the order the documents
define: gross first, the discount from the rounded gross, net as their
difference.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import DEFAULT_SNAPSHOT_DATE, lit_date
from ..functions.frames import conform
from ..sources.raw import RawTables

TAX_RATE = Decimal("0.19")

PRICED_ORDER_LINES = (
    "sales_order_line_id string, gross_amount decimal(38,4), line_discount_amount decimal(38,4), "
    "net_line_amount decimal(38,4), shipped_quantity decimal(18,4), invoiced_quantity decimal(18,4), "
    "outstanding_quantity decimal(18,4), line_status string, matches_source boolean"
)


def price_order_lines(raw: RawTables) -> DataFrame:
    """Recompute order-line money and fulfilment quantities and compare.

    gross = ordered quantity x unit price; discount = gross x pct / 100;
    net = gross - discount. An invoiced line (status 'invoiced', trimmed,
    any case) is fully shipped and invoiced; any other line is open with the
    whole quantity outstanding. ``matches_source`` tells whether the stored
    discount, net and quantities agree with the recomputation.
    """
    lines = raw.unique("sales_order_line")
    invoiced = F.lower(F.trim(F.col("line_status"))) == F.lit("invoiced")
    qty = F.col("ordered_quantity")
    zero_q = F.lit(Decimal("0")).cast("decimal(18,4)")
    out = lines.select(
        "sales_order_line_id",
        F.col("line_discount_amount").alias("_stored_discount"),
        F.col("net_line_amount").alias("_stored_net"),
        F.col("shipped_quantity").alias("_stored_shipped"),
        F.col("invoiced_quantity").alias("_stored_invoiced"),
        F.col("outstanding_quantity").alias("_stored_outstanding"),
        M.money_times(qty, F.col("unit_price")).alias("gross_amount"),
        F.col("line_discount_pct"),
        F.when(invoiced, qty).otherwise(zero_q).alias("shipped_quantity"),
        F.when(invoiced, qty).otherwise(zero_q).alias("invoiced_quantity"),
        F.when(invoiced, zero_q).otherwise(qty).alias("outstanding_quantity"),
        F.when(invoiced, F.lit("invoiced")).otherwise(F.lit("open")).alias("line_status"),
    )
    out = out.withColumn("line_discount_amount", M.pct_of(F.col("gross_amount"), F.col("line_discount_pct")))
    out = out.withColumn("net_line_amount", F.col("gross_amount") - F.col("line_discount_amount"))
    same = (
        (F.col("line_discount_amount") == F.col("_stored_discount"))
        & (F.col("net_line_amount") == F.col("_stored_net"))
        & (F.col("shipped_quantity") == F.col("_stored_shipped"))
        & (F.col("invoiced_quantity") == F.col("_stored_invoiced"))
        & (F.col("outstanding_quantity") == F.col("_stored_outstanding"))
    )
    out = out.withColumn("matches_source", F.coalesce(same, F.lit(False)))
    return conform(out, PRICED_ORDER_LINES)


POSTED_INVOICE_LINES = (
    "source_order_no string, source_order_line_no int, customer_id string, salesperson_id string, "
    "posting_date date, product_id string, warehouse_id string, quantity decimal(18,4), "
    "unit_price decimal(18,4), gross_line_amount decimal(38,4), discount_amount decimal(38,4), "
    "net_line_amount decimal(38,4), invoice_net_amount decimal(38,4), invoice_tax_amount decimal(38,4)"
)


def post_invoices(
    raw: RawTables,
    period_end: dt.date = DEFAULT_SNAPSHOT_DATE,
    tax_rate: Decimal = TAX_RATE,
) -> DataFrame:
    """One invoice per invoiced order: one line per order line with an
    invoiced quantity above 0, priced with its discount, and the invoice's
    net and tax totals on every line.

    The posting date is the requested delivery date, capped at the period
    end. Order lines are joined to headers on the order id; the header join
    hash-partitions both sides by that id, and the per-order total reuses
    that partitioning.
    """
    headers = raw.unique("sales_order_header").filter(F.col("status") == "invoiced")
    lines = raw.unique("sales_order_line").filter(F.col("invoiced_quantity") > 0)
    joined = lines.join(
        headers.select(
            "sales_order_id", "order_no", "customer_id", "salesperson_id", "requested_delivery_date"
        ),
        "sales_order_id",
    )
    priced = joined.select(
        "sales_order_id",
        F.col("order_no").alias("source_order_no"),
        F.col("line_no").alias("source_order_line_no"),
        "customer_id",
        "salesperson_id",
        F.least(F.col("requested_delivery_date"), lit_date(period_end)).alias("posting_date"),
        "product_id",
        "warehouse_id",
        F.col("invoiced_quantity").alias("quantity"),
        "unit_price",
        M.money_times(F.col("invoiced_quantity"), F.col("unit_price")).alias("gross_line_amount"),
        "line_discount_pct",
    )
    priced = priced.withColumn(
        "discount_amount", M.pct_of(F.col("gross_line_amount"), F.col("line_discount_pct"))
    ).withColumn("net_line_amount", F.col("gross_line_amount") - F.col("discount_amount"))
    per_order = Window.partitionBy("sales_order_id")
    priced = priced.withColumn("invoice_net_amount", F.sum("net_line_amount").over(per_order))
    priced = priced.withColumn(
        "invoice_tax_amount", M.round2(F.col("invoice_net_amount").cast("decimal(24,4)") * M.lit_dec(tax_rate, 4, 2))
    )
    return conform(priced, POSTED_INVOICE_LINES)


def invoice_lines_by_number(raw: RawTables) -> DataFrame:
    """Invoice lines addressed by (invoice_no, line_no), one row per address.

    Credit memos cite invoices by number; if a number were ever reused the
    line with the smallest line id is taken, so a memo never fans out.
    """
    headers = raw.unique("sales_invoice_header").select("sales_invoice_id", "invoice_no")
    lines = raw.unique("sales_invoice_line").join(headers, "sales_invoice_id")
    picked = lines.groupBy("invoice_no", "line_no").agg(
        F.min(
            F.struct(
                "sales_invoice_line_id",
                "quantity",
                "unit_price",
                "gross_line_amount",
                "discount_amount",
                "net_line_amount",
            )
        ).alias("_l")
    )
    return picked.select(
        F.col("invoice_no").alias("_inv_no"),
        F.col("line_no").alias("_inv_line_no"),
        F.col("_l.sales_invoice_line_id").alias("_inv_line_id"),
        F.col("_l.quantity").alias("_inv_quantity"),
        F.col("_l.unit_price").alias("_inv_unit_price"),
        F.col("_l.gross_line_amount").alias("_inv_gross"),
        F.col("_l.discount_amount").alias("_inv_discount"),
    )


PRICED_CREDIT_MEMOS = (
    "sales_credit_memo_id string, unit_price decimal(18,4), credit_gross decimal(38,4), "
    "discount_amount decimal(38,4), net_credit_amount decimal(38,4), matches_source boolean"
)


def post_credit_memos(raw: RawTables) -> DataFrame:
    """Price each credit memo from the invoice line it cites.

    unit price = the invoice line's; credit gross = return quantity x price;
    discount = credit gross x invoice discount / invoice gross (0 when that
    gross is not positive); net = gross - discount. Memos citing no invoice
    line are left out; the returned quantity is used as stored.
    """
    memos = raw.unique("sales_credit_memo")
    inv = invoice_lines_by_number(raw)
    joined = memos.join(
        inv,
        (memos["original_invoice_no"] == inv["_inv_no"]) & (memos["original_invoice_line_no"] == inv["_inv_line_no"]),
    )
    gross = M.money_times(F.col("return_quantity"), F.col("_inv_unit_price"))
    out = joined.select(
        "sales_credit_memo_id",
        F.col("_inv_unit_price").alias("new_unit_price"),
        gross.alias("credit_gross"),
        F.col("_inv_discount"),
        F.col("_inv_gross"),
        F.col("unit_price").alias("_stored_price"),
        F.col("discount_amount").alias("_stored_discount"),
        F.col("net_credit_amount").alias("_stored_net"),
    )
    out = out.withColumn(
        "discount_amount",
        F.when(
            F.col("_inv_gross") > 0,
            M.div_round(F.col("credit_gross") * F.col("_inv_discount").cast("decimal(20,4)"), F.col("_inv_gross")),
        ).otherwise(M.zero()),
    )
    out = out.withColumn("net_credit_amount", F.col("credit_gross") - F.col("discount_amount"))
    same = (
        (F.col("new_unit_price") == F.col("_stored_price"))
        & (F.col("discount_amount") == F.col("_stored_discount"))
        & (F.col("net_credit_amount") == F.col("_stored_net"))
    )
    out = out.withColumn("matches_source", F.coalesce(same, F.lit(False))).withColumn(
        "unit_price", F.col("new_unit_price")
    )
    return conform(out, PRICED_CREDIT_MEMOS)


DOCUMENT_TOTALS = (
    "document_type string, document_no string, line_count bigint, net_amount decimal(38,4), "
    "tax_amount decimal(38,4), stored_net_amount decimal(18,4), net_gap decimal(38,4)"
)


def document_totals(raw: RawTables, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Header totals rebuilt from lines beside the stored totals.

    Invoices: net = sum of line nets (0 with no lines), tax = net x rate to
    cents. Credit memos carry their single line, so net is the memo's net
    credit and tax is not applicable.
    """
    line_sums = (
        raw.unique("sales_invoice_line")
        .groupBy("sales_invoice_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("net_line_amount").alias("net_amount"))
    )
    invoices = (
        raw.unique("sales_invoice_header")
        .join(line_sums, "sales_invoice_id", "left")
        .select(
            F.lit("invoice").alias("document_type"),
            F.col("invoice_no").alias("document_no"),
            F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
            M.coalesce0(F.col("net_amount")).alias("net_amount"),
            F.col("total_net_amount").alias("stored_net_amount"),
        )
        .withColumn("tax_amount", M.round2(F.col("net_amount").cast("decimal(24,4)") * M.lit_dec(tax_rate, 4, 2)))
    )
    credits = raw.unique("sales_credit_memo").select(
        F.lit("credit_memo").alias("document_type"),
        F.col("credit_memo_no").alias("document_no"),
        F.lit(1).cast("bigint").alias("line_count"),
        F.col("net_credit_amount").cast(M.DEC).alias("net_amount"),
        F.col("total_net_amount").alias("stored_net_amount"),
        F.lit(None).cast(M.DEC).alias("tax_amount"),
    )
    out = invoices.unionByName(credits).withColumn(
        "net_gap", F.col("stored_net_amount") - F.col("net_amount")
    )
    return conform(out, DOCUMENT_TOTALS)


def calibration_factor(
    raw: RawTables,
    annual_revenue: Decimal,
    history_start: dt.date | None,
    history_end: dt.date,
    scale_factor: float = 1.0,
) -> DataFrame:
    """One row: current net sales, the target and the rescaling factor.

    target = annual revenue x years x scale, with years = max(1/12, days /
    365.25) over the history (from ``history_start``, or from the first
    order date when it is None, to ``history_end``); factor = target /
    (invoice net - credit net). The job fails when current net sales are not
    positive.
    """
    start = (
        lit_date(history_start)
        if history_start is not None
        else F.col("_first_order")
    )
    first = raw["sales_order_header"].agg(F.min("order_date").alias("_first_order"))
    inv = raw.unique("sales_invoice_line").agg(M.sum0(F.col("net_line_amount")).alias("invoice_net"))
    cr = raw.unique("sales_credit_memo").agg(M.sum0(F.col("net_credit_amount")).alias("credit_net"))
    years = F.greatest(F.lit(1.0 / 12.0), F.datediff(lit_date(history_end), start) / F.lit(365.25))
    target = F.lit(float(annual_revenue)) * years * F.lit(float(scale_factor))
    row = inv.crossJoin(cr).crossJoin(first).select(
        (F.col("invoice_net") - F.col("credit_net")).alias("current_net_sales"),
        target.alias("target_net_sales"),
    )
    return row.withColumn(
        "factor",
        F.when(
            F.col("current_net_sales") > 0,
            F.col("target_net_sales") / F.col("current_net_sales").cast("double"),
        ).otherwise(
            F.raise_error(F.lit("cannot calibrate revenue: current net sales are not positive")).cast("double")
        ),
    )


CALIBRATED_COLUMNS = {
    "product": ["standard_sales_price", "standard_unit_cost"],
    "sales_order_line": ["unit_price", "line_discount_amount", "net_line_amount"],
    "sales_invoice_line": ["unit_price", "gross_line_amount", "discount_amount", "net_line_amount"],
    "sales_credit_memo": ["unit_price", "discount_amount", "net_credit_amount"],
}


def calibrate_revenue(
    raw: RawTables,
    annual_revenue: Decimal,
    history_start: dt.date | None,
    history_end: dt.date,
    scale_factor: float = 1.0,
    tax_rate: Decimal = TAX_RATE,
) -> dict[str, DataFrame]:
    """Rescale prices and document amounts so that posted net sales meet an
    annual revenue target, then refresh the invoice and credit totals.

    The factor is computed once, before any table is rescaled. Returns the
    five rescaled entities (product, order lines, invoice header and lines,
    credit memos); the others are unchanged.
    """
    factor = calibration_factor(raw, annual_revenue, history_start, history_end, scale_factor).first()["factor"]
    return rescale_amounts(raw, factor, tax_rate)


def rescale_amounts(raw: RawTables, factor: float, tax_rate: Decimal = TAX_RATE) -> dict[str, DataFrame]:
    """The five entities with prices and amounts: each amount x ``factor``
    rounded to cents, and header totals that follow from the lines."""

    def rescale(name: str) -> DataFrame:
        scaled = {c: M.round2(F.col(c).cast("double") * F.lit(factor)).cast("decimal(18,4)") for c in CALIBRATED_COLUMNS[name]}
        return raw.unique(name).withColumns(scaled)

    out = {name: rescale(name) for name in CALIBRATED_COLUMNS}
    line_totals = out["sales_invoice_line"].groupBy("sales_invoice_id").agg(
        F.sum("net_line_amount").alias("_net")
    )
    headers = raw.unique("sales_invoice_header").join(line_totals, "sales_invoice_id", "left")
    headers = headers.withColumn("total_net_amount", M.round2(M.coalesce0(F.col("_net"))).cast("decimal(18,4)"))
    headers = headers.withColumn(
        "total_tax_amount",
        M.round2(F.col("total_net_amount").cast("decimal(24,4)") * M.lit_dec(tax_rate, 4, 2)).cast("decimal(18,4)"),
    )
    out["sales_invoice_header"] = headers.select(*raw["sales_invoice_header"].columns)
    memos = out["sales_credit_memo"]
    out["sales_credit_memo"] = memos.withColumn("total_net_amount", F.col("net_credit_amount"))
    return out


LEDGER_MOVEMENTS = (
    "entry_type string, document_type string, document_no string, document_line_no int, "
    "posting_date date, product_id string, warehouse_id string, quantity decimal(18,4), "
    "remaining_quantity decimal(18,4)"
)


def sales_movements(raw: RawTables) -> DataFrame:
    """Sale and return movements with the amounts needed to value them."""
    headers = raw.unique("sales_invoice_header")
    sales = raw.unique("sales_invoice_line").join(
        headers.select("sales_invoice_id", "invoice_no", "posting_date"), "sales_invoice_id"
    )
    sale_rows = sales.select(
        F.lit("sale").alias("entry_type"),
        F.lit("sales_invoice").alias("document_type"),
        F.col("invoice_no").alias("document_no"),
        F.col("line_no").alias("document_line_no"),
        F.col("sales_invoice_line_id").alias("source_entity_id"),
        "posting_date",
        "product_id",
        "warehouse_id",
        (-F.col("quantity")).alias("quantity"),
        F.col("quantity").alias("_valued_quantity"),
        F.col("net_line_amount").cast(M.DEC).alias("_sales_amount"),
        F.col("discount_amount").cast(M.DEC).alias("_discount_amount"),
    )
    known = headers.select(F.col("invoice_no").alias("original_invoice_no")).distinct()
    memos = raw.unique("sales_credit_memo").join(known, "original_invoice_no", "left_semi")
    restock = F.lower(F.trim(F.col("disposition"))) == F.lit("restock")
    return_rows = memos.select(
        F.lit("sales_return").alias("entry_type"),
        F.lit("sales_credit_memo").alias("document_type"),
        F.col("credit_memo_no").alias("document_no"),
        F.col("line_no").alias("document_line_no"),
        F.col("sales_credit_memo_id").alias("source_entity_id"),
        "posting_date",
        "product_id",
        "warehouse_id",
        F.when(restock, F.col("return_quantity"))
        .otherwise(F.lit(Decimal("0")).cast("decimal(18,4)"))
        .alias("quantity"),
        F.col("return_quantity").alias("_valued_quantity"),
        (-F.col("net_credit_amount")).cast(M.DEC).alias("_sales_amount"),
        (-F.col("discount_amount")).cast(M.DEC).alias("_discount_amount"),
    )
    both = sale_rows.unionByName(return_rows)
    return both.withColumn("remaining_quantity", F.greatest(F.col("quantity"), F.lit(Decimal("0")).cast("decimal(18,4)")))


def post_inventory_ledger(raw: RawTables) -> DataFrame:
    """Signed stock movements for sales and returns.

    A sale takes the invoiced quantity out of stock on the invoice's posting
    date. A return puts the quantity back only when the goods are restocked;
    scrapped and financial-only returns move no stock. Returns citing an
    unknown invoice number post nothing.
    """
    return conform(sales_movements(raw), LEDGER_MOVEMENTS)


VALUE_ENTRIES = (
    "document_type string, document_no string, document_line_no int, entry_type string, "
    "cost_amount_actual decimal(38,4), sales_amount_actual decimal(38,4), discount_amount decimal(38,4)"
)


def post_value_entries(raw: RawTables) -> DataFrame:
    """Money side of each sale and return movement.

    Cost is quantity x standard unit cost to cents: positive for a sale,
    negative for a return whatever its disposition. Sales and discount
    amounts follow the document, negated for returns. Movements of products
    missing from the product master are not valued.
    """
    moves = sales_movements(raw)
    products = raw.unique("product").select("product_id", "standard_unit_cost")
    valued = moves.join(products, "product_id")
    cost = M.money_times(F.col("_valued_quantity"), F.col("standard_unit_cost"))
    out = valued.select(
        "document_type",
        "document_no",
        "document_line_no",
        "entry_type",
        F.when(F.col("entry_type") == "sale", cost).otherwise(-cost).alias("cost_amount_actual"),
        F.col("_sales_amount").alias("sales_amount_actual"),
        F.col("_discount_amount").alias("discount_amount"),
    )
    return conform(out, VALUE_ENTRIES)


INVENTORY_BALANCE = (
    "snapshot_date date, product_id string, warehouse_id string, on_hand_quantity decimal(38,4), "
    "reserved_quantity decimal(38,4), available_quantity decimal(38,4)"
)


def inventory_balance(raw: RawTables, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Stock position of every product and warehouse at the snapshot date.

    The grid is every distinct product id times every distinct warehouse id,
    so positions without movements appear with zeros. On hand is the sum of
    ledger quantities posted up to the snapshot date; reserved is the sum of
    outstanding order quantities; available is their difference.

    Both sums are aggregated before joining (partial aggregation keeps a hot
    product from skewing the shuffle) and joined to the grid on the same
    (product, warehouse) key.
    """
    products = raw.unique("product").select("product_id").distinct()
    warehouses = raw.unique("warehouse").select("warehouse_id").distinct()
    grid = products.crossJoin(warehouses)
    on_hand = (
        raw.unique("inventory_ledger_entry")
        .filter(F.col("posting_date") <= lit_date(snapshot_date))
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity").alias("_on_hand"))
    )
    reserved = (
        raw.unique("sales_order_line")
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("outstanding_quantity").alias("_reserved"))
    )
    out = grid.join(on_hand, ["product_id", "warehouse_id"], "left").join(
        reserved, ["product_id", "warehouse_id"], "left"
    )
    out = out.select(
        lit_date(snapshot_date).alias("snapshot_date"),
        "product_id",
        "warehouse_id",
        M.coalesce0(F.col("_on_hand")).alias("on_hand_quantity"),
        M.coalesce0(F.col("_reserved")).alias("reserved_quantity"),
    ).withColumn("available_quantity", F.col("on_hand_quantity") - F.col("reserved_quantity"))
    return conform(out, INVENTORY_BALANCE)


STOCK_ENTRIES = (
    "entry_type string, document_type string, document_no string, document_line_no int, posting_date date, "
    "product_id string, warehouse_id string, quantity decimal(18,4), remaining_quantity decimal(18,4), "
    "transfer_pair_id string, cost_amount_actual decimal(38,4)"
)


def _entries(df: DataFrame) -> DataFrame:
    out = df.withColumn(
        "remaining_quantity", F.greatest(F.col("quantity"), F.lit(Decimal("0")).cast("decimal(18,4)"))
    )
    if "transfer_pair_id" not in out.columns:
        out = out.withColumn("transfer_pair_id", F.lit(None).cast("string"))
    return conform(out, STOCK_ENTRIES)


def post_opening_balances(openings: DataFrame) -> DataFrame:
    """Opening stock as positive adjustments with their value.

    Input columns: product_id, warehouse_id, posting_date, quantity,
    unit_cost, document_no. Openings of zero or negative quantity post
    nothing.
    """
    rows = openings.filter(F.col("quantity") > 0)
    return _entries(
        rows.select(
            F.lit("positive_adjustment").alias("entry_type"),
            F.lit("opening_balance").alias("document_type"),
            "document_no",
            F.lit(10000).alias("document_line_no"),
            "posting_date",
            "product_id",
            "warehouse_id",
            F.col("quantity").cast("decimal(18,4)").alias("quantity"),
            M.money_times(F.col("quantity"), F.col("unit_cost")).alias("cost_amount_actual"),
        )
    )


def post_purchase_receipts(receipt_lines: DataFrame) -> DataFrame:
    """Receipt lines as stock increases valued at receipt cost.

    Input columns: receipt_no, line_no, product_id, warehouse_id,
    posting_date, quantity and either receipt_cost (the line's cost) or
    unit_cost (cost = quantity x unit cost, to cents).
    """
    cost = (
        F.col("receipt_cost").cast(M.DEC)
        if "receipt_cost" in receipt_lines.columns
        else M.money_times(F.col("quantity"), F.col("unit_cost"))
    )
    return _entries(
        receipt_lines.select(
            F.lit("purchase_receipt").alias("entry_type"),
            F.lit("purchase_receipt").alias("document_type"),
            F.col("receipt_no").alias("document_no"),
            F.col("line_no").alias("document_line_no"),
            "posting_date",
            "product_id",
            "warehouse_id",
            F.col("quantity").cast("decimal(18,4)").alias("quantity"),
            cost.alias("cost_amount_actual"),
        )
    )


def post_transfers(transfer_lines: DataFrame, unit_cost: DataFrame | None = None) -> DataFrame:
    """Each transfer line as two ledger legs sharing its pair id: the
    quantity leaves the source warehouse and enters the target warehouse.

    Input columns: transfer_pair_id, transfer_no, line_no, product_id,
    posting_date, from_warehouse_id, to_warehouse_id, quantity. With
    ``unit_cost`` (product_id, unit_cost) the legs are valued at that cost,
    negative out and positive in; otherwise their cost is 0. The two legs
    come from one row with ``inline``, so no join or shuffle is needed.
    """
    lines = transfer_lines
    if unit_cost is not None:
        lines = lines.join(unit_cost.select("product_id", "unit_cost"), "product_id", "left")
        value = M.coalesce0(M.money_times(F.col("quantity"), F.col("unit_cost")))
    else:
        value = M.zero()
    qty = F.col("quantity").cast("decimal(18,4)")

    def leg(entry_type: str, warehouse: str, sign: int):
        return F.struct(
            F.lit(entry_type).alias("entry_type"),
            F.col(warehouse).alias("warehouse_id"),
            (qty if sign > 0 else -qty).alias("quantity"),
            (value if sign > 0 else -value).cast(M.DEC).alias("cost_amount_actual"),
        )

    legs = lines.select(
        "transfer_pair_id",
        "transfer_no",
        "line_no",
        "product_id",
        "posting_date",
        F.inline(F.array(leg("transfer_out", "from_warehouse_id", -1), leg("transfer_in", "to_warehouse_id", 1))),
    )
    return _entries(
        legs.select(
            "entry_type",
            F.lit("warehouse_transfer").alias("document_type"),
            F.col("transfer_no").alias("document_no"),
            F.col("line_no").alias("document_line_no"),
            "posting_date",
            "product_id",
            "warehouse_id",
            "quantity",
            "transfer_pair_id",
            "cost_amount_actual",
        )
    )


def post_negative_adjustments(adjustments: DataFrame) -> DataFrame:
    """Stock write-offs: the quantity (given as a positive amount) leaves
    stock and its value is reversed.

    Input columns: document_no, line_no, product_id, warehouse_id,
    posting_date, quantity, unit_cost.
    """
    value = M.money_times(F.col("quantity"), F.col("unit_cost"))
    return _entries(
        adjustments.select(
            F.lit("negative_adjustment").alias("entry_type"),
            F.lit("inventory_adjustment").alias("document_type"),
            "document_no",
            F.col("line_no").alias("document_line_no"),
            "posting_date",
            "product_id",
            "warehouse_id",
            (-F.col("quantity").cast("decimal(18,4)")).alias("quantity"),
            (-value).alias("cost_amount_actual"),
        )
    )
