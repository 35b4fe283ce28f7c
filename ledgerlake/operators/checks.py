"""Data-quality and reconciliation checks.

Every check returns rows ``(check_name string, passed boolean, measured
double)``. Checks compute their measures as aggregates - one pass per table
where several checks share it - and only the handful of result rows ever
reach the driver. A failed check is data, not an exception: suites report
every check and let the caller decide.

Tolerances: 0.02 for money, 1e-6 for quantities, unless a check says
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.frames import union_all
from ..sources import schemas
from ..sources.raw import RawTables
from . import posting

MONEY_TOL = 0.02
QTY_TOL = 1e-6
CHECK_SCHEMA = "check_name string, passed boolean, measured double"

Rule = Callable[[Column], Column]


def eq0(m: Column) -> Column:
    return m == 0


def le(tol: float) -> Rule:
    return lambda m: m <= tol


def gt0(m: Column) -> Column:
    return m > 0


def ge(n: float) -> Rule:
    return lambda m: m >= n


def rows_from(one_row: DataFrame, specs: Sequence[tuple[str, Column, Rule]]) -> DataFrame:
    """Turn measures computed on a one-row frame into check rows."""
    structs = []
    for name, measured, rule in specs:
        m = F.coalesce(measured.cast("double"), F.lit(0.0))
        structs.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.coalesce(rule(m), F.lit(False)).alias("passed"),
                m.alias("measured"),
            )
        )
    return one_row.select(F.inline(F.array(*structs)))


def gap(left: Column, right: Column) -> Column:
    """|left - right|, or infinity when either side is missing, so that a
    reconciliation cannot pass without both values."""
    return F.coalesce(F.abs(left.cast("double") - right.cast("double")), F.lit(float("inf")))


def _count(df: DataFrame, alias: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def unmatched_rows(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row ``m``: rows of ``child`` whose ``col`` matches no parent, NULL included.

    Rows are counted per reference before they meet the parents, so the join
    moves each reference once and a much used one loads no task."""
    used = child.groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    return used.join(keys, F.col("_ref") == F.col("_k"), "left_anti").agg(F.sum("_n").alias("m"))


# --------------------------------------------------------------------------
# Raw layer
# --------------------------------------------------------------------------

def null_profile(raw: RawTables, entity: str) -> DataFrame:
    """One-row aggregate of an entity as stored: NULL cells per declared
    NOT NULL column (one scan for all of them).

    Distinct counts (identifiers, business keys) are kept in aggregates of
    their own: several distinct counts in one aggregate make Spark expand
    every row once per distinct group, which costs more than extra scans."""
    key = f"nulls:{entity}"
    if key not in raw.memo:
        df = raw[entity]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(schemas.not_null_columns(entity)):
            if c in df.columns:
                aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
        raw.memo[key] = df.agg(*aggs)
    return raw.memo[key]


def check_required(raw: RawTables) -> DataFrame:
    """Every entity present with all its columns (entities a non-strict read
    could not load count as absent); declared NOT NULL columns hold no NULLs
    (counted over all rows as stored)."""
    missing = raw.missing
    spark = raw.spark
    parts = []
    present_flags = []
    for entity in schemas.ENTITIES:
        absent = entity not in raw or bool(missing.get(entity))
        present_flags.append((f"raw_entity.{entity}", F.lit(1.0 if absent else 0.0), eq0))
        if entity not in raw:
            continue
        cols = [(i, c) for i, c in enumerate(schemas.not_null_columns(entity)) if c in raw[entity].columns]
        if cols:
            parts.append(
                rows_from(null_profile(raw, entity), [(f"raw_not_null.{entity}.{c}", F.col(f"null_{i}"), eq0) for i, c in cols])
            )
    parts.insert(0, rows_from(spark.range(1), present_flags))
    return union_all(parts)


def check_primary_keys(raw: RawTables) -> DataFrame:
    """Rows beyond the first per identifying value, plus rows with a NULL
    identifier, per entity (exact repeats count)."""
    parts = []
    for e in schemas.ENTITIES:
        wide = raw[e].agg((F.count(F.lit(1)) - F.count_distinct(F.col(schemas.PRIMARY_KEYS[e]))).alias("m"))
        parts.append(rows_from(wide, [(f"raw_pk.{e}", F.col("m"), eq0)]))
    return union_all(parts)


def check_foreign_keys(raw: RawTables) -> DataFrame:
    """Child rows (as stored) whose non-NULL reference matches no parent."""
    parts = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        orphans = unmatched_rows(raw[child].filter(F.col(col).isNotNull()), col, raw[parent], pcol)
        parts.append(rows_from(orphans, [(f"raw_fk.{child}.{col}", F.col("m"), eq0)]))
    return union_all(parts)


def check_unique_keys(raw: RawTables) -> DataFrame:
    """Rows without NULL in the business key minus distinct key values."""
    parts = []
    for entity, cols in schemas.UNIQUE_KEYS:
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        wide = raw[entity].agg((F.count_if(complete) - F.count_distinct(*[F.col(c) for c in cols])).alias("m"))
        parts.append(rows_from(wide, [(f"raw_unique.{entity}.{'+'.join(cols)}", F.col("m"), eq0)]))
    return union_all(parts)


def reconcile_header_lines(raw: RawTables) -> DataFrame:
    """Largest gap between stored header totals and their lines, for
    invoices (a header without lines sums to 0) and credit memos."""
    sums = raw.unique("sales_invoice_line").groupBy("sales_invoice_id").agg(F.sum("net_line_amount").alias("_s"))
    inv = (
        raw.unique("sales_invoice_header")
        .join(sums, "sales_invoice_id", "left")
        .agg(
            F.max(F.abs(F.col("total_net_amount") - M.coalesce0(F.col("_s")))).alias("m"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    cr = raw.unique("sales_credit_memo").agg(
        F.max(F.abs(F.col("total_net_amount") - F.col("net_credit_amount"))).alias("m"),
        F.count(F.lit(1)).alias("n"),
    )

    def rule(n_col):
        return lambda m: (m <= MONEY_TOL) & (n_col > 0)

    return union_all(
        [
            rows_from(inv, [("raw_header_lines.sales_invoice", F.col("m"), rule(F.col("n")))]),
            rows_from(cr, [("raw_header_lines.sales_credit_memo", F.col("m"), rule(F.col("n")))]),
        ]
    )


def check_formula_raw(raw: RawTables) -> DataFrame:
    wide = raw["sales_invoice_line"].agg(
        F.max(F.abs(F.col("gross_line_amount") - F.col("discount_amount") - F.col("net_line_amount"))).alias("m")
    )
    return rows_from(wide, [("raw_formula.invoice_line_net", F.col("m"), le(MONEY_TOL))])


def check_returns(raw: RawTables) -> DataFrame:
    """Credit memos exist, cite a real invoice line, and return no more than
    that line's quantity (each memo on its own)."""
    memos = raw.unique("sales_credit_memo")
    inv = posting.invoice_lines_by_number(raw)
    joined = memos.join(
        inv,
        (memos["original_invoice_no"] == inv["_inv_no"]) & (memos["original_invoice_line_no"] == inv["_inv_line_no"]),
        "left",
    )
    wide = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_inv_line_id").isNull()).alias("missing"),
        F.count_if(
            F.col("_inv_line_id").isNotNull()
            & (F.col("return_quantity").cast("double") > F.col("_inv_quantity").cast("double") + 1e-9)
        ).alias("over"),
    )
    return rows_from(
        wide,
        [
            ("raw_returns.present", F.col("n"), gt0),
            ("raw_returns.invoice_line_exists", F.col("missing"), eq0),
            ("raw_returns.quantity", F.col("over"), eq0),
        ],
    )


def reconcile_transfers(raw: RawTables) -> DataFrame:
    """Transfers exist, every (pair, product) nets to zero and every pair
    has exactly two legs. Legs without a pair id count as those of one pair."""
    legs = raw.unique("inventory_ledger_entry").filter(F.col("entry_type").isin("transfer_out", "transfer_in"))
    present = _count(legs, "n")
    net = _count(
        legs.groupBy("transfer_pair_id", "product_id")
        .agg(F.sum("quantity").alias("_q"))
        .filter(F.abs(F.col("_q")).cast("double") > 1e-9),
        "net",
    )
    pairs = _count(legs.groupBy("transfer_pair_id").count().filter(F.col("count") != 2), "legs")
    wide = present.crossJoin(net).crossJoin(pairs)
    return rows_from(
        wide,
        [
            ("raw_transfer.present", F.col("n"), gt0),
            ("raw_transfer.net", F.col("net"), eq0),
            ("raw_transfer.legs", F.col("legs"), eq0),
        ],
    )


def reconcile_ledger_balance(raw: RawTables, balance: DataFrame, snapshot_date) -> DataFrame:
    """On hand in the balance equals the ledger sum for every position found
    on either side; a missing side counts 0."""
    ledger = (
        raw.unique("inventory_ledger_entry")
        .filter(F.col("posting_date") <= F.lit(snapshot_date).cast("date"))
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity").alias("_l"))
    )
    bal = balance.select("product_id", "warehouse_id", F.col("on_hand_quantity").alias("_b"))
    joined = bal.join(
        ledger,
        bal["product_id"].eqNullSafe(ledger["product_id"]) & bal["warehouse_id"].eqNullSafe(ledger["warehouse_id"]),
        "full",
    )
    wide = joined.agg(
        F.max(F.abs(M.coalesce0(F.col("_b")) - M.coalesce0(F.col("_l")))).alias("m"),
        F.count_if(F.col("_b").isNotNull()).alias("nb"),
        F.count_if(F.col("_l").isNotNull()).alias("nl"),
    )
    return rows_from(
        wide,
        [("raw_ledger_balance", F.col("m"), lambda m: (m <= QTY_TOL) & (F.col("nb") > 0) & (F.col("nl") > 0))],
    )


def check_value_lineage(raw: RawTables) -> DataFrame:
    values = raw.unique("value_entry")
    v = values.agg(
        F.count(F.lit(1)).alias("nv"), F.count_distinct("inventory_ledger_entry_id").alias("linked")
    )
    l = raw.unique("inventory_ledger_entry").agg(F.count_distinct("inventory_ledger_entry_id").alias("nl"))
    wide = v.crossJoin(l)
    return rows_from(
        wide,
        [
            ("raw_value_lineage.rows", F.abs(F.col("nv") - F.col("nl")), eq0),
            ("raw_value_lineage.links", F.col("nv") - F.col("linked"), eq0),
        ],
    )


def check_signs_raw(raw: RawTables) -> DataFrame:
    sale = raw.unique("value_entry").agg(
        F.count_if(
            (F.col("entry_type") == "sale")
            & ((F.col("sales_amount_actual") <= 0) | (F.col("cost_amount_actual") < 0))
        ).alias("m")
    )
    cr = raw.unique("sales_credit_memo").agg(
        F.count_if((F.col("return_quantity") <= 0) | (F.col("net_credit_amount") <= 0)).alias("m")
    )
    return union_all(
        [
            rows_from(sale, [("raw_sign.sale_value", F.col("m"), eq0)]),
            rows_from(cr, [("raw_sign.credit_memo", F.col("m"), eq0)]),
        ]
    )


def check_grid(balance: DataFrame, raw: RawTables) -> DataFrame:
    """The balance has one row per product x warehouse combination."""
    n = _count(balance, "n")
    p = raw["product"].agg(F.count_distinct("product_id").alias("p"))
    w = raw["warehouse"].agg(F.count_distinct("warehouse_id").alias("w"))
    wide = n.crossJoin(p).crossJoin(w)
    return rows_from(wide, [("raw_balance_grid", F.abs(F.col("n") - F.col("p") * F.col("w")), eq0)])


# --------------------------------------------------------------------------
# Staging and star schema
# --------------------------------------------------------------------------

def _count_gap(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    wide = _count(left, "l").crossJoin(_count(right, "r"))
    return rows_from(wide, [(name, F.abs(F.col("l") - F.col("r")), eq0)])


def _sum_gap(name: str, left: DataFrame, lcol: Column, right: DataFrame, rcol: Column, tol: float) -> DataFrame:
    wide = left.agg(M.sum0(lcol).alias("l")).crossJoin(right.agg(M.sum0(rcol).alias("r")))
    return rows_from(wide, [(name, F.abs(F.col("l") - F.col("r")), le(tol))])


def staging_row_counts(raw: RawTables, doc_lines: DataFrame) -> DataFrame:
    headers = raw.unique("sales_invoice_header").select("sales_invoice_id")
    expected = (
        raw.unique("sales_invoice_line").join(headers, "sales_invoice_id", "left_semi").select(F.lit(1).alias("x"))
        .unionByName(raw.unique("sales_credit_memo").select(F.lit(1).alias("x")))
    )
    return _count_gap("stg_sales_document_line", doc_lines, expected)


def dimension_row_counts(raw: RawTables, star: Mapping[str, DataFrame]) -> DataFrame:
    pairs = [
        ("dw_dim_customer", "dim_customer", "customer_master", "customer_id"),
        ("dw_dim_product", "dim_product", "product", "product_id"),
        ("dw_dim_warehouse", "dim_warehouse", "warehouse", "warehouse_id"),
        ("dw_dim_salesperson", "dim_salesperson", "salesperson", "salesperson_id"),
    ]
    return union_all(
        [_count_gap(name, star[dim], raw.unique(src).select(col).distinct()) for name, dim, src, col in pairs]
    )


#: For each fact: its row count check (if any), and the total that must equal the staged rows' with its tolerance.
FACT_CHECKS = {
    "fact_sales": ("dw_fact_sales", "dw_fact_sales_net", "net_sales_signed", MONEY_TOL),
    "fact_sales_order": ("dw_fact_sales_order", "dw_fact_sales_order_quantity", "ordered_quantity", QTY_TOL),
    "fact_inventory_movement": (None, "dw_fact_inventory_movement_quantity", "quantity_signed", QTY_TOL),
    "fact_inventory_snapshot": ("dw_fact_inventory_snapshot", "dw_fact_inventory_snapshot_on_hand", "on_hand_quantity", QTY_TOL),
}


def reconcile_facts(
    star: Mapping[str, DataFrame], staged: Mapping[str, DataFrame], counts: bool = True, totals: bool = True
) -> DataFrame:
    """Row counts and control totals of each fact against its staged rows,
    both from one aggregate per table, so staging runs once."""
    parts = []
    for fact, (count_name, total_name, col, tol) in FACT_CHECKS.items():
        left, right = (
            df.agg(F.count(F.lit(1)).alias(f"{side}_rows"), M.sum0(F.col(col)).alias(f"{side}_total"))
            for side, df in (("fact", star[fact]), ("staged", staged[fact]))
        )
        specs = []
        if counts and count_name:
            specs.append((count_name, F.abs(F.col("fact_rows") - F.col("staged_rows")), eq0))
        if totals:
            specs.append((total_name, F.abs(F.col("fact_total") - F.col("staged_total")), le(tol)))
        if specs:
            parts.append(rows_from(left.crossJoin(right), specs))
    return union_all(parts)


def semantic_row_counts(snapshot: DataFrame, positions: DataFrame) -> DataFrame:
    latest = snapshot.agg(F.max("date_key").alias("_m"))
    rows = snapshot.join(F.broadcast(latest), F.col("date_key") == F.col("_m"))
    return _count_gap("sem_position", positions, rows)


def inventory_row_counts(risk_detail: DataFrame, positions: DataFrame) -> DataFrame:
    return _count_gap("inv_risk_detail", risk_detail, positions)


def staging_control_totals(raw: RawTables, doc_lines: DataFrame) -> DataFrame:
    inv = raw.unique("sales_invoice_line").agg(M.sum0(F.col("net_line_amount")).alias("i"))
    cr = raw.unique("sales_credit_memo").agg(M.sum0(F.col("net_credit_amount")).alias("c"))
    staged = doc_lines.agg(M.sum0(F.col("net_sales_signed")).alias("s"))
    wide = staged.crossJoin(inv).crossJoin(cr)
    return rows_from(wide, [("stg_net_sales", F.abs(F.col("s") - (F.col("i") - F.col("c"))), le(MONEY_TOL))])


def sales_cost_total(raw: RawTables, sales: DataFrame) -> DataFrame:
    values = raw.unique("value_entry").filter(F.col("document_type").isin("sales_invoice", "sales_credit_memo"))
    return _sum_gap("dw_fact_sales_cogs", sales, F.col("cogs_signed"), values, F.col("cost_amount_actual"), MONEY_TOL)


def check_formula_snapshot(snapshot: DataFrame) -> DataFrame:
    wide = snapshot.agg(
        F.max(
            F.abs(
                F.col("inventory_value_standard_cost")
                - M.times(F.col("on_hand_quantity"), F.col("unit_cost_at_snapshot"), "decimal(19,4)")
            )
        ).alias("m")
    )
    return rows_from(wide, [("dw_formula.snapshot_value", F.col("m"), le(0.0001))])


def check_signs_fact(sales: DataFrame) -> DataFrame:
    wide = sales.agg(
        F.count_if(
            (F.col("source_document_type") == "credit_memo")
            & ((F.col("quantity_signed") >= 0) | (F.col("net_sales_signed") >= 0) | (F.col("cogs_signed") >= 0))
        ).alias("m")
    )
    return rows_from(wide, [("dw_sign.credit_fact", F.col("m"), eq0)])


def check_dimension_resolution(star: Mapping[str, DataFrame]) -> DataFrame:
    sales = star["fact_sales"]
    parts = []
    for dim, key in (
        ("dim_date", "date_key"),
        ("dim_customer", "customer_key"),
        ("dim_product", "product_key"),
        ("dim_warehouse", "warehouse_key"),
        ("dim_salesperson", "salesperson_key"),
    ):
        parts.append(rows_from(unmatched_rows(sales, key, star[dim], key), [(f"dw_resolve.{dim}", F.col("m"), eq0)]))
    return union_all(parts)


def check_calendar(dim_date: DataFrame) -> DataFrame:
    wide = dim_date.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("full_date").alias("d"),
        (F.datediff(F.max("full_date"), F.min("full_date")) + 1).alias("span"),
    )
    return rows_from(
        wide,
        [
            ("dw_calendar.rows", F.abs(F.col("n") - F.coalesce(F.col("span"), F.lit(0))), eq0),
            ("dw_calendar.unique", F.col("n") - F.col("d"), eq0),
        ],
    )


# --------------------------------------------------------------------------
# Semantic layer and reports
# --------------------------------------------------------------------------

def check_kpi_coverage(name: str, table: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Missing ids + unknown ids + extra occurrences + rows with a NULL id or
    a NULL, NaN or infinite value."""
    spark = table.sparkSession
    ids = spark.createDataFrame([(k,) for k in expected], "kpi_id string")
    per_id = table.filter(F.col("kpi_id").isNotNull()).groupBy("kpi_id").count()
    missing = _count(ids.join(per_id, "kpi_id", "left_anti"), "missing")
    unknown = _count(per_id.join(ids, "kpi_id", "left_anti"), "unknown")
    extra = per_id.agg(M.sum0((F.col("count") - 1).cast("decimal(20,0)")).alias("extra"))
    v = F.col("numeric_value")
    bad = table.agg(
        F.count_if(F.col("kpi_id").isNull() | v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))).alias("bad")
    )
    wide = missing.crossJoin(unknown).crossJoin(extra).crossJoin(bad)
    total = F.col("missing") + F.col("unknown") + F.col("extra") + F.col("bad")
    return rows_from(wide, [(name, total, eq0)])


def _kpi(scorecard: DataFrame, kpi: str, alias: str) -> DataFrame:
    return scorecard.filter(F.col("kpi_id") == kpi).agg(F.max("numeric_value").alias(alias))


def _rel(tol: float = 1e-6) -> Callable:
    return lambda r: (lambda m: m <= F.greatest(F.abs(r), F.lit(1.0)) * tol)


def reconcile_scorecard_profit(scorecard: DataFrame, sales: DataFrame) -> DataFrame:
    f = sales.agg((M.sum0(F.col("net_sales_signed")) - M.sum0(F.col("cogs_signed"))).alias("f"))
    wide = f.crossJoin(_kpi(scorecard, "gross_profit", "s"))
    return rows_from(wide, [("sem_gross_profit", gap(F.col("f"), F.col("s")), le(MONEY_TOL))])


def reconcile_sum(name: str, table: DataFrame, col: str, scorecard: DataFrame, kpi: str, tol: float = MONEY_TOL, relative: bool = False) -> DataFrame:
    wide = table.agg(F.sum(F.col(col)).cast("double").alias("l")).crossJoin(_kpi(scorecard, kpi, "r"))
    distance = gap(F.coalesce(F.col("l"), F.lit(0.0)), F.col("r"))
    rule = _rel(tol)(F.col("r")) if relative else le(tol)
    return rows_from(wide, [(name, distance, rule)])


def reconcile_executive_kpis(executive: DataFrame, scorecard: DataFrame) -> DataFrame:
    s = scorecard.select("kpi_id", F.col("numeric_value").alias("_s"))
    joined = executive.join(s, "kpi_id", "left")
    wide = joined.agg(F.count_if(~F.col("numeric_value").eqNullSafe(F.col("_s"))).alias("m"))
    return rows_from(wide, [("exec_kpis", F.col("m"), le(1e-6))])


def reconcile_category_turnover(by_category: DataFrame, scorecard: DataFrame) -> DataFrame:
    ratio = M.ratio(F.sum("trailing_365d_cogs"), F.sum("inventory_value"))
    wide = by_category.agg(ratio.alias("l")).crossJoin(_kpi(scorecard, "inventory_turnover", "r"))
    return rows_from(
        wide, [("inv_category_turnover", F.abs(F.col("l") - F.col("r")), _rel()(F.col("r")))]
    )


def count_where(name: str, table: DataFrame, cond: Column, rule: Rule = eq0) -> DataFrame:
    return rows_from(table.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("m")), [(name, F.col("m"), rule)])


def check_position_ranges(positions: DataFrame) -> DataFrame:
    return count_where(
        "sem_range.position",
        positions,
        (F.col("positive_inventory_value") < 0)
        | (F.col("trailing_90d_invoice_units") < 0)
        | (F.col("excess_inventory_value_60d") < 0),
    )


def negative_any(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c) < 0)
    return cond


def check_driver_ranks(drivers: DataFrame) -> DataFrame:
    per_type = (
        drivers.filter(F.col("entity_type").isin("customer", "product", "category"))
        .groupBy("entity_type")
        .agg(F.min("net_sales_rank").alias("a"), F.min("gross_profit_rank").alias("b"))
    )
    wide = per_type.agg(F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("m"))
    return rows_from(wide, [("sales_coverage.driver_ranks", F.col("m"), lambda m: m == 3)])


def check_exception_screen(exceptions: DataFrame) -> DataFrame:
    flags = (
        F.col("low_margin_flag").cast("int") + F.col("high_discount_flag").cast("int") + F.col("high_return_flag").cast("int")
    )
    return count_where(
        "sales_screen.exceptions",
        exceptions,
        (~F.col("material_sales_flag")) | (F.col("exception_count") < 1) | (F.col("exception_count") != flags),
    )


def check_attention_screen(attention: DataFrame) -> DataFrame:
    return count_where(
        "exec_screen.attention", attention, (~F.col("material_flag")) | (F.col("attention_signal_count") < 1)
    )


def check_attention_formula(attention: DataFrame, scorecard: DataFrame, policy) -> DataFrame:
    """Attention rows whose flags or signal count differ from their
    definitions, recomputed from the row and the scorecard totals."""
    totals = (
        _kpi(scorecard, "net_sales", "_tn")
        .crossJoin(_kpi(scorecard, "inventory_value", "_ti"))
        .crossJoin(_kpi(scorecard, "gross_margin_pct", "_om"))
    )
    df = attention.crossJoin(F.broadcast(totals))
    share = float(policy.category_materiality)

    def f(c):
        return F.coalesce(c, F.lit(False))

    material = f(
        (F.abs(F.col("net_sales").cast("double")) >= F.abs(F.col("_tn")) * share - 1e-6)
        | (F.abs(F.col("inventory_value").cast("double")) >= F.abs(F.col("_ti")) * share - 1e-6)
    )
    low = f(M.settled(F.col("gross_margin_pct")) < M.settled(F.col("_om") - policy.margin_gap_points))
    excess = f(
        (F.col("inventory_value") > 0)
        & (M.settled(M.ratio(F.col("excess_inventory_value"), F.col("inventory_value"))) >= policy.excess_share)
    )
    avail = f(F.col("stockout_risk_sku_count") > 0)
    count = low.cast("int") + excess.cast("int") + avail.cast("int")
    differs = (
        (F.col("material_flag") != material)
        | (F.col("low_margin_flag") != low)
        | (F.col("excess_inventory_flag") != excess)
        | (F.col("availability_risk_flag") != avail)
        | (F.col("attention_signal_count") != count)
    )
    return count_where("exec_formula.attention", df, differs)


def check_risk_signal_formula(reporting_positions: DataFrame) -> DataFrame:
    expected = (
        F.col("slow_moving_flag").cast("int")
        + (F.col("excess_inventory_value_60d") > 0).cast("int")
        + F.col("stockout_risk_flag").cast("int")
    )
    return count_where("inv_formula.risk_signal_count", reporting_positions, ~F.col("risk_signal_count").eqNullSafe(expected))


def check_attention_flag_formula(risk_detail: DataFrame) -> DataFrame:
    wc = F.col("slow_moving_flag") | (F.col("excess_inventory_value") > 0)
    differs = (~F.col("working_capital_attention_flag").eqNullSafe(wc)) | (
        ~F.col("availability_attention_flag").eqNullSafe(F.col("stockout_risk_flag"))
    )
    return count_where("inv_formula.attention_flags", risk_detail, differs)
