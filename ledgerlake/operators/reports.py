"""KPI reports over the star schema and the inventory positions.

Every report aggregates each fact once at its own grain and joins the
aggregates afterwards (never fact to fact), so fan-out cannot inflate a
measure. One-row totals (overall margin, latest dates) are broadcast as
anchors. Ranks use the distributed dense rank from ``functions.keys``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as K
from ..functions import money as M
from ..functions.dates import date_key, key_of, last_month, within_days
from ..functions.frames import conform, union_all
from ..functions.keys import dense_ranks_desc


def _date(col) -> F.Column:
    return F.to_date(col.cast("string"), "yyyyMMdd")


def _month_key(col) -> F.Column:
    """yyyyMM as an integer from a yyyyMMdd key."""
    return F.floor(col / 100).cast("int")


def _month_start(ym) -> F.Column:
    return F.make_date(F.floor(ym / 100).cast("int"), (ym % 100).cast("int"), F.lit(1))


def _year_month(ym) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(ym / 100).cast("int"), (ym % 100).cast("int"))


# --------------------------------------------------------------------------
# Scorecard
# --------------------------------------------------------------------------

# KPI ids of the scorecard, in report order, with the scope each one covers.
SCORECARD_KPIS = (
    ("net_sales", "all_loaded_sales"),
    ("sales_growth_pct", "latest_12_months_vs_previous_12_months"),
    ("gross_profit", "all_loaded_sales"),
    ("gross_margin_pct", "all_loaded_sales"),
    ("order_count", "all_loaded_orders"),
    ("average_order_value", "all_loaded_orders"),
    ("active_customers", "all_loaded_sales"),
    ("units_sold", "all_loaded_sales"),
    ("discount_value", "all_loaded_sales"),
    ("discount_rate_pct", "all_loaded_sales"),
    ("return_value", "all_loaded_sales"),
    ("return_rate_pct", "all_loaded_sales"),
    ("inventory_value", "latest_inventory_snapshot"),
    ("inventory_turnover", "trailing_365d_cogs_over_current_positive_inventory_value"),
    ("stock_coverage_days", "current_on_hand_over_trailing_90d_average_daily_invoice_units"),
    ("slow_moving_inventory_value", "no_positive_invoice_units_in_trailing_90_days"),
    ("excess_inventory_value", "inventory_above_60_days_of_trailing_90d_average_demand"),
    ("stockout_risk_sku_count", "distinct_products_with_open_demand_above_available_quantity"),
)

# The eleven headline KPIs of the executive overview.
EXECUTIVE_KPIS = (
    "net_sales",
    "sales_growth_pct",
    "gross_profit",
    "gross_margin_pct",
    "active_customers",
    "discount_rate_pct",
    "return_rate_pct",
    "inventory_value",
    "slow_moving_inventory_value",
    "excess_inventory_value",
    "stockout_risk_sku_count",
)


def sales_totals(sales: DataFrame) -> DataFrame:
    """One row of sales KPI parts and finals over all fact_sales rows.

    Active customers here count every customer with a sales row, zero-value
    lines included (the scorecard's definition)."""
    return K.with_sales_finals(sales.agg(*K.sales_parts(active_needs_value=False)))


def trailing_window(snapshot: DataFrame, days: int = 365) -> tuple[dt.date, dt.date]:
    """First and last of the ``days`` that end with the latest snapshot date.
    Without any snapshot both lie after all data."""
    key = snapshot.agg(F.max("date_key")).first()[0]
    end = dt.date(key // 10000, key // 100 % 100, key % 100) if key else dt.date.max
    return (end - dt.timedelta(days - 1) if key else end), end


def cogs_trailing_365d(sales: DataFrame, snapshot: DataFrame, days: int = 365) -> DataFrame:
    """One row: latest snapshot date S, window start S - (days - 1) and the
    cost of goods sold of sales rows dated inside, credits with their sign."""
    start, end = trailing_window(snapshot, days)
    inside = within_days(sales, "date_key", start, end).agg(M.sum0(F.col("cogs_signed")).alias("cogs"))
    known = [F.lit(d if end < dt.date.max else None).cast("date") for d in (end, start)]
    return inside.select(known[0].alias("snapshot_date"), known[1].alias("window_start"), "cogs")


def sales_year_keys(sales: DataFrame) -> tuple[int | None, int | None, int | None]:
    """Date keys of the latest sales date, of the same day a year earlier and of that two years earlier."""
    latest = last_month(sales).agg(F.max("date_key").alias("_key"))
    return tuple(latest.select(*[date_key(F.add_months(_date(F.col("_key")), -12 * years)) for years in range(3)]).first())


def _net_between(after: int | None, until: int | None) -> F.Column:
    """Net sales after one date key and until another; 0 if there is neither."""
    day = F.col("date_key")
    return M.sum0(F.when((day > F.lit(after).cast("int")) & (day <= F.lit(until).cast("int")), K.net()))


def inventory_totals(positions: DataFrame) -> DataFrame:
    """One row of inventory KPI parts over the given positions."""
    return positions.agg(*K.inventory_parts())


def kpi_scorecard(
    sales: DataFrame, orders: DataFrame, positions: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """The eighteen KPIs over all loaded data, one row per KPI.

    The dates of all periods are looked up first, so that one pass over the
    sales gives every sales measure. Growth compares the year that ends with
    the latest sales date with the year before it.
    Stock coverage is 0 (not NULL) here when there is no demand at all.
    """
    latest, year_ago, two_years_ago = sales_year_keys(sales)
    start, end = trailing_window(snapshot)
    in_window = F.col("date_key").between(key_of(start), key_of(end))
    s = sales.agg(
        *K.sales_parts(active_needs_value=False),
        _net_between(year_ago, latest).alias("_current_year"),
        _net_between(two_years_ago, year_ago).alias("_year_before"),
        M.sum0(F.when(in_window, F.col("cogs_signed"))).alias("cogs_365d"),
    )
    s = K.with_sales_finals(s).withColumn("sales_growth_pct", K.growth_pct(F.col("_current_year"), F.col("_year_before")))
    o = orders.agg(*K.order_parts()).withColumns(K.order_finals())
    wide = s.crossJoin(o).crossJoin(inventory_totals(positions))
    coverage = F.coalesce(
        K.coverage_days(F.col("on_hand_quantity"), F.col("trailing_90d_invoice_units")), F.lit(0.0)
    )
    values = {
        "net_sales": F.col("net_sales"),
        "sales_growth_pct": F.col("sales_growth_pct"),
        "gross_profit": F.col("gross_profit"),
        "gross_margin_pct": F.col("gross_margin_pct"),
        "order_count": F.col("order_count"),
        "average_order_value": F.col("average_order_value"),
        "active_customers": F.col("active_customers"),
        "units_sold": F.col("units_sold"),
        "discount_value": F.col("discount_value"),
        "discount_rate_pct": F.col("discount_rate_pct"),
        "return_value": F.col("return_value"),
        "return_rate_pct": F.col("return_rate_pct"),
        "inventory_value": F.col("inventory_value"),
        "inventory_turnover": M.ratio(F.col("cogs_365d"), F.col("inventory_value")),
        "stock_coverage_days": coverage,
        "slow_moving_inventory_value": F.col("slow_moving_inventory_value"),
        "excess_inventory_value": F.col("excess_inventory_value"),
        "stockout_risk_sku_count": F.col("stockout_risk_sku_count"),
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(kpi).alias("kpi_id"),
                values[kpi].cast("double").alias("numeric_value"),
                F.lit(scope).alias("reference_scope"),
            )
            for kpi, scope in SCORECARD_KPIS
        ]
    )
    return wide.select(F.inline(rows))


def executive_kpis(scorecard: DataFrame) -> DataFrame:
    """The eleven headline KPIs, values as in the scorecard."""
    return scorecard.filter(F.col("kpi_id").isin(*EXECUTIVE_KPIS))


# --------------------------------------------------------------------------
# Sales and margin reports
# --------------------------------------------------------------------------

SALES_MARGIN_MONTHLY = (
    "month_start date, year_month string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, units_sold decimal(38,4), discount_value decimal(38,4), "
    "discount_rate_pct double, return_value decimal(38,4), return_rate_pct double, "
    "active_customers bigint, order_count bigint, average_order_value double"
)


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales KPI parts and finals per posting month (``_ym`` = yyyyMM)."""
    return K.with_sales_finals(
        sales.groupBy(_month_key(F.col("date_key")).alias("_ym")).agg(*K.sales_parts())
    )


def sales_margin_monthly(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sales and margin KPIs for every month with sales rows; order
    counts by order date (0 when none) and average order value (NULL then).
    Active customers need a non-zero line."""
    m = monthly_sales(sales)
    o = orders.groupBy(_month_key(F.col("order_date_key")).alias("_ym")).agg(*K.order_parts())
    out = m.join(o, "_ym", "left").withColumns(
        {
            "month_start": _month_start(F.col("_ym")),
            "year_month": _year_month(F.col("_ym")),
            "order_count": F.coalesce(F.col("order_count"), F.lit(0)),
            "average_order_value": M.ratio(F.col("ordered_net_value"), F.col("order_count")),
        }
    )
    return conform(out, SALES_MARGIN_MONTHLY)


SALES_MARGIN_DRIVERS = (
    "entity_type string, entity_key string, entity_label string, entity_group string, "
    "net_sales decimal(38,4), gross_profit decimal(38,4), gross_margin_pct double, "
    "units_sold decimal(38,4), discount_value decimal(38,4), discount_rate_pct double, "
    "return_value decimal(38,4), return_rate_pct double, net_sales_rank int, gross_profit_rank int, "
    "discount_rate_rank int, return_rate_rank int"
)

_ADDITIVE = ("net_sales", "cogs", "gross_sales", "units_sold", "discount_value", "invoice_sales", "credit_memo_sales")


def driver_kpis(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales KPIs per customer, product and category, unranked.

    Products are aggregated from the fact once; categories are rolled up
    from the product rows (every part is additive), so the fact is read
    twice, not three times.
    """
    by_customer = sales.groupBy("customer_key").agg(*K.sales_parts())
    by_product = sales.groupBy("product_key").agg(*K.sales_parts())
    cust = by_customer.join(dim_customer, "customer_key").select(
        F.lit("customer").alias("entity_type"),
        F.col("customer_id").alias("entity_key"),
        F.col("customer_name").alias("entity_label"),
        F.col("customer_group").alias("entity_group"),
        *_ADDITIVE,
    )
    prod_rows = by_product.join(dim_product, "product_key")
    prod = prod_rows.select(
        F.lit("product").alias("entity_type"),
        F.col("product_id").alias("entity_key"),
        F.col("product_name").alias("entity_label"),
        F.col("category_name").alias("entity_group"),
        *_ADDITIVE,
    )
    cat = prod_rows.groupBy("category_code").agg(
        F.max("category_name").alias("category_name"), *[F.sum(c).cast(M.DEC).alias(c) for c in _ADDITIVE]
    ).select(
        F.lit("category").alias("entity_type"),
        F.col("category_code").alias("entity_key"),
        F.col("category_name").alias("entity_label"),
        F.col("category_name").alias("entity_group"),
        *_ADDITIVE,
    )
    return K.with_sales_finals(union_all([cust, prod, cat]))


DRIVER_RANKS = {
    "net_sales_rank": "net_sales",
    "gross_profit_rank": "gross_profit",
    "discount_rate_rank": "discount_rate_pct",
    "return_rate_rank": "return_rate_pct",
}


def sales_margin_drivers(kpis: DataFrame) -> DataFrame:
    """Driver KPIs (from ``driver_kpis``) with four dense ranks within each
    entity type (highest first, ties share a rank, NULL last): net sales,
    gross profit, discount rate and return rate."""
    ranked = dense_ranks_desc(kpis, ["entity_type"], ["entity_type", "entity_key"], DRIVER_RANKS)
    return conform(ranked, SALES_MARGIN_DRIVERS)


@dataclass(frozen=True)
class ScreenPolicy:
    """Thresholds of the exception and attention screens."""

    sales_materiality: Decimal = Decimal("0.005")
    margin_gap_points: float = 5.0
    discount_gap_points: float = 2.0
    return_gap_points: float = 2.0
    category_materiality: Decimal = Decimal("0.02")
    excess_share: float = 0.25


SALES_MARGIN_EXCEPTIONS = (
    "entity_type string, entity_key string, entity_label string, entity_group string, "
    "net_sales decimal(38,4), gross_profit decimal(38,4), gross_margin_pct double, "
    "discount_value decimal(38,4), discount_rate_pct double, return_value decimal(38,4), "
    "return_rate_pct double, low_margin_flag boolean, high_discount_flag boolean, "
    "high_return_flag boolean, material_sales_flag boolean, exception_count int"
)


def screen_flags(rows: DataFrame, overall: DataFrame, policy: ScreenPolicy = ScreenPolicy()) -> DataFrame:
    """Exception flags of entity rows against one overall row (columns
    ``_total_net``, ``_overall_margin``, ``_overall_discount``,
    ``_overall_return``). A comparison with NULL is false."""
    flagged = rows.crossJoin(F.broadcast(overall))
    share = M.lit_dec(policy.sales_materiality, 10, 6)

    def f(cond):
        return F.coalesce(cond, F.lit(False))

    flagged = flagged.withColumns(
        {
            "material_sales_flag": f(F.col("net_sales") >= F.abs(F.col("_total_net")) * share),
            "low_margin_flag": f(M.settled(F.col("gross_margin_pct")) < M.settled(F.col("_overall_margin") - policy.margin_gap_points)),
            "high_discount_flag": f(
                M.settled(F.col("discount_rate_pct")) > M.settled(F.col("_overall_discount") + policy.discount_gap_points)
            ),
            "high_return_flag": f(
                M.settled(F.col("return_rate_pct")) > M.settled(F.col("_overall_return") + policy.return_gap_points)
            ),
        }
    )
    return flagged.withColumn(
        "exception_count",
        F.col("low_margin_flag").cast("int")
        + F.col("high_discount_flag").cast("int")
        + F.col("high_return_flag").cast("int"),
    )


def overall_row(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("net_sales").alias("_total_net"),
        F.col("gross_margin_pct").alias("_overall_margin"),
        F.col("discount_rate_pct").alias("_overall_discount"),
        F.col("return_rate_pct").alias("_overall_return"),
    )


def sales_margin_exceptions(
    drivers: DataFrame, sales: DataFrame, policy: ScreenPolicy = ScreenPolicy()
) -> DataFrame:
    """Material customers and products whose margin is more than 5 points
    below the overall margin, or whose discount or return rate is more than
    2 points above the overall rate. Only material rows with at least one
    flag are listed."""
    rows = drivers.filter(F.col("entity_type").isin("customer", "product"))
    flagged = screen_flags(rows, overall_row(sales_totals(sales)), policy)
    out = flagged.filter(F.col("material_sales_flag") & (F.col("exception_count") >= 1))
    return conform(out, SALES_MARGIN_EXCEPTIONS)


# --------------------------------------------------------------------------
# Executive overview
# --------------------------------------------------------------------------

EXECUTIVE_CATEGORIES = (
    "category_code string, category_name string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, discount_rate_pct double, return_rate_pct double, "
    "inventory_value decimal(38,4), slow_moving_inventory_value decimal(38,4), "
    "excess_inventory_value decimal(38,4), stockout_risk_sku_count bigint, excess_inventory_share double"
)


def category_inventory(positions: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Inventory KPI parts per category over the given positions."""
    return (
        positions.join(dim_product.select("product_key", "category_code", "category_name"), "product_key")
        .groupBy("category_code")
        .agg(F.max("category_name").alias("_inv_category_name"), *K.inventory_parts())
    )


def executive_categories(drivers: DataFrame, positions: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales of each category beside its inventory, keeping categories that
    have either side; missing amounts are 0 and missing ratios NULL."""
    sales_side = drivers.filter(F.col("entity_type") == "category").select(
        F.col("entity_key").alias("category_code"),
        F.col("entity_label").alias("_sales_category_name"),
        "net_sales",
        "gross_profit",
        "gross_margin_pct",
        "discount_rate_pct",
        "return_rate_pct",
    )
    inv = category_inventory(positions, dim_product)
    out = sales_side.join(inv, "category_code", "full")
    out = out.select(
        "category_code",
        F.coalesce(F.col("_sales_category_name"), F.col("_inv_category_name")).alias("category_name"),
        M.coalesce0(F.col("net_sales")).alias("net_sales"),
        M.coalesce0(F.col("gross_profit")).alias("gross_profit"),
        "gross_margin_pct",
        "discount_rate_pct",
        "return_rate_pct",
        M.coalesce0(F.col("inventory_value")).alias("inventory_value"),
        M.coalesce0(F.col("slow_moving_inventory_value")).alias("slow_moving_inventory_value"),
        M.coalesce0(F.col("excess_inventory_value")).alias("excess_inventory_value"),
        F.coalesce(F.col("stockout_risk_sku_count"), F.lit(0)).alias("stockout_risk_sku_count"),
    ).withColumn("excess_inventory_share", M.ratio(F.col("excess_inventory_value"), F.col("inventory_value")))
    return conform(out, EXECUTIVE_CATEGORIES)


EXECUTIVE_ATTENTION = (
    "category_code string, category_name string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, inventory_value decimal(38,4), slow_moving_inventory_value decimal(38,4), "
    "excess_inventory_value decimal(38,4), stockout_risk_sku_count bigint, low_margin_flag boolean, "
    "excess_inventory_flag boolean, availability_risk_flag boolean, material_flag boolean, "
    "attention_signal_count int"
)


def attention_flags(categories: DataFrame, totals: DataFrame, policy: ScreenPolicy = ScreenPolicy()) -> DataFrame:
    """Attention flags of category rows against one totals row (columns
    ``_total_net``, ``_total_inventory``, ``_overall_margin``)."""
    share = M.lit_dec(policy.category_materiality, 10, 6)
    df = categories.crossJoin(F.broadcast(totals))

    def f(cond):
        return F.coalesce(cond, F.lit(False))

    df = df.withColumns(
        {
            "material_flag": f(
                (F.abs(F.col("net_sales")) >= F.abs(F.col("_total_net")) * share)
                | (F.abs(F.col("inventory_value")) >= F.abs(F.col("_total_inventory")) * share)
            ),
            "low_margin_flag": f(M.settled(F.col("gross_margin_pct")) < M.settled(F.col("_overall_margin") - policy.margin_gap_points)),
            "excess_inventory_flag": f(
                (F.col("inventory_value") > 0) & (M.settled(F.col("excess_inventory_share")) >= policy.excess_share)
            ),
            "availability_risk_flag": f(F.col("stockout_risk_sku_count") > 0),
        }
    )
    return df.withColumn(
        "attention_signal_count",
        F.col("low_margin_flag").cast("int")
        + F.col("excess_inventory_flag").cast("int")
        + F.col("availability_risk_flag").cast("int"),
    )


def executive_attention(
    categories: DataFrame, sales: DataFrame, positions: DataFrame, policy: ScreenPolicy = ScreenPolicy()
) -> DataFrame:
    """Material categories (2% of total sales or of total inventory) with
    weak margin, a large excess share or stockout risk."""
    totals = (
        sales_totals(sales)
        .select(F.col("net_sales").alias("_total_net"), F.col("gross_margin_pct").alias("_overall_margin"))
        .crossJoin(inventory_totals(positions).select(F.col("inventory_value").alias("_total_inventory")))
    )
    df = attention_flags(categories, totals, policy)
    out = df.filter(F.col("material_flag") & (F.col("attention_signal_count") >= 1))
    return conform(out, EXECUTIVE_ATTENTION)


# --------------------------------------------------------------------------
# Inventory reports
# --------------------------------------------------------------------------

def inventory_group_parts() -> list:
    """Aggregates of reporting positions shared by the category and
    warehouse reports."""
    slow = F.col("slow_moving_flag")
    risk = F.col("stockout_risk_flag")
    return [
        M.sum0(F.col("positive_inventory_value")).alias("inventory_value"),
        M.sum0(F.col("trailing_365d_cogs")).alias("trailing_365d_cogs"),
        M.sum0(F.col("on_hand_quantity")).alias("on_hand_quantity"),
        M.sum0(F.col("trailing_90d_invoice_units")).alias("_units_90d"),
        M.sum0(F.when(slow, F.col("positive_inventory_value"))).alias("slow_moving_inventory_value"),
        M.sum0(F.col("excess_inventory_value_60d")).alias("excess_inventory_value"),
        F.count_distinct(F.when(risk, F.col("product_key"))).alias("stockout_risk_sku_count"),
        F.count_distinct(F.col("product_key")).alias("product_count"),
        F.count_if(slow).alias("slow_moving_position_count"),
        F.count_if(F.col("excess_inventory_value_60d") > 0).alias("excess_position_count"),
        F.count_if(risk).alias("stockout_risk_position_count"),
    ]


def inventory_group_finals() -> dict:
    return {
        "inventory_turnover": M.ratio(F.col("trailing_365d_cogs"), F.col("inventory_value")),
        "average_daily_units_90d": K.average_daily_units(F.col("_units_90d")),
        "stock_coverage_days": K.coverage_days(F.col("on_hand_quantity"), F.col("_units_90d")),
    }


INVENTORY_BY_CATEGORY = (
    "category_code string, category_name string, inventory_value decimal(38,4), "
    "trailing_365d_cogs decimal(38,4), inventory_turnover double, on_hand_quantity decimal(38,4), "
    "average_daily_units_90d double, stock_coverage_days double, slow_moving_inventory_value decimal(38,4), "
    "excess_inventory_value decimal(38,4), stockout_risk_sku_count bigint, product_count bigint, "
    "slow_moving_position_count bigint, excess_position_count bigint, stockout_risk_position_count bigint"
)


def inventory_by_category(reporting_positions: DataFrame) -> DataFrame:
    out = (
        reporting_positions.groupBy("category_code")
        .agg(F.max("category_name").alias("category_name"), *inventory_group_parts())
        .withColumns(inventory_group_finals())
    )
    return conform(out, INVENTORY_BY_CATEGORY)


INVENTORY_BY_WAREHOUSE = (
    "warehouse_id string, warehouse_code string, warehouse_name string, warehouse_region string, "
    "inventory_value decimal(38,4), trailing_365d_cogs decimal(38,4), inventory_turnover double, "
    "on_hand_quantity decimal(38,4), average_daily_units_90d double, stock_coverage_days double, "
    "slow_moving_inventory_value decimal(38,4), excess_inventory_value decimal(38,4), "
    "stockout_risk_sku_count bigint, stockout_risk_position_count bigint"
)


def inventory_by_warehouse(reporting_positions: DataFrame) -> DataFrame:
    out = (
        reporting_positions.groupBy("warehouse_id")
        .agg(
            F.max("warehouse_code").alias("warehouse_code"),
            F.max("warehouse_name").alias("warehouse_name"),
            F.max("warehouse_region").alias("warehouse_region"),
            *inventory_group_parts(),
        )
        .withColumns(inventory_group_finals())
    )
    return conform(out, INVENTORY_BY_WAREHOUSE)


# --------------------------------------------------------------------------
# Period helpers
# --------------------------------------------------------------------------

def latest_complete_months(sales: DataFrame, months: int = 12) -> DataFrame:
    """One row: the latest ``months`` complete calendar months ending at or
    before the latest posting date in the sales fact."""
    latest = last_month(sales).agg(F.max("date_key").alias("_l_key")).select(_date(F.col("_l_key")).alias("_l"))
    end = F.date_sub(F.trunc(F.date_add(F.col("_l"), 1), "month"), 1)
    out = latest.select(end.alias("period_end")).select(
        F.add_months(F.trunc(F.col("period_end"), "month"), -(months - 1)).alias("period_start"),
        "period_end",
        F.lit(months).alias("months"),
    )
    return conform(out, "period_start date, period_end date, months int")


NET_SALES_PRIOR_YEAR = (
    "year_month string, net_sales decimal(38,4), net_sales_py decimal(38,4), sales_growth_pct double"
)


def net_sales_prior_year(sales: DataFrame) -> DataFrame:
    """Net sales per month beside the same calendar month a year earlier
    (whole month to whole month) and the growth between them."""
    monthly = sales.groupBy(_month_key(F.col("date_key")).alias("_ym")).agg(M.sum0(K.net()).alias("net_sales"))
    prior = monthly.select((F.col("_ym") + 100).alias("_ym"), F.col("net_sales").alias("_py"))
    out = monthly.join(prior, "_ym", "left").select(
        _year_month(F.col("_ym")).alias("year_month"),
        "net_sales",
        M.coalesce0(F.col("_py")).alias("net_sales_py"),
    )
    out = out.withColumn("sales_growth_pct", K.growth_pct(F.col("net_sales"), F.col("net_sales_py")))
    return conform(out, NET_SALES_PRIOR_YEAR)




INVENTORY_VALUE_BY_MONTH = (
    "warehouse_id string, year_month string, receipts_quantity decimal(38,4), issues_quantity decimal(38,4), "
    "net_quantity decimal(38,4), value_movement decimal(38,4), closing_quantity decimal(38,4), "
    "closing_value decimal(38,4)"
)


def inventory_value_by_month(movements: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Stock movements per warehouse and posting month: quantities in and
    out, the signed value movement, and the closing quantity and value at
    month end (running sums over the warehouse's months).

    Movements are aggregated to (warehouse, month) first; the running sums
    then run over one small partition per warehouse (one row per month), so
    no task holds a warehouse's raw movements.
    """
    monthly = (
        movements.join(dim_warehouse.select("warehouse_key", "warehouse_id"), "warehouse_key")
        .groupBy("warehouse_id", _month_key(F.col("date_key")).alias("_ym"))
        .agg(
            M.sum0(F.when(F.col("quantity_signed") > 0, F.col("quantity_signed"))).alias("receipts_quantity"),
            M.sum0(F.when(F.col("quantity_signed") < 0, -F.col("quantity_signed"))).alias("issues_quantity"),
            M.sum0(F.col("quantity_signed")).alias("net_quantity"),
            M.sum0(F.col("inventory_value_movement_signed")).alias("value_movement"),
        )
    )
    to_date = Window.partitionBy("warehouse_id").orderBy("_ym").rowsBetween(Window.unboundedPreceding, 0)
    out = monthly.withColumns(
        {
            "year_month": _year_month(F.col("_ym")),
            "closing_quantity": F.sum("net_quantity").over(to_date),
            "closing_value": F.sum("value_movement").over(to_date),
        }
    )
    return conform(out, INVENTORY_VALUE_BY_MONTH)
