"""KPI formulas, defined once and shared by every report.

Sales KPIs are two-step: additive parts aggregated over ``fact_sales`` rows
(decimal sums, exact and order-independent), then final expressions over
those parts (ratios as doubles, computed last, NULL over a zero divisor).
Order KPIs read ``fact_sales_order``; inventory KPIs read the inventory
positions. Percentages are multiplied by 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import money as M


def net() -> Column:
    return F.col("net_sales_signed")


def is_invoice() -> Column:
    return F.col("source_document_type") == F.lit("invoice")


def is_credit() -> Column:
    return F.col("source_document_type") == F.lit("credit_memo")


def sales_sums() -> list[Column]:
    """The additive aggregate expressions over fact_sales rows."""
    return [
        M.sum0(net()).alias("net_sales"),
        M.sum0(F.col("cogs_signed")).alias("cogs"),
        M.sum0(F.col("gross_sales_signed")).alias("gross_sales"),
        M.sum0(F.col("quantity_signed")).alias("units_sold"),
        M.sum0(F.col("discount_signed")).alias("discount_value"),
        M.sum0(F.when(is_invoice(), net())).alias("invoice_sales"),
        M.sum0(F.when(is_credit(), net())).alias("credit_memo_sales"),
        F.count(F.lit(1)).alias("sales_rows"),
    ]


def sales_parts(customer_col: str = "customer_key", active_needs_value: bool = True) -> list[Column]:
    """Aggregate expressions over fact_sales rows.

    Active customers count customers with a non-zero net line; with
    ``active_needs_value=False`` every customer with a row counts.
    """
    active = F.when(net() != 0, F.col(customer_col)) if active_needs_value else F.col(customer_col)
    return [*sales_sums(), F.count_distinct(active).alias("active_customers")]


def sales_finals() -> dict[str, Column]:
    """Final sales KPIs over the parts of ``sales_parts``."""
    profit = F.col("net_sales") - F.col("cogs")
    return_value = -F.col("credit_memo_sales")
    return {
        "gross_profit": profit.cast(M.DEC),
        "gross_margin_pct": M.pct(profit, F.col("net_sales")),
        "discount_rate_pct": M.pct(F.col("discount_value"), F.col("gross_sales")),
        "return_value": return_value.cast(M.DEC),
        "return_rate_pct": M.pct(return_value, F.col("invoice_sales")),
    }


def with_sales_finals(df):
    return df.withColumns(sales_finals())


def order_parts() -> list[Column]:
    """Aggregate expressions over fact_sales_order rows."""
    return [
        F.count_distinct(F.col("sales_order_id")).alias("order_count"),
        M.sum0(F.col("net_order_amount")).alias("ordered_net_value"),
    ]


def order_finals() -> dict[str, Column]:
    return {"average_order_value": M.ratio(F.col("ordered_net_value"), F.col("order_count"))}


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / |previous| x 100, NULL when previous is 0."""
    return M.ratio(current - previous, F.abs(previous)) * F.lit(100.0)


def inventory_parts() -> list[Column]:
    """Aggregate expressions over inventory position rows."""
    slow = F.col("slow_moving_flag")
    return [
        M.sum0(F.col("positive_inventory_value")).alias("inventory_value"),
        M.sum0(F.when(slow, F.col("positive_inventory_value"))).alias("slow_moving_inventory_value"),
        M.sum0(F.col("excess_inventory_value_60d")).alias("excess_inventory_value"),
        F.count_distinct(F.when(F.col("stockout_risk_flag"), F.col("product_key"))).alias("stockout_risk_sku_count"),
        M.sum0(F.col("on_hand_quantity")).alias("on_hand_quantity"),
        M.sum0(F.col("trailing_90d_invoice_units")).alias("trailing_90d_invoice_units"),
    ]


def average_daily_units(units: Column, days: int = 90) -> Column:
    """Units per day of a demand window of ``days`` days."""
    return units.cast("double") / F.lit(float(days))


def coverage_days(on_hand: Column, units_90d: Column) -> Column:
    """Sum of on hand / sum of average daily units; NULL without demand."""
    return F.try_divide(on_hand.cast("double"), average_daily_units(units_90d))
