"""Inventory positions: demand, recency, coverage and risk per product and
warehouse at the latest snapshot.

Demand means invoice lines with a positive quantity, so returns never lower
it. Sales of past months are kept as one row per month, product and warehouse
(``position_months``), so that demand, the last sale and trailing cost need
no scan of all sales: only months that a period covers in part are read from
the fact. Everything is aggregated per position before it is joined to the
snapshot, so no join ever fans out.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import key_of, lit_date, within_days
from ..functions.frames import conform
from ..functions.measures import average_daily_units


@dataclass(frozen=True)
class PositionPolicy:
    """Windows of the inventory screens, in days."""

    demand_days: int = 90
    target_days: int = 60
    slow_days: int = 90
    cogs_days: int = 365


POSITION_MONTHS = (
    "month_key int, product_key bigint, warehouse_key bigint, invoice_units decimal(38,4), last_sale_key int, "
    "cogs decimal(38,4)"
)


def position_months(sales: DataFrame) -> DataFrame:
    """Sales per month, product and warehouse: units of invoice lines with a
    positive quantity, the date key of the last one, and the cost of all goods
    sold, credits with their sign."""
    demand = (F.col("source_document_type") == "invoice") & (F.col("quantity_signed") > 0)
    month = F.floor(F.col("date_key") / 100).cast("int").alias("month_key")
    return conform(
        sales.select("date_key", "product_key", "warehouse_key", "source_document_type", "quantity_signed", "cogs_signed")
        .groupBy(month, "product_key", "warehouse_key")
        .agg(
            F.sum(F.when(demand, F.col("quantity_signed"))).alias("invoice_units"),
            F.max(F.when(demand, F.col("date_key"))).alias("last_sale_key"),
            F.sum("cogs_signed").alias("cogs"),
        ),
        POSITION_MONTHS,
    )


@dataclass(frozen=True)
class PositionSales:
    """Sales per position over any period: ``months`` are the ``position_months`` of ``sales``."""

    sales: DataFrame
    months: DataFrame

    def between(self, first: dt.date | None, last: dt.date) -> DataFrame:
        """invoice_units, last_sale_key and cogs of each position from ``first`` to ``last``, both included."""
        start, end = first, last  # of the whole months between them
        if first and first.day > 1:
            start = first.replace(day=calendar.monthrange(first.year, first.month)[1]) + dt.timedelta(1)
        if last.day < calendar.monthrange(last.year, last.month)[1]:
            end = last.replace(day=1) - dt.timedelta(1)
        if start and start > end:
            partial, whole = [(first, last)], self.months.limit(0)
        else:
            partial = [(a, b) for a, b in ((first, start and start - dt.timedelta(1)), (end + dt.timedelta(1) if end < last else None, last)) if a and b and a <= b]
            whole = self.months.filter(F.col("month_key") <= key_of(end) // 100)
            whole = whole.filter(F.col("month_key") >= key_of(start) // 100) if start else whole
        for a, b in partial:
            whole = whole.union(position_months(within_days(self.sales, "date_key", a, b)))
        sums = [F.sum("invoice_units").alias("invoice_units"), F.max("last_sale_key").alias("last_sale_key"), F.sum("cogs").alias("cogs")]
        return whole.groupBy("product_key", "warehouse_key").agg(*sums)


def latest_date(snapshot: DataFrame) -> dt.date:
    """The latest snapshot date; without any, the last of all dates."""
    key = snapshot.agg(F.max("date_key")).first()[0]
    return dt.date(key // 10000, key // 100 % 100, key % 100) if key else dt.date.max


INVENTORY_POSITION = (
    "snapshot_date date, product_key bigint, warehouse_key bigint, on_hand_quantity decimal(38,4), "
    "reserved_quantity decimal(38,4), available_quantity decimal(38,4), unit_cost_at_snapshot decimal(18,4), "
    "positive_inventory_value decimal(38,4), trailing_90d_invoice_units decimal(38,4), "
    "average_daily_units_90d double, last_positive_sale_date date, days_since_last_positive_sale int, "
    "open_order_quantity decimal(38,4), stock_coverage_days double, slow_moving_flag boolean, "
    "target_stock_quantity_60d double, excess_quantity_60d double, excess_inventory_value_60d decimal(38,4), "
    "stockout_risk_flag boolean"
)


def inventory_position(
    snapshot: DataFrame,
    sales: PositionSales,
    orders: DataFrame,
    policy: PositionPolicy = PositionPolicy(),
) -> DataFrame:
    """Screen every position of the latest snapshot.

    * trailing demand: invoice units in the last ``demand_days`` days up to S;
      average daily units = that / ``demand_days``;
    * recency: the latest demand date up to S and the days since it;
    * open orders: positive outstanding order quantities, any date;
    * coverage: on hand / average daily units (NULL without demand);
    * slow moving: never sold, or last sale before S - (``slow_days`` - 1);
    * excess: stock above ``target_days`` of average demand, valued at
      standard cost - computed exactly before rounding, so a position whose
      stock equals its target shows no excess;
    * stockout risk: open orders above the non-negative available stock.
    """
    day = latest_date(snapshot)
    latest = snapshot.filter(F.col("date_key") == key_of(day)).withColumn("_s", lit_date(day))
    demand = sales.between(day - dt.timedelta(policy.demand_days - 1), day).select("product_key", "warehouse_key", F.col("invoice_units").alias("_units"))
    last_sale = sales.between(None, day).select("product_key", "warehouse_key", F.col("last_sale_key").alias("_last_key"))
    open_orders = (
        orders.filter(F.col("outstanding_quantity") > 0)
        .groupBy("product_key", "warehouse_key")
        .agg(F.sum("outstanding_quantity").alias("_open"))
    )
    pos = latest
    for part in (demand, last_sale, open_orders):
        pos = pos.join(part, ["product_key", "warehouse_key"], "left")
    zero4 = F.lit(Decimal("0")).cast("decimal(38,4)")
    units = M.coalesce0(F.col("_units"))
    on_hand = F.col("on_hand_quantity")
    stock = F.greatest(on_hand, zero4)
    last = F.to_date(F.col("_last_key").cast("string"), "yyyyMMdd")
    daily = average_daily_units(units, policy.demand_days)
    # Stock above target, times demand_days: exact in decimal.
    over = F.greatest(
        stock.cast("decimal(24,4)") * F.lit(Decimal(policy.demand_days))
        - units.cast("decimal(24,4)") * F.lit(Decimal(policy.target_days)),
        zero4,
    )
    out = pos.select(
        F.col("_s").alias("snapshot_date"),
        "product_key",
        "warehouse_key",
        "on_hand_quantity",
        "reserved_quantity",
        "available_quantity",
        "unit_cost_at_snapshot",
        F.round(M.times(stock, F.col("unit_cost_at_snapshot"), "decimal(19,4)"), 4).alias("positive_inventory_value"),
        units.alias("trailing_90d_invoice_units"),
        daily.alias("average_daily_units_90d"),
        last.alias("last_positive_sale_date"),
        F.datediff(F.col("_s"), last).cast("int").alias("days_since_last_positive_sale"),
        M.coalesce0(F.col("_open")).alias("open_order_quantity"),
        F.when(units > 0, on_hand.cast("double") / daily).alias("stock_coverage_days"),
        (last.isNull() | (last < lit_date(day - dt.timedelta(policy.slow_days - 1)))).alias("slow_moving_flag"),
        (daily * F.lit(float(policy.target_days))).alias("target_stock_quantity_60d"),
        (over.cast("double") / F.lit(float(policy.demand_days))).alias("excess_quantity_60d"),
        M.round4_exact_ratio(
            M.times(over, F.col("unit_cost_at_snapshot")), policy.demand_days
        ).alias("excess_inventory_value_60d"),
    )
    open_qty = F.col("open_order_quantity")
    out = out.withColumn(
        "stockout_risk_flag", (open_qty > 0) & (open_qty > F.greatest(F.col("available_quantity"), zero4))
    )
    return conform(out, INVENTORY_POSITION)


REPORTING_EXTRA = (
    "product_id string, product_no string, product_name string, category_code string, category_name string, "
    "warehouse_id string, warehouse_code string, warehouse_name string, warehouse_region string, "
    "trailing_365d_cogs decimal(38,4), position_inventory_turnover double, risk_signal_count int"
)
INVENTORY_REPORTING_POSITION = INVENTORY_POSITION + ", " + REPORTING_EXTRA


def inventory_reporting_position(
    positions: DataFrame,
    sales: PositionSales,
    dim_product: DataFrame,
    dim_warehouse: DataFrame,
    policy: PositionPolicy = PositionPolicy(),
) -> DataFrame:
    """Positions with product, category and warehouse labels, trailing-year
    cost of goods sold, position turnover and a risk signal count (slow +
    excess value > 0 + stockout risk)."""
    prod = dim_product.select(
        "product_key", "product_id", "product_no", "product_name", "category_code", "category_name"
    )
    wh = dim_warehouse.select(
        "warehouse_key",
        "warehouse_id",
        "warehouse_code",
        "warehouse_name",
        F.col("region").alias("warehouse_region"),
    )
    end = positions.agg(F.max("snapshot_date")).first()[0] or dt.date.max
    cogs = sales.between(end - dt.timedelta(policy.cogs_days - 1), end).select("product_key", "warehouse_key", F.col("cogs").alias("_cogs"))
    out = (
        positions.join(prod, "product_key", "left")
        .join(wh, "warehouse_key", "left")
        .join(cogs, ["product_key", "warehouse_key"], "left")
        .withColumn("trailing_365d_cogs", M.coalesce0(F.col("_cogs")))
    )
    out = out.withColumn(
        "position_inventory_turnover", M.ratio(F.col("trailing_365d_cogs"), F.col("positive_inventory_value"))
    ).withColumn(
        "risk_signal_count",
        (
            F.col("slow_moving_flag").cast("int")
            + (F.col("excess_inventory_value_60d") > 0).cast("int")
            + F.col("stockout_risk_flag").cast("int")
        ),
    )
    return conform(out, INVENTORY_REPORTING_POSITION)


INVENTORY_RISK_DETAIL = (
    "snapshot_date date, product_key bigint, product_id string, product_no string, product_name string, "
    "category_code string, category_name string, warehouse_key bigint, warehouse_id string, "
    "warehouse_code string, warehouse_name string, on_hand_quantity decimal(38,4), "
    "reserved_quantity decimal(38,4), available_quantity decimal(38,4), inventory_value decimal(38,4), "
    "average_daily_units_90d double, stock_coverage_days double, days_since_last_positive_sale int, "
    "open_order_quantity decimal(38,4), slow_moving_flag boolean, excess_quantity_60d double, "
    "excess_inventory_value decimal(38,4), stockout_risk_flag boolean, trailing_365d_cogs decimal(38,4), "
    "position_inventory_turnover double, risk_signal_count int, working_capital_attention_flag boolean, "
    "availability_attention_flag boolean"
)


def inventory_risk_detail(reporting_positions: DataFrame) -> DataFrame:
    """Every position with its risk measures and two attention flags:
    working capital (slow or excess value > 0) and availability (stockout
    risk). Nothing is filtered out."""
    out = reporting_positions.withColumns(
        {
            "inventory_value": F.col("positive_inventory_value"),
            "excess_inventory_value": F.col("excess_inventory_value_60d"),
            "working_capital_attention_flag": F.col("slow_moving_flag") | (F.col("excess_inventory_value_60d") > 0),
            "availability_attention_flag": F.col("stockout_risk_flag"),
        }
    )
    return conform(out, INVENTORY_RISK_DETAIL)
