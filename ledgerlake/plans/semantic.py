"""The semantic layer of a warehouse: positions, scorecard and reports.

Inventory positions feed most inventory and executive reports, so they are
materialized once per warehouse (``Warehouse.semantic_table``); the other
reports are cheap aggregates over the written star and stay lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import positions as P
from ..operators import reports as R
from .warehouse import Warehouse

POLICY = P.PositionPolicy()
SCREENS = R.ScreenPolicy()


def position_sales(wh: Warehouse) -> P.PositionSales:
    """Sales per position, with the sums of whole months stored once."""
    return P.PositionSales(wh["fact_sales"], wh.semantic_table("position_months", lambda w: P.position_months(w["fact_sales"])))


def inventory_position(wh: Warehouse) -> DataFrame:
    return wh.semantic_table(
        "inventory_position",
        lambda w: P.inventory_position(
            w["fact_inventory_snapshot"], position_sales(w), w["fact_sales_order"], POLICY
        ),
    )


def inventory_reporting_position(wh: Warehouse) -> DataFrame:
    return wh.semantic_table(
        "inventory_reporting_position",
        lambda w: P.inventory_reporting_position(
            inventory_position(w), position_sales(w), w["dim_product"], w["dim_warehouse"], POLICY
        ),
    )


def inventory_risk_detail(wh: Warehouse) -> DataFrame:
    return P.inventory_risk_detail(inventory_reporting_position(wh))


def kpi_scorecard(wh: Warehouse) -> DataFrame:
    return wh.semantic_table(
        "kpi_scorecard",
        lambda w: R.kpi_scorecard(
            w["fact_sales"], w["fact_sales_order"], inventory_position(w), w["fact_inventory_snapshot"]
        ),
    )


def executive_kpis(wh: Warehouse) -> DataFrame:
    return R.executive_kpis(kpi_scorecard(wh))


def sales_margin_monthly(wh: Warehouse) -> DataFrame:
    return R.sales_margin_monthly(wh["fact_sales"], wh["fact_sales_order"])


def driver_kpis(wh: Warehouse) -> DataFrame:
    return wh.semantic_table(
        "driver_kpis", lambda w: R.driver_kpis(w["fact_sales"], w["dim_customer"], w["dim_product"])
    )


def sales_margin_drivers(wh: Warehouse) -> DataFrame:
    return wh.semantic_table("sales_margin_drivers", lambda w: R.sales_margin_drivers(driver_kpis(w)))


def sales_margin_exceptions(wh: Warehouse) -> DataFrame:
    return R.sales_margin_exceptions(sales_margin_drivers(wh), wh["fact_sales"], SCREENS)


def executive_categories(wh: Warehouse) -> DataFrame:
    return R.executive_categories(sales_margin_drivers(wh), inventory_position(wh), wh["dim_product"])


def executive_attention(wh: Warehouse) -> DataFrame:
    return R.executive_attention(executive_categories(wh), wh["fact_sales"], inventory_position(wh), SCREENS)


def inventory_by_category(wh: Warehouse) -> DataFrame:
    return R.inventory_by_category(inventory_reporting_position(wh))


def inventory_by_warehouse(wh: Warehouse) -> DataFrame:
    return R.inventory_by_warehouse(inventory_reporting_position(wh))


#: The stored report views by name, in an order in which later ones reuse earlier ones.
REPORT_VIEWS = {
    "inventory_position": inventory_position,
    "kpi_scorecard": kpi_scorecard,
    "sales_margin_monthly": sales_margin_monthly,
    "sales_margin_drivers": sales_margin_drivers,
    "sales_margin_exceptions": sales_margin_exceptions,
    "executive_categories": executive_categories,
    "executive_attention": executive_attention,
    "executive_kpis": executive_kpis,
    "inventory_reporting_position": inventory_reporting_position,
    "inventory_by_category": inventory_by_category,
    "inventory_by_warehouse": inventory_by_warehouse,
    "inventory_risk_detail": inventory_risk_detail,
}


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register the star schema and the semantic tables as temporary views,
    so that SQL users can query them with ``spark.sql``. Returns the names."""
    tables = dict(wh.star)
    tables.update(
        {
            "inventory_position": inventory_position(wh),
            "inventory_reporting_position": inventory_reporting_position(wh),
            "inventory_risk_detail": inventory_risk_detail(wh),
            "kpi_scorecard": kpi_scorecard(wh),
            "sales_margin_monthly": sales_margin_monthly(wh),
            "sales_margin_drivers": sales_margin_drivers(wh),
        }
    )
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names
