"""Star-schema dimensions: calendar, customer, product, warehouse, salesperson.

Surrogate keys are dense from 1 in ascending byte order of the natural key
and are rebuilt from scratch on every refresh, so the same input always
gives the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_SNAPSHOT_DATE, calendar_columns, lit_date
from ..functions.frames import conform
from ..functions.keys import dense_index
from ..sources.raw import RawTables

DIM_DATE = (
    "date_key int, full_date date, calendar_year int, calendar_quarter int, calendar_month int, "
    "month_name string, year_month string, iso_week int, day_of_month int, iso_day_of_week int, "
    "day_name string, is_weekend boolean"
)


def calendar_bounds(raw: RawTables, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """One row (first_day, last_day) spanning every business date.

    Starts at the earliest order date, invoice posting date or ledger
    posting date; ends at the latest promised delivery date, credit memo
    posting date, ledger posting date or the snapshot date.
    """
    ledger = raw["inventory_ledger_entry"].agg(
        F.min("posting_date").alias("l_lo"), F.max("posting_date").alias("l_hi")
    )
    orders = raw["sales_order_header"].agg(F.min("order_date").alias("o_lo"))
    invoices = raw["sales_invoice_header"].agg(F.min("posting_date").alias("i_lo"))
    promised = raw["sales_order_line"].agg(F.max("promised_delivery_date").alias("p_hi"))
    credits = raw["sales_credit_memo"].agg(F.max("posting_date").alias("c_hi"))
    row = ledger.crossJoin(orders).crossJoin(invoices).crossJoin(promised).crossJoin(credits)
    return row.select(
        F.least("o_lo", "i_lo", "l_lo").alias("first_day"),
        F.greatest("p_hi", "c_hi", "l_hi", lit_date(snapshot_date)).alias("last_day"),
    )


def dim_date(raw: RawTables, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Gapless daily calendar with ISO week and weekday attributes."""
    days = calendar_bounds(raw, snapshot_date).select(
        F.explode(F.sequence(F.col("first_day"), F.col("last_day"))).alias("d")
    )
    return conform(days.select(*calendar_columns(F.col("d"))), DIM_DATE)


DIM_CUSTOMER = (
    "customer_key bigint, customer_id string, customer_no string, customer_name string, "
    "customer_group string, country_code string, postal_region string, payment_terms_code string, "
    "blocked_flag boolean, created_date date"
)

_CUSTOMER_ATTRS = (
    "customer_no",
    "customer_name",
    "customer_group",
    "country_code",
    "postal_region",
    "payment_terms_code",
    "blocked_flag",
    "created_date",
)


def dim_customer(staged_customers: DataFrame) -> DataFrame:
    """One row per customer id. Where an id has several versions, one
    version supplies every attribute (the greatest by its attribute values),
    never a mix. The salesperson link is not carried."""
    versions = staged_customers.groupBy("customer_id").agg(
        F.max(F.struct(*_CUSTOMER_ATTRS)).alias("_v")
    )
    flat = versions.select("customer_id", *[F.col(f"_v.{c}").alias(c) for c in _CUSTOMER_ATTRS])
    return conform(dense_index(flat, ["customer_id"], "customer_key"), DIM_CUSTOMER)


DIM_PRODUCT = (
    "product_key bigint, product_id string, product_no string, product_name string, "
    "product_category_id string, category_code string, category_name string, "
    "base_unit_of_measure string, standard_sales_price decimal(18,4), standard_unit_cost decimal(18,4), "
    "preferred_supplier_id string, replenishment_lead_time_days int, discontinued_flag boolean, "
    "created_date date"
)


def dim_product(staged_products: DataFrame) -> DataFrame:
    """One row per product id with its category flattened in."""
    return conform(dense_index(staged_products, ["product_id"], "product_key"), DIM_PRODUCT)


DIM_WAREHOUSE = (
    "warehouse_key bigint, warehouse_id string, warehouse_code string, warehouse_name string, "
    "region string, active_flag boolean"
)


def dim_warehouse(raw: RawTables) -> DataFrame:
    """Every warehouse, inactive ones included."""
    return conform(dense_index(raw.unique("warehouse"), ["warehouse_id"], "warehouse_key"), DIM_WAREHOUSE)


DIM_SALESPERSON = (
    "salesperson_key bigint, salesperson_id string, salesperson_code string, display_name string, "
    "sales_region string, active_flag boolean"
)


def dim_salesperson(raw: RawTables) -> DataFrame:
    """Every salesperson, inactive ones included."""
    return conform(
        dense_index(raw.unique("salesperson"), ["salesperson_id"], "salesperson_key"), DIM_SALESPERSON
    )
