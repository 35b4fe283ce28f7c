"""Sales per position from stored months equal those summed from all sales, for any period."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.functions.dates import key_of
from ledgerlake.operators.positions import position_months
from ledgerlake.plans import publishing, semantic
from ledgerlake.plans.warehouse import open_warehouse

PERIODS = [
    (None, dt.date(2026, 8, 31)),
    (None, dt.date(2024, 5, 17)),
    (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    (dt.date(2024, 2, 2), dt.date(2024, 2, 28)),
    (dt.date(2024, 1, 31), dt.date(2024, 3, 1)),
    (dt.date(2024, 12, 15), dt.date(2025, 1, 14)),
    (dt.date(2025, 9, 1), dt.date(2026, 8, 31)),
    (dt.date(2030, 1, 1), dt.date(2030, 1, 5)),
]


def rows(df):
    """Positions with any sale, as a set."""
    return {tuple(r) for r in df.select("product_key", "warehouse_key", "invoice_units", "last_sale_key", "cogs").collect()}


@pytest.mark.parametrize(("first", "last"), PERIODS)
def test_any_period(spark, first, last):
    sales = semantic.position_sales(open_warehouse(spark, data_dir("sf0.001")))
    dated = sales.sales.filter(F.col("date_key").between(key_of(first or dt.date.min), key_of(last)))
    plain = position_months(dated).groupBy("product_key", "warehouse_key").agg(F.sum("invoice_units").alias("invoice_units"), F.max("last_sale_key").alias("last_sale_key"), F.sum("cogs").alias("cogs"))
    assert rows(sales.between(first, last)) == rows(plain)


def test_months_are_published_with_the_star(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    publishing.refresh_warehouse(spark, data_dir("sf0.001"), root, override=True)
    opened = publishing.published_warehouse(spark, root)
    stored = semantic.position_sales(opened).months
    assert all(root in f for f in stored.inputFiles())
    assert sorted(stored.collect()) == sorted(position_months(opened["fact_sales"]).collect())
