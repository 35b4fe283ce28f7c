"""KPI analysis: filters reach only related facts, roll-ups add up, ratios
are recomputed, and prior-year months map whole month to whole month."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from erp_builder import ErpBuilder
from ledgerlake.operators import analysis as A
from ledgerlake.operators import reports as R
from ledgerlake.plans import semantic as S
from ledgerlake.plans.warehouse import Warehouse, open_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return open_warehouse(spark, data_dir("sf0.01"))


def test_rollup_subtotals_add_up(wh):
    rows = A.kpi_rollup(wh.star).collect()
    total = [r for r in rows if r["level"] == "total"]
    cats = [r for r in rows if r["level"] == "category"]
    prods = [r for r in rows if r["level"] == "product"]
    assert len(total) == 1
    assert sum(r["net_sales"] for r in cats) == total[0]["net_sales"]
    for c in cats:
        children = [p for p in prods if p["category_code"] == c["category_code"]]
        assert sum(p["net_sales"] for p in children) == c["net_sales"]
        assert sum(p["gross_profit"] for p in children) == c["gross_profit"]
        assert c["active_customers"] <= sum(p["active_customers"] for p in children)
    kpis = {r["kpi_id"]: r["numeric_value"] for r in S.kpi_scorecard(wh).collect()}
    assert float(total[0]["net_sales"]) == pytest.approx(kpis["net_sales"])
    assert float(total[0]["gross_profit"]) == pytest.approx(kpis["gross_profit"])


def test_kpis_by_month_and_category_add_up_to_months(wh):
    by = A.kpis_by_month_and_category(wh.star)
    per_month = {r["year_month"]: r["n"] for r in by.groupBy("year_month").agg(F.sum("net_sales").alias("n")).collect()}
    monthly = {r["year_month"]: r["net_sales"] for r in S.sales_margin_monthly(wh).collect()}
    for ym, net in monthly.items():
        assert per_month[ym] == net


def test_filter_reaches_only_related_facts(wh):
    star = wh.star
    group = star["dim_customer"].select("customer_group").first()[0]
    filtered = A.kpis_by(
        star,
        ["net_sales", "inventory_value"],
        ["category_code"],
        A.Filters(customer_group=[group], date_from=dt.date(2026, 1, 1)),
        positions=S.inventory_reporting_position(wh),
    )
    unfiltered = A.kpis_by(star, ["net_sales", "inventory_value"], ["category_code"], positions=S.inventory_reporting_position(wh))
    f = {r["category_code"]: r for r in filtered.collect()}
    u = {r["category_code"]: r for r in unfiltered.collect()}
    # Stock ignores customer and date filters; sales do not.
    assert {k: v["inventory_value"] for k, v in f.items()} == {k: v["inventory_value"] for k, v in u.items()}
    assert sum(r["net_sales"] for r in f.values()) < sum(r["net_sales"] for r in u.values())


def test_inventory_kpis_reject_date_grain(wh):
    with pytest.raises(ValueError):
        A.kpis_by(wh.star, ["inventory_value"], ["year_month"], positions=S.inventory_reporting_position(wh))


def test_top_n_orders_and_limits(wh):
    top = A.top_salespeople(wh.star, 5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    values = [r["net_sales"] for r in top]
    assert values == sorted(values, reverse=True)


def test_prior_year_includes_leap_day(spark):
    b = ErpBuilder()
    b.category("CA", "A", "Alpha")
    b.warehouse("W1")
    b.salesperson("SP1")
    b.customer("C1")
    b.product("P1", "CA", "1")
    # Made-up sales: one on 29 February 2024, one in February 2025.
    b.invoice("INV-A", "C1", dt.date(2024, 2, 29), [(10000, "P1", "W1", 1, 40, 0)])
    b.invoice("INV-B", "C1", dt.date(2025, 2, 10), [(10000, "P1", "W1", 1, 50, 0)])
    w = Warehouse(b.tables(spark), dt.date(2026, 8, 31))
    rows = {r["year_month"]: r for r in R.net_sales_prior_year(w["fact_sales"]).collect()}
    assert rows["2025-02"]["net_sales_py"] == D("40")
    assert rows["2025-02"]["sales_growth_pct"] == pytest.approx(25.0)
    assert rows["2024-02"]["net_sales_py"] == 0 and rows["2024-02"]["sales_growth_pct"] is None
