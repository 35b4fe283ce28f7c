"""Report slicers: what each one reaches, and that dates prune the scan."""

import datetime as dt

import pytest

from conftest import data_dir
from ledgerlake.operators import analysis as A
from ledgerlake.plans import jobs, semantic
from ledgerlake.plans.warehouse import open_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return open_warehouse(spark, data_dir("sf0.001"))


def test_each_slicer_value_shows_the_cards_it_filters(wh):
    positions = semantic.inventory_position(wh)
    rows = {(r.slicer, r.slicer_value, r.kpi_id): r.value for r in A.kpis_by_slicer(wh.star, positions).collect()}
    for slicer, column in A.SLICERS.items():
        value = max(v for s, v, _ in rows if s == slicer)
        cards = A.kpi_cards(wh.star, positions, A.Filters(**{column: [value]})).collect()
        for card in cards:
            assert rows[slicer, value, card.kpi_id] == pytest.approx(card.value), (slicer, card.kpi_id)
    totals = [sum(v for (s, _, k), v in rows.items() if (s, k) == (slicer, "net_sales")) for slicer in A.SLICERS]
    assert totals == pytest.approx([totals[0]] * 4)


def test_dates_reach_the_scan_as_literals(wh):
    plan = A.monthly_trend(wh.star)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_key,2025" in plan and "LessThanOrEqual(date_key,2026" in plan


def test_reports_take_combined_slicers_and_dates(wh):
    star = wh.star
    code = star["dim_product"].agg({"category_code": "max"}).first()[0]
    chosen = A.Filters(dt.date(2025, 1, 1), dt.date(2025, 12, 31), category_code=[code], warehouse_id=["WH-01"])
    total = A.kpis_by(star, ["net_sales", "sales_growth_pct"], ["category_code"], chosen).collect()
    assert [r.category_code for r in total] == [code]
    for report in (A.monthly_trend, A.customer_product_detail, A.product_margin_profile, A.category_leakage):
        rows = report(star, chosen).collect()
        assert rows and ("net_sales" not in rows[0] or sum(r.net_sales for r in rows) == total[0].net_sales)
    stock = A.warehouse_inventory_matrix(semantic.inventory_reporting_position(wh), chosen).collect()
    assert {r.warehouse_id for r in stock} == {"WH-01", None}


def test_prior_year_needs_dates(wh):
    with pytest.raises(ValueError):
        A.kpis_by(wh.star, ["sales_growth_pct"], ["category_code"])
    monthly = {r.year_month: r.net_sales_py for r in A.kpis_by(wh.star, ["net_sales_py"], ["year_month"]).collect()}
    expected = {r.year_month: r.net_sales_py for r in jobs.net_sales_prior_year(wh.spark, data_dir("sf0.001")).collect()}
    assert monthly == expected


def test_whole_months_stay_whole():
    assert A.year_earlier(dt.date(2025, 2, 28), keep_month_end=True) == dt.date(2024, 2, 29)
    assert A.year_earlier(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert A.year_earlier(dt.date(2026, 6, 14), keep_month_end=True) == dt.date(2025, 6, 14)
