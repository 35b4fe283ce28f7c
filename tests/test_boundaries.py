"""Hand-built boundary cases: one small invented dataset where each product
isolates one rule of the KPI, position and screening logic."""

import datetime as dt
from decimal import Decimal as D

import pytest

from erp_builder import ErpBuilder
from ledgerlake.operators import checks as C
from ledgerlake.operators import reports as R
from ledgerlake.plans import semantic as S
from ledgerlake.plans import suites
from ledgerlake.plans.warehouse import Warehouse

S_DATE = dt.date(2026, 8, 31)


def days_before(n):
    return S_DATE - dt.timedelta(days=n)


@pytest.fixture(scope="module")
def wh(spark):
    b = ErpBuilder()
    b.category("CA", "A", "Alpha")
    b.category("CB", "B", "Beta")
    b.category("CC", "C", "Gamma")
    b.warehouse("W1")
    b.warehouse("W2")
    b.salesperson("SP1")
    b.customer("C1", group="  key ACCOUNT ")
    b.customer("C2")
    b.customer("C3")
    for pid, cat, cost in [
        ("P01", "CA", "60"), ("P02", "CA", "60"), ("P03", "CA", "5"), ("P04", "CA", "950"), ("P05", "CA", "10"),
        ("P06", "CB", "1"), ("P07", "CB", "1"), ("P08", "CB", "1"), ("P09", "CB", "1"), ("P10", "CB", "7"),
        ("P11", "CC", "3"), ("P12", "CB", "2"), ("P13", "CB", "2"),
    ]:
        b.product(pid, cat, cost)
    # P01: 10 x 100 at 10% off, cost 60; 2 returned and restocked.
    b.opening("P01", "W1", 50)
    b.invoice("INV-1", "C1", dt.date(2026, 6, 15), [(10000, "P01", "W1", 10, 100, 10)])
    b.credit("CM-1", "INV-1", 10000, "C1", "P01", "W1", dt.date(2026, 6, 20), 2, 100, 20)
    # P02: the same, but the return is scrapped.
    b.opening("P02", "W1", 50)
    b.invoice("INV-2", "C1", dt.date(2026, 6, 15), [(10000, "P02", "W1", 10, 100, 10)])
    b.credit("CM-2", "INV-2", 10000, "C1", "P02", "W1", dt.date(2026, 6, 20), 2, 100, 20, disposition="scrap")
    # P03: on hand 100 after selling 90 in the demand window, cost 5.
    b.opening("P03", "W1", 190)
    b.invoice("INV-3", "C1", days_before(10), [(10000, "P03", "W1", 90, 9, 0)])
    # P04: on hand 2 after selling 3, cost 950 - stock equals the 60-day target.
    b.opening("P04", "W1", 5)
    b.invoice("INV-4", "C1", days_before(5), [(10000, "P04", "W1", 3, 1000, 0)])
    # P05: negative stock with demand.
    b.invoice("INV-5", "C1", days_before(3), [(10000, "P05", "W1", 5, 20, 0)])
    # P06: open 10 with on hand 19 at W1 (at risk) and 20 at W2 (not at risk).
    b.opening("P06", "W1", 19)
    b.opening("P06", "W2", 20)
    b.open_order("SO-6A", "C1", dt.date(2026, 8, 20), "P06", "W1", 10)
    b.open_order("SO-6B", "C1", dt.date(2026, 8, 20), "P06", "W2", 10)
    # P07: at risk in both warehouses.
    b.open_order("SO-7A", "C1", dt.date(2026, 8, 21), "P07", "W1", 4)
    b.open_order("SO-7B", "C1", dt.date(2026, 8, 21), "P07", "W2", 4)
    # P08: last sale on S - 89 (not slow); P09: on S - 90 (slow).
    b.opening("P08", "W1", 100)
    b.opening("P09", "W1", 100)
    b.invoice("INV-8", "C1", days_before(89), [(10000, "P08", "W1", 1, 10, 0)])
    b.invoice("INV-9", "C1", days_before(90), [(10000, "P09", "W1", 1, 10, 0)])
    # P10: a sale without any value entry.
    b.opening("P10", "W1", 10)
    b.invoice("INV-10", "C1", dt.date(2026, 5, 5), [(10000, "P10", "W1", 1, 50, 0)], with_values=False)
    # P11: stock in category C, never sold.
    b.opening("P11", "W2", 7)
    # P12 sold on S - 364 (inside the trailing year), P13 on S - 365 (outside).
    b.opening("P12", "W1", 10)
    b.opening("P13", "W1", 10)
    b.invoice("INV-12", "C1", days_before(364), [(10000, "P12", "W1", 1, 10, 0)])
    b.invoice("INV-13", "C1", days_before(365), [(10000, "P13", "W1", 1, 10, 0)])
    # C2 has only a zero-value line.
    b.invoice("INV-20", "C2", dt.date(2026, 7, 1), [(10000, "P12", "W1", 0, 10, 0)])
    # A credit memo citing an invoice that does not exist.
    b.credit("CM-X", "INV-UNKNOWN", 10000, "C1", "P01", "W1", dt.date(2026, 7, 2), 1, 100, 0, post_ledger=False)
    # An order placed in a month without any sales.
    b.open_order("SO-OLD", "C3", dt.date(2024, 2, 10), "P11", "W2", 0)
    return Warehouse(b.tables(spark), S_DATE)


def _positions(wh):
    pos = S.inventory_position(wh)
    keys = wh["dim_product"].select("product_key", "product_id").join(pos, "product_key")
    keys = keys.join(wh["dim_warehouse"].select("warehouse_key", "warehouse_id"), "warehouse_key")
    return {(r["product_id"], r["warehouse_id"]): r for r in keys.collect()}


def _kpis(wh):
    return {r["kpi_id"]: r["numeric_value"] for r in S.kpi_scorecard(wh).collect()}


def test_invoice_with_restocked_return(wh):
    f = wh["fact_sales"].join(wh["dim_product"].select("product_key", "product_id"), "product_key")
    rows = f.filter("product_id = 'P01'").collect()
    net = sum(r["net_sales_signed"] for r in rows)
    cogs = sum(r["cogs_signed"] for r in rows)
    gross = sum(r["gross_sales_signed"] for r in rows)
    disc = sum(r["discount_signed"] for r in rows)
    units = sum(r["quantity_signed"] for r in rows)
    assert (net, cogs, units) == (D("720"), D("480"), D("8"))
    assert disc / gross == D("0.1")
    drivers = {r["entity_key"]: r for r in S.sales_margin_drivers(wh).filter("entity_type = 'product'").collect()}
    p1 = drivers["P01"]
    assert p1["gross_profit"] == D("240")
    assert p1["gross_margin_pct"] == pytest.approx(100 * 240 / 720)
    assert p1["discount_rate_pct"] == pytest.approx(10.0)
    assert p1["return_rate_pct"] == pytest.approx(20.0)


def test_scrapped_return_moves_no_stock(wh):
    drivers = {r["entity_key"]: r for r in S.sales_margin_drivers(wh).filter("entity_type = 'product'").collect()}
    assert drivers["P02"]["net_sales"] == D("720") and drivers["P02"]["gross_profit"] == D("240")
    mv = wh["fact_inventory_movement"].filter("document_no = 'CM-2'").collect()
    assert len(mv) == 1
    assert mv[0]["quantity_signed"] == 0 and mv[0]["inventory_value_movement_signed"] == 0
    restocked = wh["fact_inventory_movement"].filter("document_no = 'CM-1'").collect()[0]
    assert restocked["inventory_value_movement_signed"] == D("120")


def test_credit_for_unknown_invoice_is_staged_but_not_in_fact(wh):
    staged = wh.stg_sales_document_line.filter("document_no = 'CM-X'").collect()
    assert len(staged) == 1 and staged[0]["salesperson_id"] is None
    assert wh["fact_sales"].filter("source_document_no = 'CM-X'").count() == 0
    returns = {r["check_name"]: r for r in C.check_returns(wh.raw).collect()}
    assert not returns["raw_returns.invoice_line_exists"]["passed"]
    counts = {r["check_name"]: r for r in suites.reconcile_row_counts(wh, ("dw",)).collect()}
    assert not counts["dw_fact_sales"]["passed"] and counts["dw_fact_sales"]["measured"] == 1


def test_sale_without_value_entry_has_zero_cogs(wh):
    f = wh["fact_sales"].filter("source_document_no = 'INV-10'").collect()
    assert f[0]["cogs_signed"] == 0


def test_slow_moving_boundary(wh):
    pos = _positions(wh)
    assert pos[("P08", "W1")]["slow_moving_flag"] is False
    assert pos[("P09", "W1")]["slow_moving_flag"] is True
    assert pos[("P11", "W2")]["slow_moving_flag"] is True
    assert pos[("P11", "W2")]["days_since_last_positive_sale"] is None


def test_trailing_cogs_window(wh):
    row = R.cogs_trailing_365d(wh["fact_sales"], wh["fact_inventory_snapshot"]).collect()[0]
    assert row["window_start"] == days_before(364)
    rp = S.inventory_reporting_position(wh)
    cogs = {}
    for r in rp.collect():
        cogs[r["product_key"]] = cogs.get(r["product_key"], 0) + r["trailing_365d_cogs"]
    keys = {r["product_id"]: r["product_key"] for r in wh["dim_product"].collect()}
    assert cogs[keys["P12"]] == D("2")
    assert cogs[keys["P13"]] == 0


def test_coverage_and_excess(wh):
    p3 = _positions(wh)[("P03", "W1")]
    assert p3["on_hand_quantity"] == 100
    assert p3["stock_coverage_days"] == pytest.approx(100.0)
    assert p3["excess_quantity_60d"] == pytest.approx(40.0)
    assert p3["excess_inventory_value_60d"] == D("200")


def test_stock_at_target_has_no_excess(wh):
    p4 = _positions(wh)[("P04", "W1")]
    assert p4["excess_inventory_value_60d"] == 0
    assert p4["excess_quantity_60d"] == 0


def test_negative_stock(wh):
    p5 = _positions(wh)[("P05", "W1")]
    assert p5["on_hand_quantity"] == -5
    assert p5["positive_inventory_value"] == 0
    assert p5["excess_inventory_value_60d"] == 0
    assert p5["stock_coverage_days"] < 0


def test_stockout_boundary_and_sku_counts(wh):
    pos = _positions(wh)
    assert pos[("P06", "W1")]["stockout_risk_flag"] is True
    assert pos[("P06", "W2")]["stockout_risk_flag"] is False
    assert pos[("P07", "W1")]["stockout_risk_flag"] and pos[("P07", "W2")]["stockout_risk_flag"]
    by_wh = {r["warehouse_id"]: r for r in S.inventory_by_warehouse(wh).collect()}
    assert by_wh["W2"]["stockout_risk_sku_count"] == 1
    assert by_wh["W1"]["stockout_risk_sku_count"] == 2
    assert _kpis(wh)["stockout_risk_sku_count"] == 2


def test_zero_value_customer_counts_only_in_scorecard(wh):
    assert _kpis(wh)["active_customers"] == 2
    july = S.sales_margin_monthly(wh).filter("year_month = '2026-07'").collect()[0]
    assert july["active_customers"] == 0


def test_month_with_orders_only_is_absent(wh):
    months = {r["year_month"] for r in S.sales_margin_monthly(wh).collect()}
    assert "2024-02" not in months


def test_customer_group_spelling(wh):
    groups = {r["customer_id"]: r["customer_group"] for r in wh["dim_customer"].collect()}
    assert groups["C1"] == "Key Account"


def test_category_with_stock_but_no_sales(wh):
    cats = {r["category_code"]: r for r in S.executive_categories(wh).collect()}
    assert cats["C"]["net_sales"] == 0
    assert cats["C"]["gross_margin_pct"] is None
    assert cats["C"]["inventory_value"] == D("21")


def test_header_total_gap_and_one_leg_transfer(spark):
    b = ErpBuilder()
    b.category("CA", "A", "Alpha")
    b.warehouse("W1")
    b.warehouse("W2")
    b.salesperson("SP1")
    b.customer("C1")
    b.product("P1", "CA", "1")
    b.invoice("INV-1", "C1", dt.date(2026, 1, 5), [(10000, "P1", "W1", 1, 10, 0)], total="10.03")
    b.ledger("P1", "W1", dt.date(2026, 1, 6), "transfer_out", -3, "warehouse_transfer", "TR-1", 10000, pair="TP-1")
    raw = b.tables(spark)
    header = {r["check_name"]: r for r in C.reconcile_header_lines(raw).collect()}
    assert header["raw_header_lines.sales_invoice"]["measured"] == pytest.approx(0.03)
    assert not header["raw_header_lines.sales_invoice"]["passed"]
    transfers = {r["check_name"]: r for r in C.reconcile_transfers(raw).collect()}
    assert not transfers["raw_transfer.legs"]["passed"]
    assert not transfers["raw_transfer.net"]["passed"]


def test_views_for_sql_users(spark, wh):
    names = S.register_views(wh, prefix="t_")
    assert "t_fact_sales" in names
    total = spark.sql("SELECT sum(net_sales_signed) AS n FROM t_fact_sales").collect()[0]["n"]
    kpi = spark.sql("SELECT numeric_value FROM t_kpi_scorecard WHERE kpi_id = 'net_sales'").collect()[0][0]
    assert float(total) == kpi
