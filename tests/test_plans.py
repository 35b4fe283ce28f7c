"""Physical plans stay in the JVM: no Python UDF evaluation in any job, and
a window without partitioning only ever runs over a bounded input (the
row counts per file of a surrogate key or the rows of a top-N)."""

import contextlib
import datetime as dt
import io
import re

import pytest

from conftest import data_dir
from ledgerlake.operators import analysis, positions, reports
from ledgerlake.plans import jobs, semantic
from ledgerlake.plans.warehouse import STAR_TABLES, open_warehouse

JOBS = [
    "price_order_lines", "post_invoices", "post_credit_memos", "document_totals", "post_inventory_ledger",
    "post_value_entries", "inventory_balance", "stg_sales_document_line", "stg_warehouse_transfer_line",
    "kpi_scorecard", "inventory_position", "inventory_reporting_position", "sales_margin_monthly",
    "sales_margin_drivers", "sales_margin_exceptions", "executive_categories", "executive_attention",
    "kpis_by", "kpi_rollup", "top_n", "salesperson_matrix", "customer_group_matrix", "kpi_cards",
    "top_customers", "warehouse_inventory_matrix", "inventory_value_by_month", "check_foreign_keys",
    "reconcile_kpi_rollups",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(spark):
    path = data_dir("sf0.001")
    open_warehouse(spark, path).star.build(STAR_TABLES)
    return path


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)", plan)


def test_star_build_has_no_unbounded_single_partition_window(spark, folder):
    wh = open_warehouse(spark, folder)
    dims = wh.build_dimensions()
    builders = wh.fact_builders(dims)
    checked = []
    for name in STAR_TABLES:
        df = dims[name] if name in dims else builders[name]()
        plan = _plan(df)
        # Every window with no partition columns reads the row counts of
        # the sorted files of a surrogate key.
        windows = re.findall(r"Window\n.*?Arguments: (.*?)\n", plan, re.S)
        unpartitioned = [w for w in windows if _top_level_lists(w) < 3]
        for window in unpartitioned:
            assert "sum(_ll_n" in window, name
        checked.extend(unpartitioned)
    assert checked, "expected the surrogate-key offset windows to be found"


def _months_opened(df) -> int:
    """Number of month folders that the only scan of ``df`` read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_report_of_one_month_opens_only_its_folder(spark, folder):
    star = open_warehouse(spark, folder).star
    month = analysis.Filters(date_from=dt.date(2025, 3, 1), date_to=dt.date(2025, 3, 31))
    for fact, date_col in (("fact_sales", "date_key"), ("fact_sales_order", "order_date_key")):
        assert _months_opened(star[fact].select("product_key")) > 30
        assert _months_opened(analysis._apply_filters(star[fact], star, month, date_col).select("product_key")) == 1
    report = _plan(analysis.kpis_by(star, ["net_sales", "order_count"], ["category_code"], month))
    assert len(re.findall(r"PartitionFilters: \[.*month_key#\d+ >= 202503.*month_key#\d+ <= 202503", report)) >= 2


def test_scorecard_reads_sales_once(spark, folder):
    star = open_warehouse(spark, folder).star
    stock = spark.createDataFrame([], positions.INVENTORY_POSITION)
    plan = _plan(reports.kpi_scorecard(star["fact_sales"], star["fact_sales_order"], stock, star["fact_inventory_snapshot"]))
    assert len(re.findall(r"Location: .*/fact_sales\]", plan)) == 1


def test_positions_read_sales_of_partial_months_only(spark, folder):
    """The snapshot is at a month's end, so only the first month of the demand window is read from the fact."""
    wh = open_warehouse(spark, folder)
    plan = _plan(positions.inventory_position(wh["fact_inventory_snapshot"], semantic.position_sales(wh), wh["fact_sales_order"]))
    months = re.findall(r"Location: .*/fact_sales\]\nPartitionFilters: \[(.*)\]", plan)
    assert plan.count("/semantic/position_months]") == 2
    assert len(months) == 1 and ">= 202606" in months[0] and "<= 202606" in months[0]


def test_hierarchy_copies_only_aggregated_rows(spark, folder):
    """In depth-first order of the plan, every Expand stands above an aggregate of the fact rows."""
    star = open_warehouse(spark, folder).star
    assert "Expand" not in _plan(analysis.kpi_rollup(star))
    plan = analysis.salesperson_matrix(star)._jdf.queryExecution().optimizedPlan().toString()
    for below in plan.split("Expand")[1:]:
        assert re.search(r"Aggregate|Relation", below).group() == "Aggregate"


def _top_level_lists(arguments: str) -> int:
    """Number of top-level [...] lists: expressions, partition spec (left
    out when empty) and order spec."""
    depth, count = 0, 0
    for ch in arguments:
        if ch == "[":
            if depth == 0:
                count += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return count
