"""One entry point per report, check and table: ``job(spark, raw_dir)``.

``raw_dir`` holds the twelve raw entities as ``<entity>.parquet``. Jobs over
the star schema share one warehouse per session and folder
(``open_warehouse``): the star is built and written once, and every report
reads the written tables. Jobs that write (load, export, refresh) put their
output in a fresh folder under the session's work folder.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import MONTH_KEY
from ..functions.frames import conform, union_all
from ..operators import analysis as A
from ..operators import checks as C
from ..operators import facts, ledger, posting, staging, stock
from ..operators import reports as R
from ..session import new_run_dir, sized_shuffles
from ..sources import manifest as MF
from ..sources import files, schemas
from ..sources.raw import RawTables
from . import publishing, suites
from . import semantic as S
from .warehouse import Warehouse, open_warehouse, write_table


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return open_warehouse(spark, raw_dir)


def _unchecked(spark: SparkSession, raw_dir: str) -> Warehouse:
    """Raw tables for the checks, which report a missing table instead of stopping."""
    return Warehouse(RawTables.read_parquet(spark, raw_dir, strict=False))


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return _wh(spark, raw_dir).raw


def _entities(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = _raw(spark, raw_dir)
    return {name: raw[name] for name in schemas.ENTITIES}


# Sources -----------------------------------------------------------------

def dataset_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return MF.manifest(_entities(spark, raw_dir))


def dataset_fingerprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    return MF.dataset_fingerprint(_entities(spark, raw_dir))


def load_raw_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load into a fresh raw layer. The given tables fail the raw gate by
    design (duplicates, orphans, off-total headers), so this run uses the
    override and records the failed checks in the layer's report."""
    return publishing.load_raw_dataset(spark, raw_dir, new_run_dir(spark, "raw-layer"), override=True)


def export_raw_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export to a fresh folder, with the override (see load_raw_dataset)."""
    return publishing.export_raw_dataset(spark, raw_dir, new_run_dir(spark, "export"), override=True)


# Posting -----------------------------------------------------------------

def price_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.price_order_lines(_raw(spark, raw_dir))


def post_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.post_invoices(_raw(spark, raw_dir))


def post_credit_memos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.post_credit_memos(_raw(spark, raw_dir))


def document_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.document_totals(_raw(spark, raw_dir))


# Annual revenue the calibration aims at, in EUR.
CALIBRATION_ANNUAL_REVENUE = Decimal("5000000")


def calibrate_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rescale amounts to the annual revenue target over the history from
    the first order date to the snapshot date; one row per rescaled entity
    with its main amount before and after."""
    raw = _raw(spark, raw_dir)
    end = _wh(spark, raw_dir).snapshot_date
    factor = posting.calibration_factor(raw, CALIBRATION_ANNUAL_REVENUE, None, end).first()["factor"]
    out = posting.rescale_amounts(raw, factor)
    amount = {
        "product": "standard_sales_price",
        "sales_order_line": "net_line_amount",
        "sales_invoice_header": "total_net_amount",
        "sales_invoice_line": "net_line_amount",
        "sales_credit_memo": "net_credit_amount",
    }
    parts = []
    for name, col in amount.items():
        before = raw.unique(name).agg(M.sum0(F.col(col)).alias("amount_before"))
        after = out[name].agg(F.count(F.lit(1)).alias("row_count"), M.sum0(F.col(col)).alias("amount_after"))
        parts.append(
            before.crossJoin(after).select(
                F.lit(name).alias("entity"), F.lit(col).alias("amount_column"), "row_count", F.lit(factor).alias("factor"), "amount_before", "amount_after"
            )
        )
    return union_all(parts)


def post_inventory_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.post_inventory_ledger(_raw(spark, raw_dir))


def post_value_entries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return posting.post_value_entries(_raw(spark, raw_dir))


def _with_documents(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables.read_parquet(spark, raw_dir, schemas.ENTITIES + schemas.STOCK_DOCUMENTS)


def post_ledger_from_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Post all documents, write the inventory and the value ledger to a fresh
    folder and return their entries side by side."""
    entries, values = publishing.write_ledger(ledger.post_ledger(_with_documents(spark, raw_dir)), new_run_dir(spark, "ledger"))
    return conform(entries.join(values, "inventory_ledger_entry_id"), ledger.POSTED_LEDGER)


def audit_ledger_against_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The differing document lines, written to a fresh folder: few rows from a comparison of whole ledgers."""
    raw = _with_documents(spark, raw_dir)
    with sized_shuffles(spark, raw.stored_bytes):
        return write_table(ledger.audit_ledger(raw), new_run_dir(spark, "audit"))


def allocate_stock_to_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return stock.allocate_stock_to_orders(wh.stg_sales_order_line, wh.stg_inventory_balance)


def stock_age_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return stock.stock_age_layers(wh.raw, wh.snapshot_date)


def inventory_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return posting.inventory_balance(wh.raw, wh.snapshot_date)


# Staging -----------------------------------------------------------------

def stg_customer(spark, raw_dir):
    return _wh(spark, raw_dir).stg_customer


def stg_product(spark, raw_dir):
    return _wh(spark, raw_dir).stg_product


def stg_sales_order_line(spark, raw_dir):
    return _wh(spark, raw_dir).stg_sales_order_line


def stg_sales_document_line(spark, raw_dir):
    return _wh(spark, raw_dir).stg_sales_document_line


def stg_inventory_movement(spark, raw_dir):
    return _wh(spark, raw_dir).stg_inventory_movement


def stg_value_movement(spark, raw_dir):
    return _wh(spark, raw_dir).stg_value_movement


def stg_inventory_balance(spark, raw_dir):
    return _wh(spark, raw_dir).stg_inventory_balance


def stg_purchase_receipt_line(spark, raw_dir):
    return staging.stg_purchase_receipt_line(_raw(spark, raw_dir))


def stg_warehouse_transfer_line(spark, raw_dir):
    return staging.stg_warehouse_transfer_line(_raw(spark, raw_dir))


# Star schema -------------------------------------------------------------

def dim_date(spark, raw_dir):
    return _wh(spark, raw_dir)["dim_date"]


def dim_customer(spark, raw_dir):
    return _wh(spark, raw_dir)["dim_customer"]


def dim_product(spark, raw_dir):
    return _wh(spark, raw_dir)["dim_product"]


def dim_warehouse(spark, raw_dir):
    return _wh(spark, raw_dir)["dim_warehouse"]


def dim_salesperson(spark, raw_dir):
    return _wh(spark, raw_dir)["dim_salesperson"]


def fact_sales(spark, raw_dir):
    return _wh(spark, raw_dir)["fact_sales"].drop(MONTH_KEY)


def fact_sales_order(spark, raw_dir):
    return _wh(spark, raw_dir)["fact_sales_order"].drop(MONTH_KEY)


def fact_inventory_movement(spark, raw_dir):
    return _wh(spark, raw_dir)["fact_inventory_movement"]


def fact_inventory_snapshot(spark, raw_dir):
    return _wh(spark, raw_dir)["fact_inventory_snapshot"]


def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the star under a fresh publish root; returns the
    built tables' row counts (published only when the suite passes)."""
    counts, _report, _published = publishing.refresh_warehouse(spark, raw_dir, new_run_dir(spark, "warehouse"))
    return counts


def rejected_fact_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return facts.rejected_rows(wh.star, wh.stg_sales_document_line, wh.stg_sales_order_line, wh.stg_inventory_movement)


def publish_report_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the star and all report views together under a fresh root;
    returns the row and column counts of the stored views."""
    root = new_run_dir(spark, "warehouse")
    publishing.refresh_warehouse(spark, raw_dir, root, override=True, with_views=True)
    views = publishing.open_published_views(spark, root)
    parts = [v.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("view_name"), "row_count", F.lit(len(v.columns)).alias("column_count")) for n, v in views.items()]
    return union_all(parts)


# Semantic layer and reports ----------------------------------------------

def kpi_scorecard(spark, raw_dir):
    return S.kpi_scorecard(_wh(spark, raw_dir))


def executive_kpis(spark, raw_dir):
    return S.executive_kpis(_wh(spark, raw_dir))


def inventory_position(spark, raw_dir):
    return S.inventory_position(_wh(spark, raw_dir))


def inventory_reporting_position(spark, raw_dir):
    return S.inventory_reporting_position(_wh(spark, raw_dir))


def inventory_risk_detail(spark, raw_dir):
    return S.inventory_risk_detail(_wh(spark, raw_dir))


def inventory_by_category(spark, raw_dir):
    return S.inventory_by_category(_wh(spark, raw_dir))


def inventory_by_warehouse(spark, raw_dir):
    return S.inventory_by_warehouse(_wh(spark, raw_dir))


def sales_margin_monthly(spark, raw_dir):
    return S.sales_margin_monthly(_wh(spark, raw_dir))


def sales_margin_drivers(spark, raw_dir):
    return S.sales_margin_drivers(_wh(spark, raw_dir))


def sales_margin_exceptions(spark, raw_dir):
    return S.sales_margin_exceptions(_wh(spark, raw_dir))


def executive_categories(spark, raw_dir):
    return S.executive_categories(_wh(spark, raw_dir))


def executive_attention(spark, raw_dir):
    return S.executive_attention(_wh(spark, raw_dir))


def cogs_trailing_365d(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return R.cogs_trailing_365d(wh["fact_sales"], wh["fact_inventory_snapshot"])


def inventory_value_by_month(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return R.inventory_value_by_month(wh["fact_inventory_movement"], wh["dim_warehouse"])


def latest_complete_months(spark, raw_dir):
    return R.latest_complete_months(_wh(spark, raw_dir)["fact_sales"])


def net_sales_prior_year(spark, raw_dir):
    return R.net_sales_prior_year(_wh(spark, raw_dir)["fact_sales"])


def kpis_by(spark, raw_dir):
    """Instance: sales and order KPIs by month and category."""
    return A.kpis_by_month_and_category(_wh(spark, raw_dir).star)


#: Half a year of one customer group, the view its account managers work with.
KEY_ACCOUNTS = A.Filters(date_from=dt.date(2026, 1, 15), date_to=dt.date(2026, 6, 14), customer_group=["Key Account"])


def kpis_by_filtered(spark, raw_dir):
    """KPIs per category for key accounts over a date range."""
    wh = _wh(spark, raw_dir)
    return A.kpis_by_category(wh.star, S.inventory_position(wh), KEY_ACCOUNTS)


def kpis_by_slicer(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return A.kpis_by_slicer(wh.star, S.inventory_position(wh))


def sales_growth_drivers(spark, raw_dir):
    return A.sales_growth_drivers(_wh(spark, raw_dir).star)


def kpi_rollup(spark, raw_dir):
    """Instance: category -> product over all dates."""
    return A.kpi_rollup(_wh(spark, raw_dir).star)


def kpi_rollup_customer_group(spark, raw_dir):
    """Sales KPIs per customer group and customer over all dates."""
    return A.kpi_rollup_customer_group(_wh(spark, raw_dir).star)


def top_n(spark, raw_dir):
    """Instance: the ten salespeople with the highest net sales."""
    return A.top_salespeople(_wh(spark, raw_dir).star, 10)


def kpi_cards(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return A.kpi_cards(wh.star, S.inventory_position(wh))


def monthly_trend(spark, raw_dir):
    return A.monthly_trend(_wh(spark, raw_dir).star)


def top_categories(spark, raw_dir):
    return A.top_categories(_wh(spark, raw_dir).star)


def salesperson_matrix(spark, raw_dir):
    return A.salesperson_matrix(_wh(spark, raw_dir).star)


def customer_margin_profile(spark, raw_dir):
    return A.customer_margin_profile(_wh(spark, raw_dir).star)


def category_leakage(spark, raw_dir):
    return A.category_leakage(_wh(spark, raw_dir).star)


def customer_margin_attention(spark, raw_dir):
    return A.customer_margin_attention(_wh(spark, raw_dir).star)


def top_customers(spark, raw_dir):
    return A.top_customers(_wh(spark, raw_dir).star)


def top_products(spark, raw_dir):
    return A.top_products(_wh(spark, raw_dir).star)


def category_product_matrix(spark, raw_dir):
    return A.category_product_matrix(_wh(spark, raw_dir).star)


def customer_group_matrix(spark, raw_dir):
    return A.customer_group_matrix(_wh(spark, raw_dir).star)


def product_margin_profile(spark, raw_dir):
    return A.product_margin_profile(_wh(spark, raw_dir).star)


def customer_product_detail(spark, raw_dir):
    return A.customer_product_detail(_wh(spark, raw_dir).star)


def category_portfolio(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    return A.category_portfolio(wh.star, S.inventory_position(wh))


def category_inventory_profile(spark, raw_dir):
    return A.category_inventory_profile(S.inventory_reporting_position(_wh(spark, raw_dir)))


def warehouse_inventory_matrix(spark, raw_dir):
    return A.warehouse_inventory_matrix(S.inventory_reporting_position(_wh(spark, raw_dir)))


def position_risk_profile(spark, raw_dir):
    return A.position_risk_profile(S.inventory_risk_detail(_wh(spark, raw_dir)))


# Checks ------------------------------------------------------------------

def check_required(spark, raw_dir):
    return C.check_required(_unchecked(spark, raw_dir).raw)


def check_primary_keys(spark, raw_dir):
    return C.check_primary_keys(_raw(spark, raw_dir))


def check_foreign_keys(spark, raw_dir):
    return C.check_foreign_keys(_raw(spark, raw_dir))


def check_unique_keys(spark, raw_dir):
    return C.check_unique_keys(_raw(spark, raw_dir))


def reconcile_header_lines(spark, raw_dir):
    return C.reconcile_header_lines(_raw(spark, raw_dir))


def check_formula(spark, raw_dir):
    return suites.check_formula(_wh(spark, raw_dir))


def check_returns(spark, raw_dir):
    return C.check_returns(_raw(spark, raw_dir))


def reconcile_transfers(spark, raw_dir):
    return C.reconcile_transfers(_raw(spark, raw_dir))


def reconcile_ledger_balance(spark, raw_dir):
    return suites.reconcile_ledger_balance(_wh(spark, raw_dir))


def check_value_lineage(spark, raw_dir):
    return C.check_value_lineage(_raw(spark, raw_dir))


def check_signs(spark, raw_dir):
    return suites.check_signs(_wh(spark, raw_dir))


def check_grid(spark, raw_dir):
    return suites.check_grid(_wh(spark, raw_dir))


def reconcile_row_counts(spark, raw_dir):
    return suites.reconcile_row_counts(_wh(spark, raw_dir))


def reconcile_control_totals(spark, raw_dir):
    return suites.reconcile_control_totals(_wh(spark, raw_dir))


def check_dimension_resolution(spark, raw_dir):
    return suites.check_dimension_resolution(_wh(spark, raw_dir))


def check_calendar(spark, raw_dir):
    return suites.check_calendar(_wh(spark, raw_dir))


def check_kpi_coverage(spark, raw_dir):
    return suites.check_kpi_coverage(_wh(spark, raw_dir))


def reconcile_kpi_rollups(spark, raw_dir):
    return suites.reconcile_kpi_rollups(_wh(spark, raw_dir))


def check_ranges(spark, raw_dir):
    return suites.check_ranges(_wh(spark, raw_dir))


def check_report_coverage(spark, raw_dir):
    return suites.check_report_coverage(_wh(spark, raw_dir))


def check_screens(spark, raw_dir):
    return suites.check_screens(_wh(spark, raw_dir))


# Suites ------------------------------------------------------------------

def _suite(name: str, spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run a suite, write its JSON report to a fresh folder and return the
    check rows."""
    wh = _unchecked(spark, raw_dir) if name == "validate_raw_dataset" else _wh(spark, raw_dir)
    report = suites.SUITES[name](wh)
    report.write_json(f"{new_run_dir(spark, 'validation')}/{name}.json")
    return report.checks


def validate_raw_dataset(spark, raw_dir):
    return _suite("validate_raw_dataset", spark, raw_dir)


def validate_loaded_dataset(spark, raw_dir):
    return _suite("validate_loaded_dataset", spark, raw_dir)


def validate_dimensional_model(spark, raw_dir):
    return _suite("validate_dimensional_model", spark, raw_dir)


def validate_semantic_layer(spark, raw_dir):
    return _suite("validate_semantic_layer", spark, raw_dir)


def validate_sales_margin_reports(spark, raw_dir):
    return _suite("validate_sales_margin_reports", spark, raw_dir)


def validate_executive_reports(spark, raw_dir):
    return _suite("validate_executive_reports", spark, raw_dir)


def validate_inventory_reports(spark, raw_dir):
    return _suite("validate_inventory_reports", spark, raw_dir)


def validate(spark: SparkSession, raw_dir: str, report_path: str) -> list[dict]:
    """Run all suites and write their verdicts as one JSON report."""
    found = suites.verdicts(suites.run_all(_wh(spark, raw_dir), _unchecked(spark, raw_dir)))
    totals = {k: sum(v[k] for v in found) for k in ("total_checks", "passed_checks", "failed_checks")}
    files.write_text(spark, report_path, json.dumps({**totals, "passed": all(v["passed"] for v in found), "suites": found}, indent=2))
    return found


def validation_summary(spark, raw_dir):
    """One verdict per suite over all seven; also written as one JSON report.
    ``python -m ledgerlake.validate`` turns it into an exit code."""
    return spark.createDataFrame(validate(spark, raw_dir, f"{new_run_dir(spark, 'validation')}/summary.json"), suites.VERDICTS)
