"""Validation suites: groups of checks run together over one warehouse.

A suite never stops at the first failure; it returns every check row. The
rows are collected once (a suite yields a few hundred rows at most), written
as a JSON report with totals and the failed check names, and the caller can
ask the report to raise when anything failed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..operators import checks as C
from ..sources import files
from ..sources.raw import MissingEntityError
from . import semantic as S
from .warehouse import SIDE_BY_SIDE, Warehouse


class ValidationFailed(RuntimeError):
    """Raised by ``ValidationReport.raise_if_failed`` when a check failed."""


@dataclass
class ValidationReport:
    suite: str
    checks: DataFrame
    rows: list

    @property
    def total(self) -> int:
        return len(self.rows)

    @property
    def failed(self) -> list[str]:
        return sorted(r["check_name"] for r in self.rows if not r["passed"])

    @property
    def ok(self) -> bool:
        return not self.failed

    def summary(self) -> dict:
        return {
            "suite": self.suite,
            "total": self.total,
            "passed": self.total - len(self.failed),
            "failed": len(self.failed),
            "failed_checks": self.failed,
            "checks": [
                {"check_name": r["check_name"], "passed": bool(r["passed"]), "measured": r["measured"]}
                for r in sorted(self.rows, key=lambda r: r["check_name"])
            ],
        }

    def write_json(self, path: str) -> str:
        """Write the report as one JSON document at ``path``."""
        files.write_text(self.checks.sparkSession, path, json.dumps(self.summary(), indent=2, sort_keys=True))
        return path

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ValidationFailed(f"{self.suite}: {len(self.failed)} check(s) failed: {', '.join(self.failed)}")


def run(suite: str, parts: list[DataFrame]) -> ValidationReport:
    """Evaluate the check frames of a suite once and keep the rows."""
    df = union_all(parts).select(
        F.col("check_name").cast("string"), F.col("passed").cast("boolean"), F.col("measured").cast("double")
    )
    rows = [r.asDict() for r in df.collect()]
    spark = df.sparkSession
    frozen = spark.createDataFrame(rows, C.CHECK_SCHEMA) if rows else spark.createDataFrame([], C.CHECK_SCHEMA)
    return ValidationReport(suite, frozen, rows)


# Parts of each check family, by layer ------------------------------------

def raw_checks(wh: Warehouse) -> dict[str, list[DataFrame]]:
    raw = wh.raw
    return {
        "check_required": [C.check_required(raw)],
        "check_primary_keys": [C.check_primary_keys(raw)],
        "check_foreign_keys": [C.check_foreign_keys(raw)],
        "check_unique_keys": [C.check_unique_keys(raw)],
        "reconcile_header_lines": [C.reconcile_header_lines(raw)],
        "check_formula": [C.check_formula_raw(raw)],
        "check_returns": [C.check_returns(raw)],
        "reconcile_transfers": [C.reconcile_transfers(raw)],
        "check_value_lineage": [C.check_value_lineage(raw)],
        "check_signs": [C.check_signs_raw(raw)],
    }


def check_formula(wh: Warehouse, layers=("raw", "dw", "exec", "inv")) -> DataFrame:
    parts = []
    if "raw" in layers:
        parts.append(C.check_formula_raw(wh.raw))
    if "dw" in layers:
        parts.append(C.check_formula_snapshot(wh["fact_inventory_snapshot"]))
    if "exec" in layers:
        parts.append(C.check_attention_formula(S.executive_attention(wh), S.kpi_scorecard(wh), S.SCREENS))
    if "inv" in layers:
        parts.append(C.check_risk_signal_formula(S.inventory_reporting_position(wh)))
        parts.append(C.check_attention_flag_formula(S.inventory_risk_detail(wh)))
    return union_all(parts)


def check_signs(wh: Warehouse, layers=("raw", "dw")) -> DataFrame:
    parts = []
    if "raw" in layers:
        parts.append(C.check_signs_raw(wh.raw))
    if "dw" in layers:
        parts.append(C.check_signs_fact(wh["fact_sales"]))
    return union_all(parts)


def staged_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """The staged rows that each fact is built from."""
    return {
        "fact_sales": wh.stg_sales_document_line,
        "fact_sales_order": wh.stg_sales_order_line,
        "fact_inventory_movement": wh.stg_inventory_movement,
        "fact_inventory_snapshot": wh.stg_inventory_balance,
    }


def reconcile_row_counts(wh: Warehouse, layers=("stg", "dw", "sem", "inv")) -> DataFrame:
    parts = []
    if "stg" in layers:
        parts.append(C.staging_row_counts(wh.raw, wh.stg_sales_document_line))
    if "dw" in layers:
        parts.append(C.dimension_row_counts(wh.raw, wh.star))
        parts.append(C.reconcile_facts(wh.star, staged_facts(wh), totals=False))
    if "sem" in layers:
        parts.append(C.semantic_row_counts(wh["fact_inventory_snapshot"], S.inventory_position(wh)))
    if "inv" in layers:
        parts.append(C.inventory_row_counts(S.inventory_risk_detail(wh), S.inventory_position(wh)))
    return union_all(parts)


def reconcile_control_totals(wh: Warehouse, layers=("stg", "dw")) -> DataFrame:
    parts = []
    if "stg" in layers:
        parts.append(C.staging_control_totals(wh.raw, wh.stg_sales_document_line))
    if "dw" in layers:
        parts.append(C.reconcile_facts(wh.star, staged_facts(wh), counts=False))
        parts.append(C.sales_cost_total(wh.raw, wh["fact_sales"]))
    return union_all(parts)


def check_kpi_coverage(wh: Warehouse, layers=("sem", "exec")) -> DataFrame:
    from ..operators.reports import EXECUTIVE_KPIS, SCORECARD_KPIS

    parts = []
    if "sem" in layers:
        parts.append(C.check_kpi_coverage("sem_kpi_coverage", S.kpi_scorecard(wh), [k for k, _ in SCORECARD_KPIS]))
    if "exec" in layers:
        parts.append(C.check_kpi_coverage("exec_kpi_coverage", S.executive_kpis(wh), list(EXECUTIVE_KPIS)))
    return union_all(parts)


def reconcile_kpi_rollups(wh: Warehouse, layers=("sem", "sales", "exec", "inv")) -> DataFrame:
    sc = S.kpi_scorecard(wh)
    parts = []
    if "sem" in layers:
        parts.append(C.reconcile_scorecard_profit(sc, wh["fact_sales"]))
    if "sales" in layers:
        monthly = S.sales_margin_monthly(wh)
        drivers = S.sales_margin_drivers(wh)
        parts += [
            C.reconcile_sum("sales_monthly_net_sales", monthly, "net_sales", sc, "net_sales"),
            C.reconcile_sum("sales_monthly_gross_profit", monthly, "gross_profit", sc, "gross_profit"),
            C.reconcile_sum(
                "sales_category_net_sales", drivers.filter(F.col("entity_type") == "category"), "net_sales", sc, "net_sales"
            ),
            C.reconcile_sum(
                "sales_customer_net_sales", drivers.filter(F.col("entity_type") == "customer"), "net_sales", sc, "net_sales"
            ),
        ]
    if "exec" in layers:
        parts += [
            C.reconcile_executive_kpis(S.executive_kpis(wh), sc),
            C.reconcile_sum("exec_category_inventory_value", S.executive_categories(wh), "inventory_value", sc, "inventory_value"),
        ]
    if "inv" in layers:
        by_cat = S.inventory_by_category(wh)
        by_wh = S.inventory_by_warehouse(wh)
        parts += [
            C.reconcile_sum("inv_category_inventory_value", by_cat, "inventory_value", sc, "inventory_value"),
            C.reconcile_sum("inv_warehouse_inventory_value", by_wh, "inventory_value", sc, "inventory_value"),
            C.reconcile_sum("inv_warehouse_excess_value", by_wh, "excess_inventory_value", sc, "excess_inventory_value"),
            C.reconcile_category_turnover(by_cat, sc),
            C.reconcile_sum(
                "inv_category_sku_count", by_cat, "stockout_risk_sku_count", sc, "stockout_risk_sku_count", 1e-6, True
            ),
        ]
    return union_all(parts)


def check_ranges(wh: Warehouse, layers=("sem", "sales", "exec", "inv")) -> DataFrame:
    parts = []
    if "sem" in layers:
        parts.append(C.check_position_ranges(S.inventory_position(wh)))
        parts.append(
            C.count_where(
                "sem_range.sku_count",
                S.kpi_scorecard(wh),
                (F.col("kpi_id") == "stockout_risk_sku_count") & (F.col("numeric_value") < 0),
            )
        )
    if "sales" in layers:
        parts.append(
            C.count_where("sales_range.monthly_margin", S.sales_margin_monthly(wh), F.abs(F.col("gross_margin_pct")) > 1000)
        )
    if "exec" in layers:
        parts.append(
            C.count_where(
                "exec_range.categories",
                S.executive_categories(wh),
                C.negative_any(
                    ["inventory_value", "slow_moving_inventory_value", "excess_inventory_value", "stockout_risk_sku_count"]
                ),
            )
        )
    if "inv" in layers:
        parts.append(
            C.count_where(
                "inv_range.categories",
                S.inventory_by_category(wh),
                C.negative_any(
                    [
                        "inventory_value",
                        "slow_moving_inventory_value",
                        "excess_inventory_value",
                        "stockout_risk_sku_count",
                        "product_count",
                        "slow_moving_position_count",
                        "excess_position_count",
                        "stockout_risk_position_count",
                    ]
                ),
            )
        )
        parts.append(
            C.count_where(
                "inv_range.warehouses",
                S.inventory_by_warehouse(wh),
                C.negative_any(
                    [
                        "inventory_value",
                        "slow_moving_inventory_value",
                        "excess_inventory_value",
                        "stockout_risk_sku_count",
                        "stockout_risk_position_count",
                    ]
                ),
            )
        )
    return union_all(parts)


def check_report_coverage(wh: Warehouse, layers=("sem", "sales", "inv")) -> DataFrame:
    parts = []
    if "sem" in layers:
        pos = S.inventory_position(wh)
        wide = pos.agg(
            F.count_if(F.col("slow_moving_flag")).alias("slow"),
            F.count_if(F.col("excess_inventory_value_60d") > 0).alias("excess"),
            F.count_if(F.col("stockout_risk_flag")).alias("stockout"),
        )
        parts.append(
            C.rows_from(
                wide,
                [
                    ("sem_coverage.slow", F.col("slow"), C.ge(1)),
                    ("sem_coverage.excess", F.col("excess"), C.ge(1)),
                    ("sem_coverage.stockout", F.col("stockout"), C.ge(1)),
                ],
            )
        )
    if "sales" in layers:
        parts.append(
            C.rows_from(
                S.sales_margin_monthly(wh).agg(F.count(F.lit(1)).alias("n")),
                [("sales_coverage.months", F.col("n"), C.ge(12))],
            )
        )
        parts.append(C.check_driver_ranks(S.sales_margin_drivers(wh)))
    if "inv" in layers:
        parts.append(
            C.count_where(
                "inv_coverage.two_signals", S.inventory_reporting_position(wh), F.col("risk_signal_count") >= 2, C.ge(1)
            )
        )
    return union_all(parts)


def check_screens(wh: Warehouse, layers=("sales", "exec")) -> DataFrame:
    parts = []
    if "sales" in layers:
        parts.append(C.check_exception_screen(S.sales_margin_exceptions(wh)))
    if "exec" in layers:
        parts.append(C.check_attention_screen(S.executive_attention(wh)))
    return union_all(parts)


def check_grid(wh: Warehouse) -> DataFrame:
    return C.check_grid(wh.stg_inventory_balance, wh.raw)


def reconcile_ledger_balance(wh: Warehouse) -> DataFrame:
    return C.reconcile_ledger_balance(wh.raw, wh.stg_inventory_balance, wh.snapshot_date)


def check_dimension_resolution(wh: Warehouse) -> DataFrame:
    return C.check_dimension_resolution(wh.star)


def check_calendar(wh: Warehouse) -> DataFrame:
    return C.check_calendar(wh["dim_date"])


# Suites ------------------------------------------------------------------

def validate_raw_dataset(wh: Warehouse) -> ValidationReport:
    """Raw-data suite: presence, NULLs, keys, references, header totals,
    line formulas, returns, transfers, value lineage and signs."""
    parts = [p for family in raw_checks(wh).values() for p in family]
    return run("validate_raw_dataset", parts)


def validate_loaded_dataset(wh: Warehouse) -> ValidationReport:
    raw = wh.raw
    parts = [
        C.reconcile_header_lines(raw),
        C.reconcile_transfers(raw),
        reconcile_ledger_balance(wh),
        C.check_value_lineage(raw),
        C.check_signs_raw(raw),
        check_grid(wh),
        reconcile_row_counts(wh, ("stg",)),
        reconcile_control_totals(wh, ("stg",)),
    ]
    return run("validate_loaded_dataset", parts)


def validate_dimensional_model(wh: Warehouse) -> ValidationReport:
    parts = [
        check_formula(wh, ("dw",)),
        check_signs(wh, ("dw",)),
        C.dimension_row_counts(wh.raw, wh.star),
        C.reconcile_facts(wh.star, staged_facts(wh)),
        C.sales_cost_total(wh.raw, wh["fact_sales"]),
        check_dimension_resolution(wh),
        check_calendar(wh),
    ]
    return run("validate_dimensional_model", parts)


def validate_semantic_layer(wh: Warehouse) -> ValidationReport:
    parts = [
        reconcile_row_counts(wh, ("sem",)),
        check_kpi_coverage(wh, ("sem",)),
        reconcile_kpi_rollups(wh, ("sem",)),
        check_ranges(wh, ("sem",)),
        check_report_coverage(wh, ("sem",)),
    ]
    return run("validate_semantic_layer", parts)


def validate_sales_margin_reports(wh: Warehouse) -> ValidationReport:
    parts = [
        reconcile_kpi_rollups(wh, ("sales",)),
        check_ranges(wh, ("sales",)),
        check_report_coverage(wh, ("sales",)),
        check_screens(wh, ("sales",)),
    ]
    return run("validate_sales_margin_reports", parts)


def validate_executive_reports(wh: Warehouse) -> ValidationReport:
    parts = [
        check_formula(wh, ("exec",)),
        check_kpi_coverage(wh, ("exec",)),
        reconcile_kpi_rollups(wh, ("exec",)),
        check_ranges(wh, ("exec",)),
        check_screens(wh, ("exec",)),
    ]
    return run("validate_executive_reports", parts)


def validate_inventory_reports(wh: Warehouse) -> ValidationReport:
    parts = [
        check_formula(wh, ("inv",)),
        reconcile_row_counts(wh, ("inv",)),
        reconcile_kpi_rollups(wh, ("inv",)),
        check_ranges(wh, ("inv",)),
        check_report_coverage(wh, ("inv",)),
    ]
    return run("validate_inventory_reports", parts)


SUITES = {
    "validate_raw_dataset": validate_raw_dataset,
    "validate_loaded_dataset": validate_loaded_dataset,
    "validate_dimensional_model": validate_dimensional_model,
    "validate_semantic_layer": validate_semantic_layer,
    "validate_sales_margin_reports": validate_sales_margin_reports,
    "validate_executive_reports": validate_executive_reports,
    "validate_inventory_reports": validate_inventory_reports,
}


VERDICTS = "suite string, total_checks bigint, passed_checks bigint, failed_checks bigint, failed_names array<string>, passed boolean"


def run_all(wh: Warehouse, raw: Warehouse | None = None) -> list[ValidationReport]:
    """Run all seven suites, each whatever the others say.

    ``raw`` serves the raw-data suite and may lack tables. A suite that cannot
    run because a table is missing reports that as its one failed check. Suites run
    side by side, so that the long tasks of one leave no executor idle.
    """

    def report(name: str) -> ValidationReport:
        try:
            return SUITES[name](raw if raw and name == "validate_raw_dataset" else wh)
        except MissingEntityError:
            row = {"check_name": "tables_present", "passed": False, "measured": 1.0}
            return ValidationReport(name, wh.spark.createDataFrame([row], C.CHECK_SCHEMA), [row])

    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        return list(pool.map(report, SUITES))


def verdicts(reports: list[ValidationReport]) -> list[dict]:
    """One row per suite: how many checks passed and the names of those that did not."""
    return [
        {
            "suite": r.suite,
            "total_checks": r.total,
            "passed_checks": r.total - len(r.failed),
            "failed_checks": len(r.failed),
            "failed_names": r.failed,
            "passed": r.ok,
        }
        for r in reports
    ]


__all__ = ["ValidationReport", "ValidationFailed", "SUITES", "run_all", "verdicts"]
