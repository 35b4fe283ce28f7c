"""Reference SQL (DuckDB dialect) for checking the Spark jobs.

``star.sql`` builds the staged tables, the star schema and the inventory
positions as a chain of CTEs over views named after the raw entities; each
``<job>.sql`` is the final query of one job over those CTEs (optionally
starting with its own ``WITH`` list). ``{{job}}`` inside a file stands for
another job's query as a subquery. Validation suites are unions of their
check families, filtered by check-name prefix. ``reference_sql`` returns one
self-contained statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Check families of each validation suite, with the check-name prefix kept
# (None keeps every row of the family).
SUITES: dict[str, list[tuple[str, str | None]]] = {
    "validate_raw_dataset": [
        ("check_required", None), ("check_primary_keys", None), ("check_foreign_keys", None),
        ("check_unique_keys", None), ("reconcile_header_lines", None), ("check_formula", "raw_"),
        ("check_returns", None), ("reconcile_transfers", None), ("check_value_lineage", None),
        ("check_signs", "raw_"),
    ],
    "validate_loaded_dataset": [
        ("reconcile_header_lines", None), ("reconcile_transfers", None), ("reconcile_ledger_balance", None),
        ("check_value_lineage", None), ("check_signs", "raw_"), ("check_grid", None),
        ("reconcile_row_counts", "stg_"), ("reconcile_control_totals", "stg_"),
    ],
    "validate_dimensional_model": [
        ("check_formula", "dw_"), ("check_signs", "dw_"), ("reconcile_row_counts", "dw_"),
        ("reconcile_control_totals", "dw_"), ("check_dimension_resolution", None), ("check_calendar", None),
    ],
    "validate_semantic_layer": [
        ("reconcile_row_counts", "sem_"), ("check_kpi_coverage", "sem_"), ("reconcile_kpi_rollups", "sem_"),
        ("check_ranges", "sem_"), ("check_report_coverage", "sem_"),
    ],
    "validate_sales_margin_reports": [
        ("reconcile_kpi_rollups", "sales_"), ("check_ranges", "sales_"), ("check_report_coverage", "sales_"),
        ("check_screens", "sales_"),
    ],
    "validate_executive_reports": [
        ("check_formula", "exec_"), ("check_kpi_coverage", "exec_"), ("reconcile_kpi_rollups", "exec_"),
        ("check_ranges", "exec_"), ("check_screens", "exec_"),
    ],
    "validate_inventory_reports": [
        ("check_formula", "inv_"), ("reconcile_row_counts", "inv_"), ("reconcile_kpi_rollups", "inv_"),
        ("check_ranges", "inv_"), ("check_report_coverage", "inv_"),
    ],
}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _files() -> set[str]:
    return {p.stem for p in _HERE.glob("*.sql") if p.stem != "star"}


@cache
def available() -> tuple[str, ...]:
    names = _files()
    suites = {s for s, parts in SUITES.items() if all(f in names for f, _ in parts)}
    return tuple(sorted(names | suites))


@cache
def body(name: str) -> str:
    """A job's query over the star CTEs, with ``{{job}}`` expanded."""
    if name in SUITES:
        selects = []
        for family, prefix in SUITES[name]:
            where = f" WHERE check_name LIKE '{prefix}%'" if prefix else ""
            selects.append(f"SELECT check_name, passed, measured FROM ({body(family)}){where}")
        return "\nUNION ALL\n".join(selects)
    text = _strip_comments((_HERE / f"{name}.sql").read_text())
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({body(m.group(1))})", text)
