"""Rejected lines, stored report views, suite verdicts and small files."""

import json

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake import validate
from ledgerlake.plans import jobs, publishing, semantic, suites
from ledgerlake.plans.warehouse import Warehouse, open_warehouse
from ledgerlake.sources import files, schemas
from ledgerlake.sources.raw import RawTables


def test_rejected_lines_complete_the_facts(spark):
    folder = data_dir("odd")
    wh = open_warehouse(spark, folder)
    rejected = jobs.rejected_fact_rows(spark, folder)
    counts = dict(map(tuple, rejected.groupBy("fact").count().collect()))
    staged = {"fact_sales": wh.stg_sales_document_line, "fact_sales_order": wh.stg_sales_order_line, "fact_inventory_movement": wh.stg_inventory_movement}
    for fact, rows in staged.items():
        assert rows.count() == wh[fact].count() + counts.get(fact, 0)
    assert {tuple(r.unresolved) for r in rejected.collect()} & {("salesperson",), ("warehouse",)}


def test_tables_are_built_when_needed(spark):
    wh = Warehouse(RawTables.read_parquet(spark, data_dir("sf0.001")))
    assert wh["dim_warehouse"].count() == 6 and set(wh.star.tables) == {"dim_warehouse"}
    wh["fact_inventory_snapshot"]
    assert set(wh.star.tables) == {"dim_warehouse", "dim_date", "dim_product", "fact_inventory_snapshot"}


def test_views_are_published_with_their_tables(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    publishing.refresh_warehouse(spark, data_dir("sf0.001"), root, override=True, with_views=True)
    views = publishing.open_published_views(spark, root)
    assert set(views) == set(semantic.REPORT_VIEWS)
    again = semantic.kpi_scorecard(publishing.published_warehouse(spark, root))
    assert sorted(map(tuple, views["kpi_scorecard"].collect())) == sorted(map(tuple, again.collect()))


def test_missing_table_is_reported_not_raised(spark, tmp_path):
    for name in schemas.ENTITIES:
        if name != "warehouse":
            (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    rows = {r.check_name: r for r in jobs.check_required(spark, str(tmp_path)).collect()}
    assert rows["raw_entity.warehouse"].measured == 1 and not rows["raw_entity.warehouse"].passed
    assert "raw_entity.warehouse" in {r.check_name for r in jobs.validate_raw_dataset(spark, str(tmp_path)).filter("not passed").collect()}


def test_failed_checks_give_an_exit_code(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(validate, "build_session", lambda: spark)
    row = {"check_name": "b", "passed": None, "measured": 1.0}
    failing = suites.ValidationReport("one", spark.range(1), [row, {**row, "check_name": "a", "passed": True}])
    monkeypatch.setattr(suites, "run_all", lambda wh, raw: [failing])
    assert validate.main([data_dir("sf0.001"), str(tmp_path / "report.json")]) == 2
    assert json.loads((tmp_path / "report.json").read_text())["suites"][0]["failed_names"] == ["b"]


def test_small_files_are_replaced_in_one_step(spark, tmp_path):
    path = str(tmp_path / "new" / "CURRENT")
    assert files.read_text(spark, path) is None
    for text in ("first", "zweite Fassung é"):
        files.write_text(spark, path, text)
        assert files.read_text(spark, path) == text
    assert [p.name for p in (tmp_path / "new").iterdir() if not p.name.startswith(".")] == ["CURRENT"]


def test_posted_ledger_has_one_value_entry_each(spark, tmp_path):
    raw = RawTables.read_parquet(spark, data_dir("sf0.001"), schemas.ENTITIES + schemas.STOCK_DOCUMENTS)
    from ledgerlake.operators.ledger import post_ledger

    entries, values = publishing.write_ledger(post_ledger(raw), str(tmp_path / "ledger"))
    n = entries.count()
    assert n == values.count() == entries.join(values, "inventory_ledger_entry_id").count() > 0
    assert entries.agg(F.max("entry_no"), F.count_distinct("entry_no")).first() == (n, n)
