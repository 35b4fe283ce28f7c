"""Layer writes: raw load behind its gate, export, and atomic warehouse
publishing that a rerun reproduces."""

import json
import os
import tempfile

import pytest

from conftest import data_dir
from ledgerlake.plans import publishing, suites
from ledgerlake.plans.warehouse import STAR_TABLES
from ledgerlake.sources import schemas
from ledgerlake.sources.raw import MissingEntityError, RawTables


def raw_counts(raw: RawTables) -> dict[str, int]:
    return {n: raw[n].count() for n in schemas.ENTITIES}


def test_raw_load_gate_blocks_without_override(spark, tmp_path):
    with pytest.raises(suites.ValidationFailed):
        publishing.load_raw_dataset(spark, data_dir("sf0.001"), str(tmp_path / "raw"))
    assert not os.path.exists(tmp_path / "raw")


def test_raw_load_replaces_or_appends(spark, tmp_path):
    root, source = str(tmp_path / "raw"), raw_counts(RawTables.read_parquet(spark, data_dir("sf0.001")))
    for truncate, times in ((True, 1), (True, 1), (False, 2)):
        found = publishing.load_raw_dataset(spark, data_dir("sf0.001"), root, override=True, truncate=truncate).collect()
        assert {r["entity"]: r["row_count"] for r in found} == {n: times * c for n, c in source.items()} == raw_counts(publishing.open_raw_layer(spark, root))
    with open(f"{publishing.raw_layer_folders(spark, root)[-1]}/_manifest.json") as fh:
        assert {r["entity"]: r["row_count"] for r in json.load(fh)} == {n: 2 * c for n, c in source.items()}


def test_stopped_raw_load_leaves_the_old_layer(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "raw")
    publishing.load_raw_dataset(spark, data_dir("sf0.001"), root, override=True)
    before = raw_counts(publishing.open_raw_layer(spark, root))
    # The new load has written some entities when it comes to one that does not exist.
    monkeypatch.setattr(publishing.schemas, "ENTITIES", [*schemas.ENTITIES[:3], "none such"])
    monkeypatch.setattr(publishing, "_gate", lambda *_: None)
    monkeypatch.setattr(publishing.RawTables, "read_parquet", lambda *_, **__: RawTables({n: spark.range(1) for n in schemas.ENTITIES[:3]}))
    with pytest.raises(MissingEntityError):
        publishing.load_raw_dataset(spark, data_dir("sf0.001"), root)
    monkeypatch.undo()
    assert raw_counts(publishing.open_raw_layer(spark, root)) == before


def test_raw_load_sees_a_column_that_one_file_lacks(spark, tmp_path):
    """Made-up damage: a second file of warehouses without their region."""
    for name in schemas.ENTITIES:
        if name != "warehouse":
            os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    warehouses = spark.read.parquet(f"{data_dir('sf0.001')}/warehouse.parquet").coalesce(1)
    warehouses.write.parquet(str(tmp_path / "warehouse.parquet"))
    warehouses.drop("region").write.mode("append").parquet(str(tmp_path / "warehouse.parquet"))
    with pytest.raises(MissingEntityError, match="region"):
        publishing.load_raw_dataset(spark, str(tmp_path), str(tmp_path / "raw"), override=True)
    assert not os.path.exists(tmp_path / "raw")


def test_export_round_trip(spark):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/export"
    counts = {r["entity"]: r["row_count"] for r in publishing.export_raw_dataset(spark, data_dir("sf0.001"), out, override=True).collect()}
    src = RawTables.read_parquet(spark, data_dir("sf0.001"))
    assert counts == {n: src[n].count() for n in schemas.ENTITIES}
    for name in ("manifest.json", "fingerprint.json", "validation.json"):
        assert os.path.exists(f"{out}/{name}")


def test_refresh_publishes_all_tables_together(spark):
    root = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/wh"
    counts, report, published = publishing.refresh_warehouse(spark, data_dir("sf0.001"), root, override=True)
    assert published and {r["table_name"] for r in counts.collect()} == set(STAR_TABLES)
    first_loc = publishing.published_location(spark, root)
    star1 = publishing.open_published(spark, root)
    counts2, _, _ = publishing.refresh_warehouse(spark, data_dir("sf0.001"), root, override=True)
    assert publishing.published_location(spark, root) != first_loc
    star2 = publishing.open_published(spark, root)
    for name in STAR_TABLES:
        a, b = star1[name], star2[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert sorted(r.asDict().items() for r in counts.collect()) == sorted(r.asDict().items() for r in counts2.collect())


def test_refresh_without_override_keeps_old_tables_when_checks_fail(spark):
    root = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/wh"
    _, report, published = publishing.refresh_warehouse(spark, data_dir("sf0.001"), root)
    assert published == report.ok
    if not report.ok:
        assert publishing.published_location(spark, root) is None


def test_suite_report_json(spark, tmp_path):
    from ledgerlake.plans.warehouse import open_warehouse

    report = suites.validate_raw_dataset(open_warehouse(spark, data_dir("sf0.001")))
    path = report.write_json(str(tmp_path / "report.json"))
    with open(path) as fh:
        body = json.load(fh)
    assert body["total"] == report.total == body["passed"] + body["failed"]
    assert body["failed_checks"] == report.failed
    assert report.total > 150
