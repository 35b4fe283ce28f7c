"""Jobs that write layers: load the raw layer, export a dataset, refresh and
publish the star schema.

Each job validates before it writes anything (with an explicit override),
writes into folders it owns, and publishes by switching a small pointer file
last, so a reader never sees a half-written layer and a rerun after a stop
produces the same result.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_SNAPSHOT_DATE
from ..operators.ledger import numbered_entries
from ..session import new_run_dir
from ..sources import csv_io, files, manifest, schemas
from ..sources.raw import RawTables
from . import semantic, suites
from .warehouse import SIDE_BY_SIDE, STAR_TABLES, Warehouse, row_counts, write_table


def _gate(wh: Warehouse, override: bool, report_path: str | None) -> suites.ValidationReport:
    report = suites.validate_raw_dataset(wh)
    if not report.ok and not override:
        report.raise_if_failed()
    if report_path:
        report.write_json(report_path)
    return report


POINTER = "CURRENT"


def raw_layer_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders whose rows together are the current raw layer under ``root``."""
    return (files.read_text(spark, f"{root.rstrip('/')}/{POINTER}") or "").split()


def open_raw_layer(spark: SparkSession, root: str) -> RawTables:
    """The raw layer that the last finished load left under ``root``."""
    folders = raw_layer_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no raw layer loaded under {root}")
    return RawTables.read_parquet(spark, folders)


def load_raw_dataset(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    override: bool = False,
    truncate: bool = True,
) -> DataFrame:
    """Load the twelve entities from ``source_dir`` into the raw layer under
    ``target_dir``, which ``open_raw_layer`` reads.

    Every entity is read with its declared schema; one that is missing, or a
    column missing in any of its files, stops the job before anything is
    written. The raw validation suite gates the load unless ``override`` is set.

    Each load writes a folder of its own, with a manifest of row counts and
    column lists and the validation report. A pointer file then names the
    folders that form the layer: the new one alone (``truncate``) or after those
    before it. All entities thus change together, and a load that stops half-way
    leaves the old layer as it was. Returns (entity, row_count, column_count)
    of the new layer.
    """
    root = target_dir.rstrip("/")
    folder = f"{root}/loads/{uuid.uuid4().hex}"
    raw = RawTables.read_parquet(spark, source_dir, every_file=True)
    _gate(Warehouse(raw), override, f"{folder}/_validation.json")
    for name in schemas.ENTITIES:
        raw[name].write.parquet(f"{folder}/{name}.parquet")
    folders = [*([] if truncate else raw_layer_folders(spark, root)), folder]
    rows = manifest.manifest(dict(RawTables.read_parquet(spark, folders).items())).collect()
    files.write_text(spark, f"{folder}/_manifest.json", json.dumps([r.asDict() for r in sorted(rows, key=lambda r: r["entity"])], indent=2))
    files.write_text(spark, f"{root}/{POINTER}", "\n".join(folders))
    return spark.createDataFrame([(r["entity"], r["row_count"], r["column_count"]) for r in rows], "entity string, row_count bigint, column_count int")


def export_raw_dataset(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    override: bool = False,
) -> DataFrame:
    """Validate and export the twelve entities as headered CSV folders, with
    a manifest, the dataset fingerprint and the validation report. Returns
    (entity, row_count) of the rows written."""
    raw = RawTables.read_parquet(spark, source_dir)
    wh = Warehouse(raw)
    out = out_dir.rstrip("/")
    report = _gate(wh, override, f"{out}/validation.json")
    tables = {name: raw[name] for name in schemas.ENTITIES}
    csv_io.write_csv_dataset(tables, out)
    written = csv_io.read_csv_dataset(spark, out)
    counts = manifest.manifest(dict(written.items())).collect()
    files.write_text(spark, f"{out}/manifest.json", json.dumps([r.asDict() for r in sorted(counts, key=lambda r: r["entity"])], indent=2))
    fp = manifest.dataset_fingerprint(tables).collect()[0]
    files.write_text(spark, f"{out}/fingerprint.json", json.dumps({"fingerprint": fp["fingerprint"], "row_count": fp["row_count"], "validation_ok": report.ok}))
    return spark.createDataFrame(
        [(r["entity"], r["row_count"]) for r in counts], "entity string, row_count bigint"
    )


def write_ledger(posted: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Number posted entries and write them as two tables, the inventory
    ledger and the value ledger with one value entry per ledger entry."""
    numbered = write_table(numbered_entries(posted), f"{folder}/numbered")
    amounts = ["cost_amount_actual", "sales_amount_actual", "discount_amount"]
    entries = write_table(numbered.drop("value_entry_id", *amounts), f"{folder}/inventory_ledger_entry")
    values = numbered.select("value_entry_id", F.col("entry_no").alias("value_entry_no"), "inventory_ledger_entry_id", *amounts)
    return entries, write_table(values, f"{folder}/value_entry")


def published_location(spark: SparkSession, root: str) -> str | None:
    """Folder of the currently published star under ``root``, if any."""
    text = files.read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    return text.strip() if text else None


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    loc = published_location(spark, root)
    if loc is None:
        raise FileNotFoundError(f"no star schema published under {root}")
    return {name: spark.read.parquet(f"{loc}/{name}") for name in STAR_TABLES}


def open_published_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The report views stored with the published star, all of one version."""
    loc = published_location(spark, root)
    if loc is None or not files.exists(spark, f"{loc}/views"):
        raise FileNotFoundError(f"no report views published under {root}")
    return {name: spark.read.parquet(f"{loc}/views/{name}") for name in semantic.REPORT_VIEWS}


def published_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The published star as a warehouse, so that any report runs on it
    without a rebuild; tables that reports derive go to a folder of this session,
    except for the monthly sales per position, which are published too."""
    wh = Warehouse(None, location=new_run_dir(spark, "reports"))
    wh.star.tables.update(open_published(spark, root))
    months = f"{published_location(spark, root)}/semantic/position_months"
    if files.exists(spark, months):
        wh.derived["position_months"] = spark.read.parquet(months)
    return wh


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    publish_root: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
    override: bool = False,
    with_views: bool = False,
) -> tuple[DataFrame, suites.ValidationReport, bool]:
    """Rebuild the star schema from one read of the raw tables and publish it.

    The nine tables are written to a new run folder; the dimensional suite
    runs on them; only when it passes (or ``override`` is set) the pointer
    file switches to the new folder, so all nine tables change together, and
    ``with_views`` the stored report views with them.
    Returns (row counts of the built tables, the validation report, whether
    the run was published).
    """
    root = publish_root.rstrip("/")
    run_dir = f"{root}/runs/{uuid.uuid4().hex}"
    wh = Warehouse(RawTables.read_parquet(spark, raw_dir), snapshot_date, location=run_dir)
    counts = row_counts(wh.star.build(STAR_TABLES))
    frozen = spark.createDataFrame([r.asDict() for r in counts.collect()], "table_name string, row_count bigint")
    report = suites.validate_dimensional_model(wh)
    report.write_json(f"{run_dir}/_validation.json")
    published = report.ok or override
    if published:
        semantic.position_sales(wh)
        with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
            views = semantic.REPORT_VIEWS.items() if with_views else ()
            list(pool.map(lambda view: write_table(view[1](wh), f"{run_dir}/views/{view[0]}"), views))
        files.write_text(spark, f"{root}/{POINTER}", run_dir)
    return frozen, report, published
