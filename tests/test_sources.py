"""Raw sources: declared schemas, CSV round trip, manifest and fingerprint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.sources import csv_io, manifest, schemas
from ledgerlake.sources.raw import MissingEntityError, RawTables


@pytest.fixture(scope="module")
def odd(spark):
    return RawTables.read_parquet(spark, data_dir("odd"))


def test_declared_schemas_are_used(odd):
    for name in schemas.ENTITIES:
        assert [f.name for f in odd[name].schema.fields] == schemas.columns(name)
        assert [f.dataType for f in odd[name].schema.fields] == [f.dataType for f in schemas.schema(name).fields]


def test_missing_entity_is_named(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(MissingEntityError, match="product_category"):
        RawTables.read_parquet(spark, folder, ["product_category"])


def test_missing_column_is_named(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd["warehouse"].drop("region").write.parquet(f"{folder}/warehouse.parquet")
    with pytest.raises(MissingEntityError, match="region"):
        RawTables.read_parquet(spark, folder, ["warehouse"])


def test_csv_round_trip_keeps_every_row(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {n: odd[n] for n in schemas.ENTITIES}
    csv_io.write_csv_dataset(tables, folder)
    back = csv_io.read_csv_dataset(spark, folder)
    for name in schemas.ENTITIES:
        a, b = odd[name], back[name]
        assert a.schema == b.schema or [f.dataType for f in a.schema] == [f.dataType for f in b.schema]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_csv_keeps_blanks_empty_strings_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up warehouse rows with blanks, an empty name, a NULL and accents.
    rows = [("W1", " lead", "", "Nörd", True), ("W2", "trail ", None, "東", False), ("W3", "x,y\nz", '"q"', "r", True)]
    df = spark.createDataFrame(rows, schemas.reading_schema("warehouse"))
    csv_io.write_csv_entity(df, f"{folder}/warehouse")
    back = csv_io.read_csv_entity(spark, f"{folder}/warehouse", "warehouse")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_bad_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/warehouse")
    with open(f"{folder}/warehouse/part-0.csv", "w") as fh:
        fh.write("warehouse_id,warehouse_code,warehouse_name,region,active_flag\nW1,C,N,R,maybe\n")
    with pytest.raises(Exception):
        csv_io.read_csv_entity(spark, f"{folder}/warehouse", "warehouse").collect()


def test_manifest(odd):
    rows = {r["entity"]: r for r in manifest.manifest(dict(odd.items())).collect()}
    assert set(rows) == set(schemas.ENTITIES)
    led = rows["inventory_ledger_entry"]
    assert led["row_count"] == odd["inventory_ledger_entry"].count()
    assert led["columns"] == ",".join(schemas.columns("inventory_ledger_entry"))
    assert led["column_count"] == 14


def _fp(tables):
    return manifest.dataset_fingerprint(tables).collect()[0]


def test_fingerprint_laws(spark, odd):
    base = {n: odd[n] for n in schemas.ENTITIES}
    fp = _fp(base)
    assert len(fp["fingerprint"]) == 64 and fp["row_count"] == sum(df.count() for df in base.values())
    shuffled = {n: df.repartition(5).orderBy(F.rand(3)) for n, df in base.items()}
    assert _fp(shuffled)["fingerprint"] == fp["fingerprint"]
    led = base["inventory_ledger_entry"]
    one_less = {**base, "inventory_ledger_entry": led.exceptAll(led.limit(1))}
    assert _fp(one_less)["fingerprint"] != fp["fingerprint"]
    dup = {**base, "warehouse": base["warehouse"].unionByName(base["warehouse"].limit(1))}
    assert _fp(dup)["fingerprint"] != fp["fingerprint"]
    renamed = {**base, "warehouse": base["warehouse"].withColumnRenamed("region", "area")}
    assert _fp(renamed)["fingerprint"] != fp["fingerprint"]


def test_fingerprint_separates_null_and_empty(spark):
    a = spark.createDataFrame([(None, "a")], "x string, y string")
    b = spark.createDataFrame([("", "a")], "x string, y string")
    c = spark.createDataFrame([("a", None)], "x string, y string")
    fps = {_fp({"t": d})["fingerprint"] for d in (a, b, c)}
    assert len(fps) == 3


def test_presence_check_reports_missing_entity_and_column(spark, odd):
    from ledgerlake.operators.checks import check_required

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in schemas.ENTITIES:
        if name == "salesperson":
            continue
        df = odd[name].drop("region") if name == "warehouse" else odd[name]
        df.write.parquet(f"{folder}/{name}.parquet")
    raw = RawTables.read_parquet(spark, folder, strict=False)
    assert set(raw.missing) == {"salesperson", "warehouse"}
    rows = {r["check_name"]: r for r in check_required(raw).collect()}
    assert rows["raw_entity.salesperson"]["measured"] == 1 and not rows["raw_entity.salesperson"]["passed"]
    assert rows["raw_entity.warehouse"]["measured"] == 1
    assert rows["raw_entity.product"]["passed"]
