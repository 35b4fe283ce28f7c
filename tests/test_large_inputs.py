"""Work per task and rows per join stay bounded when the tables grow."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import session
from ledgerlake.functions import measures as K
from ledgerlake.operators import analysis, facts
from ledgerlake.sources.raw import RawTables

SETTINGS = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shuffles_are_split_by_the_size_of_the_input(spark):
    current = lambda: [spark.conf.get(key, None) for key in SETTINGS]
    before = current()
    with session.sized_shuffles(spark, 0):
        with session.sized_shuffles(spark, 50 * session.TASK_BYTES + 1):
            assert current() == [f"{session.TASK_BYTES}b", "51"]
            assert re.search(r"hashpartitioning\(.*, 51\)", _plan(spark.range(9).groupBy(F.col("id") % 3).count()))
        assert current() != before
    assert current() == before


def test_file_reads_are_split_too(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 1024)
    spark.range(0, 4000, 1, 4).write.parquet(str(tmp_path / "rows"))
    tasks = lambda: spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions()
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert tasks() == 1
        with session.sized_shuffles(spark, 0):
            assert tasks() >= 4
        assert tasks() == 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_smaller_partitions_of_the_session_stay(spark):
    spark.conf.set(SETTINGS[0], "1m")
    try:
        with session.sized_shuffles(spark, 0):
            assert spark.conf.get(SETTINGS[0]) == f"{1024 * 1024}b"
        assert spark.conf.get(SETTINGS[0]) == "1m"
    finally:
        spark.conf.unset(SETTINGS[0])


def test_only_large_dimensions_make_fact_rows_move(spark, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines, dimension = (spark.range(20).select(F.col("id").alias(name)) for name in ("product_id", "known"))
        joined = lambda: _plan(lines.join(facts.lookup(dimension), F.col("product_id") == F.col("known")))
        assert "BroadcastHashJoin" in joined()
        monkeypatch.setattr(facts, "LOOKUP_ROWS", 19)
        assert "SortMergeJoin" in joined()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name, key", [("inventory_ledger_entry", "inventory_ledger_entry_id"), ("sales_order_header", "sales_order_id")])
def test_repeats_are_dropped_after_one_shuffle_without_a_sort_before_it(spark, name, key):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "z")], f"{key} string, note string")
    unique = RawTables({name: rows}).unique(name)
    assert "Aggregate" not in _plan(unique).split("Exchange")[1]
    assert sorted(unique.collect(), key=str) == sorted([("a", "x"), ("b", "y"), (None, "z")], key=str)


def test_condensed_sales_give_the_same_measures(spark):
    """Lines that cancel out, zero lines and NULL amounts count as they do row by row."""
    lines = [(1, "invoice", 5), (1, "invoice", -5), (2, "invoice", 0), (3, "credit_memo", -2), (3, "invoice", 7), (4, "invoice", None)]
    amounts = ("net_sales_signed", "cogs_signed", "gross_sales_signed", "quantity_signed", "discount_signed")
    rows = [(key, kind, *[None if n is None else Decimal(n)] * 5) for key, kind, n in lines * 3]
    sales = spark.createDataFrame(rows, "customer_key bigint, source_document_type string, " + ", ".join(f"{a} decimal(38,4)" for a in amounts))
    condensed = analysis.condensed_sales(sales, "customer_key")
    measures = lambda df: K.with_sales_finals(df.groupBy("customer_key").agg(*K.sales_parts())).drop("sales_rows").orderBy("customer_key").collect()
    assert condensed.count() == 6
    assert measures(condensed) == measures(sales)
