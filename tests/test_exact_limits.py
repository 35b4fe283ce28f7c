"""Rates exactly at a limit, equal rates, and reconciliations with a missing side."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlake.functions import money as M
from ledgerlake.functions.keys import dense_ranks_desc
from ledgerlake.operators import checks as C
from ledgerlake.operators import reports as R


def rate(part: str, whole: str):
    return M.pct(F.lit(D(part)), F.lit(D(whole)))


def test_rate_at_the_limit_is_not_flagged(spark):
    overall = spark.range(1).select(
        F.lit(D("100")).alias("_total_net"),
        rate("62", "100").alias("_overall_margin"),
        rate("12", "100").alias("_overall_discount"),
        rate("3", "100").alias("_overall_return"),
    )
    rows = spark.range(2).select(
        "id",
        F.lit(D("100")).alias("net_sales"),
        F.when(F.col("id") == 0, rate("57", "100")).otherwise(rate("56.99", "100")).alias("gross_margin_pct"),
        F.when(F.col("id") == 0, rate("14", "100")).otherwise(rate("14.01", "100")).alias("discount_rate_pct"),
        F.when(F.col("id") == 0, rate("5", "100")).otherwise(rate("5.01", "100")).alias("return_rate_pct"),
    )
    found = {r.id: r.exception_count for r in R.screen_flags(rows, overall).collect()}
    assert found == {0: 0, 1: 3}


def test_equal_fractions_share_a_rank(spark):
    parts = [("a", 0.1 * 3 / 3 * 100), ("b", 10.000000000000002), ("c", 9.99), ("d", 9.999999999999998), ("e", None)]
    df = spark.createDataFrame([("all", k, v) for k, v in parts], "kind string, k string, v double")
    ranks = {r.k: r.r for r in dense_ranks_desc(df, ["kind"], ["kind", "k"], {"r": "v"}).collect()}
    assert ranks == {"a": 1, "b": 1, "d": 1, "c": 2, "e": 3}


def test_missing_side_fails_a_reconciliation(spark):
    row = spark.range(1).select(C.gap(F.lit(None), F.lit(1.0)).alias("a"), C.gap(F.lit(3.5), F.lit(1)).alias("b")).first()
    assert row.a == float("inf") and row.b == 2.5


def test_product_is_exact_before_rounding(spark):
    row = spark.range(1).select(M.money_times(F.lit(D("0.0005")), F.lit(D("9.9999"))).alias("p")).first()
    assert row.p == D("0.00")
