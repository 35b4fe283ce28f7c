"""Dense keys and dense ranks match a single-task window on skewed,
multi-partition input, with ties and NULLs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.keys import dense_index, dense_ranks_desc


def test_dense_index_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    # A third of the rows share one date: a hot leading sort key.
    rows = [("2026-01-01" if i % 3 == 0 else f"2025-{1 + rnd.randrange(12):02d}-{1 + rnd.randrange(28):02d}", f"D{i:05d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "d string, doc string, line int").repartition(7)
    keyed = dense_index(df, ["d", "doc", "line"], "k", num_partitions=5)
    got = {(r["d"], r["doc"], r["line"]): r["k"] for r in keyed.collect()}
    expected = {t: i + 1 for i, t in enumerate(sorted(rows))}
    assert got == expected


def test_dense_index_reproducible(spark):
    df = spark.createDataFrame([(f"C{i:04d}",) for i in range(500)], "id string").repartition(4)
    a = {r["id"]: r["k"] for r in dense_index(df, ["id"], "k", 3).collect()}
    b = {r["id"]: r["k"] for r in dense_index(df.repartition(9), ["id"], "k", 6).collect()}
    assert a == b


def test_several_ranks_in_one_pass(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("pqr"), f"e{i}", rnd.choice([None, 1.5, 2.5, 7.0]), rnd.randrange(5)) for i in range(400)]
    df = spark.createDataFrame(rows, "t string, id string, f double, n int").withColumn("n", F.col("n").cast("decimal(38,4)"))
    got = dense_ranks_desc(df, ["t"], ["t", "id"], {"rf": "f", "rn": "n"}, 4)
    exp = df.withColumn("rf", F.dense_rank().over(Window.partitionBy("t").orderBy(F.col("f").desc_nulls_last()))).withColumn(
        "rn", F.dense_rank().over(Window.partitionBy("t").orderBy(F.col("n").desc_nulls_last()))
    )
    a = {(r["t"], r["id"]): (r["rf"], r["rn"]) for r in got.collect()}
    b = {(r["t"], r["id"]): (r["rf"], r["rn"]) for r in exp.collect()}
    assert a == b


def test_dense_index_with_merged_ranges(spark):
    # Made-up ids; no partition count, so AQE may merge adjacent ranges.
    df = spark.createDataFrame([(f"K{i:05d}", i % 7) for i in range(2000)], "id string, g int").repartition(6)
    keyed = dense_index(df, ["g", "id"], "k")
    got = {(r["g"], r["id"]): r["k"] for r in keyed.collect()}
    expected = {t: i + 1 for i, t in enumerate(sorted(got))}
    assert got == expected
