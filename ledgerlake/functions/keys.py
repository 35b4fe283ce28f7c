"""Dense surrogate keys and dense ranks without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here rows are numbered in sorted order across many tasks instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced boundaries, so a hot date or customer does not skew it), sort
   within each partition and write the partitions as Parquet files;
2. count the rows of each file, which Parquet footers answer, and turn the
   counts into running offsets - one small row per file;
3. read the files back and add to each row's position in its file the
   offset of the file.

Nothing is held on the executors, so the size of a table does not matter and
a lost executor costs no more than its own tasks: range boundaries and merged
partitions are fixed once the files exist.

Without an explicit partition count AQE may merge adjacent ranges into
partitions of its advisory size, so small inputs do not pay for many empty
tasks; merging keeps ranges contiguous and the order intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir


def _file_order() -> list[Column]:
    """Position of a written file: number of its partition, then of the file within it."""
    name = F.col("_ll_file")
    return [F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]


def dense_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_name: str,
    num_partitions: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Add ``key_name``: 1, 2, 3, ... in ``order_by`` order (a bigint).

    The sorted rows are written to ``folder``, which must not exist, by default
    a new one in the session's work folder; the result reads them. Rows that tie
    on the whole sort key get distinct consecutive numbers in an unspecified
    order; pass a unique sort key for reproducible keys.
    """
    spark, cols = df.sparkSession, list(order_by)
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    folder = folder or new_run_dir(spark, "sorted")
    ranged.sortWithinPartitions(*cols).write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder)
    counts = rows.groupBy(F.col("_metadata.file_name").alias("_ll_file")).agg(F.count(F.lit(1)).alias("_ll_n"))
    before = Window.orderBy(*_file_order()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_ll_file", F.coalesce(F.sum("_ll_n").over(before), F.lit(0)).alias("_ll_offset"))
    placed = rows.select("*", F.col("_metadata.file_name").alias("_ll_file"), F.col("_metadata.row_index").alias("_ll_row"))
    keyed = placed.join(F.broadcast(offsets), "_ll_file").withColumn(key_name, F.col("_ll_offset") + F.col("_ll_row") + 1)
    return keyed.drop("_ll_file", "_ll_row", "_ll_offset")


def dense_ranks_desc(
    df: DataFrame,
    partition_by: Sequence[str],
    id_cols: Sequence[str],
    ranks: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Several dense ranks in one pass: ``ranks`` maps each rank column to
    the value column it ranks (highest first, NULL last, ties share a rank)
    within ``partition_by``. ``id_cols`` identify a row of ``df``.

    All (partition, metric, value) triples are numbered by a single
    ``dense_index``; a rank is the triple's number minus the first number of
    its (partition, metric) group, plus one. Decimal and floating values are
    kept in separate columns; floating values count as equal up to ten
    decimals, so that equal fractions share a rank despite division error.
    """
    parts = list(partition_by)
    ids = list(id_cols)
    names = list(ranks)
    dec_type = "decimal(38,4)"
    long_rows = None
    for i, rank_name in enumerate(names):
        col = ranks[rank_name]
        is_dec = str(df.schema[col].dataType).startswith("Decimal")
        piece = df.select(
            *ids,
            *[p for p in parts if p not in ids],
            F.lit(i).alias("_ll_m"),
            (F.col(col).cast(dec_type) if is_dec else F.lit(None).cast(dec_type)).alias("_ll_vd"),
            (F.lit(None).cast("double") if is_dec else F.round(F.col(col).cast("double"), 10)).alias("_ll_vf"),
        )
        long_rows = piece if long_rows is None else long_rows.unionByName(piece)
    pcols = [f"_ll_p_{i}" for i in range(len(parts))]
    triples = long_rows.select(
        *[F.col(p).alias(c) for p, c in zip(parts, pcols)], "_ll_m", "_ll_vd", "_ll_vf"
    ).distinct()
    order = (
        [F.col(c).asc_nulls_first() for c in pcols]
        + [F.col("_ll_m").asc(), F.col("_ll_vd").desc_nulls_last(), F.col("_ll_vf").desc_nulls_last()]
    )
    indexed = dense_index(triples, order, "_ll_idx", num_partitions)
    base = indexed.groupBy(*pcols, "_ll_m").agg(F.min("_ll_idx").alias("_ll_base"))
    base = base.select(*[F.col(c).alias(f"{c}_b") for c in pcols], F.col("_ll_m").alias("_ll_m_b"), "_ll_base")
    numbered = indexed.join(
        base, [F.col(c).eqNullSafe(F.col(f"{c}_b")) for c in pcols] + [F.col("_ll_m") == F.col("_ll_m_b")]
    ).select(*pcols, "_ll_m", "_ll_vd", "_ll_vf", (F.col("_ll_idx") - F.col("_ll_base") + F.lit(1)).alias("_ll_r"))
    cond = [F.col(p).eqNullSafe(F.col(c)) for p, c in zip(parts, pcols)] + [
        F.col("_ll_m").eqNullSafe(F.col("_ll_m2")),
        F.col("_ll_vd").eqNullSafe(F.col("_ll_vd2")),
        F.col("_ll_vf").eqNullSafe(F.col("_ll_vf2")),
    ]
    renamed = numbered.select(
        *pcols,
        F.col("_ll_m").alias("_ll_m2"),
        F.col("_ll_vd").alias("_ll_vd2"),
        F.col("_ll_vf").alias("_ll_vf2"),
        "_ll_r",
    )
    ranked = long_rows.join(renamed, cond, "left")
    wide = ranked.groupBy(*ids).agg(
        *[F.max(F.when(F.col("_ll_m") == i, F.col("_ll_r"))).cast("int").alias(name) for i, name in enumerate(names)]
    )
    return df.join(wide, ids, "left")
