"""Dataset manifests and order-insensitive fingerprints.

The fingerprint of a dataset depends on each entity's name and ordered
column names and on the multiset of its rows - not on row, file or partition
order, nor on the cluster size:

* every row is hashed field by field with 64-bit xxHash over its typed
  values (each field is hashed by its type, so field boundaries are
  unambiguous) together with a bitmask of its NULL fields, so NULL differs
  from every value, the empty string included, whichever field holds it;
* this is done twice (the second hash behind a fixed prefix), and both
  hashes are summed over the entity's rows as exact decimals - addition is
  commutative, so order does not matter, and a repeated row adds twice;
* the per-entity sums, row counts and column lists are hashed together on
  the driver (twelve short strings).
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import union_all

_SLICES = 2
# Prefix that makes the second row hash independent of the first.
_SECOND_HASH_PREFIX = "ledgerlake-row"


def manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per entity: row count, column count and ordered columns."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("entity"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(",".join(df.columns)).alias("columns"),
            )
        )
    return union_all(parts)


def _null_mask(columns: list[str]) -> Column:
    """Decimal bitmask with bit i set when column i is NULL."""
    mask = F.lit(0).cast("decimal(38,0)")
    for i, c in enumerate(columns):
        bit = F.lit(2**i).cast("decimal(38,0)")
        mask = mask + F.when(F.col(c).isNull(), bit).otherwise(F.lit(0).cast("decimal(38,0)"))
    return mask.cast("string")


def row_digest_sums(df: DataFrame) -> DataFrame:
    """One row: the row count and the two summed 64-bit hashes of the rows."""
    cols = [F.col(c) for c in df.columns]
    mask = _null_mask(df.columns)
    slices = [
        F.xxhash64(mask, *cols).cast("decimal(20,0)"),
        F.xxhash64(F.lit(_SECOND_HASH_PREFIX), mask, *cols).cast("decimal(20,0)"),
    ]
    return df.select(*[s.alias(f"s{i}") for i, s in enumerate(slices)]).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.coalesce(F.sum(f"s{i}"), F.lit(0)).cast("decimal(38,0)").alias(f"s{i}") for i in range(_SLICES)],
    )


def entity_digests(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        parts.append(
            row_digest_sums(df).select(
                F.lit(name).alias("entity"), F.lit(",".join(df.columns)).alias("columns"), "*"
            )
        )
    return union_all(parts)


def dataset_fingerprint(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: a 64-hex-digit SHA-256 fingerprint and the total row count."""
    rows = sorted(entity_digests(tables).collect(), key=lambda r: r["entity"])
    h = hashlib.sha256()
    total = 0
    for r in rows:
        sums = ",".join(str(r[f"s{i}"]) for i in range(_SLICES))
        line = f"{len(r['entity'])}:{r['entity']}|{len(r['columns'])}:{r['columns']}|{r['row_count']}|{sums}\n"
        h.update(line.encode("utf-8"))
        total += int(r["row_count"])
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(h.hexdigest(), total)], "fingerprint string, row_count bigint")
