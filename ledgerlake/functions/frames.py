"""Small DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast to an output schema given as ``"name type, ..."``.

    Keeps published columns in a fixed order with fixed types, whatever the
    widths Spark derived for intermediate decimal arithmetic.
    """
    cols = []
    for item in _split_spec(spec):
        name, kind = item.split(None, 1)
        cols.append(F.col(name).cast(kind.strip()).alias(name))
    return df.select(*cols)


def _split_spec(spec: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def one_row(spark: SparkSession, **values) -> DataFrame:
    """A one-row frame of literals (used as a broadcast anchor)."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
