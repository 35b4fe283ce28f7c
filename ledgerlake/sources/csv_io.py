"""Headered CSV folders: one folder per entity, read with declared schemas.

Writing: dates ``yyyy-MM-dd``, timestamps ISO-8601, decimals in plain
notation at their scale, booleans ``true``/``false``, NULL as an empty field
and an empty string as ``""``. Leading and trailing blanks are kept.

Reading never infers types: every folder is parsed with the entity's
declared schema, the header must name exactly the declared columns, and a
value that does not parse stops the job (``FAILFAST``). Quoted values may
span lines, so each file is parsed whole by one task; parallelism comes from
the many part files a distributed write produces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import union_all
from . import schemas
from .raw import MissingEntityError, RawTables

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k not in ("quoteAll", "emptyValue", "nullValue")},
    # An unquoted empty field is NULL; a quoted one ("") is the empty string.
    # The reader's NULL marker is a character that never occurs in the text,
    # so that "" is not mistaken for NULL.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "multiLine": "true",
}


def write_csv_entity(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_dataset(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<entity>`` as headered CSV."""
    for name, df in tables.items():
        write_csv_entity(df, f"{folder.rstrip('/')}/{name}")


def read_csv_entity(spark: SparkSession, path: str, entity: str) -> DataFrame:
    try:
        return spark.read.options(**READ_OPTIONS).schema(schemas.reading_schema(entity)).csv(path)
    except Exception as exc:
        raise MissingEntityError(f"entity {entity!r}: cannot read {path}: {exc}") from exc


def read_csv_dataset(
    spark: SparkSession, folder: str, entities: Iterable[str] = schemas.ENTITIES
) -> RawTables:
    """Read ``<folder>/<entity>`` CSV folders into raw tables."""
    return RawTables(
        {name: read_csv_entity(spark, f"{folder.rstrip('/')}/{name}", name) for name in entities}
    )


def entity_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity: rows as stored and NULL cells over all columns."""
    parts = []
    for name, df in tables.items():
        nulls = F.lit(0).cast("bigint")
        for c in df.columns:
            nulls = nulls + F.count_if(F.col(c).isNull())
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_count")).select(
                F.lit(name).alias("entity"), "row_count", "null_count"
            )
        )
    return union_all(parts)


def read_csv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV dataset and report (entity, row_count, null_count)."""
    return entity_counts(dict(read_csv_dataset(spark, folder).items()))
