"""Raw ERP tables read with their declared schemas.

``RawTables`` keeps each entity as stored (for counts and checks that see
repeats) and gives a de-duplicated view where exact repeated rows count once.

De-duplication uses the cheapest exact method for each entity. Where rows
that share the identifying column are copies of each other, dropping
duplicates on that one column is the same as dropping exact repeats and lets
later joins on that column reuse the partitioning. Entities whose first
column is unique carry no repeats at all. Customers can have several
differing versions per id, so they are de-duplicated on all columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import files, schemas

# How exact repeats are removed: a column list, "all" for whole-row distinct,
# or None where the identifying column is unique (no repeats possible).
# Invoice lines are first clustered by their invoice id (see CLUSTER_BY).
DEDUP_RULES: dict[str, list[str] | str | None] = {
    "product_category": None,
    "warehouse": None,
    "salesperson": None,
    "customer_master": "all",
    "product": ["product_id"],
    "sales_order_header": ["sales_order_id"],
    "sales_order_line": None,
    "sales_invoice_header": None,
    "sales_invoice_line": ["sales_invoice_id", "sales_invoice_line_id"],
    "sales_credit_memo": None,
    "inventory_ledger_entry": ["inventory_ledger_entry_id"],
    "value_entry": None,
    "purchase_receipt_header": None,
    "purchase_receipt_line": ["purchase_receipt_line_id"],
    "warehouse_transfer_line": ["transfer_line_id"],
    "stock_adjustment": ["stock_adjustment_id"],
}


# Entities hash-partitioned on a column before de-duplication, because every
# consumer joins or groups them on it: the de-duplication (on a superset of
# that column) and the following join then share one shuffle instead of two.
# Rows hardly ever repeat, so it pays to drop repeats after the shuffle only,
# without sorting the rows before it as well.
CLUSTER_BY: dict[str, str] = {
    "sales_order_header": "sales_order_id",
    "sales_invoice_line": "sales_invoice_id",
    "inventory_ledger_entry": "inventory_ledger_entry_id",
}


class MissingEntityError(RuntimeError):
    """An entity, or one of its declared columns, is absent from the input."""


class RawTables(Mapping[str, DataFrame]):
    """The twelve raw entities, as stored, keyed by entity name."""

    def __init__(self, frames: Mapping[str, DataFrame], dedup_rules=None, missing=None, stored_bytes: int = 0):
        self._frames = dict(frames)
        #: Size of the files that the entities are read from, 0 if unknown.
        self.stored_bytes = stored_bytes
        # Entities that could not be read, with the reason (missing columns
        # or a missing folder); filled by a non-strict read.
        self.missing: dict[str, str] = dict(missing or {})
        self._rules = dict(DEDUP_RULES if dedup_rules is None else dedup_rules)
        self._unique: dict[str, DataFrame] = {}
        # Derived one-row aggregates shared by several checks, by name.
        self.memo: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise MissingEntityError(f"entity {name!r} is missing")
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._frames.values())).sparkSession

    def unique(self, name: str) -> DataFrame:
        """The entity with exact repeated rows counted once."""
        if name not in self._unique:
            df = self[name]
            rule = self._rules.get(name, "all")
            if rule == "all":
                df = df.dropDuplicates()
            elif rule:
                if name in CLUSTER_BY:
                    df = df.repartition(CLUSTER_BY[name])
                df = df.dropDuplicates(list(rule))
            self._unique[name] = df
        return self._unique[name]

    @classmethod
    def read_parquet(
        cls,
        spark: SparkSession,
        folder: str | Sequence[str],
        entities: Iterable[str] = schemas.ENTITIES,
        strict: bool = True,
        every_file: bool = False,
    ) -> "RawTables":
        """Read ``<folder>/<entity>.parquet`` for each entity, from several folders together if need be.

        A missing entity or column raises ``MissingEntityError`` naming it
        (``strict``), or is recorded in ``missing`` and read as an empty table,
        so that the presence check reports it and the other checks still run.
        Columns are looked up in one file of each entity or, with
        ``every_file``, in all of them. The data is read with the declared types.
        """
        frames, missing = {}, {}
        folders = [folder] if isinstance(folder, str) else folder
        for name in entities:
            try:
                frames[name] = read_entity_parquet(spark, [f"{f.rstrip('/')}/{name}.parquet" for f in folders], name, every_file)
            except MissingEntityError as exc:
                if strict:
                    raise
                missing[name] = str(exc)
                frames[name] = spark.createDataFrame([], schemas.reading_schema(name))
        size = files.stored_bytes(spark, [f"{f.rstrip('/')}/{name}.parquet" for f in folders for name in frames])
        return cls(frames, missing=missing, stored_bytes=size)


def read_entity_parquet(spark: SparkSession, paths: list[str], entity: str, every_file: bool = False) -> DataFrame:
    """The entity's declared columns in declared order and types, whatever schema the files suggest.

    A stored type that differs is cast explicitly, and a value that does not
    fit fails the job (ANSI casts).
    """
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(*paths).schema.fields}
    except AnalysisException as exc:  # the path does not exist, or holds no table
        raise MissingEntityError(f"entity {entity!r}: cannot read {paths}: {exc}") from exc
    declared = schemas.reading_schema(entity)
    every = (found for path in paths for found in files.parquet_columns(spark, path)) if every_file else []
    for place, columns in [(paths[0], set(stored)), *every]:
        if missing := [name for name in declared.names if name not in columns]:
            raise MissingEntityError(f"entity {entity!r} lacks columns {missing} in {place}")
    reading = T.StructType([T.StructField(f.name, stored[f.name]) for f in declared.fields])
    return spark.read.schema(reading).parquet(*paths).select([F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
