"""Warehouse build: raw tables -> staging -> dimensions -> facts.

``Warehouse`` holds one consistent read of the raw entities and the tables
derived from it. Each table of the star schema is written once to Parquet under the
session's shared work folder (``spark.checkpoint.dir``) and read back, which
cuts the long lineage from raw files to reports: every report then starts
from nine compact tables instead of re-planning the whole posting chain, and
a lost executor recomputes from those files rather than from the raw layer.

Dimensions are written before the facts, so fact builds join against small
files whose size Spark knows, and broadcasts them only when they are small.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_SNAPSHOT_DATE, MONTH_KEY
from ..operators import dimensions, facts, staging
from ..session import new_run_dir, sized_shuffles
from ..sources import files
from ..sources.raw import RawTables

DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_warehouse", "dim_salesperson")
FACTS = ("fact_sales", "fact_sales_order", "fact_inventory_movement", "fact_inventory_snapshot")
STAR_TABLES = DIMENSIONS + FACTS
#: Dimensions that each fact resolves.
FACT_DIMENSIONS = {
    "fact_sales": DIMENSIONS,
    "fact_sales_order": DIMENSIONS,
    "fact_inventory_movement": ("dim_date", "dim_product", "dim_warehouse"),
    "fact_inventory_snapshot": ("dim_date", "dim_product", "dim_warehouse"),
}

#: Reports or suites that run at the same time.
SIDE_BY_SIDE = 3

#: Facts stored in folders by month, with the date that decides the month.
MONTHLY_FACTS = {"fact_sales": "date_key", "fact_sales_order": "order_date_key"}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_by_month(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """``write_table`` with one folder per month of ``date_col``; the reader has the month as ``month_key``.

    Rows that arrive in date order give each task few months, so no shuffle is needed to avoid small files.
    """
    dated = df.withColumn(MONTH_KEY, F.floor(F.col(date_col) / 100).cast("int"))
    dated.sortWithinPartitions(MONTH_KEY, date_col).write.mode("overwrite").partitionBy(MONTH_KEY).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_concurrently(builders: dict[str, Callable[..., DataFrame]], location: str) -> dict[str, DataFrame]:
    """Build and write independent tables as concurrent Spark jobs.

    Spark schedules the jobs side by side, which keeps executors busy while
    small tables finish.
    """

    def write(name: str) -> DataFrame:
        path, sorted_dir = f"{location}/{name}", f"{location}/sorted/{name}"
        table = builders[name](sorted_dir) if name in FACTS else builders[name]()
        written = write_by_month(table, path, MONTHLY_FACTS[name]) if name in MONTHLY_FACTS else write_table(table, path)
        if name in FACTS:
            files.remove_own(table.sparkSession, sorted_dir)
        return written

    with ThreadPoolExecutor(max_workers=max(1, len(builders))) as pool:
        return dict(zip(builders, pool.map(write, builders)))


class Star(Mapping[str, DataFrame]):
    """The star schema's written tables. Each is built when first asked for,
    with only the dimensions it needs."""

    def __init__(self, warehouse: "Warehouse"):
        self._warehouse = warehouse
        self._lock = threading.RLock()
        self.tables: dict[str, DataFrame] = {}

    def build(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Write those of the named tables that are not there yet side by
        side, dimensions first, and return all the named ones."""
        names = list(names)
        with self._lock:
            needed = {d for n in names for d in FACT_DIMENSIONS.get(n, (n,))}
            self._write(self._warehouse.dimension_builders, needed)
            resolved = lambda: {name: facts.lookup(self.tables[name]) for name in DIMENSIONS if name in self.tables}
            self._write(lambda: self._warehouse.fact_builders(resolved()), set(names) - set(DIMENSIONS))
            return {name: self.tables[name] for name in names}

    def _write(self, builders: Callable[[], dict], names: set[str]) -> None:
        absent = sorted(names - set(self.tables))
        if absent:
            with self._warehouse.sized_shuffles():
                build = builders()
                self.tables.update(write_concurrently({name: build[name] for name in absent}, self._warehouse.location))

    def __getitem__(self, name: str) -> DataFrame:
        return self.build([name])[name]

    def __iter__(self):
        return iter(STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)


class Warehouse:
    """Staged tables and the star schema built from one set of raw tables."""

    def __init__(
        self,
        raw: RawTables,
        snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
        location: str | None = None,
    ):
        self.raw = raw
        self.snapshot_date = snapshot_date
        self._location = location
        self.star = Star(self)
        #: Derived tables that are written already, by name.
        self.derived: dict[str, DataFrame] = {}
        self._lock = threading.RLock()

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def sized_shuffles(self) -> AbstractContextManager[None]:
        """A block whose shuffles are split by the size of the raw tables."""
        return sized_shuffles(self.spark, self.raw.stored_bytes) if self.raw is not None else nullcontext()

    @property
    def location(self) -> str:
        if self._location is None:
            self._location = new_run_dir(self.spark, "star")
        return self._location

    # Staging (lazy) ------------------------------------------------------
    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.raw)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw)

    @cached_property
    def stg_sales_order_line(self) -> DataFrame:
        return staging.stg_sales_order_line(self.raw)

    @cached_property
    def stg_sales_document_line(self) -> DataFrame:
        return staging.stg_sales_document_line(self.raw)

    @cached_property
    def stg_inventory_movement(self) -> DataFrame:
        return staging.stg_inventory_movement(self.raw)

    @cached_property
    def stg_value_movement(self) -> DataFrame:
        return staging.stg_value_movement(self.raw)

    @cached_property
    def stg_inventory_balance(self) -> DataFrame:
        return staging.stg_inventory_balance(self.raw, self.snapshot_date)

    # Star schema -----------------------------------------------------------
    def dimension_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Builders of the lazy dimension tables."""
        return {
            "dim_date": lambda: dimensions.dim_date(self.raw, self.snapshot_date),
            "dim_customer": lambda: dimensions.dim_customer(self.stg_customer),
            "dim_product": lambda: dimensions.dim_product(self.stg_product),
            "dim_warehouse": lambda: dimensions.dim_warehouse(self.raw),
            "dim_salesperson": lambda: dimensions.dim_salesperson(self.raw),
        }

    def build_dimensions(self) -> dict[str, DataFrame]:
        """Lazy dimension tables."""
        return {name: build() for name, build in self.dimension_builders().items()}

    def fact_builders(self, dims: dict[str, DataFrame]) -> dict[str, Callable[..., DataFrame]]:
        """Builders of the fact tables over the given dimensions; each takes the
        folder for the sorted rows from which it numbers its keys."""
        values = self.raw.unique("value_entry")
        return {
            "fact_sales": lambda sorted_dir=None: facts.fact_sales(
                self.stg_sales_document_line,
                values,
                dims["dim_date"],
                dims["dim_customer"],
                dims["dim_product"],
                dims["dim_warehouse"],
                dims["dim_salesperson"],
                sorted_dir,
            ),
            "fact_sales_order": lambda sorted_dir=None: facts.fact_sales_order(
                self.stg_sales_order_line,
                dims["dim_date"],
                dims["dim_customer"],
                dims["dim_product"],
                dims["dim_warehouse"],
                dims["dim_salesperson"],
                sorted_dir,
            ),
            "fact_inventory_movement": lambda sorted_dir=None: facts.fact_inventory_movement(
                self.stg_inventory_movement, values, dims["dim_date"], dims["dim_product"], dims["dim_warehouse"], sorted_dir
            ),
            "fact_inventory_snapshot": lambda sorted_dir=None: facts.fact_inventory_snapshot(
                self.stg_inventory_balance, dims["dim_date"], dims["dim_product"], dims["dim_warehouse"], sorted_dir
            ),
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.star[name]

    # Semantic-layer tables reused by many reports --------------------------
    def semantic_table(self, name: str, build) -> DataFrame:
        """Materialize a derived table once per warehouse (``build`` is
        called with this warehouse and returns a lazy DataFrame)."""
        with self._lock:
            if name not in self.derived:
                with self.sized_shuffles():
                    self.derived[name] = write_table(build(self), f"{self.location}/semantic/{name}")
            return self.derived[name]


_OPEN: dict[tuple, Warehouse] = {}
_OPEN_LOCK = threading.Lock()


def open_warehouse(
    spark: SparkSession,
    raw_dir: str,
    snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE,
) -> Warehouse:
    """The warehouse over ``<raw_dir>/<entity>.parquet``, built once per
    session, folder contents and snapshot date."""
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), snapshot_date, files.signature(spark, raw_dir))
    with _OPEN_LOCK:
        wh = _OPEN.get(key)
        if wh is None:
            wh = Warehouse(RawTables.read_parquet(spark, raw_dir), snapshot_date)
            _OPEN[key] = wh
        return wh


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
