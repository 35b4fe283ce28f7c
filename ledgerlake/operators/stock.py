"""Who gets the stock and how old it is.

Both questions share a supply among rows in a fixed order. Sums per day come
first: they tell what is left when a day begins, so the rows of one product
and warehouse are only ever sorted a day at a time, however many there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money as M
from ..functions.dates import DEFAULT_SNAPSHOT_DATE, lit_date
from ..functions.frames import conform
from ..sources.raw import RawTables

PLACE = ["product_id", "warehouse_id"]


def shared_out(rows: DataFrame, supply: DataFrame, keys: Sequence[str], day: str, order: Sequence[Column], wanted: str, newest_first: bool = False) -> DataFrame:
    """Add ``given``: what each row gets of the ``supply`` of its keys.

    Days are served one after the other and the rows of a day in ``order``;
    each row gets what it wants or what is left. ``supply`` holds the keys
    and a column of that name, one row per key. Rows whose key has no supply,
    or is NULL, get 0.
    """
    by_day = Window.partitionBy(*keys).orderBy(F.col(day).desc() if newest_first else F.col(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, day).agg(F.sum(wanted).alias("_wanted")).join(supply, list(keys))
    days = days.select(*keys, day, (F.col("supply") - M.coalesce0(F.sum("_wanted").over(by_day))).alias("_at_start")).filter("_at_start > 0")
    in_day = Window.partitionBy(*keys, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_at_start") - M.coalesce0(F.sum(wanted).over(in_day))
    given = F.greatest(F.least(F.col(wanted).cast(M.DEC), M.coalesce0(left)), M.zero())
    return rows.join(days, [*keys, day], "left").withColumn("given", given).drop("_at_start")


ALLOCATED_LINES = (
    "sales_order_line_id string, order_no string, customer_id string, product_id string, warehouse_id string, "
    "promised_delivery_date date, outstanding_quantity decimal(18,4), allocated_quantity decimal(38,4), "
    "shortage_quantity decimal(38,4), coverage string"
)


def allocate_stock_to_orders(order_lines: DataFrame, balance: DataFrame) -> DataFrame:
    """Give the stock on hand to open order lines by promised date, then line
    id, and show what it cannot cover. Negative stock and places without a
    stock balance have nothing to give."""
    lines = order_lines.filter(F.col("outstanding_quantity") > 0)
    supply = balance.filter(F.col("on_hand_quantity") > 0).select(*PLACE, F.col("on_hand_quantity").alias("supply"))
    out = shared_out(lines, supply, PLACE, "promised_delivery_date", [F.col("sales_order_line_id")], "outstanding_quantity")
    short = F.col("outstanding_quantity") - F.col("given")
    out = out.withColumns(
        {
            "allocated_quantity": F.col("given"),
            "shortage_quantity": short,
            "coverage": F.when(short == 0, "full").when(F.col("given") == 0, "none").otherwise("partial"),
        }
    )
    return conform(out, ALLOCATED_LINES)


STOCK_LAYERS = (
    "inventory_ledger_entry_id string, product_id string, warehouse_id string, posting_date date, entry_type string, "
    "remaining_quantity decimal(38,4), age_days int, remaining_value decimal(38,4)"
)


def stock_age_layers(raw: RawTables, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Inbound entries that the stock on hand remains from, first in first
    out: the latest ones that together cover the stock, with their age and
    their value at standard cost."""
    entries = raw.unique("inventory_ledger_entry").filter(F.col("posting_date") <= lit_date(snapshot_date))
    stock = entries.groupBy(*PLACE).agg(F.sum("quantity").cast(M.DEC).alias("supply")).filter("supply > 0")
    inbound = entries.filter(F.col("quantity") > 0).drop("remaining_quantity")
    latest = [F.col("entry_no").desc(), F.col("inventory_ledger_entry_id").desc()]
    taken = shared_out(inbound, stock, PLACE, "posting_date", latest, "quantity", newest_first=True).filter("given > 0")
    costs = raw.unique("product").select("product_id", "standard_unit_cost")
    out = taken.join(costs, "product_id", "left").withColumns(
        {
            "remaining_quantity": F.col("given"),
            "age_days": F.datediff(lit_date(snapshot_date), F.col("posting_date")),
            "remaining_value": F.round(M.times(F.col("given"), F.col("standard_unit_cost")), 4),
        }
    )
    return conform(out, STOCK_LAYERS)
