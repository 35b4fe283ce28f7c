"""Calendar helpers.

Dates are Spark ``DateType``; the integer date key is ``yyyyMMdd``. Month
arithmetic uses ``add_months`` so that whole months map to whole months
(February one year back includes the 29th in leap years).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Snapshot date of the stock balance and end of the reporting history.
DEFAULT_SNAPSHOT_DATE = dt.date(2026, 8, 31)


def lit_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def date_key(col: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def key_of(day: dt.date) -> int:
    """``date_key`` of a date that is known before the query runs."""
    return day.year * 10000 + day.month * 100 + day.day


#: yyyyMM, the column by which large facts are stored in folders.
MONTH_KEY = "month_key"


def within_days(df: DataFrame, date_col: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows whose date key lies between two known days, both included; None leaves a side open.

    Of a table stored by month, only the folders of those months are opened.
    """
    for day, keep in ((first, Column.__ge__), (last, Column.__le__)):
        if day is not None:
            df = df.filter(keep(F.col(date_col), key_of(day)))
            if MONTH_KEY in df.columns:
                df = df.filter(keep(F.col(MONTH_KEY), key_of(day) // 100))
    return df


def last_month(df: DataFrame) -> DataFrame:
    """The rows among which the latest date lies: of a table stored by month its last folder, else all."""
    if MONTH_KEY not in df.columns:
        return df
    return df.filter(F.col(MONTH_KEY) == F.lit(df.agg(F.max(MONTH_KEY)).first()[0]))


def year_month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def iso_day_of_week(col: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(col) + 1).cast("int")


def calendar_columns(full_date: Column) -> list[Column]:
    """The attribute columns of the date dimension for a date column."""
    dow = iso_day_of_week(full_date)
    return [
        date_key(full_date).alias("date_key"),
        full_date.alias("full_date"),
        F.year(full_date).cast("int").alias("calendar_year"),
        F.quarter(full_date).cast("int").alias("calendar_quarter"),
        F.month(full_date).cast("int").alias("calendar_month"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        year_month(full_date).alias("year_month"),
        F.weekofyear(full_date).cast("int").alias("iso_week"),
        F.dayofmonth(full_date).cast("int").alias("day_of_month"),
        dow.alias("iso_day_of_week"),
        F.date_format(full_date, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    ]
