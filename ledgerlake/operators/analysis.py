"""Ad-hoc KPI analysis: any KPI set at any grain, hierarchy roll-ups, top-N
and the report-page presets built on them.

A filter reaches only the facts related to its dimension: customer and
salesperson filters reach sales and orders but not stock; date filters never
reach the inventory KPIs, which describe the latest snapshot. Each fact is
aggregated on its own at the requested grain; the aggregates are then
full-joined null-safely on the grain, and ratios are computed last from the
joined parts, so a ratio is never averaged and a missing side gives 0 for
sums and NULL for ratios.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import measures as K
from ..functions import money as M
from ..functions.dates import within_days
from ..functions.frames import conform, union_all
from . import reports as R

SALES_PART_COLUMNS = (
    "net_sales",
    "cogs",
    "gross_sales",
    "units_sold",
    "discount_value",
    "invoice_sales",
    "credit_memo_sales",
)
SALES_KPIS = (
    "net_sales",
    "gross_profit",
    "gross_margin_pct",
    "units_sold",
    "discount_value",
    "discount_rate_pct",
    "return_value",
    "return_rate_pct",
    "active_customers",
    "sales_growth_pct",
)
SALES_MEASURES = ("gross_sales", "cogs", "invoice_sales", "credit_memo_sales", "net_sales_py")
ORDER_KPIS = ("order_count", "average_order_value", "ordered_net_value")
INVENTORY_KPIS = (
    "inventory_value",
    "inventory_turnover",
    "stock_coverage_days",
    "slow_moving_inventory_value",
    "excess_inventory_value",
    "stockout_risk_sku_count",
)

# Grain columns and the dimension they come from.
DATE_GRAINS = ("year_month", "month_start", "calendar_year", "full_date")
PRODUCT_GRAINS = ("product_id", "product_name", "category_code", "category_name")
CUSTOMER_GRAINS = ("customer_id", "customer_name", "customer_group")
WAREHOUSE_GRAINS = ("warehouse_id", "warehouse_name")
SALESPERSON_GRAINS = ("salesperson_id", "display_name")


@dataclass(frozen=True)
class Filters:
    """Slicers of the report pages. Dates are inclusive; lists are allowed
    values; None means no filter."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    customer_group: Sequence[str] | None = None
    category_code: Sequence[str] | None = None
    warehouse_id: Sequence[str] | None = None
    salesperson_id: Sequence[str] | None = None
    product_id: Sequence[str] | None = None
    customer_id: Sequence[str] | None = None

    def between(self, date_from: dt.date | None, date_to: dt.date | None) -> "Filters":
        """The same dimension filters over other dates."""
        return replace(self, date_from=date_from, date_to=date_to)

    def year_earlier(self) -> "Filters":
        return self.between(self.date_from and year_earlier(self.date_from), self.date_to and year_earlier(self.date_to, keep_month_end=True))


def year_earlier(day: dt.date, keep_month_end: bool = False) -> dt.date:
    """The same day one year before; with ``keep_month_end`` the last day of
    a month stays the last, so that whole months map to whole months."""
    last = calendar.monthrange(day.year - 1, day.month)[1]
    at_end = keep_month_end and day.day == calendar.monthrange(day.year, day.month)[1]
    return dt.date(day.year - 1, day.month, last if at_end else min(day.day, last))


def _date_attrs(key_col: str) -> dict[str, Column]:
    d = F.to_date(F.col(key_col).cast("string"), "yyyyMMdd")
    return {
        "full_date": d,
        "year_month": F.date_format(d, "yyyy-MM"),
        "month_start": F.trunc(d, "month"),
        "calendar_year": F.year(d),
    }


def _attach(df: DataFrame, star: Mapping[str, DataFrame], need: set[str], date_key_col: str | None) -> DataFrame:
    """Attach the dimension attributes in ``need`` that the rows lack and can reach."""
    need = need - set(df.columns)
    if date_key_col and need & set(DATE_GRAINS):
        attrs = _date_attrs(date_key_col)
        df = df.withColumns({c: attrs[c] for c in need & set(DATE_GRAINS)})
    if need & set(PRODUCT_GRAINS) and "product_key" in df.columns:
        cols = sorted(need & set(PRODUCT_GRAINS))
        df = df.join(star["dim_product"].select("product_key", *cols), "product_key")
    if need & set(CUSTOMER_GRAINS) and "customer_key" in df.columns:
        cols = sorted(need & set(CUSTOMER_GRAINS))
        df = df.join(star["dim_customer"].select("customer_key", *cols), "customer_key")
    if need & set(WAREHOUSE_GRAINS) and "warehouse_key" in df.columns:
        cols = sorted(need & set(WAREHOUSE_GRAINS))
        df = df.join(star["dim_warehouse"].select("warehouse_key", *cols), "warehouse_key")
    if need & set(SALESPERSON_GRAINS) and "salesperson_key" in df.columns:
        cols = sorted(need & set(SALESPERSON_GRAINS))
        df = df.join(star["dim_salesperson"].select("salesperson_key", *cols), "salesperson_key")
    return df


def _filter_columns(filters: Filters) -> dict[str, Sequence[str]]:
    out = {}
    for name in ("customer_group", "category_code", "warehouse_id", "salesperson_id", "product_id", "customer_id"):
        values = getattr(filters, name)
        if values is not None:
            out[name] = list(values)
    return out


def _apply_filters(
    df: DataFrame,
    star: Mapping[str, DataFrame],
    filters: Filters,
    date_key_col: str | None,
) -> DataFrame:
    """Apply the filters that reach this fact, which are those whose
    dimension key it holds. Date bounds are literals, so that the scan opens
    only the months between them; dimension filters become semi joins."""
    if date_key_col:
        df = within_days(df, date_key_col, filters.date_from, filters.date_to)
    dims = {
        "dim_product": ("product_key", ("category_code", "product_id")),
        "dim_customer": ("customer_key", ("customer_group", "customer_id")),
        "dim_warehouse": ("warehouse_key", ("warehouse_id",)),
        "dim_salesperson": ("salesperson_key", ("salesperson_id",)),
    }
    wanted = _filter_columns(filters)
    for dim, (key, cols) in dims.items():
        conds = [F.col(c).isin(*wanted[c]) for c in cols if c in wanted]
        if not conds or key not in df.columns:
            continue
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        df = df.join(star[dim].filter(cond).select(key), key, "left_semi")
    return df


def join_on_grain(left: DataFrame, right: DataFrame, grain: Sequence[str], how: str = "full") -> DataFrame:
    """Join two aggregates on grain columns that may hold NULL (roll-up
    subtotals), keeping one copy of each grain column."""
    if not grain:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in grain], *[c for c in right.columns if c not in grain])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in grain]
    joined = left.join(renamed, cond, how)
    out_cols = [F.coalesce(left[c], renamed[f"_r_{c}"]).alias(c) for c in grain]
    rest = [c for c in joined.columns if c not in grain and not c.startswith("_r_")]
    return joined.select(*out_cols, *[joined[c] for c in rest if c not in grain])


def _finals(df: DataFrame, has_orders: bool) -> DataFrame:
    fill = {c: M.coalesce0(F.col(c)) for c in SALES_PART_COLUMNS if c in df.columns}
    if "active_customers" in df.columns:
        fill["active_customers"] = F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint")
    df = df.withColumns(fill)
    df = K.with_sales_finals(df) if "net_sales" in df.columns else df
    if has_orders:
        df = df.withColumns(
            {
                "order_count": F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint"),
                "ordered_net_value": M.coalesce0(F.col("ordered_net_value")),
            }
        ).withColumns(K.order_finals())
    return df


def kpis_by(
    star: Mapping[str, DataFrame],
    kpis: Sequence[str],
    by: Sequence[str],
    filters: Filters = Filters(),
    positions: DataFrame | None = None,
) -> DataFrame:
    """Evaluate ``kpis`` at grain ``by`` under ``filters``.

    Sales KPIs group fact_sales by posting date, order KPIs group
    fact_sales_order by order date; inventory KPIs group the (reporting)
    positions and accept only product and warehouse grains. One row per grain
    value present in any fact involved.

    Prior-year sales (``net_sales_py``, ``sales_growth_pct``) are those of
    the date filter's range one year earlier or, at a grain of months or
    years, of the same month or year before; in the latter case rows that
    sold only a year earlier are left out. Turnover divides the trailing
    year's cost of goods sold, under all filters but dates, by the stock.
    """
    kpis = list(kpis)
    by = list(by)
    need = set(by)
    frames = []
    want_prior = bool({"net_sales_py", "sales_growth_pct"} & set(kpis))
    want_sales = want_prior or any(k in SALES_KPIS + SALES_MEASURES for k in kpis)
    want_orders = any(k in ORDER_KPIS for k in kpis)
    want_inv = any(k in INVENTORY_KPIS for k in kpis)
    bad = need - set(PRODUCT_GRAINS) - set(WAREHOUSE_GRAINS)
    if want_inv and bad:
        raise ValueError(f"inventory KPIs cannot be grouped by {sorted(bad)}")
    if want_inv and positions is None:
        raise ValueError("inventory KPIs need the reporting positions")

    def rows(fact: str, date_col: str, chosen: Filters) -> DataFrame:
        return _attach(_apply_filters(star[fact], star, chosen, date_col), star, need, date_col)

    if want_sales:
        frames.append(rows("fact_sales", "date_key", filters).groupBy(*by).agg(*K.sales_parts()))
    if want_orders:
        frames.append(rows("fact_sales_order", "order_date_key", filters).groupBy(*by).agg(*K.order_parts()))
    if want_inv:
        stock = _attach(_apply_filters(positions, star, filters, None), star, need, None)
        frames.append(stock.groupBy(*by).agg(*K.inventory_parts()))
        if "inventory_turnover" in kpis:
            window = filters.between(*R.trailing_window(star["fact_inventory_snapshot"]))
            frames.append(rows("fact_sales", "date_key", window).groupBy(*by).agg(M.sum0(F.col("cogs_signed")).alias("_cogs_365d")))
    out = frames[0]
    for f in frames[1:]:
        out = join_on_grain(out, f, by)
    if want_prior:
        dated = need & set(DATE_GRAINS)
        if "full_date" in dated or not (dated or filters.date_from or filters.date_to):
            raise ValueError("prior-year sales need a date filter or a grain of months or years")
        prior = rows("fact_sales", "date_key", filters.year_earlier())
        later = {
            "year_month": lambda: F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), 12), "yyyy-MM"),
            "month_start": lambda: F.add_months("month_start", 12),
            "calendar_year": lambda: F.col("calendar_year") + 1,
        }
        prior = prior.withColumns({c: later[c]() for c in dated}).groupBy(*by).agg(M.sum0(K.net()).alias("net_sales_py"))
        out = join_on_grain(out, prior, by, "left" if dated else "full").withColumn("net_sales_py", M.coalesce0(F.col("net_sales_py")))
    out = _finals(out, want_orders)
    if want_prior:
        out = out.withColumn("sales_growth_pct", K.growth_pct(F.col("net_sales"), F.col("net_sales_py")))
    if want_inv:
        out = _inventory_finals(out)
    return out.select(*by, *kpis)


def _inventory_finals(df: DataFrame) -> DataFrame:
    """Inventory KPIs from their sums: 0 for missing sums, NULL for ratios over 0."""
    sums = ("inventory_value", "slow_moving_inventory_value", "excess_inventory_value", "_cogs_365d")
    df = df.withColumns({c: M.coalesce0(F.col(c)) for c in sums if c in df.columns})
    df = df.withColumns(
        {
            "stockout_risk_sku_count": F.coalesce(F.col("stockout_risk_sku_count"), F.lit(0)).cast("bigint"),
            "stock_coverage_days": K.coverage_days(F.col("on_hand_quantity"), F.col("trailing_90d_invoice_units")),
        }
    )
    return df.withColumn("inventory_turnover", M.ratio(F.col("_cogs_365d"), F.col("inventory_value"))) if "_cogs_365d" in df.columns else df


KPIS_BY_MONTH_CATEGORY = (
    "year_month string, category_code string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, discount_rate_pct double, return_rate_pct double, units_sold decimal(38,4), "
    "active_customers bigint, order_count bigint, average_order_value double"
)


def kpis_by_month_and_category(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales and order KPIs per (month, category), no filters."""
    out = kpis_by(
        star,
        [
            "net_sales",
            "gross_profit",
            "gross_margin_pct",
            "discount_rate_pct",
            "return_rate_pct",
            "units_sold",
            "active_customers",
            "order_count",
            "average_order_value",
        ],
        ["year_month", "category_code"],
    )
    return conform(out, KPIS_BY_MONTH_CATEGORY)


KPIS_BY_CATEGORY = (
    "category_code string, net_sales decimal(38,4), gross_profit decimal(38,4), gross_margin_pct double, "
    "discount_rate_pct double, return_rate_pct double, units_sold decimal(38,4), active_customers bigint, "
    "order_count bigint, average_order_value double, gross_sales decimal(38,4), cogs decimal(38,4), "
    "invoice_sales decimal(38,4), credit_memo_sales decimal(38,4), ordered_net_value decimal(38,4), "
    "net_sales_py decimal(38,4), sales_growth_pct double, inventory_value decimal(38,4), inventory_turnover double"
)


def kpis_by_category(star: Mapping[str, DataFrame], positions: DataFrame, filters: Filters) -> DataFrame:
    """Sales, order and stock KPIs of every product category under
    ``filters``, which must name dates. Categories without any row have 0 in
    sums and counts."""
    names = [c.split()[0] for c in KPIS_BY_CATEGORY.split(", ")]
    # Every category has stock positions unless filters remove them, so the list of categories decides the rows.
    every = star["dim_product"].select("category_code").distinct()
    found = join_on_grain(every, kpis_by(star, names[1:], names[:1], filters, positions), names[:1], "left")
    empty = {c.split()[0]: F.coalesce(F.col(c.split()[0]), F.lit(0)) for c in KPIS_BY_CATEGORY.split(", ")[1:] if "double" not in c}
    return conform(found.withColumns(empty), KPIS_BY_CATEGORY)


SALES_GROWTH_DRIVERS = (
    "year_month string, customer_group string, category_code string, net_sales decimal(38,4), "
    "net_sales_py decimal(38,4), sales_growth_pct double, units_sold decimal(38,4), units_sold_py decimal(38,4), "
    "order_count bigint, order_count_py bigint, average_order_value double, average_order_value_py double"
)


def sales_growth_drivers(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales, units, orders and order size per month, customer group and
    category beside the same month a year earlier.

    Months run from the first to the last one with sales; a combination that
    sold only a year earlier still has its row.
    """
    grain = ["year_month", "customer_group", "category_code"]
    kpis = ["net_sales", "units_sold", "order_count", "average_order_value"]
    monthly = kpis_by(star, kpis, grain)
    later = F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), 12), "yyyy-MM")
    prior = monthly.select(later.alias("year_month"), *grain[1:], *[F.col(k).alias(f"{k}_py") for k in kpis])
    months = star["fact_sales"].agg(*[R._year_month(R._month_key(f("date_key"))).alias(n) for f, n in ((F.min, "_first"), (F.max, "_last"))])
    out = join_on_grain(monthly, prior, grain).join(F.broadcast(months), F.col("year_month").between(F.col("_first"), F.col("_last")))
    sums = [k for k in out.columns if k.startswith(("net_sales", "units_sold", "order_count"))]
    out = out.withColumns({k: F.coalesce(F.col(k), F.lit(0)) for k in sums})
    return conform(out.withColumn("sales_growth_pct", K.growth_pct(F.col("net_sales"), F.col("net_sales_py"))), SALES_GROWTH_DRIVERS)


def _level_column(levels: Sequence[str], names: Sequence[str], total: str = "total") -> Column:
    """Level name of a roll-up row from its grouping id: the last grouped
    column names the level, all-aggregated rows are the total."""
    n = len(levels)
    expr = F.lit(total)
    for k in range(n - 1, -1, -1):
        expr = F.when(F.col("_gid") == (1 << k) - 1, F.lit(names[n - 1 - k])).otherwise(expr)
    return expr


def _roll_up(groups: DataFrame, levels: Sequence[str], names: Sequence[str], parts: list[Column]) -> DataFrame:
    """``parts`` of already aggregated rows at every level and in total."""
    rolled = groups.rollup(*levels).agg(*parts, F.grouping_id().alias("_gid"))
    return rolled.withColumn("level", _level_column(levels, names)).drop("_gid")


def _totals(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _roll_up_sales(sales_rows: DataFrame, levels: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Sales parts at every level of a hierarchy and in total.

    The rows are aggregated once, per lowest group and customer. Above the lowest
    level the active customers of a group are a set of bits, one per customer
    key in blocks of 32,768, and each level merges the sums and sets of the one
    below it, so no fact row is copied and no customer counts twice.
    """
    sums = [*SALES_PART_COLUMNS, "sales_rows"]
    bought = F.max(K.net() != 0).alias("_bought")
    customers = sales_rows.groupBy(*levels, F.col("customer_key").alias("_customer")).agg(*K.sales_sums(), bought)
    parts = [customers.groupBy(*levels).agg(*_totals(*sums), F.count_if("_bought").alias("active_customers"))]
    groups = customers.withColumn("_block", F.bitmap_bucket_number("_customer"))
    members = F.bitmap_construct_agg(F.when(F.col("_bought"), F.bitmap_bit_position("_customer")))
    for depth in range(len(levels) - 1, -1, -1):
        groups = groups.groupBy(*levels[:depth], "_block").agg(*_totals(*sums), members.alias("_members"))
        members = F.bitmap_or_agg("_members")
        parts.append(groups.groupBy(*levels[:depth]).agg(*_totals(*sums), F.sum(F.bitmap_count("_members")).alias("active_customers")).filter("sales_rows > 0"))
    labels = ["total", *names]
    labelled = [p.withColumns({"level": F.lit(labels[-1 - k]), **{c: F.lit(None).cast("string") for c in levels[len(levels) - k :]}}) for k, p in enumerate(parts)]
    return union_all([p.select("level", *levels, *sums, "active_customers") for p in labelled])


def hierarchy_matrix(
    sales_rows: DataFrame,
    levels: Sequence[str],
    level_names: Sequence[str] | None = None,
    order_rows: DataFrame | None = None,
    prior_rows: DataFrame | None = None,
) -> DataFrame:
    """Roll sales (and optionally order) KPIs up a hierarchy.

    One row per combination present in the sales or order rows, one
    subtotal per prefix of ``levels`` and a grand total; each row's KPIs are
    recomputed over its scope (distinct counts and ratios included).
    ``prior_rows`` (sales of the prior-year period) adds ``net_sales_py``
    and ``sales_growth_pct`` for rows that exist in the current period.
    """
    names = list(level_names or levels)
    grain = ["level", *levels]
    out = _roll_up_sales(sales_rows, levels, names)
    if order_rows is not None:
        orders = order_rows.groupBy(*levels, "sales_order_id").agg(F.sum("net_order_amount").alias("net_order_amount"))
        o = _roll_up(orders, levels, names, K.order_parts())
        out = join_on_grain(out, o, grain, "full")
    if prior_rows is not None:
        prior = prior_rows.groupBy(*levels).agg(M.sum0(K.net()).alias("net_sales_py"))
        p = _roll_up(prior, levels, names, _totals("net_sales_py"))
        out = join_on_grain(out, p, grain, "left")
        out = out.withColumn("net_sales_py", M.coalesce0(F.col("net_sales_py")))
    out = _finals(out, order_rows is not None)
    if prior_rows is not None:
        out = out.withColumn("sales_growth_pct", K.growth_pct(F.col("net_sales"), F.col("net_sales_py")))
    return out


KPI_ROLLUP = (
    "level string, category_code string, product_id string, net_sales decimal(38,4), "
    "gross_profit decimal(38,4), gross_margin_pct double, units_sold decimal(38,4), active_customers bigint"
)


def kpi_rollup(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    """Category -> product matrix, by default over all dates, with category
    subtotals and a grand total; active customers recounted at each level."""
    rows = _with_product(_apply_filters(star["fact_sales"], star, filters, "date_key"), star, "category_code", "product_id")
    out = hierarchy_matrix(rows, ["category_code", "product_id"], ["category", "product"])
    return conform(out, KPI_ROLLUP)


KPI_ROLLUP_CUSTOMER_GROUP = (
    "level string, customer_group string, customer_id string, net_sales decimal(38,4), "
    "gross_profit decimal(38,4), gross_margin_pct double, units_sold decimal(38,4), active_customers bigint"
)


def kpi_rollup_customer_group(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    """Customer group -> customer matrix, by default over all dates, with group
    subtotals and a grand total; active customers recounted at each level."""
    rows = condensed_sales(_apply_filters(star["fact_sales"], star, filters, "date_key"), "customer_key")
    rows = _with_customer(rows, star, "customer_id", "customer_group")
    out = hierarchy_matrix(rows, ["customer_group", "customer_id"], ["customer_group", "customer"])
    return conform(out, KPI_ROLLUP_CUSTOMER_GROUP)


def top_n(
    grouped: DataFrame,
    value_col: str,
    key_cols: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """First ``n`` rows by ``value_col`` descending (NULL last), ties broken
    by the key columns ascending; ``rank_col`` numbers them from 1.

    ``limit`` after ``orderBy`` runs as a per-partition top-n followed by a
    merge of at most n rows per partition; only those n rows are numbered.
    """
    order = [F.col(value_col).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in key_cols]]
    top = grouped.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_SALESPEOPLE = "rank int, salesperson_id string, display_name string, net_sales decimal(38,4)"


def top_salespeople(star: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` salespeople with the highest net sales over all dates."""
    by_sp = (
        star["fact_sales"].groupBy("salesperson_key").agg(M.sum0(K.net()).alias("net_sales"))
        .join(star["dim_salesperson"].select("salesperson_key", "salesperson_id", "display_name"), "salesperson_key")
    )
    return conform(top_n(by_sp, "net_sales", ["salesperson_id"], n), TOP_SALESPEOPLE)


# --------------------------------------------------------------------------
# Reporting period presets
# --------------------------------------------------------------------------

class ReportingPeriod:
    """Sales and orders that a report page shows: those its slicers reach in
    the reporting period, and sales of the same days one year earlier.

    Without a date filter the period is the latest complete months. Its two
    dates are looked up once, so that every scan filters by literals.
    """

    def __init__(self, star: Mapping[str, DataFrame], filters: Filters = Filters(), months: int = 12):
        self.star = star
        if filters.date_from is None and filters.date_to is None:
            p = R.latest_complete_months(star["fact_sales"], months).first()
            # Without any sales there is no period, and no row may pass.
            filters = filters.between(p.period_start or dt.date.max, p.period_end or dt.date.max)
        self.filters = filters

    def sales(self) -> DataFrame:
        return _apply_filters(self.star["fact_sales"], self.star, self.filters, "date_key")

    def prior_sales(self) -> DataFrame:
        return _apply_filters(self.star["fact_sales"], self.star, self.filters.year_earlier(), "date_key")

    def orders(self) -> DataFrame:
        return _apply_filters(self.star["fact_sales_order"], self.star, self.filters, "order_date_key")


def _with_customer(df: DataFrame, star, *cols: str) -> DataFrame:
    return df.join(star["dim_customer"].select("customer_key", *cols), "customer_key")


def _with_product(df: DataFrame, star, *cols: str) -> DataFrame:
    return df.join(star["dim_product"].select("product_key", *cols), "product_key")


def condensed_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Sales rows summed per ``keys``, so that few rows meet the dimensions.

    Document types and positive, negative and zero lines stay apart, so every
    sales measure over the result is the one over ``sales``.
    """
    amounts = ("net_sales_signed", "cogs_signed", "gross_sales_signed", "quantity_signed", "discount_signed")
    groups = sales.groupBy(*keys, "source_document_type", F.signum(K.net()).alias("_sign"))
    return groups.agg(*[F.sum(c).cast(M.DEC).alias(c) for c in amounts]).drop("_sign")


def _condensed_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """Order lines summed per order and ``keys``."""
    return orders.groupBy(*keys, "sales_order_id").agg(F.sum("net_order_amount").alias("net_order_amount"))


def _period_sales_by(period: ReportingPeriod, star, key_cols: Sequence[str], dim: str) -> DataFrame:
    rows = condensed_sales(period.sales(), f"{dim}_key")
    rows = _with_customer(rows, star, *key_cols) if dim == "customer" else _with_product(rows, star, *key_cols)
    return K.with_sales_finals(rows.groupBy(*key_cols).agg(*K.sales_sums()))


MONTHLY_TREND = "year_month string, net_sales decimal(38,4), gross_profit decimal(38,4), sales_growth_pct double"


def monthly_trend(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    """Net sales and profit per month of P with growth against the same
    calendar month one year earlier."""
    period = ReportingPeriod(star, filters)
    cur = K.with_sales_finals(
        period.sales().groupBy(R._month_key(F.col("date_key")).alias("_ym")).agg(*K.sales_parts())
    )
    prev = period.prior_sales().groupBy((R._month_key(F.col("date_key")) + 100).alias("_ym")).agg(
        M.sum0(K.net()).alias("_py")
    )
    out = cur.join(prev, "_ym", "left").select(
        R._year_month(F.col("_ym")).alias("year_month"),
        "net_sales",
        "gross_profit",
        K.growth_pct(F.col("net_sales"), M.coalesce0(F.col("_py"))).alias("sales_growth_pct"),
    )
    return conform(out, MONTHLY_TREND)


TOP_CATEGORIES = "rank int, category_code string, category_name string, net_sales decimal(38,4)"


def top_categories(star: Mapping[str, DataFrame], n: int = 10, filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    rows = _with_product(period.sales(), star, "category_code", "category_name")
    by_cat = rows.groupBy("category_code").agg(
        F.max("category_name").alias("category_name"), M.sum0(K.net()).alias("net_sales")
    )
    return conform(top_n(by_cat, "net_sales", ["category_code"], n), TOP_CATEGORIES)


TOP_CUSTOMERS = "rank int, customer_id string, customer_name string, net_sales decimal(38,4), gross_profit decimal(38,4)"


def top_customers(star: Mapping[str, DataFrame], n: int = 10, filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    by_c = _period_sales_by(period, star, ["customer_id", "customer_name"], "customer")
    return conform(top_n(by_c, "net_sales", ["customer_id"], n), TOP_CUSTOMERS)


TOP_PRODUCTS = "rank int, product_id string, product_name string, gross_profit decimal(38,4), net_sales decimal(38,4)"


def top_products(star: Mapping[str, DataFrame], n: int = 10, filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    by_p = _period_sales_by(period, star, ["product_id", "product_name"], "product")
    return conform(top_n(by_p, "gross_profit", ["product_id"], n), TOP_PRODUCTS)


CUSTOMER_MARGIN_PROFILE = (
    "customer_id string, customer_name string, net_sales decimal(38,4), gross_margin_pct double, "
    "gross_profit decimal(38,4), overall_margin_pct double"
)


def customer_margin_profile(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    by_c = _period_sales_by(period, star, ["customer_id", "customer_name"], "customer")
    overall = R.sales_totals(period.sales()).select(F.col("gross_margin_pct").alias("overall_margin_pct"))
    return conform(by_c.crossJoin(F.broadcast(overall)), CUSTOMER_MARGIN_PROFILE)


PRODUCT_MARGIN_PROFILE = (
    "product_id string, product_name string, net_sales decimal(38,4), gross_margin_pct double, "
    "gross_profit decimal(38,4)"
)


def product_margin_profile(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    return conform(_period_sales_by(period, star, ["product_id", "product_name"], "product"), PRODUCT_MARGIN_PROFILE)


CATEGORY_LEAKAGE = "category_code string, category_name string, discount_value decimal(38,4), return_value decimal(38,4)"


def category_leakage(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    """Discount and return value per category in P, largest discount first."""
    period = ReportingPeriod(star, filters)
    rows = _with_product(period.sales(), star, "category_code", "category_name")
    by_cat = K.with_sales_finals(
        rows.groupBy("category_code").agg(F.max("category_name").alias("category_name"), *K.sales_parts())
    )
    return conform(by_cat, CATEGORY_LEAKAGE).orderBy(F.col("discount_value").desc(), "category_code")


CUSTOMER_PRODUCT_DETAIL = (
    "customer_id string, product_id string, net_sales decimal(38,4), units_sold decimal(38,4), "
    "gross_profit decimal(38,4), gross_margin_pct double"
)


def customer_product_detail(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    rows = _with_product(_with_customer(period.sales(), star, "customer_id"), star, "product_id")
    out = K.with_sales_finals(rows.groupBy("customer_id", "product_id").agg(*K.sales_parts()))
    return conform(out, CUSTOMER_PRODUCT_DETAIL)


CUSTOMER_MARGIN_ATTENTION = (
    "rank int, customer_id string, customer_name string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, discount_rate_pct double, return_rate_pct double, exception_count int"
)


def customer_margin_attention(
    star: Mapping[str, DataFrame], n: int = 12, policy: R.ScreenPolicy = R.ScreenPolicy(), filters: Filters = Filters()
) -> DataFrame:
    """The ``n`` largest material customers of P flagged by the exception
    screen, with every KPI, overall value and total taken over P."""
    period = ReportingPeriod(star, filters)
    by_c = _period_sales_by(period, star, ["customer_id", "customer_name"], "customer")
    flagged = R.screen_flags(by_c, R.overall_row(R.sales_totals(period.sales())), policy)
    hits = flagged.filter(F.col("material_sales_flag") & (F.col("exception_count") >= 1))
    return conform(top_n(hits, "net_sales", ["customer_id"], n), CUSTOMER_MARGIN_ATTENTION)


def _people_matrix(period: ReportingPeriod, label: Callable[[DataFrame], DataFrame], levels: Sequence[str], *keys: str) -> DataFrame:
    """``hierarchy_matrix`` of a period's sales, orders and prior sales, summed per ``keys`` before ``label`` names them."""
    sales, prior = (label(condensed_sales(rows, *keys)) for rows in (period.sales(), period.prior_sales()))
    return hierarchy_matrix(sales, levels, order_rows=label(_condensed_orders(period.orders(), *keys)), prior_rows=prior)


SALESPERSON_MATRIX = (
    "level string, salesperson_id string, customer_group string, customer_id string, "
    "net_sales decimal(38,4), sales_growth_pct double, units_sold decimal(38,4), order_count bigint, "
    "average_order_value double, gross_margin_pct double"
)


def salesperson_matrix(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    """Salesperson -> customer group -> customer matrix over P with growth,
    units, orders, order value and margin at every level."""
    period = ReportingPeriod(star, filters)
    levels = ["salesperson_id", "customer_group", "customer_id"]

    def label(df):
        df = df.join(star["dim_salesperson"].select("salesperson_key", "salesperson_id"), "salesperson_key")
        return _with_customer(df, star, "customer_id", "customer_group")

    return conform(_people_matrix(period, label, levels, "salesperson_key", "customer_key"), SALESPERSON_MATRIX)


CUSTOMER_GROUP_MATRIX = (
    "level string, customer_group string, customer_id string, net_sales decimal(38,4), sales_growth_pct double, "
    "gross_profit decimal(38,4), gross_margin_pct double, discount_rate_pct double, return_rate_pct double"
)


def customer_group_matrix(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    levels = ["customer_group", "customer_id"]

    def label(df):
        return _with_customer(df, star, "customer_id", "customer_group")

    return conform(_people_matrix(period, label, levels, "customer_key"), CUSTOMER_GROUP_MATRIX)


CATEGORY_PRODUCT_MATRIX = (
    "level string, category_code string, product_id string, net_sales decimal(38,4), gross_profit decimal(38,4), "
    "gross_margin_pct double, discount_rate_pct double, return_rate_pct double"
)


def category_product_matrix(star: Mapping[str, DataFrame], filters: Filters = Filters()) -> DataFrame:
    period = ReportingPeriod(star, filters)
    levels = ["category_code", "product_id"]

    def label(df):
        return _with_product(df, star, "category_code", "product_id")

    out = hierarchy_matrix(label(period.sales()), levels, order_rows=label(period.orders()))
    return conform(out, CATEGORY_PRODUCT_MATRIX)


CATEGORY_PORTFOLIO = (
    "category_code string, category_name string, net_sales decimal(38,4), gross_margin_pct double, "
    "inventory_value decimal(38,4), excess_inventory_value decimal(38,4), stockout_risk_sku_count bigint"
)


def category_portfolio(star: Mapping[str, DataFrame], positions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Sales and margin of P beside current inventory, per category with
    either side."""
    period = ReportingPeriod(star, filters)
    sales_side = _period_sales_by(period, star, ["category_code", "category_name"], "product").select(
        "category_code", F.col("category_name").alias("_s_name"), "net_sales", "gross_margin_pct"
    )
    inv = R.category_inventory(_apply_filters(positions, star, filters, None), star["dim_product"])
    out = sales_side.join(inv, "category_code", "full").select(
        "category_code",
        F.coalesce(F.col("_s_name"), F.col("_inv_category_name")).alias("category_name"),
        M.coalesce0(F.col("net_sales")).alias("net_sales"),
        "gross_margin_pct",
        M.coalesce0(F.col("inventory_value")).alias("inventory_value"),
        M.coalesce0(F.col("excess_inventory_value")).alias("excess_inventory_value"),
        F.coalesce(F.col("stockout_risk_sku_count"), F.lit(0)).alias("stockout_risk_sku_count"),
    )
    return conform(out, CATEGORY_PORTFOLIO)


CATEGORY_INVENTORY_PROFILE = (
    "category_code string, category_name string, inventory_value decimal(38,4), inventory_turnover double, "
    "stock_coverage_days double, excess_inventory_value decimal(38,4)"
)


def _sliced(positions: DataFrame, filters: Filters) -> DataFrame:
    """Positions under the slicers that reach stock: category, product and warehouse."""
    for column, values in _filter_columns(filters).items():
        if column in positions.columns:
            positions = positions.filter(F.col(column).isin(*values))
    return positions


def category_inventory_profile(reporting_positions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    return conform(R.inventory_by_category(_sliced(reporting_positions, filters)), CATEGORY_INVENTORY_PROFILE)


WAREHOUSE_INVENTORY_MATRIX = (
    "warehouse_id string, inventory_value decimal(38,4), inventory_turnover double, stock_coverage_days double, "
    "slow_moving_inventory_value decimal(38,4), excess_inventory_value decimal(38,4), stockout_risk_sku_count bigint"
)


def warehouse_inventory_matrix(reporting_positions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Inventory KPIs per warehouse plus a total row (warehouse_id NULL);
    the total's SKU count is distinct over all warehouses, not a sum."""
    out = (
        _sliced(reporting_positions, filters).rollup("warehouse_id")
        .agg(*R.inventory_group_parts())
        .withColumns(R.inventory_group_finals())
    )
    return conform(out, WAREHOUSE_INVENTORY_MATRIX)


POSITION_RISK_PROFILE = (
    "category_name string, product_id string, product_name string, warehouse_id string, warehouse_name string, "
    "inventory_value decimal(38,4), stock_coverage_days double, excess_inventory_value decimal(38,4), "
    "stockout_risk_sku_count bigint, available_quantity decimal(38,4), open_order_quantity decimal(38,4), "
    "days_since_last_positive_sale int, slow_moving_flag boolean, stockout_risk_flag boolean"
)


def position_risk_profile(risk_detail: DataFrame, filters: Filters = Filters()) -> DataFrame:
    out = _sliced(risk_detail, filters).withColumn("stockout_risk_sku_count", F.col("stockout_risk_flag").cast("bigint"))
    return conform(out, POSITION_RISK_PROFILE)


# Cards of the five report pages, in page order.
KPI_CARDS = (
    ("sales_performance", ("net_sales", "sales_growth_pct", "units_sold", "order_count", "average_order_value", "active_customers")),
    ("margin_discount", ("gross_profit", "gross_margin_pct", "discount_value", "discount_rate_pct", "return_value", "return_rate_pct")),
    ("executive_overview", ("net_sales", "sales_growth_pct", "gross_profit", "gross_margin_pct", "inventory_value", "stockout_risk_sku_count")),
    ("inventory_overview", ("inventory_value", "inventory_turnover", "stock_coverage_days", "slow_moving_inventory_value", "excess_inventory_value", "stockout_risk_sku_count")),
    ("inventory_risk", ("slow_moving_inventory_value", "excess_inventory_value", "stockout_risk_sku_count", "inventory_value")),
)


def _page_kpis(star: Mapping[str, DataFrame], positions: DataFrame, filters: Filters, by: Sequence[str] = ()) -> DataFrame:
    """All eighteen KPIs as the report pages show them, per value of ``by``
    or in one row: sales and orders of the reporting period, growth against
    the same days a year earlier, and the latest stock. Stock that cannot be
    split by ``by`` keeps its overall values in every row."""
    period = ReportingPeriod(star, filters)
    label = lambda df: _attach(df, star, set(by), None)
    window = filters.between(*R.trailing_window(star["fact_inventory_snapshot"]))
    trailing = _apply_filters(star["fact_sales"], star, window, "date_key")
    stock = label(_apply_filters(positions, star, filters, None))
    split = [c for c in by if c in stock.columns]
    frames = [
        label(period.sales()).groupBy(*by).agg(*K.sales_parts()),
        label(period.prior_sales()).groupBy(*by).agg(M.sum0(K.net()).alias("net_sales_py")),
        label(period.orders()).groupBy(*by).agg(*K.order_parts()),
        label(trailing).groupBy(*by).agg(M.sum0(F.col("cogs_signed")).alias("_cogs_365d")),
    ]
    totals = stock.groupBy(*split).agg(*K.inventory_parts())
    if by:
        dimension = next(d for d in ("dim_customer", "dim_product", "dim_warehouse", "dim_salesperson") if by[0] in star[d].columns)
        frames.insert(0, star[dimension].select(*by).distinct())
    out = frames[0]
    for frame in frames[1:]:
        out = join_on_grain(out, frame, by, "left")
    out = join_on_grain(out, totals, by, "left") if split else out.crossJoin(F.broadcast(totals))
    out = _inventory_finals(_finals(out, True)).withColumn("net_sales_py", M.coalesce0(F.col("net_sales_py")))
    return out.withColumn("sales_growth_pct", K.growth_pct(F.col("net_sales"), F.col("net_sales_py")))


def kpi_cards(star: Mapping[str, DataFrame], positions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Values of all report-page cards: sales KPIs over the reporting period
    (growth against the same months a year earlier), inventory KPIs at the
    latest snapshot."""
    cards = [F.struct(F.lit(page).alias("page"), F.lit(k).alias("kpi_id"), F.col(k).cast("double").alias("value")) for page, kpis in KPI_CARDS for k in kpis]
    return _page_kpis(star, positions, filters).select(F.inline(F.array(*cards)))


#: Slicers of the report pages and the dimension column that each one filters.
SLICERS = {"customer_group": "customer_group", "product_category": "category_code", "warehouse": "warehouse_id", "salesperson": "salesperson_id"}


def kpis_by_slicer(star: Mapping[str, DataFrame], positions: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """All eighteen KPIs under every value of each report slicer, one slicer
    at a time: what the cards would show if a reader picked that value."""
    parts = []
    for slicer, column in SLICERS.items():
        rows = [F.struct(F.lit(k).alias("kpi_id"), F.col(k).cast("double").alias("value")) for k, _ in R.SCORECARD_KPIS]
        wide = _page_kpis(star, positions, filters, [column])
        parts.append(wide.select(F.lit(slicer).alias("slicer"), F.col(column).alias("slicer_value"), F.inline(F.array(*rows))))
    return union_all(parts)
