"""Dashboard measures at any grain: pick measures, group by any date, store or product
attribute, filter by any of them.

``evaluate_measures`` is a table operator: each fact is first reduced to its own
grain (sales to date, store and product; stock is already there), joined to the
dimensions it needs, filtered, and aggregated to the requested grain. The two facts
are aggregated separately and then full-joined on the grain, so a measure that mixes
them never rolls a ratio or distinct count up from a finer level. Empty aggregates
are null, as a dashboard shows them blank: blank counts as 0 in sums and differences
(two blanks stay blank) and a division by blank or zero is blank.

Time measures replace the date filter and keep the others. Every group has a set of
selected days, whatever date attributes it is made by. Its prior month or year is that set
moved back: each day to the same day number or the last day of a shorter month, and a month
selected whole to the whole other month. A day reached twice counts once. The running total
takes in all selected days up to the group's last one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.calendar import calendar_columns
from shelfmetrics.operators.calendar import data_date_bounds, explode_days
from shelfmetrics.session import job_folder

DATE_ATTRS = ["date_key", "date", "year", "quarter", "month", "month_name", "year_month", "day_of_week", "is_weekend"]

SALES_MEASURES = ["total_revenue", "total_units_sold", "avg_order_value", "total_cogs", "gross_margin",
                  "gross_margin_pct"]
TIME_MEASURES = ["revenue_prior_month", "revenue_mom_pct", "revenue_prior_year", "revenue_yoy_pct",
                 "running_total_revenue"]
STOCK_MEASURES = ["avg_closing_stock", "stockout_days", "total_tracked_days", "stockout_rate_pct",
                  "avg_inventory_value", "below_reorder_point"]
MIXED_MEASURES = ["inventory_turnover_ratio", "days_of_supply", "sell_through_rate_pct"]
ALL_MEASURES = SALES_MEASURES + TIME_MEASURES + STOCK_MEASURES + MIXED_MEASURES


def _blank_sum(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _blank_diff(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def _divide(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _attrs(star: dict[str, DataFrame], cols: list[str]) -> tuple[list[str], list[str], list[str]]:
    store_cols = set(star["dim_store"].columns)
    product_cols = set(star["dim_product"].columns)
    d, s, p = [], [], []
    for c in cols:
        if c in DATE_ATTRS:
            d.append(c)
        elif c in store_cols:
            s.append(c)
        elif c in product_cols:
            p.append(c)
        else:
            raise ValueError(f"unknown attribute {c!r}")
    return d, s, p


def _with_attrs(cells: DataFrame, star: dict[str, DataFrame], cols: list[str], need_cost: bool) -> DataFrame:
    """Attach the requested attributes to fact cells.

    Date attributes are functions of the date alone, so they are computed in place
    rather than joined from the calendar (which would rescan both facts for its bounds).
    """
    d, s, p = _attrs(star, cols)
    out = cells
    d = [c for c in d if c not in cells.columns]
    if d:
        parts = dict(zip(DATE_ATTRS, calendar_columns(F.col("date"))))
        out = out.select("*", *[parts[c] for c in d])
    s = [c for c in s if c != "store_id"]
    if s:
        out = out.join(star["dim_store"].select("store_id", *s), "store_id", "left")
    p = [c for c in p if c != "product_id"] + (["unit_cost"] if need_cost else [])
    if p:
        out = out.join(star["dim_product"].select("product_id", *dict.fromkeys(p)), "product_id", "left")
    return out


def _filtered(df: DataFrame, filters: dict[str, list]) -> DataFrame:
    for c, values in filters.items():
        df = df.where(F.col(c).isin(values))
    return df


def _sales_cells(star: dict[str, DataFrame]) -> DataFrame:
    return star["fact_sales"].groupBy("date", "store_id", "product_id").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").alias("q"), F.count("sale_id").alias("n"))


def _join_grain(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    if not by:
        # Both sides are grand totals of one row each: stack them and keep each
        # column's one value.
        stacked = left.unionByName(right, allowMissingColumns=True)
        return stacked.agg(*[F.max(c).alias(c) for c in left.columns + right.columns])
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in by])
    joined = left.join(renamed, cond, "full")
    keys = [F.coalesce(F.col(c), F.col(f"_k_{c}")).alias(c) for c in by]
    rest = [c for c in left.columns if c not in by] + [c for c in right.columns if c not in by]
    return joined.select(*keys, *rest)


def _sales_by_group(star: dict[str, DataFrame], by: list[str], cols: list[str], filters: dict[str, list]) -> DataFrame:
    sales = _filtered(_with_attrs(_sales_cells(star), star, cols, True), filters)
    # Per group and day first, then per group: the day count is a plain count of the
    # day rows, with no distinct aggregate.
    per_day = sales.groupBy(*dict.fromkeys(by + ["date"])).agg(
        F.sum("rev").alias("rev"), F.sum("q").alias("q"), F.sum("n").alias("n"),
        F.sum(F.col("q") * F.col("unit_cost")).alias("cogs"))
    return per_day.groupBy(*by).agg(
        F.sum("rev").alias("total_revenue"), F.sum("q").alias("total_units_sold"),
        F.sum("n").alias("_sales"), F.sum("cogs").alias("total_cogs"),
        F.count("*").alias("_sale_days"))


def evaluate_measures(star: dict[str, DataFrame], names: list[str], by: list[str],
                      filters: dict[str, list] | None = None) -> DataFrame:
    """Compute ``names`` grouped by ``by`` under IN-list ``filters`` on any attributes."""
    filters = filters or {}
    unknown = set(names) - set(ALL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    time_needed = bool(set(names) & set(TIME_MEASURES))
    cols = list(dict.fromkeys(by + list(filters)))

    if time_needed:
        s_agg, daily, selected = _sales_with_prior_periods(star, by, filters)
    else:
        s_agg = _sales_by_group(star, by, cols, filters)

    stock = _filtered(_with_attrs(star["fact_inventory"], star, cols, True), filters)
    def sole(c: str) -> Column:
        return F.when(F.min(c) == F.max(c), F.min(c))

    i_agg = stock.groupBy(*by).agg(
        F.avg("closing_stock").alias("avg_closing_stock"),
        F.when(F.count_if(F.col("stockout_flag") == 1) > 0, F.count_if(F.col("stockout_flag") == 1)).alias("stockout_days"),
        F.count("*").alias("total_tracked_days"),
        F.avg(F.col("closing_stock") * F.col("unit_cost")).alias("avg_inventory_value"),
        sole("closing_stock").alias("_sole_closing"), sole("reorder_point").alias("_sole_reorder"))

    grid = _join_grain(s_agg, i_agg, by)
    if time_needed:
        grid = _with_running_total(grid, daily, selected, by)

    rev, cogs = F.col("total_revenue"), F.col("total_cogs")
    margin = _blank_diff(rev, cogs)
    exprs = {
        "total_revenue": rev.cast("double"),
        "total_units_sold": F.col("total_units_sold").cast("long"),
        "avg_order_value": _divide(rev, F.col("_sales")),
        "total_cogs": cogs.cast("double"),
        "gross_margin": margin.cast("double"),
        "gross_margin_pct": _divide(margin, rev),
        "avg_closing_stock": F.col("avg_closing_stock"),
        "stockout_days": F.col("stockout_days").cast("long"),
        "total_tracked_days": F.col("total_tracked_days").cast("long"),
        "stockout_rate_pct": _divide(F.col("stockout_days"), F.col("total_tracked_days")),
        "avg_inventory_value": F.col("avg_inventory_value").cast("double"),
        "below_reorder_point": F.when(F.coalesce(F.col("_sole_closing"), F.lit(0)) <= F.coalesce(F.col("_sole_reorder"), F.lit(0)),
                                      F.lit("Reorder Now")).otherwise(F.lit("OK")),
        "inventory_turnover_ratio": _divide(cogs, F.col("avg_inventory_value")),
        "days_of_supply": _divide(F.col("avg_closing_stock"), _divide(F.col("total_units_sold"), F.col("_sale_days"))),
        "sell_through_rate_pct": _divide(F.col("total_units_sold"),
                                         _blank_sum(F.col("total_units_sold"), F.col("avg_closing_stock"))),
    }
    if time_needed:
        exprs.update({
            "revenue_prior_month": F.col("_prior_month").cast("double"),
            "revenue_mom_pct": _divide(_blank_diff(rev, F.col("_prior_month")), F.col("_prior_month")),
            "revenue_prior_year": F.col("_prior_year").cast("double"),
            "revenue_yoy_pct": _divide(_blank_diff(rev, F.col("_prior_year")), F.col("_prior_year")),
            "running_total_revenue": F.col("_running").cast("double"),
        })
    return grid.select(*by, *[exprs[n].alias(n) for n in names])


def _selected_days(daily: DataFrame, by: list[str], filters: dict[str, list]) -> DataFrame:
    """``_day`` and the date attributes in ``by`` of each day that the date filters keep, in all months with sales."""
    bounds = data_date_bounds(daily, column="_day").where("start is not null")
    days = bounds.select(explode_days(F.trunc("start", "month"), F.last_day("end"), "_day"))
    attributes = days.select("_day", *calendar_columns(F.col("_day")))
    return _filtered(attributes, {c: v for c, v in filters.items() if c in DATE_ATTRS}).select("_day", *[c for c in by if c in DATE_ATTRS])


def _moved_back(selected: DataFrame, months: int) -> DataFrame:
    """The days of each group ``months`` earlier, each once."""
    keys = [c for c in selected.columns if c != "_day"]
    by_month = selected.groupBy(*keys, F.trunc("_day", "month").alias("_month")).agg(F.collect_set("_day").alias("_days"))
    target = F.add_months("_month", -months)
    whole = F.size("_days") == F.dayofmonth(F.last_day("_month"))
    days = F.when(whole, F.sequence(target, F.last_day(target))).otherwise(F.transform("_days", lambda d: F.add_months(d, -months)))
    return by_month.select(*keys, F.explode(days).alias("_day")).distinct()


def _sales_with_prior_periods(star: dict[str, DataFrame], by: list[str], filters: dict[str, list]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sales by group with the revenue of the prior month and year; the sales by day; the selected days.

    Sales are reduced to days once and written, as their date range, the groups and the
    running total all come from that small table. The days that a group counts, its own and
    the moved ones, are bounded by the calendar and meet the sales in one join.
    """
    others = [c for c in by if c not in DATE_ATTRS]
    kept = {c: v for c, v in filters.items() if c not in DATE_ATTRS}
    cells = _filtered(_with_attrs(_sales_cells(star), star, list(dict.fromkeys(others + list(kept))), True), kept)
    daily = cells.groupBy(F.col("date").alias("_day"), *others).agg(
        F.sum("rev").alias("rev"), F.sum("q").alias("q"), F.sum("n").alias("n"), F.sum(F.col("q") * F.col("unit_cost")).alias("cogs"))
    path = job_folder(daily.sparkSession, "daily-measures")
    daily.write.parquet(path)
    daily = daily.sparkSession.read.schema(daily.schema).parquet(path)
    selected = _selected_days(daily, by, filters)
    moves = selected.withColumn("_back", F.lit(0))
    for months in (1, 12):
        moves = moves.unionByName(_moved_back(selected, months).withColumn("_back", F.lit(months)))
    of = lambda months, c: F.sum(F.when(F.col("_back") == months, F.col(c)))
    found = daily.join(F.broadcast(moves), "_day").groupBy(*by).agg(
        of(0, "rev").alias("total_revenue"), of(0, "q").alias("total_units_sold"), of(0, "n").alias("_sales"), of(0, "cogs").alias("total_cogs"),
        F.count_distinct(F.when(F.col("_back") == 0, F.col("_day"))).alias("_sale_days"), of(1, "rev").alias("_prior_month"), of(12, "rev").alias("_prior_year"))
    if by and not others:  # a period without sales is there too
        found = _join_grain(found, selected.select(*by).distinct(), by)
    return found, daily, selected


def _with_running_total(grid: DataFrame, daily: DataFrame, selected: DataFrame, by: list[str]) -> DataFrame:
    """``grid`` with ``_running``, the revenue on all selected days up to each group's last day.

    The days' revenue and the groups go through one window together, ordered by day.
    """
    dates, others = [c for c in by if c in DATE_ATTRS], [c for c in by if c not in DATE_ATTRS]
    if not dates:
        return grid.withColumn("_running", F.col("total_revenue"))
    last = selected.groupBy(*dates).agg(F.max("_day").alias("_last"))
    groups = grid.join(F.broadcast(last), dates).withColumn("_group", F.lit(True))
    days = daily.join(F.broadcast(selected.select("_day")), "_day", "left_semi").select(*others, F.col("_day").alias("_last"), F.col("rev").alias("_added"), F.lit(False).alias("_group"))
    upto = Window.partitionBy(*others).orderBy("_last", "_group").rowsBetween(Window.unboundedPreceding, 0)
    return groups.unionByName(days, allowMissingColumns=True).withColumn("_running", F.sum("_added").over(upto)).where("_group")


def revenue_by_calendar_attribute(sales: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue of the days from ``start`` to ``end`` by weekday, weekend and single date, beside the prior month and year.

    ``sales``: one row per sale. Each attribute's values have a row even without sales. The
    prior periods are the same days moved back, which need not be selected themselves.
    """
    daily = sales.groupBy(F.col("date").alias("_day")).agg(F.sum("revenue").alias("rev"))
    days = sales.sparkSession.range(1).select(explode_days(F.lit(start).cast("date"), F.lit(end).cast("date"), "_day"))
    parts = dict(zip(DATE_ATTRS, calendar_columns(F.col("_day"))))
    values = [F.struct(F.lit(c).alias("attribute"), parts[c].cast("string").alias("value")) for c in ("day_of_week", "is_weekend", "date_key")]
    selected = days.select("_day", F.inline(F.array(*values)))
    by = ["attribute", "value"]
    moves = selected.withColumn("_back", F.lit(0))
    for months in (1, 12):
        moves = moves.unionByName(_moved_back(selected, months).withColumn("_back", F.lit(months)))
    of = lambda months: F.sum(F.when(F.col("_back") == months, F.col("rev")))
    found = moves.join(daily, "_day", "left").groupBy(*by).agg(
        of(0).alias("total"), of(1).alias("month"), of(12).alias("year"), F.max(F.when(F.col("_back") == 0, F.col("_day"))).alias("_day"))
    # one row a selected day, so the window is bounded by the calendar
    running = days.join(daily, "_day", "left").select("_day", F.sum("rev").over(Window.orderBy("_day")).alias("running"))
    growth = lambda prior: _divide(F.coalesce("total", F.lit(0)) - F.col(prior), F.col(prior))
    return found.join(running, "_day").select(
        *by, F.col("total").cast("double").alias("total_revenue"), F.col("month").cast("double").alias("revenue_prior_month"), growth("month").alias("revenue_mom_pct"),
        F.col("year").cast("double").alias("revenue_prior_year"), growth("year").alias("revenue_yoy_pct"), F.col("running").cast("double").alias("running_total_revenue"))
