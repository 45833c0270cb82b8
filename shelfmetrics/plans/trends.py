"""Revenue over time, by store, category and region: measures, shares, growth and profiles.

Inputs follow ``plans.sales``: ``sales`` holds current sale rows, dimensions are as read.
Each function aggregates sales to the coarsest grain it needs before any join, so the
hot product never meets a dimension row by row. Calendar spines (one row per day or
month of the data's range) are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.calendar import DAY_NAMES
from shelfmetrics.functions.columns import month_label, ratio
from shelfmetrics.operators.calendar import data_date_bounds, explode_days, fill_missing_days
from shelfmetrics.operators.ordering import rank_by_larger, top_k_per_group
from shelfmetrics.operators.versions import distinct_stores

DEC = "decimal(38,2)"


def _cost(products: DataFrame) -> DataFrame:
    return products.where(F.col("unit_cost").isNotNull()).select("product_id", "unit_cost")


def sales_measures_by_store_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, average order value, COGS and gross margin per store and month.

    Store ids are taken as stored; COGS covers sales of products with a known cost and
    is null where there is none. Ratios are unrounded fractions.
    """
    cell = sales.groupBy("store_id", month_label(F.col("date")).alias("year_month"), "product_id").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").alias("q"), F.count("sale_id").alias("n"))
    costed = cell.join(_cost(products), "product_id", "left")
    agg = costed.groupBy("store_id", "year_month").agg(
        F.sum("rev").alias("rev"), F.sum("q").alias("q"), F.sum("n").alias("n"),
        F.sum(F.col("q") * F.col("unit_cost")).alias("cogs"))
    margin = F.col("rev") - F.coalesce(F.col("cogs"), F.lit(0))
    return agg.select(
        "store_id", "year_month",
        F.col("rev").cast("double").alias("total_revenue"),
        F.col("q").cast("long").alias("total_units_sold"),
        ratio(F.col("rev"), F.col("n")).alias("avg_order_value"),
        F.col("cogs").cast("double").alias("total_cogs"),
        margin.cast("double").alias("gross_margin"),
        ratio(margin, F.col("rev")).alias("gross_margin_pct"),
    )


def gross_margin_by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, COGS and gross margin per category and month (known products only)."""
    cell = sales.groupBy("product_id", month_label(F.col("date")).alias("year_month")).agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").alias("q"))
    joined = cell.join(products.select("product_id", "category", "unit_cost"), "product_id")
    agg = joined.groupBy("category", "year_month").agg(
        F.sum("rev").alias("rev"), F.sum(F.col("q") * F.col("unit_cost")).alias("cogs"))
    margin = F.col("rev") - F.coalesce(F.col("cogs"), F.lit(0))
    return agg.select("category", "year_month", F.col("rev").cast("double").alias("revenue"),
                      F.col("cogs").cast("double").alias("cogs"), margin.cast("double").alias("gross_margin"),
                      ratio(margin, F.col("rev")).alias("margin_pct"))


def _store_product_revenue(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    cell = sales.groupBy("store_id", "product_id").agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("q"))
    return (cell.join(distinct_stores(stores).select("store_id", "region"), "store_id")
                .join(products.select("product_id", "category"), "product_id"))


def category_share_by_region(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of revenue within its store region, and its rank there."""
    per = _store_product_revenue(sales, stores, products).groupBy("region", "category").agg(
        F.sum("rev").alias("rev"))
    region_total = F.sum("rev").over(Window.partitionBy("region"))
    ranked = rank_by_larger(per.withColumn("region_rev", region_total), ["region"], "rev", "share_rank")
    return ranked.select("region", "category", F.col("rev").cast(DEC).alias("revenue"),
                         ratio(F.col("rev"), F.col("region_rev")).alias("region_share"),
                         F.col("share_rank").cast("int"))


def revenue_rollup_region_category(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units by region and category, with region subtotals and a grand total."""
    per = _store_product_revenue(sales, stores, products)
    rolled = per.rollup("region", "category").agg(
        F.sum("rev").alias("rev"), F.sum("q").alias("q"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "region_category").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "category",
                         F.col("rev").cast("double").alias("revenue"), F.col("q").cast("long").alias("units"))


def revenue_yoy_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category against the same month a year earlier."""
    cell = sales.groupBy("product_id", F.trunc("date", "month").alias("m")).agg(F.sum("revenue").alias("rev"))
    per = cell.join(products.select("product_id", "category"), "product_id").groupBy("category", "m").agg(
        F.sum("rev").alias("rev"))
    prior = per.select("category", F.add_months("m", 12).alias("m"), F.col("rev").alias("prior"))
    joined = per.join(prior, ["category", "m"], "left")
    return joined.select(
        "category", month_label(F.col("m")).alias("year_month"),
        F.col("rev").cast(DEC).alias("revenue"), F.col("prior").cast(DEC).alias("prior_year_revenue"),
        ratio(F.col("rev") - F.col("prior"), F.col("prior")).alias("yoy_growth"))


def monthly_seasonality_index(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Seasonal index of category revenue per month of year, over complete months only.

    A complete month lies wholly between the earliest and latest kept sale date. The
    sales are reduced once to category-month cells (a table bounded by categories
    times months); the date bounds are a window over those cells, and each cell is
    spread over the complete months so that every category gets every complete month,
    with zero revenue where it sold nothing. The whole-period means are a window over
    each category's (at most twelve) month-of-year rows.
    """
    cell = sales.groupBy("product_id", F.trunc("date", "month").alias("m")).agg(
        F.sum("revenue").alias("rev"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    per = cell.join(products.select("product_id", "category"), "product_id").groupBy("category", "m").agg(
        F.sum("rev").alias("rev"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    every_cell = Window.partitionBy()
    lo, hi = F.min("lo").over(every_cell), F.max("hi").over(every_cell)
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "month"), 1))
    last = F.when(hi == F.last_day(hi), F.trunc(hi, "month")).otherwise(F.add_months(F.trunc(hi, "month"), -1))
    complete = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    spread = per.select("category", "m", "rev", complete.alias("_months")) \
        .select("category", F.explode("_months").alias("month"),
                F.when(F.col("month") == F.col("m"), F.col("rev")).alias("rev"))
    grid = spread.groupBy("category", "month").agg(
        F.coalesce(F.sum("rev"), F.lit(0).cast("decimal(38,2)")).alias("rev"))
    by_month = grid.groupBy("category", F.month("month").alias("month_of_year")).agg(
        F.count("*").alias("months_used"), F.sum("rev").alias("s"))
    in_category = Window.partitionBy("category")
    joined = by_month.select("*", F.sum("months_used").over(in_category).alias("n_all"),
                             F.sum("s").over(in_category).alias("s_all"))
    mean = ratio(F.col("s"), F.col("months_used"))
    return joined.select(
        "category", F.col("month_of_year").cast("int"), F.col("months_used").cast("long"),
        mean.alias("month_mean"),
        F.try_divide(mean, ratio(F.col("s_all"), F.col("n_all"))).alias("seasonal_index"))


def discount_lift_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean units per sale with and without a discount, and their ratio, per category."""
    usable = sales.where((F.col("quantity") != 0) & F.col("discount_pct").isNotNull())
    disc = F.col("discount_pct") > 0
    cell = usable.groupBy("product_id").agg(
        F.count_if(disc).alias("nd"), F.sum(F.when(disc, F.col("quantity"))).alias("qd"),
        F.count_if(~disc).alias("nf"), F.sum(F.when(~disc, F.col("quantity"))).alias("qf"))
    per = cell.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("nd").alias("nd"), F.sum("qd").alias("qd"), F.sum("nf").alias("nf"), F.sum("qf").alias("qf"))
    md = ratio(F.col("qd"), F.col("nd"))
    mf = ratio(F.col("qf"), F.col("nf"))
    return per.select("category", F.col("nd").cast("long").alias("discounted_sales"),
                      F.col("nf").cast("long").alias("full_price_sales"),
                      md.alias("mean_qty_discounted"), mf.alias("mean_qty_full_price"),
                      F.try_divide(md, mf).alias("lift"))


def discount_depth_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How far charged revenue falls below list value, per category."""
    cell = sales.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("lv"), F.sum("revenue").alias("rev"),
        F.count_if(F.col("discount_pct") > 0).alias("nd"), F.count_if(F.col("discount_pct").isNull()).alias("nu"))
    per = cell.join(products.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("lv").alias("lv"), F.sum("rev").alias("rev"), F.sum("nd").alias("nd"), F.sum("nu").alias("nu"))
    return per.select("category", F.col("lv").cast("double").alias("list_value"),
                      F.col("rev").cast("double").alias("revenue"),
                      ratio(F.col("rev"), F.col("lv")).alias("realized_share"),
                      F.col("nd").cast("long").alias("discounted_sales"),
                      F.col("nu").cast("long").alias("unknown_discount"))


def top_products_per_store(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue in each store (ids as stored in sales)."""
    cell = sales.groupBy("store_id", "product_id").agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("q"))
    top = top_k_per_group(cell, ["store_id"], [F.col("rev").desc(), F.col("product_id").asc()], k, "rank_in_store")
    return top.select("store_id", F.col("rank_in_store").cast("int"), "product_id",
                      F.col("rev").cast(DEC).alias("revenue"), F.col("q").cast("long").alias("units"))


def rolling_28_day_store_revenue(sales: DataFrame, days: int = 28) -> DataFrame:
    """Each store's daily revenue over its selling span, with the trailing ``days``-day sum."""
    daily = sales.groupBy("store_id", "date").agg(F.sum("revenue").alias("rev"))
    filled = fill_missing_days(daily, ["store_id"], ["rev"])
    w = Window.partitionBy("store_id").orderBy("date").rowsBetween(-(days - 1), 0)
    return filled.select("store_id", F.col("date").alias("day"), F.col("rev").cast(DEC).alias("revenue"),
                         F.sum("rev").over(w).cast(DEC).alias("revenue_28d"))


def weekday_demand_profile(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue by category and weekday, with the mean units per selling day."""
    cell = sales.groupBy("product_id", "date").agg(F.sum("quantity").alias("q"), F.sum("revenue").alias("rev"))
    per_day = cell.join(products.select("product_id", "category"), "product_id").groupBy("category", "date").agg(
        F.sum("q").alias("q"), F.sum("rev").alias("rev"))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    per = per_day.groupBy("category", F.element_at(names, F.dayofweek("date")).alias("day_of_week")).agg(
        F.sum("q").alias("q"), F.sum("rev").alias("rev"), F.count("*").alias("d"))
    return per.select("category", "day_of_week", F.col("q").cast("long").alias("units"),
                      F.col("rev").cast("double").alias("revenue"), F.col("d").cast("long").alias("selling_days"),
                      ratio(F.col("q"), F.col("d")).alias("avg_daily_units"))


def daily_demand_grid(sales: DataFrame) -> DataFrame:
    """Every day from first to last sale of each store-product, with units and sale count (0 if none)."""
    daily = sales.groupBy("store_id", "product_id", "date").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("sale_count"))
    filled = fill_missing_days(daily, ["store_id", "product_id"], ["units", "sale_count"])
    return filled.select("store_id", "product_id", "date", F.col("units").cast("long").alias("units"),
                         F.col("sale_count").cast("long").alias("sale_count"))


def new_store_ramp(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue of each store by months since its opening month (opening month = 0)."""
    cell = sales.groupBy("store_id", F.trunc("date", "month").alias("m")).agg(
        F.sum("revenue").alias("rev"), F.count("*").alias("n"))
    opened = distinct_stores(stores).where(F.col("opened_date").isNotNull()).select("store_id", "opened_date")
    joined = cell.join(opened, "store_id")
    since = (F.year("m") * 12 + F.month("m")) - (F.year("opened_date") * 12 + F.month("opened_date"))
    return joined.select("store_id", since.cast("long").alias("months_since_open"),
                         F.col("rev").cast("double").alias("revenue"), F.col("n").cast("long").alias("sale_count"))


def sales_per_sqft_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per square foot of each selling store and its rank by that figure.

    The rank runs over one row per store (a dimension-sized table).
    """
    per = sales.groupBy("store_id").agg(F.sum("revenue").alias("rev"))
    joined = per.join(distinct_stores(stores).select("store_id", "sqft"), "store_id")
    rps = ratio(F.col("rev"), F.col("sqft"))
    with_value = joined.withColumn("rps", rps)
    rank = F.when(F.col("rps").isNotNull(),
                  F.rank().over(Window.orderBy(F.col("rps").desc_nulls_last())))
    return with_value.select("store_id", "sqft", F.col("rev").cast("double").alias("revenue"),
                             F.col("rps").alias("revenue_per_sqft"), rank.cast("long").alias("sqft_rank"))


def daily_revenue_anomalies(sales: DataFrame, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Store-days whose revenue lies ``threshold`` sample deviations from the previous ``history`` days with sales."""
    daily = sales.groupBy("store_id", "date").agg(F.sum("revenue").cast("double").alias("revenue"))
    w = Window.partitionBy("store_id").orderBy("date").rowsBetween(-history, -1)
    scored = daily.select("store_id", "date", "revenue",
                          F.count("revenue").over(w).alias("n"),
                          F.avg("revenue").over(w).alias("baseline_mean"),
                          F.stddev_samp("revenue").over(w).alias("baseline_std"))
    scored = scored.withColumn("z_score", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where((F.col("n") == history) & (F.col("baseline_std") > 0)
                        & (F.abs(F.col("z_score")) >= threshold)).drop("n")


def _day_bounds(sales: DataFrame, inventory_daily: DataFrame, feed: DataFrame | None) -> DataFrame:
    """First and last date of stock and sales.

    ``feed``: the received rows that ``sales`` come from. All versions of a sale have one
    date, so the feed has the same bounds and gives them without a shuffle.
    """
    return data_date_bounds(inventory_daily.select("date"), (sales if feed is None else feed).select("date"))


def running_total_revenue_by_day(sales: DataFrame, inventory_daily: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Cumulative company revenue on every day of the data's range (inventory or sales dates).

    The running sum is ordered over one row per calendar day, a calendar-bounded table.
    """
    bounds = _day_bounds(sales, inventory_daily, feed)
    days = bounds.select(explode_days(F.col("start"), F.col("end"), "date"))
    daily = sales.groupBy("date").agg(F.sum("revenue").alias("rev"))
    filled = days.join(daily, "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("date", F.col("rev").cast("double").alias("daily_revenue"),
                         F.sum("rev").over(w).cast("double").alias("running_total_revenue"))


def _monthly_with_shift(sales: DataFrame, inventory_daily: DataFrame, feed: DataFrame | None, months_back: int,
                        prior_name: str, pct_name: str) -> DataFrame:
    bounds = _day_bounds(sales, inventory_daily, feed)
    months = bounds.select(F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"),
                                                F.expr("interval 1 month"))).alias("m"))
    monthly = sales.groupBy(F.trunc("date", "month").alias("m")).agg(F.sum("revenue").alias("rev"))
    shifted = monthly.select(F.add_months("m", months_back).alias("m"), F.col("rev").alias("prior"))
    joined = months.join(monthly, "m", "left").join(shifted, "m", "left")
    change = F.coalesce(F.col("rev"), F.lit(0)) - F.col("prior")
    return joined.select(month_label(F.col("m")).alias("year_month"),
                         F.col("rev").cast("double").alias("total_revenue"),
                         F.col("prior").cast("double").alias(prior_name),
                         ratio(change, F.col("prior")).alias(pct_name))


def revenue_prior_month_by_month(sales: DataFrame, inventory_daily: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Company revenue per calendar month, the previous calendar month's revenue and the change."""
    return _monthly_with_shift(sales, inventory_daily, feed, 1, "revenue_prior_month", "revenue_mom_pct")


def revenue_prior_year_by_month(sales: DataFrame, inventory_daily: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Company revenue per calendar month, the same month a year earlier and the change."""
    return _monthly_with_shift(sales, inventory_daily, feed, 12, "revenue_prior_year", "revenue_yoy_pct")
