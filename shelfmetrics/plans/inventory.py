"""Stock analyses over daily snapshots: demand, stockouts, restocks, turnover and reorders.

Every function takes ``inventory`` as snapshots with exact repeats counted once (see
``operators.versions.distinct_snapshots``) unless it says otherwise.

Scale notes. Snapshots are keyed by (date, store, product); a store-product holds at
most one row per calendar day, so windows partitioned by store and product, or by
product after summing over stores, hold a bounded number of rows however skewed the
sales are. Facts are aggregated to the product grain before meeting ``products``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import money, ratio, round2_count_ratio, round2_ratio
from shelfmetrics.operators.calendar import explode_days
from shelfmetrics.operators.versions import latest_per_key


def daily_units_by_product(inventory: DataFrame) -> DataFrame:
    """Units sold per product and snapshot date, summed over stores."""
    return inventory.groupBy("product_id", "date").agg(F.sum("sold_qty").alias("daily_units"))


def seven_day_moving_avg_demand(inventory: DataFrame) -> DataFrame:
    """Daily units per product with the mean over this row and up to six earlier rows.

    The frame counts rows, not calendar days. The mean is rounded exactly from the
    integer sum and count.
    """
    daily = daily_units_by_product(inventory)
    w = Window.partitionBy("product_id").orderBy("date").rowsBetween(-6, 0)
    framed = daily.select("product_id", "date", F.col("daily_units").cast("long").alias("daily_units"),
                          F.sum("daily_units").over(w).alias("_s"), F.count("daily_units").over(w).alias("_n"))
    return framed.select(
        "product_id", "date", "daily_units",
        round2_count_ratio(F.col("_s"), F.col("_n")).alias("moving_avg_7d"),
    ).orderBy("product_id", "date")


def stockout_rate_by_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Share of tracked store-days flagged as stockout, per known product, in percent."""
    per_product = inventory.groupBy("product_id").agg(
        F.count("*").alias("days_tracked"), F.sum("stockout_flag").alias("stockout_days"))
    joined = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    return joined.select(
        "product_id", "product_name", "category",
        F.col("days_tracked").cast("long"),
        F.col("stockout_days").cast("long"),
        round2_count_ratio(F.col("stockout_days"), F.col("days_tracked"), 100).alias("stockout_rate_pct"),
    ).orderBy(F.col("stockout_rate_pct").desc(), "product_id")


def stockout_rate_by_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Unweighted mean of the products' rounded stockout rates in each category."""
    rates = stockout_rate_by_product(inventory, products)
    per_category = rates.groupBy("category").agg(
        F.sum(F.col("stockout_rate_pct").cast("decimal(38,2)")).alias("s"), F.count("stockout_rate_pct").alias("n"))
    return per_category.select("category", ratio(F.col("s"), F.col("n")).alias("stockout_rate_pct")) \
        .orderBy(F.col("stockout_rate_pct").desc(), "category")


def stockout_overview(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Mean product stockout rate and the worst product (ties: smaller id); one row."""
    rates = stockout_rate_by_product(inventory, products)
    worst = F.min_by(F.struct("product_id", "product_name", "stockout_rate_pct"),
                     F.struct(-F.col("stockout_rate_pct"), F.col("product_id")))
    agg = rates.agg(
        ratio(F.sum(F.col("stockout_rate_pct").cast("decimal(38,2)")), F.count("stockout_rate_pct")).alias("avg_rate_pct"),
        worst.alias("w"))
    return agg.select("avg_rate_pct", F.col("w.product_id").alias("worst_product_id"),
                      F.col("w.product_name").alias("worst_product_name"),
                      F.col("w.stockout_rate_pct").alias("worst_rate_pct"))


def days_since_last_restock(inventory: DataFrame) -> DataFrame:
    """For each snapshot on or after a first delivery, the last delivery date and days since.

    The last delivery is a running maximum of delivery dates per store-product, an
    as-of lookup expressed as a window.
    """
    delivery = F.when(F.col("received_qty") > 0, F.col("date"))
    w = Window.partitionBy("store_id", "product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    marked = inventory.select("store_id", "product_id", "date", F.max(delivery).over(w).alias("last_restock_date"))
    return marked.where(F.col("last_restock_date").isNotNull()).select(
        "store_id", "product_id", "date", "last_restock_date",
        F.datediff("date", "last_restock_date").cast("long").alias("days_since_restock"),
    ).orderBy("store_id", "product_id", "date")


def inventory_turnover_by_store(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """COGS per store over the store's mean stock value per product-day, rounded to cents.

    The denominator is the mean of ``closing_stock * unit_cost`` over single snapshot
    rows, not the store's whole stock; that is how this ratio is defined. Both facts
    are reduced to (store, product) before the cost lookup.
    """
    cost = products.where(F.col("unit_cost").isNotNull()).select("product_id", "unit_cost")
    sold = sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("q"))
    cogs = (sold.join(cost, "product_id")
            .groupBy("store_id").agg(F.sum(F.col("q") * F.col("unit_cost")).alias("cogs")))
    held = inventory.groupBy("store_id", "product_id").agg(
        F.sum("closing_stock").alias("closing"), F.count("closing_stock").alias("n"))
    value = (held.join(cost, "product_id")
             .groupBy("store_id").agg(F.sum(F.col("closing") * F.col("unit_cost")).alias("value"),
                                      F.sum("n").alias("n")))
    both = cogs.join(value, "store_id")
    return both.select(
        "store_id",
        money(F.col("cogs")).alias("total_cogs"),
        round2_ratio(F.col("value"), F.col("n")).alias("avg_inventory_value"),
        round2_ratio(F.col("cogs") * F.col("n"), F.col("value")).alias("inventory_turnover_ratio"),
    ).orderBy(F.col("inventory_turnover_ratio").desc(), "store_id")


def stock_continuity_breaks(inventory: DataFrame) -> DataFrame:
    """Snapshots whose stock does not carry over from the previous snapshot, or does not balance.

    ``carry``: opening stock differs from the closing stock of the same store-product on
    its latest earlier date. ``balance``: closing differs from opening + received - sold.
    Comparisons with a null operand are skipped.
    """
    w = Window.partitionBy("store_id", "product_id").orderBy("date")
    prev = F.lag("closing_stock").over(w)
    with_prev = inventory.select("date", "store_id", "product_id", "opening_stock", "received_qty",
                                 "sold_qty", "closing_stock", prev.alias("prev_closing"))
    balance = F.col("opening_stock") + F.col("received_qty") - F.col("sold_qty")
    breaks = F.array(
        F.when(F.col("opening_stock") != F.col("prev_closing"),
               F.struct(F.lit("carry").alias("kind"), F.col("prev_closing").alias("expected"),
                        F.col("opening_stock").alias("actual"))),
        F.when(F.col("closing_stock") != balance,
               F.struct(F.lit("balance").alias("kind"), balance.alias("expected"),
                        F.col("closing_stock").alias("actual"))),
    )
    exploded = with_prev.select("date", "store_id", "product_id", F.explode(breaks).alias("b"))
    return exploded.where(F.col("b").isNotNull()).select(
        "date", "store_id", "product_id", "b.kind", F.col("b.expected").cast("long").alias("expected"),
        F.col("b.actual").cast("long").alias("actual"))


def inventory_calendar_gaps(inventory: DataFrame) -> DataFrame:
    """Days strictly inside a store-product's tracked span on which it has no snapshot."""
    keys = ["store_id", "product_id"]
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    steps = inventory.select(*keys, F.col("date").alias("_from"), following.alias("_to"))
    return steps.select(*keys, explode_days(F.date_add("_from", 1), F.date_sub("_to", 1)))


def _latest_snapshot(inventory: DataFrame) -> DataFrame:
    return latest_per_key(inventory, ["store_id", "product_id"], "date",
                          ["closing_stock", "reorder_point", "reorder_qty"])


def reorder_recommendations(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Store-products whose latest snapshot is at or below the reorder point, with expected arrival."""
    latest = _latest_snapshot(inventory).where(
        F.col("closing_stock").isNotNull() & F.col("reorder_point").isNotNull()
        & (F.col("closing_stock") <= F.col("reorder_point")))
    joined = latest.join(products.select("product_id", "lead_time_days"), "product_id", "left")
    return joined.select(
        "store_id", "product_id", F.col("date").alias("snapshot_date"), "closing_stock", "reorder_point",
        "reorder_qty", "lead_time_days",
        F.date_add("date", F.col("lead_time_days").cast("int")).alias("expected_arrival"))


def reorder_flags(inventory_daily: DataFrame) -> DataFrame:
    """``Reorder Now`` or ``OK`` per distinct (date, store, product).

    A value is used only when the key holds exactly one value of it; nulls count as 0 in
    the comparison, so conflicting stock values give ``Reorder Now``.
    """
    def sole(c: str):
        return F.when(F.min(c) == F.max(c), F.min(c)).alias(c)

    per_key = inventory_daily.groupBy("date", "store_id", "product_id").agg(sole("closing_stock"), sole("reorder_point"))
    flag = F.when(F.coalesce(F.col("closing_stock"), F.lit(0)) <= F.coalesce(F.col("reorder_point"), F.lit(0)),
                  F.lit("Reorder Now")).otherwise(F.lit("OK"))
    return per_key.select("date", "store_id", "product_id", "closing_stock", "reorder_point",
                          flag.alias("below_reorder_point"))


def days_of_supply_latest(inventory: DataFrame, days: int = 28) -> DataFrame:
    """Stock at each store-product's latest snapshot and the days it lasts at the recent rate.

    The window and the aggregate share one partitioning by store-product, so there is a
    single shuffle.
    """
    keys = ["store_id", "product_id"]
    last = F.max("date").over(Window.partitionBy(*keys))
    marked = inventory.select(*keys, "date", "closing_stock", "sold_qty", last.alias("last_date"))
    recent = F.when(F.col("date") > F.date_sub("last_date", days), F.col("sold_qty"))
    agg = marked.groupBy(*keys).agg(
        F.max("date").alias("last_date"),
        F.max_by("closing_stock", F.struct("date", "closing_stock")).alias("closing_stock"),
        F.coalesce(F.sum(recent), F.lit(0)).alias("recent_units"))
    avg_units = F.col("recent_units") / F.lit(float(days))
    return agg.select(*keys, "last_date", "closing_stock", avg_units.alias("avg_daily_units"),
                      F.try_divide(F.col("closing_stock").cast("double"), avg_units).alias("days_of_supply"))


def lost_sales_estimate(inventory: DataFrame, days: int = 28) -> DataFrame:
    """Units lost on each stockout store-day, against the mean of the prior ``days`` days without stockout."""
    keys = ["store_id", "product_id"]
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    ok_units = F.when(F.col("stockout_flag") == 0, F.col("sold_qty"))
    scored = inventory.select(*keys, "date", "sold_qty", "stockout_flag",
                              F.sum(ok_units).over(w).alias("s"), F.count(ok_units).over(w).alias("n"))
    baseline = F.try_divide(F.col("s").cast("double"), F.col("n").cast("double"))
    out = scored.where(F.col("stockout_flag") == 1).select(*keys, "date", "sold_qty", baseline.alias("baseline_units"))
    return out.withColumn("lost_units", F.when(
        F.col("baseline_units").isNotNull(), F.greatest(F.col("baseline_units") - F.col("sold_qty"), F.lit(0.0))))


def dead_stock(inventory: DataFrame, sales: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Store-products holding stock at their latest snapshot with no sale in the final ``days`` days."""
    keys = ["store_id", "product_id"]
    horizon = inventory.agg(F.max("date")).scalar()
    latest = _latest_snapshot(inventory).where(F.col("closing_stock") > 0)
    last_sale = sales.groupBy(*keys).agg(F.max("date").alias("last_sale_date"))
    joined = latest.join(last_sale, keys, "left")
    quiet = F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= F.date_sub(horizon, days))
    listed = joined.where(quiet).join(products.select("product_id", "unit_cost"), "product_id", "left")
    return listed.select(*keys, F.col("date").alias("snapshot_date"), "closing_stock", "last_sale_date",
                         (F.col("closing_stock") * F.col("unit_cost")).cast("decimal(38,2)").alias("stock_value"))


def stockout_streaks(inventory: DataFrame) -> DataFrame:
    """Longest run of consecutive stockout days per store-product (earliest among equals).

    Runs are found with the gaps-and-islands rule: consecutive flagged days share
    ``day number - row number``. Both aggregates reuse the window's partitioning.
    """
    keys = ["store_id", "product_id"]
    flagged = inventory.where(F.col("stockout_flag") == 1).select(*keys, "date")
    w = Window.partitionBy(*keys).orderBy("date")
    days = flagged.select(*keys, "date", (F.unix_date("date") - F.dense_rank().over(w)).alias("island"))
    runs = days.groupBy(*keys, "island").agg(
        F.count("*").alias("rows"), F.countDistinct("date").alias("length"),
        F.min("date").alias("start"), F.max("date").alias("end"))
    best = F.min_by(F.struct("length", "start", "end"), F.struct(-F.col("length"), F.col("start")))
    per = runs.groupBy(*keys).agg(F.sum("rows").alias("stockout_days"), best.alias("b"))
    return per.select(*keys, F.col("stockout_days").cast("long"), F.col("b.length").cast("long").alias("longest_streak"),
                      F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def restock_intervals(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Deliveries and mean days between them per store-product, next to the product's lead time."""
    keys = ["store_id", "product_id"]
    delivery = F.when(F.col("received_qty") > 0, F.col("date"))
    per = inventory.groupBy(*keys).agg(
        F.count(delivery).alias("deliveries"), F.min(delivery).alias("first"), F.max(delivery).alias("last"),
        F.sum("received_qty").alias("received_units"))
    mean_gap = F.when(F.col("deliveries") >= 2,
                      F.datediff("last", "first") / (F.col("deliveries") - 1).cast("double"))
    joined = per.join(products.select("product_id", "lead_time_days"), "product_id", "left")
    return joined.select(*keys, F.col("deliveries").cast("long"), mean_gap.alias("mean_days_between"),
                         F.col("received_units").cast("long"), "lead_time_days")


def exponential_smoothing_forecast(inventory: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Next-day demand per product by simple exponential smoothing of its daily units.

    The recursion ``level_t = a*x_t + (1-a)*level_(t-1)`` with ``level_1 = x_1`` unrolls
    to a weighted sum, so each product's forecast is one aggregate over its numbered
    series instead of a sequential loop.
    """
    daily = daily_units_by_product(inventory)
    w = Window.partitionBy("product_id").orderBy("date")
    numbered = daily.select("product_id", "date", "daily_units", F.row_number().over(w).alias("i"),
                            F.count("*").over(Window.partitionBy("product_id")).alias("T"))
    decay = F.pow(F.lit(1.0 - alpha), (F.col("T") - F.col("i")).cast("double"))
    weight = F.when(F.col("i") == 1, decay).otherwise(F.lit(alpha) * decay)
    return numbered.groupBy("product_id").agg(
        F.max("date").alias("last_date"), F.count("*").cast("long").alias("observations"),
        F.sum(weight * F.col("daily_units")).alias("forecast_units"))


def forecast_method_comparison(inventory: DataFrame, alpha: float = 0.3, reach: int = 128) -> DataFrame:
    """Mean absolute error of three one-day-ahead forecasts of each product's daily units, and which one is best.

    The forecasts are the mean of the seven rows before, the units a week earlier, and the
    smoothed level after the row before. Days are scored that have all three. The level is
    folded from the last ``reach`` rows only: what lies further back weighs less than a
    double can hold, so long series cost no more a row and lose no precision.
    """
    series = daily_units_by_product(inventory).where("daily_units is not null").withColumn("day", F.unix_date("date"))
    days = Window.partitionBy("product_id").orderBy("day")
    week, before = days.rowsBetween(-7, -1), F.collect_list(F.col("daily_units").cast("double")).over(days.rowsBetween(-reach, -1))
    rows = series.select(
        "product_id", "daily_units", F.count("*").over(week).alias("n"), F.avg("daily_units").over(week).alias("moving_avg"),
        F.max("daily_units").over(days.rangeBetween(-7, -7)).alias("last_week"), before.alias("before"))
    scored = rows.where("n = 7 and last_week is not null")
    level = F.aggregate(F.slice("before", 2, reach), F.col("before")[0], lambda so_far, x: alpha * x + (1 - alpha) * so_far)
    error = lambda forecast: F.avg(F.abs(F.col("daily_units") - forecast))
    errors = scored.groupBy("product_id").agg(
        F.count("*").alias("days_scored"), error(F.col("moving_avg")).alias("mae_moving_avg"),
        error(F.col("last_week")).alias("mae_last_week"), error(level).alias("mae_smoothing"))
    lowest = F.least("mae_moving_avg", "mae_last_week", "mae_smoothing") + 1e-9
    best = F.when(F.col("mae_moving_avg") <= lowest, "moving_avg").when(F.col("mae_last_week") <= lowest, "last_week").otherwise("smoothing")
    return errors.withColumn("best_method", best)


def inventory_measures_by_product_month(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Mean closing stock, stockout days and rate, tracked days and mean stock value per product and month."""
    cell = inventory.groupBy("product_id", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum("closing_stock").alias("closing"), F.count("closing_stock").alias("nc"),
        F.count("*").alias("tracked"), F.count_if(F.col("stockout_flag") == 1).alias("so"))
    joined = cell.join(products.select("product_id", "unit_cost"), "product_id", "left")
    stockout_days = F.when(F.col("so") > 0, F.col("so"))
    return joined.select(
        "product_id", "year_month",
        ratio(F.col("closing"), F.col("nc")).alias("avg_closing_stock"),
        F.col("tracked").cast("long").alias("total_tracked_days"),
        stockout_days.cast("long").alias("stockout_days"),
        ratio(stockout_days, F.col("tracked")).alias("stockout_rate"),
        ratio(F.col("closing") * F.col("unit_cost"), F.col("nc")).alias("avg_inventory_value"))


def turnover_measures_by_store(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per store: COGS, mean stock value, turnover, days of supply and sell-through, mixing both facts.

    Each fact is aggregated to the store on its own, then the two are full-joined, so a
    store with only sales or only stock keeps a row. Sales are read once: their units by
    store, product and day give both the cost and the days with sales.
    """
    cost = products.where(F.col("unit_cost").isNotNull()).select("product_id", "unit_cost")
    daily = sales.groupBy("store_id", "product_id", "date").agg(F.sum("quantity").alias("q"))
    sold = daily.groupBy("store_id", "product_id").agg(F.sum("q").alias("q"))
    sale_side = sold.join(cost, "product_id", "left").groupBy("store_id").agg(F.sum(F.col("q") * F.col("unit_cost")).alias("cogs"))
    sale_days = daily.groupBy("store_id", "date").agg(F.sum("q").alias("q")).groupBy("store_id").agg(F.sum("q").alias("units"), F.count("*").alias("sale_days"))
    held = inventory.groupBy("store_id", "product_id").agg(
        F.sum("closing_stock").alias("closing"), F.count("closing_stock").alias("n"))
    stock_side = held.join(cost, "product_id", "left").groupBy("store_id").agg(
        ratio(F.sum("closing"), F.sum("n")).alias("avg_closing_stock"),
        ratio(F.sum(F.col("closing") * F.col("unit_cost")),
              F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("n")))).alias("avg_inventory_value"))
    both = sale_side.join(sale_days, "store_id", "left").join(stock_side, "store_id", "full")
    units = F.col("units").cast("double")
    rate = F.try_divide(units, F.col("sale_days").cast("double"))
    return both.select(
        "store_id", F.col("cogs").cast("double").alias("total_cogs"), "avg_inventory_value",
        F.try_divide(F.col("cogs").cast("double"), F.col("avg_inventory_value")).alias("inventory_turnover_ratio"),
        F.try_divide(F.col("avg_closing_stock"), rate).alias("days_of_supply"),
        F.try_divide(units, units + F.coalesce(F.col("avg_closing_stock"), F.lit(0.0))).alias("sell_through_rate"))
