"""Moving stock between stores, ordering the rest, its age, and how suppliers keep their lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.operators.ordering import global_running_total


def stock_transfer_plan(inventory_daily: DataFrame) -> DataFrame:
    """Units of each product to move from stores with stock to spare to stores that need it.

    From each store-product's latest snapshot: a store needs what lifts it just above its
    reorder point and can give what it has beyond that. Stores are served by need, largest
    first, and drawn on by spare stock, largest first; equals go by store_id.

    Needs and spare stock, each laid end to end, are two rulers of units. Every mark on either
    one ends a stretch that one store gives and one store gets, so a window over the marks
    finds all transfers without comparing stores in pairs.
    """
    latest = inventory_daily.groupBy("store_id", "product_id").agg(F.max_by(F.struct("closing_stock", "reorder_point"), "date").alias("last"))
    balance = latest.select("product_id", "store_id", (F.col("last.closing_stock") - F.col("last.reorder_point") - 1).alias("balance")).where("balance <> 0")
    gives = F.col("balance") > 0
    sized = balance.select("product_id", "store_id", gives.alias("gives"), F.abs("balance").alias("units"))
    laid = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    marks = sized.withColumn("mark", F.sum("units").over(laid))
    along = Window.partitionBy("product_id").orderBy("mark", "gives")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    next_store = lambda side: F.first(F.when(side, F.col("store_id")), ignorenulls=True).over(onward)
    moved = marks.select("product_id", next_store(F.col("gives")).alias("from_store_id"), next_store(~F.col("gives")).alias("to_store_id"),
                         (F.col("mark") - F.coalesce(F.lag("mark").over(along), F.lit(0))).alias("units"))
    return moved.where("units > 0 and from_store_id is not null and to_store_id is not null")


def replenishment_plan(inventory_daily: DataFrame, products: DataFrame, transfers: DataFrame) -> DataFrame:
    """What each store at or below its reorder point gets from other stores and what is ordered for it.

    ``transfers`` is the result of ``stock_transfer_plan``. What they leave open is ordered, at
    least ``reorder_qty`` of it. Products that the catalogue lacks can't be ordered and have no row.
    """
    last = F.max_by(F.struct("closing_stock", "reorder_point", "reorder_qty"), "date").alias("last")
    low = inventory_daily.groupBy("store_id", "product_id").agg(F.max("date").alias("snapshot_date"), last).where("last.closing_stock <= last.reorder_point")
    got = transfers.groupBy(F.col("to_store_id").alias("store_id"), "product_id").agg(F.sum("units").alias("got"))
    needs = low.join(got, ["store_id", "product_id"], "left").join(products.select("product_id", "supplier_id", "unit_cost", "lead_time_days"), "product_id")
    sized = needs.withColumns({"need_units": (F.col("last.reorder_point") + 1 - F.col("last.closing_stock")).cast("long"), "transfer_units": F.coalesce("got", F.lit(0)).cast("long")})
    open_units = F.col("need_units") - F.col("transfer_units")
    ordered = sized.withColumn("order_units", F.when(open_units > 0, F.greatest(open_units, F.col("last.reorder_qty").cast("long"))).otherwise(0))
    return ordered.select(
        "store_id", "product_id", "snapshot_date", "need_units", "transfer_units", "order_units", "supplier_id",
        (F.col("order_units").cast("decimal(18,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("order_cost"),
        F.when(F.col("order_units") > 0, F.date_add("snapshot_date", F.col("lead_time_days").cast("int"))).alias("expected_arrival"))


def stock_ageing(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """The deliveries that each store-product's stock on hand came from, with its age and worth.

    ``snapshots``: one row per day, store and product. The oldest units are sold first, so the
    stock is made up of the last deliveries, counted back from the latest snapshot. Units that no
    known delivery explains have no ``received_date``.
    """
    back = Window.partitionBy("store_id", "product_id").orderBy(F.desc("date"))
    received = F.greatest(F.coalesce("received_qty", F.lit(0)), F.lit(0)).cast("long")
    rows = snapshots.select("store_id", "product_id", "date", "closing_stock", received.alias("received"))
    later = F.coalesce(F.sum("received").over(back.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.select("store_id", "product_id", "date", "received", F.first("date").over(back).alias("snapshot_date"),
                       (F.first("closing_stock").over(back) - later).alias("unexplained"), F.lead("date").over(back).isNull().alias("earliest"))
    part = lambda date, units: F.struct(date.alias("received_date"), units.cast("long").alias("units"))
    from_delivery = part(F.col("date"), F.least("received", "unexplained"))
    unknown = part(F.lit(None).cast("date"), F.when(F.col("earliest"), F.col("unexplained") - F.col("received")))
    aged = rows.where("unexplained > 0 and (received > 0 or earliest)").select("store_id", "product_id", "snapshot_date", F.explode(F.array(from_delivery, unknown)).alias("part"))
    aged = aged.select("store_id", "product_id", "part.received_date", "snapshot_date", "part.units").where("units > 0")
    value = (F.col("units").cast("decimal(18,0)") * F.col("unit_cost")).cast("decimal(38,2)")
    return aged.join(products.select("product_id", "unit_cost"), "product_id", "left").select(
        "store_id", "product_id", "received_date", "snapshot_date", "units", F.datediff("snapshot_date", "received_date").cast("long").alias("age_days"), value.alias("stock_value"))


def assortment_gaps(snapshots: DataFrame, sales: DataFrame, products: DataFrame, most: int = 10) -> DataFrame:
    """The products that each store doesn't carry and that earn most per stocked day elsewhere.

    All carried products are ranked once. A store's own products leave gaps in that ranking,
    and the first ``most`` places in the gaps are its result, so stores are never paired with
    products that they lack.
    """
    pairs = snapshots.groupBy("store_id", "product_id").agg(F.count("*").alias("days"))
    carried = pairs.groupBy("product_id").agg(F.count("*").alias("carrying_stores"), F.sum("days").alias("days"))
    earned = sales.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    rated = carried.join(products.select("product_id"), "product_id").join(earned, "product_id", "left").select(
        "product_id", "carrying_stores", (F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) / F.col("days")).alias("daily_revenue"), F.lit(1).alias("one"))
    ranked = global_running_total(rated, "one", [F.desc("daily_revenue"), F.asc("product_id")], "place").drop("one")
    end = ranked.agg((F.count("*") + 1).alias("place")).scalar()
    own = pairs.join(ranked.select("product_id", "place"), "product_id").select("store_id", "place")
    places = Window.partitionBy("store_id").orderBy("place")
    marks = own.unionByName(pairs.select("store_id").distinct().withColumn("place", end))
    gaps = marks.select("store_id", "place", F.coalesce(F.lag("place").over(places), F.lit(0)).alias("before"), F.row_number().over(places).alias("n"))
    # places free before this gap, and how many of its own count
    gaps = gaps.withColumn("free", F.col("before") - F.col("n") + 1).withColumn("taken", F.least(F.col("place") - F.col("before") - 1, most - F.col("free"))).where("taken > 0")
    chosen = gaps.select("store_id", "before", "free", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("i"))
    chosen = chosen.select("store_id", (F.col("free") + F.col("i")).cast("int").alias("gap_rank"), (F.col("before") + F.col("i")).alias("place"))
    return chosen.join(ranked, "place").select("store_id", "gap_rank", "product_id", "carrying_stores", "daily_revenue")


def supplier_delivery_performance(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """How long each supplier's deliveries took after stock fell to its reorder point, next to the promised lead time.

    ``snapshots``: one row per day, store and product. A delivery belongs to the first low day
    since the delivery before it, that one's day included; deliveries without one are left out.
    """
    days = Window.partitionBy("store_id", "product_id").orderBy("date")
    delivered = F.coalesce(F.col("received_qty") > 0, F.lit(False))
    rows = snapshots.select("store_id", "product_id", "date", "stockout_flag", delivered.alias("delivered"), F.when(F.col("closing_stock") <= F.col("reorder_point"), F.col("date")).alias("low"))
    # from one delivery's day until the day before the next one
    rows = rows.withColumn("stretch", F.count_if("delivered").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = Window.partitionBy("store_id", "product_id", "stretch").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("ordered", F.min("low").over(so_far))
    rows = rows.withColumn("out", F.count_if((F.col("stockout_flag") == 1) & (F.col("date") > F.col("ordered"))).over(so_far))
    before = rows.select("product_id", "date", "delivered", F.lag("ordered").over(days).alias("ordered"), F.lag("out").over(days).alias("out")).where("delivered and ordered is not null")
    # one row per product and wait meets the catalogue, however often a product is delivered
    waits = before.groupBy("product_id", F.datediff("date", "ordered").alias("wait")).agg(F.count("*").alias("n"), F.sum("out").alias("out"))
    promised = products.where("supplier_id is not null and lead_time_days is not null").select("product_id", "supplier_id", "lead_time_days")
    n = F.sum("n")
    return waits.join(promised, "product_id").groupBy("supplier_id").agg(
        n.alias("deliveries"), (F.sum(F.col("wait") * F.col("n")) / n).alias("mean_wait_days"), (F.sum(F.col("lead_time_days") * F.col("n")) / n).alias("mean_lead_time_days"),
        F.coalesce(F.sum(F.when(F.col("wait") > F.col("lead_time_days"), F.col("n"))), F.lit(0)).alias("late_deliveries"), F.sum("out").alias("stockout_days"))


def reorder_point_review(snapshots: DataFrame, products: DataFrame, days: int = 90, safety: float = 1.65) -> DataFrame:
    """Each store-product's reorder point beside the one that its recent demand and lead time call for.

    The needed point covers the mean demand over the lead time and ``safety`` standard
    deviations, which is enough 95% of the time at 1.65. Demand on days without stock is
    unknown, so only the other ones of the last ``days`` days count. It is null for an
    unknown or negative lead time, and with fewer than two days to tell the spread from.
    """
    latest = F.max("date").over(Window.partitionBy("store_id", "product_id"))
    recent = snapshots.select("store_id", "product_id", "date", "reorder_point", "sold_qty", "stockout_flag", latest.alias("last_date")).where(F.datediff("last_date", "date") < days)
    units = F.when(F.col("stockout_flag") == 0, F.col("sold_qty"))
    demand = recent.groupBy("store_id", "product_id").agg(
        F.max("date").alias("last_date"), F.max_by("reorder_point", "date").alias("reorder_point"), F.count_if(F.col("stockout_flag") == 1).alias("stockout_days"),
        F.avg(units).alias("mean_units"), F.stddev_samp(units).alias("std_units"))
    lead = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days"))
    needed = F.col("mean_units") * lead + safety * F.col("std_units") * F.sqrt(lead)
    joined = demand.join(products.select("product_id", "lead_time_days"), "product_id", "left")
    return joined.select("store_id", "product_id", "last_date", F.col("reorder_point").cast("long").alias("reorder_point"), "stockout_days", "mean_units", "std_units", needed.alias("needed_point"))
