"""Audits of the sales feed itself: versions, arrival lateness and agreement with stock.

These read ``sale_records`` as received (every version of every sale) where the audit
is about the versions, and current sales where it is about what was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import month_label, utc_date
from shelfmetrics.operators.versions import earliest_per_key

DEC = "decimal(38,2)"


def late_sale_arrivals(sale_records: DataFrame) -> DataFrame:
    """Sales per store and lateness band, each sale counted at its first arrival.

    Lateness is the UTC calendar date of the first ``ingested_at`` minus the sale date.
    """
    first = earliest_per_key(sale_records, ["sale_id"], "ingested_at")
    late = F.datediff(utc_date(F.col("ingested_at")), F.col("date"))
    band = (F.when(late <= 1, "0-1").when(late <= 7, "2-7").when(late <= 30, "8-30").otherwise("31+"))
    per = first.groupBy("store_id", band.alias("lateness_band")).agg(
        F.count("*").alias("sale_count"), F.sum("revenue").alias("revenue"))
    return per.select("store_id", "lateness_band", F.col("sale_count").cast("long"), F.col("revenue").cast(DEC))


def sale_corrections_audit(sale_records: DataFrame) -> DataFrame:
    """Sales received in more than one distinct version, with first and last quantity and revenue.

    Rows of one sale with equal ``ingested_at`` are copies, so distinct versions are
    distinct arrival stamps. The feed is partitioned and sorted once by ``sale_id``; only
    sales with two stamps, a small part, are then held in the hash tables of the aggregates.
    """
    of_sale, stamp = Window.partitionBy("sale_id"), "ingested_at"
    differ = F.min(stamp).over(of_sale) != F.max(stamp).over(of_sale)
    unstamped = F.count(stamp).over(of_sale) != F.count("*").over(of_sale)  # no stamp is a version of its own
    several = sale_records.withColumn("_several", differ | unstamped).where("_several")
    versions = several.groupBy("sale_id", "ingested_at").agg(
        F.first("quantity").alias("quantity"), F.first("revenue").alias("revenue"))
    per = versions.groupBy("sale_id").agg(
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("quantity", "ingested_at").alias("first_quantity"),
        F.max_by("quantity", "ingested_at").alias("last_quantity"),
        F.min_by("revenue", "ingested_at").alias("first_revenue"),
        F.max_by("revenue", "ingested_at").alias("last_revenue"))
    return per.where(F.col("versions") > 1).select(
        "sale_id", F.col("versions").cast("long"), "first_ingested_at", "last_ingested_at",
        F.col("first_quantity").cast("long"), F.col("last_quantity").cast("long"),
        F.col("first_revenue").cast("decimal(18,2)"), F.col("last_revenue").cast("decimal(18,2)"),
        (F.col("last_revenue") - F.col("first_revenue")).cast("decimal(18,2)").alias("revenue_change"))


def sold_qty_reconciliation(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store-product-days where snapshot units sold and summed sale quantities disagree."""
    keys = ["date", "store_id", "product_id"]
    sold = sales.groupBy(*keys).agg(F.sum("quantity").alias("sales_quantity"))
    snap = inventory.groupBy(*keys).agg(F.sum("sold_qty").alias("sold_qty"))
    both = snap.join(sold, keys, "full").select(
        *keys, F.coalesce(F.col("sold_qty"), F.lit(0)).cast("long").alias("sold_qty"),
        F.coalesce(F.col("sales_quantity"), F.lit(0)).cast("long").alias("sales_quantity"))
    diff = F.col("sales_quantity") - F.col("sold_qty")
    return both.withColumn("difference", diff).where(F.col("difference") != 0)


def revenue_restatements_by_month(sale_records: DataFrame) -> DataFrame:
    """Each month's revenue as it was known at the end of every later month, and how it changed.

    A version of a sale is a change of revenue at its arrival: its own revenue, less that of
    the version it replaces. Changes are summed by sale month and arrival month once; a
    running sum over that small table gives every state, so no month is computed again.
    Months end at midnight UTC.
    """
    versions = sale_records.select("sale_id", "ingested_at", "date", "revenue").dropDuplicates(["sale_id", "ingested_at"])
    of_sale = Window.partitionBy("sale_id").orderBy("ingested_at")
    arrived = F.trunc(utc_date(F.col("ingested_at")), "month")
    month = lambda d: F.trunc(d, "month")
    old = F.lag(F.struct("date", "revenue")).over(of_sale)
    changes = versions.select(arrived.alias("as_of"), month("date").alias("month"), "revenue", old.alias("old"))
    signed = F.array(F.struct("month", F.col("revenue").alias("change")), F.struct(month(F.col("old.date")).alias("month"), (-F.col("old.revenue")).alias("change")))
    changes = changes.select("as_of", F.inline(signed)).where("month is not null").groupBy("month", "as_of").agg(F.sum("change").alias("change"))
    latest = changes.withColumn("last", F.max("as_of").over(Window.partitionBy()))  # a row for each pair of months
    later = latest.groupBy("month").agg(F.max("last").alias("last")).where("month <= last").select("month", F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("as_of"))
    # what arrived before its own month counts from that month's end
    states = later.withColumn("change", F.lit(0)).unionByName(changes.withColumn("as_of", F.greatest("as_of", "month"))).groupBy("month", "as_of").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("month").orderBy("as_of")
    known = states.join(later, ["month", "as_of"], "left_semi").withColumn("known", F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    return known.select(month_label(F.col("month")).alias("sales_month"), month_label(F.col("as_of")).alias("as_of_month"), F.col("known").cast(DEC).alias("known_revenue"),
                        F.when(F.lag("as_of").over(by_month).isNotNull(), F.col("change")).cast(DEC).alias("restated"))
