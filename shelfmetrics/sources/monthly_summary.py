"""A stored monthly sales summary that takes in new, late and corrected sales without being rebuilt.

A summary's folder holds ``sales`` (what each batch taught about single sales), ``staged``
(the months that a batch changes, in full) and ``summary`` (the current months). A batch
that stopped midway is run again under its number: once its months are staged, they are
only put in place again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import month_label
from shelfmetrics.operators.versions import current_sales
from shelfmetrics.sources.storage import current_version, read_version, write_version

CELL = ["sales_month", "store_id", "product_id"]
FIGURES = ["sale_count", "units", "revenue"]
SALE = "sales_month string, store_id string, product_id string, quantity long, revenue decimal(38,2)"
SALES = f"sale_id bigint, ingested_at timestamp, sale struct<{SALE}>, before struct<{SALE}>, version int"
SUMMARY = "store_id string, product_id string, sale_count long, units long, revenue decimal(38,2), sales_month string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """sales_month, store_id, product_id, sale_count, units and revenue as last refreshed."""
    # a removed row stays with no sales until its month is next written, so that the month's files are replaced
    return _stored(spark, f"{folder}/summary", SUMMARY).where("sale_count > 0").select(*CELL, *FIGURES)


def _learned(sale_records: DataFrame, folder: str, batch: int) -> DataFrame:
    """Sales whose version in this batch is newer than any known one, beside the version it replaces."""
    sale = F.struct(month_label(F.col("date")).alias("sales_month"), "store_id", "product_id", F.col("quantity").cast("long").alias("quantity"),
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"))
    arrived = current_sales(sale_records).select("sale_id", "ingested_at", sale.alias("sale"))
    earlier = _stored(sale_records.sparkSession, f"{folder}/sales", SALES).where(F.col("version") < batch)
    known = current_sales(earlier.select("sale_id", "ingested_at", "sale")).withColumnsRenamed({"ingested_at": "known_at", "sale": "before"})
    newer = arrived.join(known, "sale_id", "left").where("known_at is null or ingested_at > known_at")
    return newer.select("sale_id", "ingested_at", "sale", "before")


def _changed_months(learned: DataFrame, summary: DataFrame) -> DataFrame:
    """All rows of the months in which a figure changes; ``change`` is null for those that stay."""
    signed = learned.select(F.explode(F.array(F.struct("sale", F.lit(1).alias("sign")), F.struct(F.col("before").alias("sale"), F.lit(-1).alias("sign")))).alias("s")).where("s.sale is not null")
    moves = signed.select("s.sale.*", "s.sign").groupBy(*CELL).agg(
        F.sum("sign").alias("more_sales"), F.sum(F.col("quantity") * F.col("sign")).alias("more_units"), F.sum(F.when(F.col("sign") > 0, F.col("revenue")).otherwise(-F.col("revenue"))).alias("more_revenue"))
    moves = moves.where("more_sales <> 0 or more_units <> 0 or more_revenue <> 0")
    # one row per month: a small table, by which Spark also skips the other months' files
    touched = summary.join(moves.select("sales_month").distinct(), "sales_month", "left_semi")
    both = touched.withColumnRenamed("revenue", "revenue_before").join(moves, CELL, "full")
    plus = lambda old, more: F.coalesce(old, F.lit(0)) + F.coalesce(more, F.lit(0))
    count = plus("sale_count", "more_sales")
    change = F.when(F.col("more_sales").isNull(), None).when(F.col("sale_count").isNull(), "added").when(count == 0, "removed").otherwise("changed")
    return both.select(*CELL, change.alias("change"), count.cast("long").alias("sale_count"), plus("units", "more_units").cast("long").alias("units"),
                       plus("revenue_before", "more_revenue").cast("decimal(38,2)").alias("revenue"), "revenue_before")


def refresh_summary(sale_records: DataFrame, folder: str, batch: int) -> DataFrame:
    """Take the sales of one batch into the summary below ``folder`` and return the rows that it changed.

    ``batch`` counts up from 0; the last one can be run again. Each sale counts once, in its
    latest version, so repeats and versions older than the known one change nothing. Only
    months with a change are written. ``change`` says added, changed or removed (with figures
    of 0), and ``revenue_before`` is null for an added row.
    """
    spark = sale_records.sparkSession
    done = current_version(spark, f"{folder}/staged-batches")
    if done is not None and batch < done:
        raise ValueError(f"batch {batch} comes before batch {done}, which the summary already holds")
    if batch != done:
        write_version(_learned(sale_records, folder, batch), f"{folder}/sales", batch)
        write_version(_changed_months(read_version(spark, f"{folder}/sales", batch), read_summary(spark, folder)), f"{folder}/staged", batch)
        write_version(spark.range(1), f"{folder}/staged-batches", batch)
    months = read_version(spark, f"{folder}/staged", batch)
    (months.select(*CELL, *FIGURES).repartitionByRange(*CELL).sortWithinPartitions(*CELL)
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sales_month").parquet(f"{folder}/summary"))
    return months.where("change is not null").select(*CELL, "change", *FIGURES, "revenue_before")
