"""The star schema: a gap-free calendar, store and product dimensions, two facts.

Facts carry ``date_key`` (``yyyyMMdd``) and are written partitioned by month, so a
date filter prunes whole folders; within a month, files are sorted by store and
product so Parquet min/max statistics skip row groups on key lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.functions.calendar import calendar_columns
from shelfmetrics.functions.columns import date_key, month_label
from shelfmetrics.operators.calendar import data_date_bounds, explode_days
from shelfmetrics.operators.versions import current_sales, distinct_snapshots

STAR_TABLES = ["dim_date", "dim_store", "dim_product", "fact_sales", "fact_inventory"]


def dim_date_calendar(inventory_daily: DataFrame, sale_records: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest date of either fact, with calendar parts."""
    bounds = data_date_bounds(inventory_daily.select("date"), sale_records.select("date"))
    days = bounds.select(explode_days(F.col("start"), F.col("end"), "date"))
    return days.select(*calendar_columns(F.col("date")))


def star_schema(stores: DataFrame, products: DataFrame, inventory_daily: DataFrame,
                sale_records: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as DataFrames: repeats collapsed, current sales, date keys added."""
    return {
        "dim_date": dim_date_calendar(inventory_daily, sale_records),
        "dim_store": stores.dropDuplicates(),
        "dim_product": products.dropDuplicates(),
        "fact_sales": current_sales(sale_records).withColumn("date_key", date_key(F.col("date"))),
        "fact_inventory": distinct_snapshots(inventory_daily).withColumn("date_key", date_key(F.col("date"))),
    }


def write_star_schema(tables: dict[str, DataFrame], out: str) -> None:
    """Write the star tables under ``out``; facts partitioned by ``year_month``, replacing earlier output."""
    for name, df in tables.items():
        writer = df
        if name.startswith("fact_"):
            writer = (df.withColumn("year_month", month_label(F.col("date")))
                        .repartitionByRange("year_month", "store_id", "product_id")
                        .sortWithinPartitions("year_month", "store_id", "product_id", "date"))
            writer.write.mode("overwrite").partitionBy("year_month").parquet(f"{out}/{name}")
        else:
            writer.write.mode("overwrite").parquet(f"{out}/{name}")


def read_star_schema(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Read the star tables written by ``write_star_schema`` (facts without the folder column)."""
    tables = {}
    for name in STAR_TABLES:
        df = spark.read.parquet(f"{out}/{name}")
        tables[name] = df.drop("year_month") if name.startswith("fact_") else df
    return tables


def build_star_schema(stores: DataFrame, products: DataFrame, inventory_daily: DataFrame,
                      sale_records: DataFrame, out: str) -> DataFrame:
    """Write the star schema to ``out`` and return each written table's row count."""
    spark = stores.sparkSession
    write_star_schema(star_schema(stores, products, inventory_daily, sale_records), out)
    written = read_star_schema(spark, out)
    counts = [written[n].agg(F.count("*").cast("long").alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in STAR_TABLES]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
