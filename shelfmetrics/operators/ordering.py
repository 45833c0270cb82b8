"""Ordered operators that stay distributed: top-k per group and global running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.session import job_folder


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Spark plans a partial per-group limit before the shuffle (``WindowGroupLimit``), so
    a hot group sends at most ``k`` rows per map task, never the whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_by_larger(df: DataFrame, group: list[str], value: str, rank_col: str) -> DataFrame:
    """``1 +`` the number of rows in the group with a strictly larger ``value``; ties share."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("long"))


def global_running_total(df: DataFrame, amount: str, order: list[Column], out_col: str,
                         total_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Running sum of the integer column ``amount`` over the whole table in ``order``.

    A plain ``Window.orderBy`` without a partition key moves every row into one task.
    Instead the rows are range-partitioned on the full ordering (ties are split by the
    later sort keys, so a hot value cannot swamp one range), each row is tagged with
    its range number, and the tagged rows are written once to a fresh folder under the
    shared checkpoint folder, which pins the ranges and cuts the lineage. Range totals
    (one row per range, a table bounded by the range count) give each range its
    offset by a small window, broadcast back; a window partitioned by range then adds
    the running sum inside each range. The running sum includes the row itself; with
    ``total_col`` each row also carries the grand total, a scalar subquery over the
    range totals.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = job_folder(spark, "ordered")
    df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()) \
        .write.mode("overwrite").parquet(folder)
    ranged = spark.read.parquet(folder)
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.join(F.broadcast(offsets), "_range").withColumn(
        out_col, (F.col("_offset") + F.sum(amount).over(within)).cast("long"))
    if total_col:
        grand = totals.agg(F.coalesce(F.sum("_range_total"), F.lit(0)).cast("long")).scalar()
        running = running.withColumn(total_col, grand)
    return running.drop("_range", "_offset")
