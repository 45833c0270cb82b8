"""Calendar spines: one row per day of a range, built on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_days(start: Column, end: Column, name: str = "date") -> Column:
    """Generator of every date from ``start`` to ``end`` inclusive (nothing if start > end)."""
    days = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day")))
    return F.explode(days).alias(name)


def day_range(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "date") -> DataFrame:
    """One row per day between the ``start`` and ``end`` of a one-row ``bounds`` table."""
    return bounds.where(F.col(start).isNotNull()).select(explode_days(F.col(start), F.col(end), name))


def data_date_bounds(*frames: DataFrame, column: str = "date") -> DataFrame:
    """One row with the earliest and latest ``column`` over all frames (partial aggregates)."""
    parts = [f.agg(F.min(column).alias("start"), F.max(column).alias("end")) for f in frames]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.agg(F.min("start").alias("start"), F.max("end").alias("end"))


def fill_missing_days(daily: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``daily`` (keys, date, values) with a row of zeros for each day missing inside a group's span.

    Each row makes the days up to the group's next date, so ``daily`` is computed once.
    """
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    rows = daily.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("date")))
    days = rows.select("*", explode_days(F.col("date"), F.col("_until"), "_day"))
    kept = [F.coalesce(F.when(F.col("_day") == F.col("date"), F.col(v)), F.lit(0)).alias(v) for v in values]
    return days.select(*keys, F.col("_day").alias("date"), *kept)
