"""Calendar attributes of a date column, independent of session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import date_key, month_label

# Full English month and weekday names, in calendar order (January first; Sunday first,
# matching Spark's dayofweek numbering 1 = Sunday ... 7 = Saturday).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def month_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))


def day_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DAY_NAMES]), F.dayofweek(d))


def calendar_columns(d: Column) -> list[Column]:
    """The nine calendar columns of the date dimension, in their standard order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        month_label(d).alias("year_month"),
        day_name(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]
