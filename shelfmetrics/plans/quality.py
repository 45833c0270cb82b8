"""Integrity constraints, result checks and table profiles.

Constraints count violations; checks return (check_name, passed, detail). A failure
is reported as data, never raised. Every figure is one distributed aggregate; no rows
are pulled to the driver.

Scale notes. Foreign-key and grain checks first aggregate the fact by the looked-up
key (partial aggregation flattens hot products) and only then anti-join the distinct
keys against the dimension, so a key holding a third of the rows costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.sources.tables import KEYS, REQUIRED


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _check(df: DataFrame, name: str, passed: Column, detail: Column) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"),
                     F.coalesce(passed, F.lit(False)).alias("passed"), detail.alias("detail"))


# ---------------------------------------------------------------- constraints

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table as stored, repeats and nulls included."""
    return _union([df.agg(F.count("*").cast("long").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct key values held by two or more rows, per table; null keys are left out."""
    frames = []
    for name, df in tables.items():
        key = KEYS[name]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        repeated = df.where(not_null).groupBy(*key).count().where(F.col("count") > 1)
        frames.append(repeated.agg(F.count("*").cast("long").alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"))
    return _union(frames)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every required column, zero counts included (one scan per table)."""
    frames = []
    for name, df in tables.items():
        cols = REQUIRED[name]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations")) for c in cols
        ])).alias("v"))
        frames.append(stacked.select(F.lit(name).alias("table_name"), "v.column_name", "v.violations"))
    return _union(frames)


def _unknown_refs(pairs: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    per_key = pairs.groupBy(F.col(column).alias("_k")).agg(F.sum("_n").alias("_n"))
    known = dim.select(F.col(dim_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = per_key.join(known, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def foreign_key_violations(stores: DataFrame, products: DataFrame,
                           inventory_daily: DataFrame, sale_records: DataFrame) -> DataFrame:
    """Fact rows, as received, whose store or product id matches no dimension id, or is null.

    Each fact is read once and reduced to row counts per store-product pair (bounded
    by the dimensions); both key checks run on those counts.
    """
    frames = []
    for table, fact in (("inventory_daily", inventory_daily), ("sale_records", sale_records)):
        pairs = fact.groupBy("store_id", "product_id").agg(F.count("*").alias("_n"))
        for column, dim in (("store_id", stores), ("product_id", products)):
            frames.append(_unknown_refs(pairs, column, dim, column).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"))
    return _union(frames)


def sales_grain_violations(sales: DataFrame, inventory_daily: DataFrame) -> DataFrame:
    """Current sales with no snapshot on their date, store and product that has ``sold_qty > 0``."""
    keys = ["date", "store_id", "product_id"]
    per_cell = sales.groupBy(*keys).agg(F.count("*").alias("_n"))
    selling = inventory_daily.where(F.col("sold_qty") > 0).select(*keys).distinct()
    missing = per_cell.join(selling, keys, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("sale_records").alias("table_name"), F.lit("sales_grain").alias("constraint_name"), "violations")


# ---------------------------------------------------------------- checks

def check_revenue_reconciles(sales: DataFrame, growth: DataFrame) -> DataFrame:
    """Total revenue agrees, within one unit, with the summed monthly growth result."""
    raw = sales.agg(F.round(F.sum("revenue"), 2).alias("raw"))
    query = growth.agg(
        F.round(F.sum(F.col("monthly_revenue").cast("decimal(38,2)")), 2).alias("query"))
    both = raw.select("raw", query.scalar().alias("query"))
    return _check(both, "revenue_reconciles",
                  F.abs(F.coalesce(F.col("raw"), F.lit(0)) - F.coalesce(F.col("query"), F.lit(0))) < 1,
                  F.format_string("sales add up to %s, the months to %s", F.col("raw").cast("string"), F.col("query").cast("string")))


def check_top_n_row_count(top: DataFrame, n: int = 10) -> DataFrame:
    """The top-products result has exactly ``n`` rows."""
    count = top.agg(F.count("*").alias("rows"))
    return _check(count, "top_n_row_count", F.col("rows") == n,
                  F.format_string("the ranking lists %d products and should list %d", F.col("rows"), F.lit(n)))


def check_top_n_order(top: DataFrame) -> DataFrame:
    """Revenue never rises down the top-products ranking; ties pass."""
    prev = F.lag("total_revenue").over(Window.orderBy("revenue_rank", "product_id"))
    rises = top.select((F.col("total_revenue") > prev).alias("rise")).agg(
        F.count_if(F.col("rise")).alias("rises"), F.count("*").alias("rows"))
    return _check(rises, "top_n_order", F.col("rises") == 0,
                  F.format_string("rows=%d rises=%d", F.col("rows"), F.col("rises")))


def check_abc_coverage(abc: DataFrame, products: DataFrame) -> DataFrame:
    """The ABC classification has as many rows as the catalogue as received."""
    classified = abc.agg(F.count("*").alias("classified"))
    catalogue = products.agg(F.count("*").alias("catalogue"))
    both = classified.select("classified", catalogue.scalar().alias("catalogue"))
    return _check(both, "abc_coverage", F.col("classified") == F.col("catalogue"),
                  F.format_string("classified=%d products=%d", F.col("classified"), F.col("catalogue")))


def check_abc_total(abc: DataFrame) -> DataFrame:
    """The last ABC row's rounded cumulative share lies strictly within 0.5 of 100."""
    last = abc.agg(F.max_by("cumulative_revenue_pct",
                            F.struct(-F.col("total_revenue"), F.col("product_id"))).alias("last_pct"))
    return _check(last, "abc_total", F.abs(F.col("last_pct") - 100) < 0.5,
                  F.format_string("last_cumulative_pct=%s", F.coalesce(F.col("last_pct").cast("string"), F.lit("null"))))


def check_stockout_range(rates: DataFrame) -> DataFrame:
    """Every product stockout rate is non-null and within [0, 100]."""
    bad = ~F.coalesce(F.col("stockout_rate_pct").between(0, 100), F.lit(False))
    agg = rates.agg(F.count_if(bad).alias("bad"), F.min("stockout_rate_pct").alias("lo"),
                    F.max("stockout_rate_pct").alias("hi"))
    return _check(agg, "stockout_range", F.col("bad") == 0,
                  F.format_string("rates run from %s to %s percent; %d of them cannot be a share of days", F.col("lo").cast("string"),
                                  F.col("hi").cast("string"), F.col("bad")))


def check_no_negative_stock(inventory_daily: DataFrame) -> DataFrame:
    """No snapshot row, as received, has a negative closing stock."""
    agg = inventory_daily.agg(F.count_if(F.col("closing_stock") < 0).alias("neg"))
    return _check(agg, "no_negative_stock", F.col("neg") == 0, F.format_string("%d snapshots report less than nothing in stock", F.col("neg")))


def check_no_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """One check per table: no null cell in any column, nullable ones included."""
    frames = []
    for name, df in tables.items():
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
        agg = df.agg(nulls.alias("nulls"))
        frames.append(_check(agg, f"no_nulls_{name}", F.col("nulls") == 0,
                             F.format_string("%d values are absent", F.col("nulls"))))
    return _union(frames)
