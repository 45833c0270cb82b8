"""The standard result set of ten analyses and its validation report.

``analysis_results`` runs the ten named analyses; ``validation_report`` runs the eleven
checks and tallies them. Both return lazy DataFrames; writers live in
``sources.storage``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.plans import inventory as inv
from shelfmetrics.plans import quality as qa
from shelfmetrics.plans import sales as sal

ANALYSES = [
    "monthly_revenue_by_category", "top_10_products_by_revenue", "store_ranking_by_region",
    "monthly_revenue_running_total", "seven_day_moving_avg_demand", "month_over_month_growth",
    "stockout_rate_by_product", "days_since_last_restock", "inventory_turnover_by_store",
    "abc_product_classification",
]

CHECK_ORDER = [
    "revenue_reconciles", "top_n_row_count", "top_n_order", "abc_coverage", "abc_total",
    "stockout_range", "no_negative_stock", "no_nulls_stores", "no_nulls_products",
    "no_nulls_sale_records", "no_nulls_inventory_daily",
]


def analysis_results(sales: DataFrame, inventory: DataFrame, stores: DataFrame,
                     products: DataFrame) -> dict[str, DataFrame]:
    """The ten named analyses over current sales and distinct snapshots."""
    return {
        "monthly_revenue_by_category": sal.monthly_revenue_by_category(sales, products),
        "top_10_products_by_revenue": sal.top_10_products_by_revenue(sales, products),
        "store_ranking_by_region": sal.store_ranking_by_region(sales, stores),
        "monthly_revenue_running_total": sal.monthly_revenue_running_total(sales),
        "seven_day_moving_avg_demand": inv.seven_day_moving_avg_demand(inventory),
        "month_over_month_growth": sal.month_over_month_growth(sales),
        "stockout_rate_by_product": inv.stockout_rate_by_product(inventory, products),
        "days_since_last_restock": inv.days_since_last_restock(inventory),
        "inventory_turnover_by_store": inv.inventory_turnover_by_store(sales, inventory, products),
        "abc_product_classification": sal.abc_product_classification(sales, products),
    }


def row_counts(results: dict[str, DataFrame]) -> DataFrame:
    """One row per analysis: its name and the number of rows of its result."""
    counts = [df.agg(F.count("*").cast("long").alias("row_count")).select(F.lit(name).alias("analysis_name"), "row_count")
              for name, df in results.items()]
    return reduce(DataFrame.unionByName, counts)


def validation_checks(results: dict[str, DataFrame], sales: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """The eleven checks of finished results, one row each: (check_name, passed, detail)."""
    top, abc = results["top_10_products_by_revenue"], results["abc_product_classification"]
    frames = [
        qa.check_revenue_reconciles(sales, results["month_over_month_growth"]),
        qa.check_top_n_row_count(top),
        qa.check_top_n_order(top),
        qa.check_abc_coverage(abc, raw["products"]),
        qa.check_abc_total(abc),
        qa.check_stockout_range(results["stockout_rate_by_product"]),
        qa.check_no_negative_stock(raw["inventory_daily"]),
        qa.check_no_nulls({n: raw[n] for n in ("stores", "products", "sale_records", "inventory_daily")}),
    ]
    return reduce(DataFrame.unionByName, frames)


def run_summary(results: dict[str, DataFrame], report: DataFrame) -> DataFrame:
    """One row per analysis with its row count, and one per check with its outcome."""
    analyses = row_counts(results).select(F.lit("analysis").alias("kind"), F.col("analysis_name").alias("name"), "row_count", F.lit(None).cast("boolean").alias("passed"))
    return analyses.unionByName(report.select(F.lit("check").alias("kind"), F.col("check_name").alias("name"), F.lit(None).cast("long").alias("row_count"), "passed"))


def validation_report(results: dict[str, DataFrame], sales: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """The checks with PASS or FAIL and the pass tally on every row, in the standard order.

    The tally is a window over the eleven check rows, so each check runs once.
    """
    checks = validation_checks(results, sales, raw)
    every_check = Window.partitionBy()
    order = F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), F.col("check_name"))
    return checks.select(
        "check_name", "passed", F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("status"),
        "detail", F.count_if("passed").over(every_check).cast("long").alias("pass_count"),
        F.count("*").over(every_check).cast("long").alias("check_count"),
        order.alias("_o")) \
        .orderBy("_o").drop("_o")
