"""Runnable analyses: each function reads the raw tables of one folder and returns the result.

These are the entry points a scheduler or notebook calls: ``fn(spark, folder)`` reads
``stores``, ``products``, ``inventory_daily``, ``sale_records`` and ``sale_uploads``
from ``folder`` (one Parquet table each), reduces the feeds to current rows and runs
the named analysis lazily. Nothing is collected; the caller decides where the result
goes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.operators.versions import current_sales, distinct_snapshots
from shelfmetrics.plans import approx as apx
from shelfmetrics.plans import feed
from shelfmetrics.plans import inventory as inv
from shelfmetrics.plans import quality as qa
from shelfmetrics.plans import sales as sal
from shelfmetrics.plans import measures, models, replenishment, reports, star
from shelfmetrics.plans import trends as trd
from shelfmetrics.session import job_folder
from shelfmetrics.sources import monthly_summary, storage
from shelfmetrics.sources import uploads as storage_uploads
from shelfmetrics.sources.tables import RetailTables, table_stream_path
from shelfmetrics.streaming import sales as stream_sales
from shelfmetrics.streaming import stock as stream_stock


def _t(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables(spark, folder)


def _sales(t: RetailTables) -> DataFrame:
    return current_sales(t.sale_records)


def _stock(t: RetailTables) -> DataFrame:
    return distinct_snapshots(t.inventory_daily)


def _raw(t: RetailTables, names=("stores", "products", "inventory_daily", "sale_records")) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in names}


# ------------------------------------------------------------- sales analyses

def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.monthly_revenue_by_category(_sales(t), t.products)


def top_10_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.top_10_products_by_revenue(_sales(t), t.products)


def store_ranking_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.store_ranking_by_region(_sales(t), t.stores)


def monthly_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return sal.monthly_revenue_running_total(_sales(_t(spark, folder)))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sal.month_over_month_growth(_sales(_t(spark, folder)))


def abc_product_classification(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.abc_product_classification(_sales(t), t.products)


def abc_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.abc_class_summary(_sales(t), t.products)


def category_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.category_revenue_ranking(_sales(t), t.products)


def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return sal.top_performers(_sales(t), t.products, t.stores)


# ------------------------------------------------------------- stock analyses

def seven_day_moving_avg_demand(spark: SparkSession, folder: str) -> DataFrame:
    return inv.seven_day_moving_avg_demand(_stock(_t(spark, folder)))


def stockout_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.stockout_rate_by_product(_stock(t), t.products)


def stockout_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.stockout_rate_by_category(_stock(t), t.products)


def stockout_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.stockout_overview(_stock(t), t.products)


def days_since_last_restock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.days_since_last_restock(_stock(_t(spark, folder)))


def inventory_turnover_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.inventory_turnover_by_store(_sales(t), _stock(t), t.products)


# ------------------------------------------------------------- constraints and checks

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.table_row_counts(_raw(t, ("stores", "products", "inventory_daily", "sale_records", "sale_uploads")))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return qa.primary_key_violations(_raw(_t(spark, folder)))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return qa.not_null_violations(_raw(_t(spark, folder)))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.foreign_key_violations(t.stores, t.products, t.inventory_daily, t.sale_records)


def sales_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.sales_grain_violations(_sales(t), t.inventory_daily)


def check_revenue_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    daily = _sales(_t(spark, folder)).groupBy("date").agg(F.sum("revenue").alias("revenue"))  # both sides share one read of the sales
    return qa.check_revenue_reconciles(daily, sal.month_over_month_growth(daily))


def check_top_n_row_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.check_top_n_row_count(sal.top_10_products_by_revenue(_sales(t), t.products))


def check_top_n_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.check_top_n_order(sal.top_10_products_by_revenue(_sales(t), t.products))


def check_abc_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.check_abc_coverage(sal.abc_product_classification(_sales(t), t.products), t.products)


def check_abc_total(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.check_abc_total(sal.abc_product_classification(_sales(t), t.products))


def check_stockout_range(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return qa.check_stockout_range(inv.stockout_rate_by_product(_stock(t), t.products))


def check_no_negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_no_negative_stock(_t(spark, folder).inventory_daily)


def check_no_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_no_nulls(_raw(_t(spark, folder)))


# ------------------------------------------------------------- trends and profiles

def sales_measures_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.sales_measures_by_store_month(_sales(t), t.products)


def gross_margin_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.gross_margin_by_category_month(_sales(t), t.products)


def category_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.category_share_by_region(_sales(t), t.stores, t.products)


def revenue_rollup_region_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.revenue_rollup_region_category(_sales(t), t.stores, t.products)


def revenue_yoy_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.revenue_yoy_by_category(_sales(t), t.products)


def monthly_seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.monthly_seasonality_index(_sales(t), t.products)


def discount_lift_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.discount_lift_by_category(_sales(t), t.products)


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.discount_depth_by_category(_sales(t), t.products)


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return trd.top_products_per_store(_sales(_t(spark, folder)))


def rolling_28_day_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trd.rolling_28_day_store_revenue(_sales(_t(spark, folder)))


def weekday_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.weekday_demand_profile(_sales(t), t.products)


def daily_demand_grid(spark: SparkSession, folder: str) -> DataFrame:
    return trd.daily_demand_grid(_sales(_t(spark, folder)))


def new_store_ramp(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.new_store_ramp(_sales(t), t.stores)


def sales_per_sqft_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.sales_per_sqft_by_store(_sales(t), t.stores)


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return trd.daily_revenue_anomalies(_sales(_t(spark, folder)))


def running_total_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.running_total_revenue_by_day(_sales(t), t.inventory_daily, t.sale_records)


def revenue_prior_month_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.revenue_prior_month_by_month(_sales(t), t.inventory_daily, t.sale_records)


def revenue_prior_year_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return trd.revenue_prior_year_by_month(_sales(t), t.inventory_daily, t.sale_records)


# ------------------------------------------------------------- stock detail

def stock_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stock_continuity_breaks(_stock(_t(spark, folder)))


def inventory_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_calendar_gaps(_t(spark, folder).inventory_daily)


def reorder_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.reorder_recommendations(_stock(t), t.products)


def reorder_flags(spark: SparkSession, folder: str) -> DataFrame:
    return inv.reorder_flags(_t(spark, folder).inventory_daily)


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    return replenishment.stock_transfer_plan(_t(spark, folder).inventory_daily)


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transfers between stores, the plan and its supplier orders, and return the plan."""
    t, out = _t(spark, folder), job_folder(spark, "replenishment")
    replenishment.stock_transfer_plan(t.inventory_daily).write.parquet(f"{out}/transfers")
    replenishment.replenishment_plan(t.inventory_daily, t.products, spark.read.parquet(f"{out}/transfers")).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    plan.where("order_units > 0").drop("need_units", "transfer_units").write.parquet(f"{out}/supplier-orders")
    return plan


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replenishment.stock_ageing(_stock(t), t.products)


def assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replenishment.assortment_gaps(_stock(t), _sales(t), t.products)


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replenishment.supplier_delivery_performance(_stock(t), t.products)


def reorder_point_review(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return replenishment.reorder_point_review(_stock(t), t.products)


def forecast_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return inv.forecast_method_comparison(_stock(_t(spark, folder)))


def revenue_restatements_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return feed.revenue_restatements_by_month(_t(spark, folder).sale_records)


def time_measures_by_calendar_attribute(spark: SparkSession, folder: str, start: str = "2025-01-15", end: str = "2025-05-15") -> DataFrame:
    """Revenue of a period by weekday, weekend and date, beside the prior month and year."""
    return measures.revenue_by_calendar_attribute(_sales(_t(spark, folder)), start, end)


def days_of_supply_latest(spark: SparkSession, folder: str) -> DataFrame:
    return inv.days_of_supply_latest(_stock(_t(spark, folder)))


def lost_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return inv.lost_sales_estimate(_stock(_t(spark, folder)))


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.dead_stock(_stock(t), _sales(t), t.products)


def stockout_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stockout_streaks(_stock(_t(spark, folder)))


def restock_intervals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.restock_intervals(_stock(t), t.products)


def exponential_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return inv.exponential_smoothing_forecast(_stock(_t(spark, folder)))


def inventory_measures_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.inventory_measures_by_product_month(_stock(t), t.products)


def turnover_measures_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return inv.turnover_measures_by_store(_sales(t), _stock(t), t.products)


# ------------------------------------------------------------- feed audits

def late_sale_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_sale_arrivals(_t(spark, folder).sale_records)


def sale_corrections_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.sale_corrections_audit(_t(spark, folder).sale_records)


def sold_qty_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return feed.sold_qty_reconciliation(_sales(t), _stock(t))


# ------------------------------------------------------------- approximate figures

def approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_distinct_products_per_store(_t(spark, folder).sale_records)


def approx_sale_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return apx.approx_sale_value_quantiles(_sales(t), t.products)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_top_products(_t(spark, folder).sale_records)


def sampled_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return apx.sampled_revenue_estimate(_sales(t), t.stores)


# ------------------------------------------------------------- star schema, loads and exports

def dim_date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return star.dim_date_calendar(t.inventory_daily, t.sale_records)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return star.build_star_schema(t.stores, t.products, t.inventory_daily, t.sale_records,
                                  job_folder(spark, "star"))


def load_retail_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    raw = {"stores": t.stores, "products": t.products, "inventory_daily": t.inventory_daily,
           "sales": t.sale_records}
    return storage.load_retail_tables(raw, job_folder(spark, "retail-tables"))


def conform_sale_uploads(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "uploads")
    storage_uploads.write_conformed_uploads(storage_uploads.conform_sale_uploads(_t(spark, folder).sale_uploads), out)
    return spark.read.parquet(f"{out}/all").select(*storage_uploads.CONFORMED_COLUMNS)


def merge_sale_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = job_folder(spark, "sales-merge")
    storage_uploads.write_conformed_uploads(storage_uploads.conform_sale_uploads(t.sale_uploads), f"{out}/uploads")
    accepted = spark.read.parquet(f"{out}/uploads/accepted")
    merged = storage.upsert_sales_table(storage.feed_candidates(t.sale_records), accepted, f"{out}/sales")
    return merged.select(*storage.MERGED_COLUMNS)


def daily_inventory_append(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    path = f"{job_folder(spark, 'inventory-by-date')}/inventory_daily"
    storage.load_inventory_dates(t.inventory_daily, path)
    first_last = t.inventory_daily.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    for day in (first_last["a"], first_last["b"]):
        if day is not None:
            storage.load_inventory_dates(t.inventory_daily, path, [day])
    return storage.read_inventory_table(spark, path)


def refresh_monthly_sales_summary(spark: SparkSession, folder: str, known_until: str = "2025-07-01") -> DataFrame:
    """Store the monthly summary as known at midnight UTC of a day, refresh it with all later rows, and return what changed."""
    records, out = _t(spark, folder).sale_records, job_folder(spark, "monthly-summary")
    cutoff = F.lit(datetime.fromisoformat(known_until).replace(tzinfo=timezone.utc))
    monthly_summary.refresh_summary(records.where(F.col("ingested_at") < cutoff), out, 0)
    return monthly_summary.refresh_summary(records.where(F.col("ingested_at") >= cutoff), out, 1)


def export_analysis_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten standard analyses as headed CSV files, and the row count of each."""
    exported = _exported(_t(spark, folder), job_folder(spark, "analysis-results"))
    return reports.row_counts(exported)


def _exported(t: RetailTables, out: str) -> dict[str, DataFrame]:
    """Reduce each fact to its current rows once, export the analyses of those, and read the files back."""
    facts = {"sales": _sales(t), "stock": _stock(t)}
    for name, df in facts.items():
        df.write.parquet(f"{out}/_facts/{name}")
    current = {name: t.spark.read.parquet(f"{out}/_facts/{name}") for name in facts}
    return storage.export_csv(reports.analysis_results(current["sales"], current["stock"], t.stores, t.products), out)


def run_all_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Run and export the ten standard analyses once, and judge those same results."""
    t, out = _t(spark, folder), job_folder(spark, "all-analyses")
    exported = _exported(t, out)
    report = reports.validation_report(exported, spark.read.parquet(f"{out}/_facts/sales"), _raw(t))
    report.write.parquet(f"{out}/_report")
    return reports.run_summary(exported, spark.read.parquet(f"{out}/_report"))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven checks over the exported results and the source tables, with the tally."""
    t, out = _t(spark, folder), job_folder(spark, "validation-report")
    exported = _exported(t, out)
    reports.validation_report(exported, spark.read.parquet(f"{out}/_facts/sales"), _raw(t)).write.parquet(f"{out}/_report")
    return spark.read.parquet(f"{out}/_report").orderBy(
        F.array_position(F.array(*[F.lit(c) for c in reports.CHECK_ORDER]), F.col("check_name")))


# ------------------------------------------------------------- dashboard measures

DASHBOARD_GRAIN = ["year_month", "region", "category"]


def evaluate_dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    """All twenty dashboard measures by month, store region and product category."""
    t = _t(spark, folder)
    model = star.star_schema(t.stores, t.products, t.inventory_daily, t.sale_records)
    return measures.evaluate_measures(model, measures.ALL_MEASURES, DASHBOARD_GRAIN)


# ------------------------------------------------------------- models

def demand_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.demand_forecast_model(_stock(t), t.products)


def stockout_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.stockout_risk_classifier(_stock(t), t.products)


def store_clustering(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.store_clustering(_sales(t), t.stores, t.products)


def product_demand_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.product_demand_segments(_stock(t), t.products)


# ------------------------------------------------------------- streams

def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_sales_ingest(spark, table_stream_path(folder, "sale_records"), job_folder(spark, "sales-stream"))


def stream_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_daily_store_revenue(spark, table_stream_path(folder, "sale_records"),
                                                   job_folder(spark, "daily-revenue-stream"))


def stream_daily_revenue_with_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_daily_revenue_with_cutoff(spark, table_stream_path(folder, "sale_records"),
                                                         job_folder(spark, "cutoff-stream"))


def stream_reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stock.stream_reorder_alerts(spark, table_stream_path(folder, "inventory_daily"),
                                              job_folder(spark, "reorder-alert-stream"))
