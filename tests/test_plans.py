"""Plans that have to stay lean on large tables (all rows made up for the tests)."""

import datetime

import pytest

from shelfmetrics import analyses
from shelfmetrics.plans import feed, star
from shelfmetrics.sources.tables import RetailTables
from tests.builders import D, products, sales, stock


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of small tables."""
    path = str(tmp_path_factory.mktemp("tables"))
    sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 30)]).write.parquet(f"{path}/sale_records.parquet")
    stock(spark, [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1"}]).write.parquet(f"{path}/inventory_daily.parquet")
    products(spark, [("P1", "Toys")]).write.parquet(f"{path}/products.parquet")
    return path


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_only_sales_with_several_versions_reach_a_hash_table(spark, folder, capsys):
    text = plan(analyses.sale_corrections_audit(spark, folder), capsys)
    assert "Window" in text.split("HashAggregate(keys=[sale_id")[-1]  # below the aggregates


def test_a_missing_stamp_is_a_version_and_a_repeat_is_not(spark):
    at = datetime.datetime(2024, 1, 2)
    rows = [(1, 5, at), (1, 5, at), (2, 5, at), (2, 7, at + datetime.timedelta(1)), (3, 5, None), (3, 5, at), (4, 5, None), (4, 5, None)]
    found = feed.sale_corrections_audit(sales(spark, [(k, D(2024, 1, 1), "S1", "P1", 1, revenue, stamp) for k, revenue, stamp in rows]))
    assert sorted((r.sale_id, r.versions, r.revenue_change) for r in found.collect()) == [(2, 2, 2), (3, 2, 0)]


@pytest.mark.parametrize("query", [
    "check_revenue_reconciles",
    "month_over_month_growth",
    "revenue_prior_month_by_month",
    "revenue_prior_year_by_month",
    "running_total_revenue_by_day",
    "time_measures_by_calendar_attribute",
])
def test_no_hash_table_holds_every_sale(spark, folder, capsys, query):
    text = plan(getattr(analyses, query)(spark, folder), capsys)
    assert "Window" in text and "HashAggregate(keys=[sale_id" not in text


@pytest.mark.parametrize("query", [
    "supplier_delivery_performance",
    "stock_continuity_breaks",
])
def test_no_hash_table_holds_every_snapshot(spark, folder, capsys, query):
    text = plan(getattr(analyses, query)(spark, folder), capsys)
    assert "Window" in text and "HashAggregate(keys=[date" not in text


def test_the_stored_stock_fact_needs_no_hash_table_of_snapshots(spark, folder, capsys):
    t = RetailTables(spark, folder)
    tables = star.star_schema(t.products, t.products, t.inventory_daily, t.sale_records)
    text = plan(tables["fact_inventory"], capsys)
    assert "Window" in text and "HashAggregate(keys=[date" not in text
