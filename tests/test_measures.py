"""Dashboard measures at chosen grains (rows made up for the tests)."""

import os

from pyspark.sql import functions as F

from shelfmetrics.plans import measures, star
from shelfmetrics.sources.tables import RetailTables
from tests.builders import D, products, sales, stock, stores
from tests.conftest import data_root


def _model(spark, sale_rows, stock_rows=None):
    stock_rows = stock_rows or [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1"}]
    return star.star_schema(stores(spark, [("S1", "North")]), products(spark, [("P1", "A", 2)]),
                            stock(spark, stock_rows), sales(spark, sale_rows))


def test_prior_month_keeps_other_filters_and_replaces_the_date_filter(spark):
    m = _model(spark, [(1, D(2024, 1, 31), "S1", "P1", 1, 40), (2, D(2024, 2, 10), "S1", "P1", 1, 10)])
    rows = measures.evaluate_measures(m, ["total_revenue", "revenue_prior_month", "revenue_mom_pct"],
                                      ["year_month"], {"year_month": ["2024-02"], "region": ["North"]}).collect()
    assert [(r.total_revenue, r.revenue_prior_month, r.revenue_mom_pct) for r in rows] == [(10.0, 40.0, -0.75)]


def test_empty_month_after_sales_has_growth_minus_one(spark):
    m = _model(spark, [(1, D(2024, 1, 5), "S1", "P1", 1, 100), (2, D(2024, 3, 5), "S1", "P1", 1, 150)])
    rows = measures.evaluate_measures(m, ["total_revenue", "revenue_mom_pct"], ["year_month"]).orderBy("year_month")
    assert [(r.year_month, r.revenue_mom_pct) for r in rows.collect()] == \
        [("2024-01", None), ("2024-02", -1.0), ("2024-03", None)]


def test_days_of_supply_and_sell_through(spark):
    stock_rows = [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1", "closing_stock": 30} for d in range(1, 11)]
    m = _model(spark, [(1, D(2024, 1, 1), "S1", "P1", 10, 1), (2, D(2024, 1, 2), "S1", "P1", 10, 1)], stock_rows)
    r = measures.evaluate_measures(m, ["days_of_supply", "sell_through_rate_pct", "stockout_days",
                                       "stockout_rate_pct"], []).first()
    assert (r.days_of_supply, r.sell_through_rate_pct, r.stockout_days, r.stockout_rate_pct) == (3.0, 0.4, None, None)


def test_measures_agree_with_totals_on_real_tables(spark):
    t = RetailTables(spark, os.path.join(data_root(), "sf0.01"))
    model = star.star_schema(t.stores, t.products, t.inventory_daily, t.sale_records)
    by_store = measures.evaluate_measures(model, ["total_revenue", "total_tracked_days"], ["store_id"])
    total = by_store.agg(F.sum("total_revenue"), F.sum("total_tracked_days")).first()
    fact = model["fact_sales"].agg(F.sum("revenue").cast("double")).first()[0]
    assert abs(total[0] - fact) < 1e-6
    assert total[1] == model["fact_inventory"].count()


def test_time_measures_agree_with_and_without_a_date_filter_that_keeps_everything(spark):
    # Without a date filter the prior periods come from the grouped sales themselves; a
    # filter on every year takes the separate lookup path. Both must give the same rows.
    t = RetailTables(spark, os.path.join(data_root(), "sf0.01"))
    model = star.star_schema(t.stores, t.products, t.inventory_daily, t.sale_records)
    years = [r[0] for r in model["dim_date"].select("year").distinct().collect()]
    names = ["total_revenue", "revenue_prior_month", "revenue_prior_year", "revenue_mom_pct",
             "running_total_revenue", "avg_closing_stock"]
    for by in (["year_month", "region"], ["date", "category"]):
        plain = measures.evaluate_measures(model, names, by)
        lookup = measures.evaluate_measures(model, names, by, {"year": years})
        assert plain.count() == lookup.count()
        assert plain.exceptAll(lookup).count() == 0


TIME = ["total_revenue", "revenue_prior_month", "revenue_prior_year", "running_total_revenue"]


def _two_years(spark):
    days = [(D(2023, 2, 28), 5), (D(2023, 12, 5), 7), (D(2024, 1, 5), 10), (D(2024, 2, 29), 20), (D(2024, 3, 5), 40), (D(2024, 12, 5), 80)]
    return _model(spark, [(i, day, "S1", "P1", 1, revenue) for i, (day, revenue) in enumerate(days)])


def test_only_selected_months_are_returned(spark):
    rows = measures.evaluate_measures(_two_years(spark), TIME[:3], ["year_month"], {"year_month": ["2024-02"]}).collect()
    assert [tuple(r) for r in rows] == [("2024-02", 20.0, 10.0, 5.0)]


def test_a_year_beside_the_month_changes_nothing(spark):
    model = _two_years(spark)
    both = {r.year_month: tuple(r)[2:] for r in measures.evaluate_measures(model, TIME, ["year", "year_month"]).collect()}
    alone = {r.year_month: tuple(r)[1:] for r in measures.evaluate_measures(model, TIME, ["year_month"]).collect()}
    assert both == alone
    assert both["2024-12"] == (80.0, None, 7.0, 162.0)


def test_time_measures_by_quarter_by_year_and_in_total(spark):
    model = _two_years(spark)
    years = {r.year: tuple(r)[1:] for r in measures.evaluate_measures(model, TIME, ["year"]).collect()}
    # January 2024 follows December 2023; the year before has only what lies a year back
    assert years[2024] == (150.0, 77.0, 12.0, 162.0)
    quarters = {tuple(r)[:2]: tuple(r)[2:] for r in measures.evaluate_measures(model, TIME, ["year", "quarter"]).collect()}
    assert [v for k, v in quarters.items() if k[0] == 2024 and v[0] == 70.0] == [(70.0, 37.0, 5.0, 82.0)]
    assert measures.evaluate_measures(model, TIME, []).first().running_total_revenue == 162.0


def test_part_of_a_month_is_compared_with_the_same_part(spark):
    days = [(D(2024, 1, 5), 10), (D(2024, 1, 20), 100), (D(2024, 1, 31), 1000), (D(2024, 2, 5), 7), (D(2024, 2, 29), 3)]
    model = _model(spark, [(i, day, "S1", "P1", 1, revenue) for i, (day, revenue) in enumerate(days)])
    part = {"date": [D(2024, 2, d) for d in range(1, 11)]}
    whole = {"date": [D(2024, 2, d) for d in range(1, 30)]}
    for by in ([], ["year_month"], ["year", "quarter"], ["year_month", "store_id"]):
        assert tuple(measures.evaluate_measures(model, TIME[:2], by, part).first())[len(by):] == (7.0, 10.0)
        assert tuple(measures.evaluate_measures(model, TIME[:2], by, whole).first())[len(by):] == (10.0, 1110.0)


def test_time_measures_by_weekday_weekend_and_date_key(spark):
    # 2024-03-31 is a Sunday, 30 March a Saturday; both go back to 29 February, which counts once
    days = [(D(2023, 3, 31), 5), (D(2024, 2, 29), 10), (D(2024, 3, 30), 20), (D(2024, 3, 31), 40), (D(2024, 4, 1), 80)]
    model = _model(spark, [(i, day, "S1", "P1", 1, revenue) for i, (day, revenue) in enumerate(days)])
    chosen = {"date": [D(2024, 3, 30), D(2024, 3, 31), D(2024, 4, 1)]}
    by = lambda c: {r[0]: tuple(r)[1:] for r in measures.evaluate_measures(model, TIME, [c], chosen).collect()}
    assert by("is_weekend") == {True: (60.0, 10.0, 5.0, 60.0), False: (80.0, None, None, 140.0)}
    assert by("day_of_week") == {"Saturday": (20.0, 10.0, None, 20.0), "Sunday": (40.0, 10.0, 5.0, 60.0), "Monday": (80.0, None, None, 140.0)}
    assert by("date_key")[20240331] == (40.0, 10.0, 5.0, 60.0)
