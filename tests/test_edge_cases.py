"""Edge cases of the analyses on small hand-built tables (all rows made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from shelfmetrics.operators.versions import current_sales, distinct_snapshots
from shelfmetrics.plans import inventory as inv
from shelfmetrics.plans import sales as sal
from shelfmetrics.plans import trends as trd
from tests.builders import D, products, sales, stock, stores


def test_mean_price_is_a_mean_of_ratios_and_skips_voided_sales(spark):
    s = sales(spark, [(1, D(2024, 1, 5), "S1", "P1", 1, 10), (2, D(2024, 1, 6), "S1", "P1", 3, 60),
                      (3, D(2024, 1, 7), "S1", "P1", 0, 5)])
    row = sal.monthly_revenue_by_category(s, products(spark, [("P1", "Toys")])).first()
    assert (row.units_sold, row.total_revenue, row.avg_selling_price) == (4, 75.0, 15.0)


def test_top_n_cuts_by_row_and_breaks_ties_by_id(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 50), (2, D(2024, 1, 1), "S1", "P3", 1, 30),
                      (3, D(2024, 1, 1), "S1", "P2", 1, 30), (4, D(2024, 1, 1), "S1", "P4", 1, 10)])
    p = products(spark, [("P1", "A"), ("P2", "A"), ("P3", "A"), ("P4", "A")])
    rows = sal.top_10_products_by_revenue(s, p, n=2).collect()
    assert [(r.product_id, r.revenue_rank) for r in rows] == [("P1", 1), ("P2", 2)]


def test_store_ranks_share_ties(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 50), (2, D(2024, 1, 1), "S2", "P1", 1, 50),
                      (3, D(2024, 1, 1), "S3", "P1", 1, 10)])
    st = stores(spark, [("S1", "North"), ("S2", "North"), ("S3", "North"), ("S1", "North")])
    rows = sal.store_ranking_by_region(s, st).collect()
    assert [r.rank_in_region for r in rows] == [1, 1, 3]


def test_running_total_crosses_year_end(spark):
    s = sales(spark, [(1, D(2023, 12, 5), "S1", "P1", 1, 10), (2, D(2024, 1, 5), "S1", "P1", 1, 5)])
    rows = sal.monthly_revenue_running_total(s).collect()
    assert [r.running_total_revenue for r in rows] == [10.0, 15.0]


def test_moving_average_counts_rows_not_days(spark):
    rows = [{"date": D(2024, 1, 1) + datetime.timedelta(days=2 * i), "store_id": "S1", "product_id": "P1",
             "sold_qty": i + 1} for i in range(8)]
    out = inv.seven_day_moving_avg_demand(stock(spark, rows)).collect()
    assert [r.moving_avg_7d for r in out] == [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]


def test_growth_uses_previous_month_with_sales(spark):
    s = sales(spark, [(1, D(2024, 1, 5), "S1", "P1", 1, 100), (2, D(2024, 3, 5), "S1", "P1", 1, 150),
                      (3, D(2024, 4, 5), "S1", "P1", 1, 0), (4, D(2024, 5, 5), "S1", "P1", 1, 20)])
    rows = sal.month_over_month_growth(s).collect()
    assert [r.mom_growth_pct for r in rows] == [None, 50.0, -100.0, None]


def test_category_rate_is_unweighted_mean_of_rounded_rates(spark):
    rows = [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1", "stockout_flag": int(d == 1)}
            for d in (1, 2, 3)] + [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P2"}]
    p = products(spark, [("P1", "Toys"), ("P2", "Toys")])
    rates = {r.product_id: r.stockout_rate_pct for r in inv.stockout_rate_by_product(stock(spark, rows), p).collect()}
    assert rates == {"P1": 33.33, "P2": 0.0}
    assert inv.stockout_rate_by_category(stock(spark, rows), p).first().stockout_rate_pct == 16.665


def test_restock_recency_drops_days_before_first_delivery(spark):
    received = [0, 5, 0, 0, 2]
    rows = [{"date": D(2024, 1, 1 + i), "store_id": "S1", "product_id": "P1", "received_qty": q}
            for i, q in enumerate(received)]
    out = inv.days_since_last_restock(stock(spark, rows)).collect()
    assert [r.days_since_restock for r in out] == [0, 1, 2, 0]


def test_turnover_divides_by_mean_product_day_value(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 20, 100)])
    rows = [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 10},
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P2", "closing_stock": 30}]
    p = products(spark, [("P1", "A", 2), ("P2", "A", 2)])
    r = inv.inventory_turnover_by_store(s, stock(spark, rows), p).first()
    assert (r.total_cogs, r.avg_inventory_value, r.inventory_turnover_ratio) == (40.0, 40.0, 1.0)


def test_abc_classes_include_the_crossing_product(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 80), (2, D(2024, 1, 1), "S1", "P2", 1, 15),
                      (3, D(2024, 1, 1), "S1", "P3", 1, 5)])
    p = products(spark, [("P1", "A"), ("P2", "A"), ("P3", "A")])
    assert [r.abc_class for r in sal.abc_product_classification(s, p).collect()] == ["A", "B", "C"]


def test_abc_tie_goes_to_lower_id_and_zero_total_is_class_c(spark):
    p = products(spark, [("P1", "A"), ("P2", "A")])
    tie = sales(spark, [(1, D(2024, 1, 1), "S1", "P2", 1, 50), (2, D(2024, 1, 1), "S1", "P1", 1, 50)])
    assert [(r.product_id, r.abc_class) for r in sal.abc_product_classification(tie, p).collect()] == \
        [("P1", "A"), ("P2", "C")]
    zero = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 0)])
    r = sal.abc_product_classification(zero, p).first()
    assert (r.cumulative_revenue_pct, r.abc_class) == (None, "C")


def test_abc_running_share_is_exact_across_many_ranges(spark):
    rows = [(i, D(2024, 1, 1), "S1", f"P{i:03d}", 1, (i % 7) + 1) for i in range(300)]
    p = products(spark, [(f"P{i:03d}", "A") for i in range(300)])
    got = [(r.product_id, r.cumulative_revenue_pct) for r in
           sal.abc_product_classification(sales(spark, rows), p).collect()]
    ordered = sorted(((r[5], r[3]) for r in rows), key=lambda x: (-x[0], x[1]))
    total, run, want = sum(v for v, _ in ordered), 0, []
    for v, pid in ordered:
        run += v
        want.append((pid, int((run * 20000 + total) // (2 * total)) / 100))
    assert got == want


def test_current_sales_keep_latest_version(spark):
    t = datetime.datetime
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 10, t(2024, 1, 1, 20)),
                      (1, D(2024, 1, 1), "S1", "P1", 1, 10, t(2024, 1, 1, 20)),
                      (1, D(2024, 1, 1), "S1", "P1", 2, 20, t(2024, 1, 3, 8)),
                      (2, D(2024, 1, 1), "S1", "P1", 1, 7, t(2024, 1, 1, 21))])
    got = sorted((r.sale_id, r.quantity) for r in current_sales(s).collect())
    assert got == [(1, 2), (2, 1)]


def test_prior_month_growth_is_minus_one_after_an_empty_month(spark):
    s = sales(spark, [(1, D(2024, 1, 5), "S1", "P1", 1, 100), (2, D(2024, 3, 5), "S1", "P1", 1, 150)])
    snaps = stock(spark, [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1"}])
    rows = trd.revenue_prior_month_by_month(s, snaps).orderBy("year_month").collect()
    assert [r.revenue_mom_pct for r in rows] == [None, -1.0, None]


def test_prior_year_of_february_includes_the_leap_day(spark):
    s = sales(spark, [(1, D(2024, 2, 29), "S1", "P1", 1, 7), (2, D(2025, 2, 10), "S1", "P1", 1, 14)])
    snaps = stock(spark, [{"date": D(2024, 2, 1), "store_id": "S1", "product_id": "P1"}])
    rows = {r.year_month: r for r in trd.revenue_prior_year_by_month(s, snaps).collect()}
    assert rows["2025-02"].revenue_prior_year == 7.0 and rows["2025-02"].revenue_yoy_pct == 1.0


def test_reorder_flags_use_sole_values(spark):
    rows = [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 5},
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P2", "closing_stock": 6},
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P3", "closing_stock": 6},
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P3", "closing_stock": 9}]
    got = {r.product_id: r.below_reorder_point for r in inv.reorder_flags(stock(spark, rows)).collect()}
    assert got == {"P1": "Reorder Now", "P2": "OK", "P3": "Reorder Now"}


def test_no_flagged_rows_give_null_stockout_measures(spark):
    rows = [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1"} for d in (1, 2)]
    r = inv.inventory_measures_by_product_month(stock(spark, rows), products(spark, [("P1", "A", 2)])).first()
    assert (r.stockout_days, r.stockout_rate, r.total_tracked_days, r.avg_inventory_value) == (None, None, 2, 20.0)


def test_stockout_streak_breaks_on_missing_day(spark):
    flags = {1: 1, 2: 1, 3: 0, 4: 1, 5: 1, 6: 1, 8: 1}
    rows = [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1", "stockout_flag": f} for d, f in flags.items()]
    r = inv.stockout_streaks(stock(spark, rows)).first()
    assert (r.stockout_days, r.longest_streak, r.streak_start, r.streak_end) == (6, 3, D(2024, 1, 4), D(2024, 1, 6))


def test_smoothing_matches_the_recursion(spark):
    xs = [3, 0, 5, 2, 2, 8]
    rows = [{"date": D(2024, 1, 1 + i), "store_id": "S1", "product_id": "P1", "sold_qty": x} for i, x in enumerate(xs)]
    level = xs[0]
    for x in xs[1:]:
        level = 0.3 * x + 0.7 * level
    got = inv.exponential_smoothing_forecast(stock(spark, rows)).first().forecast_units
    assert abs(got - level) < 1e-9


def test_distinct_snapshots_count_copies_once_and_read_few_columns(spark, tmp_path):
    rows = [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1", "closing_stock": 5} for d in (1, 1, 2)]
    stock(spark, rows).write.parquet(str(tmp_path / "stock"))
    once = distinct_snapshots(spark.read.parquet(str(tmp_path / "stock")))
    assert once.count() == 2
    plan = once.groupBy("product_id").agg(F.sum("stockout_flag"))._jdf.queryExecution().toString()
    assert "closing_stock" not in plan.split("== Physical Plan ==")[1]


def test_rolling_window_fills_days_without_sales(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 10), (2, D(2024, 1, 3), "S1", "P1", 1, 5)])
    rows = trd.rolling_28_day_store_revenue(s).orderBy("day").collect()
    assert [(float(r.revenue), float(r.revenue_28d)) for r in rows] == [(10, 10), (0, 10), (5, 15)]


def test_top_products_per_store_keeps_k(spark):
    s = sales(spark, [(i, D(2024, 1, 1), "S1", f"P{i}", 1, 10 + i) for i in range(8)])
    got = trd.top_products_per_store(s, k=5).orderBy("rank_in_store").select("product_id").collect()
    assert [r.product_id for r in got] == ["P7", "P6", "P5", "P4", "P3"]


def test_rollup_subtotals_add_up(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 2, 10), (2, D(2024, 1, 1), "S2", "P2", 3, 20)])
    st = stores(spark, [("S1", "North"), ("S2", "South")])
    p = products(spark, [("P1", "A"), ("P2", "B")])
    rows = trd.revenue_rollup_region_category(s, st, p).collect()
    total = [r for r in rows if r.level == "total"][0]
    assert (total.revenue, total.units) == (30.0, 5)
    assert sum(r.revenue for r in rows if r.level == "region") == 30.0


def test_missing_days_are_filled_inside_each_span_only(spark):
    s = sales(spark, [(1, D(2024, 2, 28), "S1", "P1", 2, 20), (2, D(2024, 3, 1), "S1", "P1", 1, 10), (3, D(2024, 3, 1), "S1", "P1", 1, 5),
                      (4, D(2024, 3, 5), "S2", "P1", 1, 7)])
    grid = [(r.store_id, r.date, r.units, r.sale_count) for r in trd.daily_demand_grid(s).orderBy("store_id", "date").collect()]
    assert grid == [("S1", D(2024, 2, 28), 2, 1), ("S1", D(2024, 2, 29), 0, 0), ("S1", D(2024, 3, 1), 2, 2), ("S2", D(2024, 3, 5), 1, 1)]
    rolling = [(r.day, float(r.revenue), float(r.revenue_28d)) for r in trd.rolling_28_day_store_revenue(s).where("store_id = 'S1'").orderBy("day").collect()]
    assert rolling == [(D(2024, 2, 28), 20, 20), (D(2024, 2, 29), 0, 20), (D(2024, 3, 1), 15, 35)]


def test_calendar_gaps_are_the_days_between_snapshots(spark):
    snaps = stock(spark, [{"date": D(2024, 1, d), "store_id": "S1", "product_id": "P1"} for d in (1, 2, 5)]
                  + [{"date": D(2024, 1, 9), "store_id": "S2", "product_id": "P1"}])
    gaps = [(r.store_id, r.date) for r in inv.inventory_calendar_gaps(snaps).orderBy("date").collect()]
    assert gaps == [("S1", D(2024, 1, 3)), ("S1", D(2024, 1, 4))]
