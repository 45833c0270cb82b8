"""Transfers, supplier deliveries and restatements on rows worked out by hand."""

import datetime
from decimal import Decimal

from shelfmetrics.plans.feed import revenue_restatements_by_month
from shelfmetrics.plans.inventory import forecast_method_comparison
from shelfmetrics.plans.replenishment import (assortment_gaps, reorder_point_review, replenishment_plan, stock_ageing, stock_transfer_plan,
                                              supplier_delivery_performance)
from tests.builders import D, products, sales, stock


def at(store, closing, reorder=10, product="P1", day=2):
    return {"date": D(2024, 1, day), "store_id": store, "product_id": product, "closing_stock": closing, "reorder_point": reorder}


def test_transfers_serve_the_largest_need_from_the_largest_stock(spark):
    rows = [at("A", 4), at("B", 8), at("C", 4),  # need 7, 3 and 7
            at("D", 16), at("E", 19), at("F", 11),  # give 5, 8 and nothing
            at("G", 0, None), at("H", None), at("A", 99, day=1), at("X", 0, product="P2"), at("Y", 50, product="P3")]
    rows += rows[:4]  # repeats change nothing
    found = sorted(tuple(r) for r in stock_transfer_plan(stock(spark, rows)).collect())
    assert found == [("P1", "D", "C", 5), ("P1", "E", "A", 7), ("P1", "E", "C", 1)]


def test_transfers_that_end_together(spark):
    found = sorted(tuple(r) for r in stock_transfer_plan(stock(spark, [at("A", 6), at("B", 6), at("C", 16), at("D", 16)])).collect())
    assert found == [("P1", "C", "A", 5), ("P1", "D", "B", 5)]


def test_what_transfers_leave_open_is_ordered(spark):
    rows = [at("A", 4) | {"reorder_qty": 3}, at("B", 8) | {"reorder_qty": 40}, at("C", 10) | {"reorder_qty": None},  # need 7, 3 and 1
            at("D", 19),  # gives 8: all of A's need and one of B's
            at("E", 0, None), at("F", 0, product="P2") | {"reorder_qty": None}, at("G", 0, product="P9")]  # P9 isn't in the catalogue
    rows += rows[:3]
    table = stock(spark, rows)
    plan = replenishment_plan(table, products(spark, [("P1", "Toys", 2.5, 4), ("P2", "Toys", None, None)]), stock_transfer_plan(table))
    day, arrival = D(2024, 1, 2), D(2024, 1, 6)
    assert sorted(tuple(r) for r in plan.collect()) == [
        ("A", "P1", day, 7, 7, 0, "SUP1", Decimal(0), None), ("B", "P1", day, 3, 1, 40, "SUP1", Decimal(100), arrival),
        ("C", "P1", day, 1, 0, 1, "SUP1", Decimal("2.5"), arrival), ("F", "P2", day, 11, 0, 11, "SUP1", None, None)]


def test_stock_on_hand_comes_from_the_last_deliveries(spark):
    def day(d, closing, received, product="P1"):
        return {"date": D(2024, 1, d), "store_id": "S", "product_id": product, "closing_stock": closing, "received_qty": received}

    rows = [day(1, 50, 50), day(3, 9, 6), day(5, 12, None), day(8, 10, 7),  # 7 of the last, 3 of the one before
            day(1, 9, 2, "P2"), day(2, 9, 0, "P2"),  # 7 units were there before the first delivery
            day(1, 5, 0, "P3"), day(1, 8, 8, "P4"), day(2, 0, 3, "P4"), day(4, 6, 6, "P5")]
    found = stock_ageing(stock(spark, rows), products(spark, [("P1", "Toys", 2), ("P2", "Toys", None), ("P5", "Toys", 1)])).collect()
    assert {(r.product_id, r.received_date and r.received_date.day, r.units, r.age_days, r.stock_value) for r in found} == {
        ("P1", 8, 7, 0, Decimal(14)), ("P1", 3, 3, 5, Decimal(6)), ("P2", 1, 2, 1, None), ("P2", None, 7, None, None),
        ("P3", None, 5, None, None), ("P5", 4, 6, 0, Decimal(6))}
    assert len(found) == 6


def test_gaps_are_the_best_products_of_other_stores(spark):
    carried = {"A": ["P1", "P3"], "B": ["P1", "P2", "P3", "P4", "P5", "P9"], "C": ["P9"]}  # P9 isn't in the catalogue
    rows = [{"date": D(2024, 1, d), "store_id": s, "product_id": p} for s, held in carried.items() for p in held for d in (1, 2)]
    day = D(2024, 1, 1)
    sold = sales(spark, [(1, day, "B", "P1", 1, 80), (2, day, "B", "P2", 1, 10), (3, day, "B", "P4", 1, 10), (4, day, "B", "P9", 1, 999), (5, day, "B", "P3", 1, 4)])
    known = products(spark, [(f"P{i}", "Toys") for i in range(1, 7)])  # nobody carries P6
    found = sorted(tuple(r) for r in assortment_gaps(stock(spark, rows), sold, known, most=3).collect())
    assert found == [("A", 1, "P2", 1, 5.0), ("A", 2, "P4", 1, 5.0), ("A", 3, "P5", 1, 0.0),
                     ("C", 1, "P1", 2, 20.0), ("C", 2, "P2", 1, 5.0), ("C", 3, "P4", 1, 5.0)]


def test_deliveries_count_from_the_first_low_day_since_the_one_before(spark):
    def day(d, closing, received=0, out=0, product="P1"):
        return {"date": D(2024, 1, d), "store_id": "S", "product_id": product, "closing_stock": closing, "reorder_point": 5, "received_qty": received, "stockout_flag": out}

    rows = [day(1, 9), day(2, 5, out=1), day(3, 3, out=1), day(4, 2), day(6, 4, received=3),  # waits 4 days, one stockout after the order
            day(7, 20, received=16),  # the delivery on the 6th left stock low: 1 day
            day(8, 20, received=5),  # never low since: left out
            day(9, 1, product="P2"), day(19, 30, received=9, product="P2"), day(9, 1, product="P9"), day(10, 9, received=9, product="P9")]
    found = supplier_delivery_performance(stock(spark, rows), products(spark, [("P1", "Toys", 1, 2), ("P2", "Toys", 1, 20)])).collect()
    assert [tuple(r) for r in found] == [("SUP1", 3, 5.0, 8.0, 1, 1)]


def test_restatements_follow_late_sales_and_corrections(spark):
    when = lambda m, d: datetime.datetime(2024, m, d, 12)
    rows = [(1, D(2024, 1, 5), "S", "P", 1, 10, when(1, 5)), (1, D(2024, 1, 5), "S", "P", 1, 10, when(1, 5)),  # an exact repeat
            (1, D(2024, 1, 5), "S", "P", 1, 7, when(3, 1)),  # corrected two months later
            (2, D(2024, 1, 31), "S", "P", 1, 5, when(2, 1)), (3, D(2024, 3, 2), "S", "P", 1, 4, when(2, 28))]  # late, and early
    found = sorted(tuple(r) for r in revenue_restatements_by_month(sales(spark, rows)).collect())
    assert found == [("2024-01", "2024-01", Decimal(10), None), ("2024-01", "2024-02", Decimal(15), Decimal(5)),
                     ("2024-01", "2024-03", Decimal(12), Decimal(-3)), ("2024-03", "2024-03", Decimal(4), None)]


def test_reorder_points_leave_out_days_without_stock(spark):
    def day(d, sold, out=0, product="P1"):
        return {"date": D(2024, 1, 1) + datetime.timedelta(d), "store_id": "A", "product_id": product, "sold_qty": sold, "stockout_flag": out, "reorder_point": d}

    rows = [day(0, 500), day(10, 2), day(50, 0, out=1), day(99, 6), day(99, 3, product="P2"), day(99, 0, out=1, product="P3")]
    known = products(spark, [(p, "Toys", 1, 4) for p in ("P1", "P2", "P3")])
    found = {r.product_id: r for r in reorder_point_review(stock(spark, rows), known).collect()}
    one = found["P1"]  # 2 and 6 units; the first day is 99 days back
    assert (one.reorder_point, one.stockout_days, one.mean_units) == (99, 1, 4.0)
    assert abs(one.needed_point - (4 * 4 + 1.65 * 8**0.5 * 2)) < 1e-9
    assert (found["P2"].mean_units, found["P2"].std_units, found["P2"].needed_point) == (3.0, None, None)
    assert (found["P3"].stockout_days, found["P3"].mean_units, found["P3"].needed_point) == (1, None, None)


def test_forecast_errors_equal_a_plain_loop_over_a_long_series(spark):
    units = [(i * i) % 11 + (40 if i < 3 else 0) for i in range(400)]
    dates = [D(2023, 1, 1) + datetime.timedelta(i + (i > 200)) for i in range(400)]  # one day is missing
    rows = [{"date": d, "store_id": "A", "product_id": "P1", "sold_qty": x} for d, x in zip(dates, units)]
    level, errors, on = float(units[0]), [], dict(zip(dates, units))
    for i in range(1, 400):
        week_ago = on.get(dates[i] - datetime.timedelta(7))
        if i >= 7 and week_ago is not None:
            errors.append([abs(units[i] - f) for f in (sum(units[i - 7 : i]) / 7, week_ago, level)])
        level = 0.3 * units[i] + 0.7 * level
    row = forecast_method_comparison(stock(spark, rows)).first()
    means = [sum(e) / len(errors) for e in zip(*errors)]
    assert row.days_scored == len(errors) == 392
    assert all(abs(a - b) < 1e-9 for a, b in zip((row.mae_moving_avg, row.mae_last_week, row.mae_smoothing), means))
    assert row.best_method == ("moving_avg", "last_week", "smoothing")[means.index(min(means))]
