"""Constraints and checks must pass on clean rows and fail on each defect (rows made up for the tests)."""

from shelfmetrics.plans import inventory as inv
from shelfmetrics.plans import quality as qa
from shelfmetrics.plans import sales as sal
from tests.builders import D, products, sales, stock, stores


def _tables(spark, sale_rows=None, product_rows=None, store_rows=None, stock_rows=None):
    return {
        "stores": stores(spark, store_rows or [("S1", "North")]),
        "products": products(spark, product_rows or [("P1", "A", 2)]),
        "inventory_daily": stock(spark, stock_rows or [{"date": D(2024, 1, 1), "store_id": "S1",
                                                        "product_id": "P1", "sold_qty": 1}]),
        "sale_records": sales(spark, sale_rows or [(1, D(2024, 1, 1), "S1", "P1", 1, 10)]),
    }


def _violations(df):
    return {tuple(r[:-1]): r[-1] for r in df.collect()}


def test_clean_tables_have_no_violations(spark):
    t = _tables(spark)
    assert set(_violations(qa.primary_key_violations(t)).values()) == {0}
    assert set(_violations(qa.not_null_violations(t)).values()) == {0}
    assert set(_violations(qa.foreign_key_violations(t["stores"], t["products"], t["inventory_daily"],
                                                    t["sale_records"])).values()) == {0}
    assert qa.sales_grain_violations(t["sale_records"], t["inventory_daily"]).first().violations == 0
    assert all(r.passed for r in qa.check_no_nulls(t).collect())
    assert qa.check_no_negative_stock(t["inventory_daily"]).first().passed


def test_repeated_keys_are_counted_once_per_key(spark):
    t = _tables(spark, sale_rows=[(1, D(2024, 1, 1), "S1", "P1", 1, 10)] * 3 + [(2, D(2024, 1, 1), "S1", "P1", 1, 5)])
    assert _violations(qa.primary_key_violations(t))[("sale_records", "primary_key")] == 1


def test_null_category_breaks_not_null_and_null_sqft_only_the_null_check(spark):
    t = _tables(spark, product_rows=[("P1", None, 2)], store_rows=[("S1", "North", None)])
    assert _violations(qa.not_null_violations(t))[("products", "category")] == 1
    assert all(v == 0 for (table, _), v in _violations(qa.not_null_violations(t)).items() if table == "stores")
    checks = {r.check_name: r.passed for r in qa.check_no_nulls(t).collect()}
    assert not checks["no_nulls_stores"] and not checks["no_nulls_products"]


def test_unknown_product_and_case_mismatch_are_foreign_key_violations(spark):
    t = _tables(spark, sale_rows=[(1, D(2024, 1, 1), "s1", "P9", 1, 10), (2, D(2024, 1, 1), "S1 ", "P1", 1, 10)])
    v = _violations(qa.foreign_key_violations(t["stores"], t["products"], t["inventory_daily"], t["sale_records"]))
    assert v[("sale_records", "store_id")] == 2 and v[("sale_records", "product_id")] == 1


def test_sale_on_a_day_without_snapshot_sales_breaks_the_grain(spark):
    t = _tables(spark, stock_rows=[{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "sold_qty": 0}])
    assert qa.sales_grain_violations(t["sale_records"], t["inventory_daily"]).first().violations == 1


def test_top_n_row_count_fails_with_nine_products(spark):
    rows = [(i, D(2024, 1, 1), "S1", f"P{i}", 1, 10 + i) for i in range(9)]
    p = products(spark, [(f"P{i}", "A") for i in range(9)])
    assert not qa.check_top_n_row_count(sal.top_10_products_by_revenue(sales(spark, rows), p)).first().passed
    rows.append((9, D(2024, 1, 1), "S1", "P9", 1, 1))
    p = products(spark, [(f"P{i}", "A") for i in range(10)])
    assert qa.check_top_n_row_count(sal.top_10_products_by_revenue(sales(spark, rows), p)).first().passed
    assert qa.check_top_n_order(sal.top_10_products_by_revenue(sales(spark, rows), p)).first().passed


def test_abc_coverage_fails_for_an_unsold_product(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 10)])
    assert qa.check_abc_coverage(sal.abc_product_classification(s, products(spark, [("P1", "A")])), products(spark, [("P1", "A")])).first().passed
    assert not qa.check_abc_coverage(sal.abc_product_classification(s, products(spark, [("P1", "A"), ("P2", "A")])), products(spark, [("P1", "A"), ("P2", "A")])).first().passed
    assert qa.check_abc_total(sal.abc_product_classification(s, products(spark, [("P1", "A")]))).first().passed


def test_abc_total_fails_on_empty_result(spark):
    s = sales(spark, [(1, D(2024, 1, 1), "S1", "P9", 1, 10)])
    assert not qa.check_abc_total(sal.abc_product_classification(s, products(spark, [("P1", "A")]))).first().passed


def test_negative_closing_stock_fails(spark):
    t = _tables(spark, stock_rows=[{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": -1}])
    assert not qa.check_no_negative_stock(t["inventory_daily"]).first().passed


def test_stockout_range_passes_on_empty_result(spark):
    t = _tables(spark)
    assert qa.check_stockout_range(inv.stockout_rate_by_product(t["inventory_daily"], products(spark, [("P9", "A")]))).first().passed
