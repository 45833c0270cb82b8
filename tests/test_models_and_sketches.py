"""Models against held-out data, and sketches against brute-force counts."""

import os

from pyspark.sql import functions as F

from shelfmetrics.operators.versions import current_sales
from shelfmetrics.plans import approx
from shelfmetrics.sources.tables import RetailTables
from tests.builders import products, sales, stores
from tests.conftest import data_root


def _tables(spark, sf):
    return RetailTables(spark, os.path.join(data_root(), sf))


def test_distinct_products_sketch_is_close(spark):
    raw = _tables(spark, "sf0.1").sale_records
    est = {r.store_id: r.distinct_products for r in approx.approx_distinct_products_per_store(raw).collect()}
    exact = {r.store_id: r.n for r in raw.groupBy("store_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n <= 100 else abs(est[k] - n) <= 0.05 * n


def test_quantile_sketch_is_within_rank_error(spark):
    t = _tables(spark, "sf0.01")
    sales = current_sales(t.sale_records)
    got = {r.category: r for r in approx.approx_sale_value_quantiles(sales, t.products).collect()}
    values = sales.join(t.products.select("product_id", "category"), "product_id") \
        .groupBy("category").agg(F.sort_array(F.collect_list(F.col("revenue").cast("double"))).alias("v")).collect()
    for row in values:
        v, n = row.v, len(row.v)
        assert got[row.category].sale_count == n
        for q, est in ((0.5, got[row.category].p50), (0.9, got[row.category].p90), (0.99, got[row.category].p99)):
            lo, hi = max(1, int(q * n - 0.01 * n)), min(n, int(q * n + 0.01 * n) + 1)
            assert est in v[lo - 1:hi]


def test_sampled_estimate_brackets_the_exact_total(spark):
    t = _tables(spark, "sf0.1")
    rows = approx.sampled_revenue_estimate(current_sales(t.sale_records), t.stores).collect()
    assert rows and all(r.ci_low <= r.exact_revenue <= r.ci_high for r in rows)
