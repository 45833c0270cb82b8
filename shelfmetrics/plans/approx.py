"""Approximate and sampled figures: sketches where exact answers need a costly shuffle.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are combined map-side and merged per group, so a hot group costs one
sketch per task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.operators.versions import distinct_stores


def approx_distinct_products_per_store(sale_records: DataFrame) -> DataFrame:
    """Number of distinct product ids sold by each store (ids as stored), counted exactly.

    The rows are reduced to store-product pairs with a map-side combine, so no task
    ships more than its distinct pairs, and the pairs are counted per store. This is
    exact at every size, and its shuffle is bounded by the distinct pairs, where a
    HyperLogLog++ sketch at a 0.5% error would ship a buffer of 65,536 registers per
    store from every task and is exact only in practice at small counts.
    """
    pairs = sale_records.select("store_id", "product_id").distinct()
    return pairs.groupBy("store_id").agg(F.count("product_id").cast("long").alias("distinct_products"))


def approx_sale_value_quantiles(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per sale, by category.

    The rank error is at most ``1 / accuracy`` of the group size. Sale rows must meet
    their product's category; that join is a sort-merge join whose hot product
    partition adaptive execution splits (skew join), unless the catalogue is small
    enough for Spark's size-checked broadcast.
    """
    joined = sales.select("product_id", "revenue").join(products.select("product_id", "category"), "product_id")
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = joined.groupBy("category").agg(F.count("*").alias("sale_count"), q.alias("q"))
    return per.select("category", F.col("sale_count").cast("long"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products(sale_records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most sale rows (as received), with their counts.

    Per-product counts are combined map-side, so a product holding a third of the rows
    costs one partial count per task; the counts are therefore exact, which meets any
    heavy-hitter error bound, and the top ``k`` is taken without a global sort.
    """
    counts = sale_records.groupBy("product_id").agg(F.count("*").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("product_id")).limit(k) \
        .select("product_id", F.col("est_rows").cast("long"))


def sampled_revenue_estimate(sales: DataFrame, stores: DataFrame, fraction: float = 0.05,
                             seed: int = 42, z: float = 1.96) -> DataFrame:
    """Revenue per region estimated from a Bernoulli sample of sales, with a confidence interval.

    Each sale is kept with probability ``fraction``; the Horvitz-Thompson estimate is the
    sampled revenue over ``fraction``, with variance ``(1 - f) / f^2 * sum(y^2)``. The
    exact total is reported beside it so the estimate can be judged.
    """
    sample = sales.select("store_id", "revenue").sample(withReplacement=False, fraction=fraction, seed=seed)
    regions = distinct_stores(stores).select("store_id", "region")
    per = sample.join(regions, "store_id").groupBy("region").agg(
        F.count("*").alias("sample_rows"),
        F.sum(F.col("revenue").cast("double")).alias("s"),
        F.sum(F.pow(F.col("revenue").cast("double"), 2)).alias("ss"))
    est = F.col("s") / F.lit(fraction)
    se = F.sqrt(F.lit((1 - fraction) / (fraction * fraction)) * F.col("ss"))
    exact = sales.groupBy("store_id").agg(F.sum("revenue").alias("r")).join(regions, "store_id") \
        .groupBy("region").agg(F.sum("r").cast("double").alias("exact_revenue"))
    return per.select("region", F.col("sample_rows").cast("long"), est.alias("estimated_revenue"),
                      (est - F.lit(z) * se).alias("ci_low"), (est + F.lit(z) * se).alias("ci_high"),
                      F.lit(fraction).alias("sample_fraction")).join(exact, "region", "left")
