"""Sales analyses: revenue by month, category, product and store, rankings and Pareto classes.

Every function takes ``sales`` as current sale rows (one per ``sale_id``, see
``operators.versions.current_sales``) and dimension tables as read.

Scale notes. The sales fact is skewed (one product can hold a tenth of all rows), so no
function joins raw sale rows to a dimension: sales are first aggregated to the product
or store grain (partial aggregation on the map side flattens the hot product), and only
those aggregates meet ``products`` or ``stores``. Dimension joins are left to Spark's
size-checked broadcast (plan statistics, then AQE on actual sizes) with sort-merge
beyond it, because ``products`` grows with the data. Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.functions.columns import money, month_label, round2_ratio
from shelfmetrics.operators.ordering import global_running_total, rank_by_larger
from shelfmetrics.operators.versions import distinct_stores


def revenue_by_product(sales: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    """Revenue ``R`` and units per sold product that exists in the catalogue.

    ``extra`` names product columns to carry along. Unknown products drop.
    """
    per_product = sales.groupBy("product_id").agg(
        F.sum("revenue").alias("R"), F.sum("quantity").alias("units"))
    return per_product.join(products.select("product_id", *extra), "product_id")


def monthly_revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and mean per-sale price per month and category.

    The price is a mean of per-sale ratios ``revenue / quantity`` (voided sales with
    quantity 0 have none), not revenue over units. Ratios are exact decimals so their
    sum does not depend on row order.
    """
    unit_price = F.try_divide(F.col("revenue"), F.col("quantity")).cast("decimal(38,12)")
    per_product = sales.groupBy(month_label(F.col("date")).alias("sales_month"), "product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("rev"),
        F.sum(unit_price).alias("ratio_sum"),
        F.count(unit_price).alias("ratio_n"),
    )
    per_category = (per_product.join(products.select("product_id", "category"), "product_id")
                    .groupBy("sales_month", "category")
                    .agg(F.sum("units").alias("units"), F.sum("rev").alias("rev"),
                         F.sum("ratio_sum").alias("ratio_sum"), F.sum("ratio_n").alias("ratio_n")))
    out = per_category.select(
        "sales_month", "category",
        F.col("units").cast("long").alias("units_sold"),
        money(F.col("rev")).alias("total_revenue"),
        F.round(F.try_divide(F.col("ratio_sum"), F.col("ratio_n")), 2).cast("double").alias("avg_selling_price"),
    )
    return out.orderBy("sales_month", F.col("total_revenue").desc(), "category")


def top_10_products_by_revenue(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue, with a rank that lets ties share.

    The cut is taken first (a per-task top-n, then a merge of those, with no exchange of
    all products), then ranked: a rank depends only on larger rows, all of which are kept.
    """
    top = (revenue_by_product(sales, products, "product_name", "category")
           .orderBy(F.col("R").desc(), F.col("product_id")).limit(n))
    ranked = top.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("R").desc())).cast("long"))
    return ranked.select(
        "product_id", "product_name", "category",
        money(F.col("R")).alias("total_revenue"),
        F.col("units").cast("long").alias("units_sold"),
        "revenue_rank",
    ).orderBy("revenue_rank", "product_id")


def store_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue ``R``, units and sale count per known store (exact id match)."""
    per_store = sales.groupBy("store_id").agg(
        F.sum("revenue").alias("R"), F.sum("quantity").alias("units"), F.count("*").alias("sales"))
    return per_store.join(distinct_stores(stores), "store_id")


def store_ranking_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store and its rank within its region (ties share a rank)."""
    ranked = rank_by_larger(store_totals(sales, stores), ["region"], "R", "rank_in_region")
    return ranked.select(
        "region", "store_id", "store_name", money(F.col("R")).alias("total_revenue"), "rank_in_region",
    ).orderBy("region", "rank_in_region", "store_id")


def monthly_revenue_running_total(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue and its cumulative revenue, never reset at year end.

    Store ids are taken as stored, so every spelling is its own store. Each window
    partition is one store's months, bounded by the calendar.
    """
    monthly = sales.groupBy("store_id", month_label(F.col("date")).alias("sales_month")).agg(
        F.sum("revenue").alias("rev"))
    w = Window.partitionBy("store_id").orderBy("sales_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "store_id", "sales_month",
        money(F.col("rev")).alias("monthly_revenue"),
        money(F.sum("rev").over(w)).alias("running_total_revenue"),
    ).orderBy("store_id", "sales_month")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Company revenue per month with at least one sale (exact decimal ``rev``)."""
    return sales.groupBy(month_label(F.col("date")).alias("sales_month")).agg(F.sum("revenue").alias("rev"))


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue and growth in percent over the previous month that has sales.

    The window runs over one row per month, a table bounded by the calendar.
    """
    monthly = monthly_revenue(sales)
    prior = F.lag("rev").over(Window.orderBy("sales_month"))
    with_prior = monthly.withColumn("prior", prior)
    return with_prior.select(
        "sales_month",
        money(F.col("rev")).alias("monthly_revenue"),
        money(F.col("prior")).alias("prior_month_revenue"),
        round2_ratio(F.col("rev") - F.col("prior"), F.col("prior"), 100).alias("mom_growth_pct"),
    ).orderBy("sales_month")


def abc_ranked(sales: DataFrame, products: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Products with revenue ``R``, running revenue, total and class, before rounding.

    The running sum over all products in revenue order, and the grand total, are
    computed distributed (see ``global_running_total``). Classes compare exact
    integers: A when ``100 * running <= a * total``, B up to ``b``, else C (also when
    the total is 0).
    """
    per_product = revenue_by_product(sales, products, "product_name").withColumn(
        "R_cents", (F.col("R") * 100).cast("long"))
    joined = global_running_total(per_product, "R_cents", [F.col("R").desc(), F.col("product_id").asc()],
                                  "run_cents", total_col="total_cents")
    run = F.col("run_cents").cast("decimal(38,0)")
    tot = F.col("total_cents").cast("decimal(38,0)")
    cls = (F.when(tot == 0, F.lit("C"))
            .when(run * 100 <= tot * a, F.lit("A"))
            .when(run * 100 <= tot * b, F.lit("B"))
            .otherwise(F.lit("C")))
    return joined.withColumn("abc_class", cls)


def abc_product_classification(sales: DataFrame, products: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Pareto class of each sold product by its cumulative share of revenue."""
    ranked = abc_ranked(sales, products, a, b)
    return ranked.select(
        "product_id", "product_name",
        money(F.col("R")).alias("total_revenue"),
        round2_ratio(F.col("run_cents"), F.col("total_cents"), 100).alias("cumulative_revenue_pct"),
        "abc_class",
    ).orderBy(F.col("total_revenue").desc(), "product_id")


def abc_class_summary(sales: DataFrame, products: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Count and share of products, and share of revenue, in each ABC class.

    The totals are sums over the (at most three) class rows, so the ranked products
    are aggregated once.
    """
    ranked = abc_ranked(sales, products, a, b)
    per_class = ranked.groupBy("abc_class").agg(F.count("*").alias("product_count"),
                                                 F.sum("R_cents").alias("class_cents"))
    every_class = Window.partitionBy()
    return per_class.select(
        "abc_class",
        F.col("product_count").cast("long").alias("product_count"),
        round2_ratio(F.col("product_count"), F.sum("product_count").over(every_class), 100).alias("product_pct"),
        round2_ratio(F.col("class_cents"), F.sum("class_cents").over(every_class), 100).alias("revenue_pct"),
    ).orderBy("abc_class")


def category_revenue_ranking(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Whole-period revenue per category and its rank; ties share a rank."""
    per_category = (revenue_by_product(sales, products, "category")
                    .groupBy("category").agg(F.sum("R").alias("R")))
    ranked = per_category.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("R").desc())).cast("long"))
    return ranked.select("category", money(F.col("R")).alias("total_revenue"), "revenue_rank") \
        .orderBy("revenue_rank", "category")


def top_performers(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The single best product and the single best store by revenue (ties: smaller id).

    Both are totals of one small table by store and product, so sales are read once.
    """
    sales = sales.groupBy("store_id", "product_id").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    best_product = (revenue_by_product(sales, products, "product_name")
                    .orderBy(F.col("R").desc(), "product_id").limit(1)
                    .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                            F.col("product_name").alias("name"), money(F.col("R")).alias("total_revenue")))
    best_store = (store_totals(sales, stores)
                  .orderBy(F.col("R").desc(), "store_id").limit(1)
                  .select(F.lit("store").alias("entity"), F.col("store_id").alias("id"),
                          F.col("store_name").alias("name"), money(F.col("R")).alias("total_revenue")))
    return best_product.unionByName(best_store)
