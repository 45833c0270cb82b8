"""Versioned and repeated rows.

The sales feed delivers a sale once per version (repeats and corrections), and the
stock feed repeats some snapshot rows. These operators reduce each feed to its current
rows. Both shuffle once, on the row key, which is high-cardinality and never hot, so
the work spreads evenly however skewed the products are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], stamp: str, tiebreak: list[str] | None = None) -> DataFrame:
    """Keep, for each ``key``, the row with the greatest ``stamp``.

    Rows with an equal greatest stamp are resolved by ``tiebreak`` (descending); with no
    tie-break they must be copies of one another. Columns the caller does not use are
    pruned before the shuffle by the optimizer.
    """
    order = [F.col(stamp).desc()] + [F.col(c).desc() for c in (tiebreak or [])]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def current_sales(sale_records: DataFrame) -> DataFrame:
    """One row per ``sale_id``: the version with the latest ``ingested_at``.

    Exact repeats carry the same ``ingested_at`` and collapse; a correction, arriving
    later, replaces the earlier version. Rows of one sale with equal ``ingested_at``
    are copies, so the plan is: one shuffle by ``sale_id``, a sort there, and the last
    row of each sale. A hash table of all sales would take several times the memory.
    Nothing is sorted before the shuffle, where almost every sale has one row anyway.
    """
    return _last_of_each(sale_records.where(F.col("ingested_at").isNotNull()), ["sale_id"], "ingested_at")


def _last_of_each(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """The last row of each ``key`` in ``order``: the one that no other row follows."""
    followed = F.lead(F.lit(True)).over(Window.partitionBy(*key).orderBy(order))
    return df.withColumn("_followed", followed).where(F.col("_followed").isNull()).drop("_followed")


def earliest_per_key(df: DataFrame, key: list[str], stamp: str) -> DataFrame:
    """For each ``key``, its row with the smallest ``stamp``; rows sharing that stamp must be copies.

    One shuffle on the key; the unordered window and the de-duplication share its sort.
    """
    first = F.min(stamp).over(Window.partitionBy(*key))
    return (df.withColumn("_first", first).where(F.col(stamp) == F.col("_first")).drop("_first")
            .dropDuplicates(key))


def distinct_snapshots(inventory_daily: DataFrame) -> DataFrame:
    """Stock snapshots with repeats counted once: one row per date, store and product.

    Rows with the same key are copies, so only the columns a caller uses are read.

    The rows are hash-partitioned by store and product and sorted by date there; repeats
    are dropped in that order, without a hash table of all rows. Every later window or
    aggregate keyed by store and product (restocks, streaks, latest snapshots, days of
    supply) reuses the partitioning, and windows by date the order too. A store-product
    holds at most one row per day, so the partitions stay balanced however skewed the
    sales are.
    """
    return _last_of_each(inventory_daily.repartition("store_id", "product_id"), ["store_id", "product_id", "date"], "date")


def distinct_stores(stores: DataFrame) -> DataFrame:
    """The store dimension with exact repeats counted once."""
    return stores.dropDuplicates()
