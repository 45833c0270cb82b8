"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random position. A source's share is met by taking the
documents below a threshold: word counts are summed by source and slice of positions, the
slice in which a source's budget runs out is found, and only that slice is divided
further. Nothing is sorted, no document moves, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import BLANKS, stored

#: A source may be repeated at most this often.
MOST_REPEATS = 3
#: Each level divides a slice in 2^SLICE_BITS; positions have POSITION_BITS bits.
SLICE_BITS = 16
POSITION_BITS = 48
#: Budgets are met to within this share, if short enough documents are left.
TOLERANCE = 0.01
MOST_ROUNDS = 3


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(BLANKS.replace("[", "[^") + "+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    All sizes together are shared out by weight. A source gets no more than MOST_REPEATS
    times its size; what is left over goes to the others by weight. In order of the size
    a source has for its weight, those that reach their limit come first, which makes the
    level of the others a running sum: the highest that the source it starts from can
    still fill. There is one row per source.
    """
    limit = MOST_REPEATS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / after
    levels = sources.withColumn("level", level).withColumn("level", F.when(limit / F.col("weight") >= F.col("level"), F.col("level")))
    return (levels.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of ``budgets`` (source, budget), the position below which its documents fit the budget.

    ``sizes``: source, position, size. Returns source, threshold and left, the budget that
    the next document was too long for.
    """
    found = budgets.select("source", F.col("budget").cast("double").alias("budget"), F.lit(0).cast("long").alias("slice"))
    for bits in range(POSITION_BITS - SLICE_BITS, -1, -SLICE_BITS):
        prefix = F.shiftright("position", bits + SLICE_BITS)
        inside = sizes.join(found.select(F.col("source").alias("of"), "slice"), F.col("source").eqNullSafe(F.col("of")) & (prefix == F.col("slice")))
        sums = inside.groupBy("source", F.shiftright("position", bits).alias("part")).agg(F.sum("size").alias("words"))
        parts = sums.join(found.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        parts = parts.withColumn("before", so_far - F.col("words"))
        # parts that the budget covers whole; the first other one is the boundary
        covered = F.col("before") + F.col("words") <= F.col("budget")
        used = parts.groupBy("source").agg(F.coalesce(F.min(F.when(~covered, F.col("part"))), F.max("part") + 1).alias("next"), F.sum(F.when(covered, F.col("words"))).alias("used"))
        joined = found.join(used.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        start = F.shiftleft("slice", SLICE_BITS)
        found = stored(joined.select("source", (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"), F.coalesce("next", start).alias("slice")), "mix-thresholds")
    return found.select("source", F.col("slice").alias("threshold"), F.col("budget").alias("left"))


def mix(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies.

    Sizes are in words. ``weights`` (source, weight) defaults to 1, 2, 3 in turn. Null and
    empty texts have size 0 and fill nothing. Documents without a source are a source of
    their own. Identical rows share a position and are taken together.
    """
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"), position.alias("position")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        sources = sources.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = source_targets(sources).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = stored(targets, "mix-targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    rows = sizes.withColumn("taken", F.lit(False))
    # a long document at the boundary can leave much of a budget; shorter ones behind it fill that up
    for _ in range(MOST_ROUNDS):
        of_budget = budgets.withColumnRenamed("source", "of")
        fits = rows.join(of_budget, F.col("source").eqNullSafe(F.col("of"))).where(~F.col("taken") & (F.col("size") <= F.col("budget")))
        cut = thresholds(fits.select("source", "position", "size"), budgets)
        plan = of_budget.join(cut, F.col("source").eqNullSafe(F.col("of"))).select("of", "budget", "threshold")
        now = (F.col("size") <= F.col("budget")) & (F.col("position") < F.col("threshold"))
        rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("taken", F.col("taken") | now).select(*sizes.columns, "taken")
        budgets = cut.select("source", F.col("left").alias("budget"))
        open_budgets = targets.join(budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        if open_budgets.where(F.col("budget") > TOLERANCE * F.col("target")).isEmpty():
            break
    of_source = targets.withColumnRenamed("source", "of")
    # an empty document fills nothing, so it is taken no more often than the others
    more = F.col("taken") & ((F.col("size") > 0) | (F.col("whole") == 0))
    copies = (F.col("whole") + more.cast("long")).alias("copies")
    return rows.join(of_source, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies)
