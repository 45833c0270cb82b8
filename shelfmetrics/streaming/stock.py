"""Streaming reorder alerts over stock snapshots.

A snapshot is low when closing stock is at or below the reorder point. An alert is
raised for a low snapshot whose previous snapshot of the same store-product (the
latest earlier date present) is missing or not low. Snapshots may arrive in any
order, so each batch re-judges only the rows whose verdict it can change: its own new
rows and the next stored row after each of them.

State is one table partitioned by date holding every distinct snapshot with its
``low`` and ``alert`` flags; a batch rewrites just the date partitions of the rows it
re-judges. Alerts are the rows flagged ``alert``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.sources.tables import INVENTORY_DAILY
from shelfmetrics.streaming.tables import is_staged, overwrite_partitions, read_or_empty, replace_partitions, run_available

KEYS = ["store_id", "product_id"]
STATE_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("closing_stock", T.LongType()), T.StructField("reorder_point", T.LongType()),
    T.StructField("low", T.BooleanType()), T.StructField("alert", T.BooleanType()),
    T.StructField("date", T.DateType()),
])
SNAPSHOT = ["store_id", "product_id", "closing_stock", "reorder_point", "date"]


def is_low():
    return (F.col("closing_stock").isNotNull() & F.col("reorder_point").isNotNull()
            & (F.col("closing_stock") <= F.col("reorder_point")))


def judge(rows: DataFrame) -> DataFrame:
    """Flag ``low`` and ``alert`` on snapshots, each against its previous snapshot (batch form)."""
    w = Window.partitionBy(*KEYS).orderBy("date")
    low = rows.withColumn("low", is_low())
    prev_low = F.lag("low").over(w)
    return low.withColumn("alert", F.col("low") & F.coalesce(~prev_low, F.lit(True)))


def rejudge(batch: DataFrame, state: DataFrame) -> DataFrame:
    """The rows of ``batch`` that ``state`` lacks, and the stored row after each of them, with new flags.

    Stored and arriving snapshots are dealt out by store and product once. Repeats are dropped
    and rows judged in that order, so neither needs a shuffle or join of its own. Rows without
    a store or product are left out; one without a date is not stored.
    """
    arriving = batch.select(*SNAPSHOT).dropna(subset=KEYS)
    history = state.join(arriving.select(*KEYS).distinct(), KEYS, "left_semi").select(*SNAPSHOT, F.lit(False).alias("_new"))
    rows = history.unionByName(arriving.withColumn("_new", F.col("date").isNotNull()))
    snapshot = F.struct("date", "closing_stock", "reorder_point")
    repeats_last = Window.partitionBy(*KEYS).orderBy("date", "closing_stock", "reorder_point", "_new")
    distinct = rows.withColumn("_repeat", F.lag(snapshot).over(repeats_last).eqNullSafe(snapshot)).where(~F.col("_repeat"))
    after_new = F.lag("_new", 1, False).over(Window.partitionBy(*KEYS).orderBy("date"))
    return judge(distinct).withColumn("_after_new", after_new).where(F.col("_new") | F.col("_after_new")).select(*STATE_SCHEMA.fieldNames())


def apply_snapshot_batch(batch: DataFrame, state_path: str, stage: str) -> None:
    """Fold one batch of snapshots into the judged state table."""
    spark = batch.sparkSession
    if is_staged(spark, stage):  # stopped while its rows were copied: some already count as stored
        return replace_partitions(spark, stage, state_path)
    state = read_or_empty(spark, state_path, STATE_SCHEMA)
    if state.isEmpty():
        state = state.limit(0)  # now the planner knows it too, and leaves out the joins with it
    # written, as both the dates and the rows are needed: the batch is judged once
    rejudge(batch, state).write.mode("overwrite").parquet(f"{stage}_judged")
    rejudged = spark.read.schema(STATE_SCHEMA).parquet(f"{stage}_judged")
    dates = [r["date"] for r in rejudged.select("date").distinct().collect()]
    if not dates:
        return
    kept = state.where(F.col("date").isin(dates)).join(rejudged.select(*KEYS, "date"), KEYS + ["date"], "left_anti")
    overwrite_partitions(kept.unionByName(rejudged), state_path, stage)


def stream_reorder_alerts(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream snapshots from ``source`` into judged state under ``out`` and return the alerts."""
    state, stage = f"{out}/snapshots", f"{out}/_stage"

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_snapshot_batch(batch, state, f"{stage}/{batch_id}")

    reader = spark.readStream.schema(INVENTORY_DAILY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_available(reader.parquet(source).writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    return reorder_alerts(spark, state)


def reorder_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """Alerts recorded in the judged state table."""
    return read_or_empty(spark, state_path, STATE_SCHEMA).where(F.col("alert")).select(
        "store_id", "product_id", "date", "closing_stock", "reorder_point")
