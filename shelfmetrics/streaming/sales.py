"""Streaming sales: an upserted current-sales table, daily store revenue, and a closing cutoff.

The feed is read as a file stream in arrival order. Each micro-batch is folded into
stored tables partitioned by sale date: only the dates a batch touches are read and
rewritten, so late rows update the day they belong to however late they arrive.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmetrics.functions.columns import utc_midnight_micros
from shelfmetrics.operators.versions import current_sales
from shelfmetrics.sources.tables import SALE_RECORDS
from shelfmetrics.streaming.tables import overwrite_partitions, read_or_empty, run_available

SALE_COLUMNS = [f.name for f in SALE_RECORDS.fields]
DAILY_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("sale_count", T.LongType()), T.StructField("date", T.DateType()),
])


def sale_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed at ``source`` (Parquet files) as a stream with the declared schema."""
    reader = spark.readStream.schema(SALE_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _touched_dates(batch: DataFrame) -> list:
    # One value per sale date in the batch: bounded by the calendar, not by the rows.
    return [r["date"] for r in batch.select("date").distinct().collect()]


def upsert_sales(batch: DataFrame, table: str, stage: str) -> list:
    """Fold one batch into the current-sales table (latest ``ingested_at`` per ``sale_id``).

    A sale keeps its date in every version, so the stored row and its replacement live
    in the same date partition. Returns the dates touched.
    """
    spark = batch.sparkSession
    dates = _touched_dates(batch)
    if not dates:
        return dates
    stored = read_or_empty(spark, table, SALE_RECORDS).where(F.col("date").isin(dates))
    merged = current_sales(stored.select(*SALE_COLUMNS).unionByName(batch.select(*SALE_COLUMNS)))
    overwrite_partitions(merged, table, stage)
    return dates


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and sale count per store and sale date over current sales."""
    return sales.groupBy("store_id", "date").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.count("*").cast("long").alias("sale_count"))


def refresh_daily_revenue(spark: SparkSession, table: str, daily: str, stage: str, dates: list) -> None:
    """Recompute the daily store totals of ``dates`` from the current-sales table."""
    current = spark.read.schema(SALE_RECORDS).parquet(table).where(F.col("date").isin(dates))
    overwrite_partitions(daily_store_revenue(current).select(*DAILY_SCHEMA.fieldNames()), daily, stage)


def stream_sales_ingest(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the feed into ``out/sales`` with one current row per sale; resumable from ``out/_checkpoint``."""
    table, stage = f"{out}/sales", f"{out}/_stage"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_sales(batch, table, f"{stage}/{batch_id}")

    run_available(sale_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    return read_or_empty(spark, table, SALE_RECORDS).select(*SALE_COLUMNS)


def stream_daily_store_revenue(spark: SparkSession, source: str, out: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Keep ``out/daily`` (store, date, revenue, sale count) current as sales stream in.

    Each batch upserts the current-sales table, then recomputes only the days it
    touched, so corrections replace earlier versions and late rows reach their day.
    """
    table, daily, stage = f"{out}/sales", f"{out}/daily", f"{out}/_stage"

    def apply(batch: DataFrame, batch_id: int) -> None:
        dates = upsert_sales(batch, table, f"{stage}/{batch_id}/sales")
        if dates:
            refresh_daily_revenue(batch.sparkSession, table, daily, f"{stage}/{batch_id}/daily", dates)

    run_available(sale_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    return read_or_empty(spark, daily, DAILY_SCHEMA).select("store_id", "date", "revenue", "sale_count")


def on_time(days: int = 7):
    """Rows that arrive before midnight UTC starting day ``date + days + 1``."""
    return F.unix_micros(F.col("ingested_at")) < utc_midnight_micros(F.date_add(F.col("date"), days + 1))


# High-water mark of arrival times after each batch, in microseconds since the epoch (UTC).
PROGRESS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                T.StructField("high_water", T.LongType())])


def _closing_day(mark_micros: int | None, days: int) -> datetime.date | None:
    """Latest sale date that is closed once arrivals reach ``mark_micros``."""
    if mark_micros is None:
        return None
    arrived = datetime.datetime.fromtimestamp(mark_micros / 1_000_000, tz=datetime.timezone.utc).date()
    return arrived - datetime.timedelta(days=days + 1)


def stream_daily_revenue_with_cutoff(spark: SparkSession, source: str, out: str, days: int = 7,
                                     files_per_batch: int | None = None) -> DataFrame:
    """Daily store revenue that closes each day ``days`` days after it ends.

    Rows arriving after their day closed go, once each, to ``out/late`` (one folder
    per batch, rewritten on replay). On-time rows are upserted into ``out/on_time``.
    The high-water mark of arrival times is recorded per batch in ``out/progress``; a
    day is closed once the mark reaches midnight UTC of ``date + days + 1``, and the
    batch that closes it writes its totals to ``out/closed``, where they never change.
    The returned result adds the days still open when the stream ends, computed from
    the on-time table.
    """
    late, state, closed, progress, stage = (f"{out}/late", f"{out}/on_time", f"{out}/closed",
                                            f"{out}/progress", f"{out}/_stage")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.where(~on_time(days)).select(*SALE_COLUMNS).write.mode("overwrite") \
            .parquet(f"{late}/batch_id={batch_id}")
        upsert_sales(batch.where(on_time(days)), state, f"{stage}/{batch_id}/state")
        earlier = read_or_empty(session, progress, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id) \
            .agg(F.max("high_water")).first()[0]
        mark = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        if earlier is not None and (mark is None or earlier > mark):
            mark = earlier
        session.createDataFrame([(batch_id, mark)], PROGRESS_SCHEMA).write.mode("overwrite") \
            .parquet(f"{progress}/batch={batch_id}")
        newest, before = _closing_day(mark, days), _closing_day(earlier, days)
        if newest is None or (before is not None and newest <= before):
            return
        current = read_or_empty(session, state, SALE_RECORDS).where(F.col("date") <= F.lit(newest))
        if before is not None:
            current = current.where(F.col("date") > F.lit(before))
        overwrite_partitions(daily_store_revenue(current).select(*DAILY_SCHEMA.fieldNames()),
                             closed, f"{stage}/{batch_id}/closed")

    run_available(sale_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    final = read_or_empty(spark, closed, DAILY_SCHEMA).select("store_id", "date", "revenue", "sale_count")
    still_open = daily_store_revenue(read_or_empty(spark, state, SALE_RECORDS)) \
        .join(final.select("store_id", "date"), ["store_id", "date"], "left_anti")
    return final.unionByName(still_open.select("store_id", "date", "revenue", "sale_count"))


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows the cutoff job diverted as late, one per arrival."""
    return read_or_empty(spark, f"{out}/late", SALE_RECORDS).select(*SALE_COLUMNS)
