"""Idempotent partition writes shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARK = T.StructType([T.StructField("id", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path``, or an empty table of ``schema`` before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_staged(spark: SparkSession, stage: str) -> bool:
    """Whether ``stage`` holds all rows of a batch. The mark is written after them."""
    return not read_or_empty(spark, f"{stage}/_complete", MARK).isEmpty()


def replace_partitions(spark: SparkSession, stage: str, path: str, column: str = "date") -> None:
    """Replace the ``column`` partitions of ``path`` that ``stage`` holds rows for."""
    (spark.read.parquet(stage).sortWithinPartitions(column)
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(column).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, stage: str, column: str = "date") -> None:
    """Replace the ``column`` partitions of ``path`` that ``df`` holds rows for; keep the others.

    ``df`` is first written to ``stage`` (it may read from ``path`` itself), then copied
    over with dynamic partition overwrite. A stop in between can leave ``path`` without
    some partitions; a rerun of the batch then finishes from the complete stage, which
    still has their rows, and doesn't read ``path``. So each batch needs a stage of its own.
    """
    spark = df.sparkSession
    if not is_staged(spark, stage):
        df.write.mode("overwrite").parquet(stage)
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{stage}/_complete")
    replace_partitions(spark, stage, path, column)


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (resumable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
