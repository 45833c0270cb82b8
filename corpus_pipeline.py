"""Cleaning a text corpus in stages, each written as Parquet before the next one reads it.

Documents pass quality rules, lose lines that many others repeat, are reduced to one of
each group of near copies, are checked for benchmark questions, and are mixed by source.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/mixed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.llm import fertility, line_runs, mixing, near_copies, templates
from shelfmetrics.llm.tables import stored, table


def identified(docs: DataFrame) -> DataFrame:
    """``document``, the whole row, with doc_id, text and source.

    A row without a doc_id gets a large number made from its text, so that it can be traced;
    rows of that kind with equal texts count as repeated rows.
    """
    traced = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.select(F.struct("*").alias("document"), F.coalesce("doc_id", traced).alias("doc_id"), "text", "source")


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``identified`` rows whose doc_id is not in ``ids``."""
    return rows.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rules and the tokeniser fertility bands keep.

    Null, empty and very short texts go; repeated rows are judged each by itself.
    """
    whole = docs.select(F.struct("*").alias("document"), "lang", "text")
    return fertility.quality_rules(whole, keep=["document", "lang"]).where("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many share, but for one that keeps them.

    Every row stays, repeated ones and those without text or doc_id too.
    """
    cleaned = line_runs.drop_repeated_lines(docs.select(F.struct("*").alias("document"), "doc_id", "text"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Of rows that share a doc_id one stays. Texts without words are copies of nothing.
    """
    rows = identified(docs)
    left = without(rows, near_copies.near_copies(rows).where("not kept"))
    repeated = stored(rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        one = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("document").alias("document"))
        left = without(left, repeated).select("document").union(one.select("document"))
    return left.select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark table.

    Repeated rows stay or go together; texts without words stay.
    """
    rows = identified(docs)
    return without(rows, templates.benchmark_leaks(rows, table(spark, sf_dir, "benchmark"))).select("document.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often each is taken.

    Each row appears once. Rows that share a doc_id are taken equally often, as often as
    the one taken most. Documents without a source are a source of their own.
    """
    rows = identified(docs)
    copies = mixing.mix(rows).groupBy("doc_id").agg(F.max("copies").alias("times")).where("times > 0")
    return rows.join(copies, "doc_id").select("document.*", F.col("times").alias("copies"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return stored(STAGES[-1][1](spark, docs, sf_dir), "mixed-documents")
