"""Entry points over a folder of corpus tables, each ``(spark, folder) -> DataFrame``.

They apply the operators of this package to whole tables and derive the digest columns
that make results easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmetrics.llm import centroids, fertility, line_quality, line_runs, mixing, near_copies, page_language, shingle_join, templates, toxicity
from shelfmetrics.llm.tables import table


def fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the base rules and the tokeniser fertility bands keep."""
    judged = fertility.quality_rules(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "reason", "tokens_per_word", "chars_per_token", "token_entropy", "byte_share")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because many documents hold them, and a hash of the rest."""
    cleaned = line_runs.drop_repeated_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingle sets are at least 80% alike."""
    return near_copies.near_copies(table(spark, folder, "documents"), width=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other names or numbers."""
    return templates.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def held_out() -> Column:
    """A fifth of the documents, by their id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels that are not held out."""
    scored = toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labels that are not held out."""
    scored = line_quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_lines", "n_bad_lines")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from text, markup and address; documents teach the languages."""
    return page_language.page_languages(table(spark, folder, "pages"), table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for each embedding."""
    return centroids.clusters(table(spark, folder, "embeddings"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 80% alike, with no pair missed."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))
