"""The language of web pages, from everything that hints at it.

Three kinds of evidence are multiplied: how likely the text is in each language, how often
pages of a language carry the page's declared markup language, and a prior from the page's
address. The prior is smoothed down a hierarchy: all pages, the address suffix, the
domain, the host. A host with many pages speaks for itself and one with a few leans on its
domain; a page never counts towards its own prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import blocks

#: Byte triples are counted in this many buckets.
BUCKETS = 1 << 14
#: Neighbouring triples share their bytes, so each counts for a third.
OVERLAP = 3
TAGS = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&\w+;"


def triples(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the bucket of each byte triple, and where each text begins."""
    for block in blocks(pc.utf8_lower(column)):
        data = np.where(block.data < 65, 32, block.data).astype(np.int64)
        bucket = np.zeros(len(data), np.int64)
        bucket[:-2] = ((data[:-2] * 31 + data[1:-1]) * 127 + data[2:]) % BUCKETS
        yield bucket, block.bounds


def language_models(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each bucket in each. ``texts``: text and lang, all of which count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column(1).to_pylist(), 0
            for bucket, bounds in triples(batch.column(0)):
                for i in range(len(bounds) - 1):
                    of_lang = found.setdefault(langs[at + i], np.zeros(BUCKETS, np.int64))
                    of_lang += np.bincount(bucket[bounds[i] : bounds[i + 1]], minlength=BUCKETS)
                at += len(bounds) - 1
        for lang, counts in found.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "bucket", "n"])

    rows = texts.where("lang is not null").select(F.col("text").cast("string"), "lang").mapInArrow(count, "lang string, bucket long, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[np.searchsorted(langs, table.column("lang").to_numpy().astype(str)) if langs else [], table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, likelihoods: np.ndarray) -> DataFrame:
    """page_id, host, declared and the log-likelihood of the page's text in each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for bucket, bounds in triples(pc.replace_substring_regex(batch.column(3), TAGS, " ")):
                sums = np.concatenate((np.zeros((1, len(likelihoods))), np.cumsum(likelihoods[:, bucket].T, axis=0)))
                found.append(np.diff(sums[bounds], axis=0) / OVERLAP)
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(np.concatenate(found)), pa.list_(pa.float64()))], names=["page_id", "host", "declared", "text"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id long, host string, declared string, text array<double>")


def shares(scores: Column) -> Column:
    """Log-scores as shares that sum to one."""
    raised = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(raised, lambda s: s / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, texts: DataFrame, weight: float = 5.0) -> DataFrame:
    """For each page: page_id, lang, confidence, text_lang, declared and host.

    ``texts`` (text, lang) teaches the languages. ``weight``: how many pages a prior higher
    up the hierarchy is worth. A null, empty or tag-only page has no text evidence and is
    named by declaration and address; without those either, by the most common language. Unreadable
    addresses give no prior of their own. Repeated rows are named each by itself and count
    each for their host. Without texts that have a language, lang is null.
    """
    langs, likelihoods = language_models(texts)
    if not langs:
        return pages.select(F.col("page_id").cast("long"), F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"))
    rows = text_evidence(pages, likelihoods).withColumn("own", shares(F.col("text")))
    host = F.when(F.col("host") != "", F.col("host"))
    rows = stored(rows.withColumn("suffix", F.substring_index(host, ".", -1)).withColumn("domain", F.substring_index(host, ".", -2)), "page-evidence")

    def counted(key: str) -> DataFrame:
        sums = rows.where(F.col(key) != "").groupBy(F.col(key).alias(f"of_{key}")).agg(*(F.sum(F.col("own")[k]).alias(f"s{k}") for k in range(len(langs))))
        return sums.select(f"of_{key}", F.array(*(f"s{k}" for k in range(len(langs)))).alias(f"by_{key}"))

    everything = rows.agg(*(F.sum(F.col("own")[k]) for k in range(len(langs)))).first()
    prior = F.array(*(F.lit(float(n or 0) + 1) for n in everything))
    prior = F.transform(prior, lambda n: n / (sum(n or 0 for n in everything) + len(langs)))
    found = rows
    for key in ("suffix", "domain", "host"):
        found = found.join(counted(key), F.col(key) == F.col(f"of_{key}"), "left")
        others = F.zip_with(F.coalesce(f"by_{key}", "own"), "own", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        total = F.aggregate(others, F.lit(weight), lambda a, b: a + b)
        found = found.withColumn("prior", F.zip_with(others, prior, lambda n, above: (n + weight * above) / total))
        prior = F.col("prior")
    # how often the pages of each language declare this one
    declared = counted("declared")
    said = F.zip_with(F.coalesce("by_declared", "own"), "own", lambda n, own: F.greatest(n - own, F.lit(0.0)) + 0.5)
    of_lang = F.array(*(F.lit(float(n or 0) + 1) for n in everything))
    found = found.join(declared, F.col("declared") == F.col("of_declared"), "left")
    found = found.withColumn("declares", F.when(F.col("declared") != "", F.zip_with(said, of_lang, lambda n, all_n: n / all_n)).otherwise(F.array_repeat(F.lit(1.0), len(langs))))
    score = F.zip_with("text", F.zip_with("prior", "declares", lambda p, d: F.log(p) + F.log(d)), lambda a, b: a + b)
    found = found.withColumn("score", score).withColumn("chances", shares(F.col("score")))
    named = lambda values: F.element_at(F.array(*map(F.lit, langs)), F.array_position(values, F.array_max(values)).cast("int"))
    return found.select("page_id", named(F.col("chances")).alias("lang"), F.array_max("chances").alias("confidence"), named(F.col("own")).alias("text_lang"), "declared", "host")
