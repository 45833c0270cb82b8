"""Line de-duplication with levelled sorted runs of line hashes.

Each batch of documents adds a run: its lines' hashes in order, with the number of
documents that hold them and the largest of those. When a level is full its runs are
merged into one run of the next level, so there are always few runs to read and each
hash is rewritten a few times only. A batch is cleaned by joining its hashes with the
runs and leaving out the lines found there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STRIPPED = " \t\n\x0b\x0c\r"
HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(STRIPPED)), UPPER, LOWER)


def text_lines(text: str) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_hashes(docs: DataFrame, least_chars: int = 40) -> DataFrame:
    """doc_id and a 128-bit hash of each line whose key has ``least_chars`` code points or more."""
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(text_lines("text")).alias("line"))
    keys = lines.select("doc_id", line_key(F.col("line")).alias("key")).where(F.length("key") >= least_chars)
    return keys.select("doc_id", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))


class LineRuns:
    """Runs (hash, docs, last_doc), by level. No document may be in two batches."""

    def __init__(self, fan_in: int = 4) -> None:
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, hashes: DataFrame) -> None:
        """Add a batch of ``line_hashes`` as a run, and merge the levels that are full."""
        each = hashes.dropDuplicates(["doc_id", *HASH])
        run = each.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        self.levels[0].append(stored(run.sortWithinPartitions(*HASH), "line-run"))
        for k, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(stored(self._merged(level).sortWithinPartitions(*HASH), "line-run"))
                level.clear()

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def merged(self) -> DataFrame:
        return self._merged([run for level in self.levels for run in level])


def repeated_lines(hashes: DataFrame, runs: LineRuns, least_docs: int = 5) -> DataFrame:
    """For each document, the hashes of its lines that ``least_docs`` documents hold and a later one keeps."""
    common = runs.merged().where(F.col("docs") >= least_docs)
    found = hashes.join(common, HASH).where(F.col("doc_id") < F.col("last_doc"))
    return found.groupBy("doc_id").agg(F.collect_set("hash_a").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, batches: int = 4, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (before) and ``n_dropped`` to every document.

    Lines whose key (see ``line_key``) has ``least_chars`` code points or more and is in
    ``least_docs`` documents or more stay only in the document with the largest doc_id;
    there, repeats stay too. Null and empty texts are one empty line. Rows that share a
    doc_id are one document; rows without one lose nothing and don't count. Other columns
    pass unchanged, but for those that have the name of a new one.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    hashes = stored(line_hashes(docs, least_chars).withColumn("batch", batch), "line-hashes")
    runs = LineRuns()
    for k in range(batches):
        runs.add(hashes.where(F.col("batch") == k))
    gone = repeated_lines(hashes, runs, least_docs).withColumnRenamed("doc_id", "repeated_in")
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text").join(gone, F.col("doc_id") == F.col("repeated_in"), "left").drop("repeated_in")
    lines = text_lines("text")
    stays = F.filter(lines, lambda line: ~F.array_contains("repeated", F.xxhash64(line_key(line))) | (F.length(line_key(line)) < least_chars))
    rows = rows.withColumn("kept_lines", F.when(F.col("repeated").isNotNull(), stays))
    rows = (rows.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("kept_lines"), F.lit(0)).cast("long"))
            .withColumn("kept_text", F.coalesce(F.array_join("kept_lines", "\n"), "text", F.lit(""))))
    new = ["n_lines", "n_dropped", "kept_text"]
    return rows.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in new), *new)
