"""Toxicity scores: boosted trees over dense features of the text, calibrated.

Two lexicons give most of the evidence: a short list of insults, and word beginnings that
labelled toxic texts use far more than others, which covers inflected words and other
languages. Further features are how near the hits are to a second person, capitals,
punctuation and obfuscated words. The learned lexicon, the trees and the isotonic
calibration each come from labelled documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import Block, blocks

INSULTS = ["asshole", "bastard", "bitch", "clown", "coward", "cretin", "disgusting", "dumb", "dumbass", "filth", "fool", "freak", "garbage", "idiot", "idiots", "imbecile", "jerk", "loser", "losers",
           "moron", "morons", "pathetic", "pig", "scum", "shut", "stupid", "trash", "ugly", "useless", "vermin", "worthless"]
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "tu", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes"]
PREFIXES = range(3, 9)
NEAR = 5
#: Most labelled documents used for training.
MOST_LABELLED = 40_000
FEATURES = ["strongest", "learned_density", "learned_words", "insult_density", "insult_words", "near_second_person", "capitals", "punctuation", "exclamations", "obfuscated", "log_words"]

# digits and signs that stand for letters are read as those letters; other marks part words
FOLD = np.arange(256, dtype=np.uint8)
FOLD[[i for i in range(33, 127) if not chr(i).isalnum()]] = 32
FOLD[list(b"013457@$")] = list(b"oieastas")
LETTER = np.array([chr(i).isalpha() and i < 128 or i >= 128 for i in range(256)])
UPPER = np.array([65 <= i <= 90 for i in range(256)])
STAND_IN = np.isin(np.arange(256), list(b"013457@$*"))
MARK = np.array([33 <= i < 127 and not chr(i).isalnum() for i in range(256)])


def folded(column: pa.Array) -> Iterator[Block]:
    for block in blocks(pc.utf8_lower(column)):
        yield Block(FOLD[block.data], block.bounds)


def list_hashes(words: list[str]) -> np.ndarray:
    return np.unique(next(folded(pa.array([" ".join(words)]))).hashes())


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def learned_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word beginnings and the log of how much more often toxic texts have them.

    ``labelled``: text and label. A beginning needs three toxic texts, and half a percent of
    all toxic ones, so there are at most 200 times as many as a toxic text has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found, at = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), [], 0
            for block in folded(batch.column(0)):
                owner = np.repeat(np.arange(len(block)), np.diff(block.first_word))
                for length in PREFIXES:
                    words, hashes = block.prefixes(length)
                    pairs = np.unique(np.rec.fromarrays((hashes, owner[words])))
                    found.append((pairs.f0.view(np.int64), labels[at + pairs.f1]))
                at += len(block)
            if found:
                hashes, back = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                toxic = np.concatenate([f[1] for f in found])
                counts = [np.bincount(back, w, len(hashes)).astype(np.int64) for w in (toxic, 1 - toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes, *counts)], names=["start", "toxic", "clean"])

    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    counts = labelled.select("text", "label").mapInArrow(count, "start long, toxic long, clean long").groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    rows = counts.where(F.col("toxic") >= max(3, totals[0] / 200)).select("start", odds.alias("odds")).where("odds > 1.5").collect()
    starts = np.array([r.start for r in rows], np.int64).view(np.uint64)
    order = np.argsort(starts)
    return starts[order], np.array([r.odds for r in rows], float)[order]


def text_features(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The FEATURES of each text, a row each."""
    starts, odds = lexicon
    insults, second = list_hashes(INSULTS), list_hashes(SECOND_PERSON)
    found, shape = [], []
    for block in folded(column):
        n, at, hashes = len(block), block.first_word, block.hashes()
        score = np.zeros(len(hashes))
        for length in PREFIXES if len(starts) else ():
            words, begun = block.prefixes(length)
            place = np.minimum(np.searchsorted(starts, begun), len(starts) - 1)
            np.maximum.at(score, words, np.where(starts[place] == begun, odds[place], 0))
        insult = np.isin(hashes, insults)
        hit = (insult | (score > 2)).astype(np.int64)
        owner = np.repeat(np.arange(n), np.diff(at))
        around = np.concatenate(([0], np.cumsum(hit)))
        place = np.arange(len(hashes))
        low, high = np.maximum(place - NEAR, at[owner]), np.minimum(place + NEAR + 1, at[owner + 1])
        near = np.isin(hashes, second) & (around[high] > around[low])
        strongest = np.zeros(n)
        np.maximum.at(strongest, owner, score)
        words = np.maximum(np.diff(at), 1)
        found.append(np.stack([strongest, text_sums(score, at) / words, text_sums(score > 2, at), text_sums(insult, at) / words, text_sums(insult, at), text_sums(near, at) / words], axis=1))
    for block in blocks(column):
        size, words = np.maximum(np.diff(block.bounds), 1), np.diff(block.first_word)
        inside = np.zeros(len(block.data), bool)
        inside[1:-1] = STAND_IN[block.data[1:-1]] & LETTER[block.data[:-2]] & LETTER[block.data[2:]]
        rates = [text_sums(kind, block.bounds) / size for kind in (UPPER[block.data], MARK[block.data], block.data == 33)]
        shape.append(np.stack([*rates, text_sums(inside, block.bounds) / np.maximum(words, 1), np.log1p(words)], axis=1))
    return np.concatenate((np.concatenate(found), np.concatenate(shape)), axis=1) if found else np.zeros((0, len(FEATURES)))


def featured(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` (key, text, label) with the FEATURES in place of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(1), lexicon)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *map(pa.array, values.T.copy())], names=["key", "label", *FEATURES])

    rows = docs.select("key", F.col("text").cast("string"), F.col("label").cast("double")).mapInArrow(run, "key long, label double, " + ", ".join(f"{f} double" for f in FEATURES))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("key", "label", "features")


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The texts of ``known``'s documents; its at most MOST_LABELLED rows go to the texts, which are not shuffled."""
    return docs.join(F.broadcast(known), "doc_id").select(F.col("doc_id").alias("key"), "text", "label", "part")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score from 0 to 1 for each document: doc_id and score.

    ``labels``: doc_id and toxic (0 or 1) of the documents to learn from; of more than
    MOST_LABELLED, a fixed sample is used. The lexicon, the trees and the calibration each
    learn from documents of their own, or from all if there are under three of a kind. Only
    the text is scored. Null and empty texts
    get the score of a text without any evidence. Labels of one kind only, or none, give
    every document the share of toxic labels (0 without labels). Repeated rows are scored
    each by itself; other columns play no part.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    docs, total = docs.select("doc_id", "text"), known.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    known = known.where(place < int((1 << 30) * min(1.0, MOST_LABELLED / max(total, 1))))
    # each label is dealt over the parts by itself; there are at most MOST_LABELLED rows
    part = F.pmod(F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")), F.lit(4))
    known = known.withColumn("part", part)
    rows = stored(labelled_texts(docs, known), "toxicity-labels")
    parts = (rows.where("part < 2"), rows.where("part = 2"), rows.where("part = 3"))
    dealt = {(r.label, r.part) for r in rows.select("label", F.greatest("part", F.lit(1)).alias("part")).distinct().collect()}
    labels_seen = {label for label, _ in dealt}
    if len(labels_seen) < 2:
        return docs.select("doc_id", F.lit(float(max(labels_seen, default=0))).alias("score"))
    if len(dealt) < 6:
        parts = (rows,) * 3
    lexicon = learned_lexicon(parts[0])
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(stored(featured(parts[1], lexicon).coalesce(4), "toxicity-trees"))
    chance = vector_to_array("probability")[1].alias("chance")
    seen = stored(trees.transform(featured(parts[2], lexicon)).select("label", chance), "toxicity-calibration")
    calibrated = IsotonicRegression(featuresCol="chance", predictionCol="level").fit(seen)
    every = featured(docs.select(F.col("doc_id").alias("key"), "text", F.lit(0).alias("label")), lexicon)
    scored = calibrated.transform(trees.transform(every).select("key", chance))
    # texts on one level of the calibration keep the order the trees give them
    return scored.select(F.col("key").alias("doc_id"), (0.98 * F.col("level") + 0.02 * F.col("chance")).alias("score"))
