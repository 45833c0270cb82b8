"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from features of the line and its neighbours, and from
the labels beside it. The forward-backward pass gives each line's chance of being good;
weighted by length, these chances are the document's quality.

Labels are known for documents only. A first model without links between lines, trained
with each line bearing its document's label, finds the lines of bad documents that look
good; the chain is trained on the labels corrected that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import blocks

#: Most labelled documents used for training, and the lines they may have together.
MOST_LABELLED = 12_000
MOST_LINES = 250_000
#: For training, longer documents are cut into chains of this many lines.
CHAIN = 64

_CHAR = [chr(i) for i in range(256)]
KINDS = np.array([[c.islower() and c < "\x80" for c in _CHAR], [c.isupper() and c < "\x80" for c in _CHAR], [c.isdigit() and c < "\x80" for c in _CHAR],
                  [c < "\x80" and c.isprintable() and not c.isalnum() and c not in " .,;:'\"-" for c in _CHAR]])
#: Shares of characters by kind, of repeated words, of words that end in a sign, of one-character words; lengths.
LINE_FEATURES = len(KINDS) + 6


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    upto = np.concatenate(([0], np.cumsum(values)))
    return upto[ends] - upto[starts]


def line_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: features of their lines and neighbours, lengths, first line of each text."""
    for block in blocks(column):
        data, n = block.data, len(block)
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate((block.bounds[:-1], breaks + 1)), kind="stable")
        # a break at the very end of a text begins one more, empty line of that text
        first = np.arange(n + 1) + np.searchsorted(breaks, block.bounds)
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        ends[first[1:] - 1] = block.bounds[1:]
        size = np.maximum(ends - starts, 1)
        hashes = block.hashes()
        a, b = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
        words = np.maximum(b - a, 1)
        again = np.concatenate(([False], hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(0, bool)
        signed = KINDS[3][data[block.ends - 1]] if len(hashes) else again
        single = block.ends - block.starts == 1
        own = [sums(kind[data], starts, ends) / size for kind in KINDS] + [sums(k, a, b) / words for k in (again, signed, single)]
        text_words = np.repeat(np.diff(block.first_word), np.diff(first))
        own = np.stack([*own, np.log1p(b - a) / 5, (b == a).astype(float), np.exp(-text_words / 5)], axis=1)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[first[:-1]], after[first[1:] - 1] = 0, 0
        yield np.concatenate((own, np.sqrt(own), before, after, np.ones((len(own), 1))), axis=1), ends - starts, first


@dataclass(frozen=True)
class Chains:
    """Sequences of lines, ordered so that at each step those not yet ended come first."""

    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray) -> Chains:
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        return cls(first[:-1][order], lengths[order])

    def steps(self) -> list[np.ndarray]:
        """The places of the k-th lines."""
        longest = int(self.lengths[0]) if len(self.lengths) else 0
        running = np.searchsorted(-self.lengths, -np.arange(longest), "left")
        return [self.starts[:m] + k for k, m in enumerate(running)]


def passed_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """What a neighbour's log-odds of being good say about a line; ``stay``: for bad and good."""
    return np.logaddexp(0, odds + stay[1]) - np.logaddexp(stay[0], odds)


def forward_backward(evidence: np.ndarray, chains: Chains, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each line given the lines up to it, and what the lines behind it add."""
    ahead, behind, steps = evidence.copy(), np.zeros_like(evidence), chains.steps()
    for now in steps[1:]:
        ahead[now] += passed_on(ahead[now - 1], stay)
    for now in reversed(steps[1:]):
        behind[now - 1] = passed_on(evidence[now] + behind[now], stay)
    return ahead, behind


def chance(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def fitted(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, chains: Chains, linked: bool, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of equal neighbours, by gradient ascent of the likelihood."""
    theta, stay = np.zeros(features.shape[1]), np.zeros(2)
    mean, square = np.zeros(len(theta) + 2), np.zeros(len(theta) + 2)
    later = np.concatenate(chains.steps()[1:]) if linked and len(chains.steps()) > 1 else np.zeros(0, np.int64)
    for k in range(1, rounds + 1):
        evidence = features @ theta
        ahead, behind = forward_backward(evidence, chains, stay) if linked else (evidence, 0)
        slope = features.T @ (weights * (labels - chance(ahead + behind))) / weights.sum() - penalty * theta
        moves = np.zeros(2)
        if len(later):
            before, after = ahead[later - 1], evidence[later] + behind[later]
            joint = np.stack([np.full(len(later), stay[0]), after, before, before + after + stay[1]])
            joint = np.exp(joint - joint.max(axis=0))
            joint /= joint.sum(axis=0)
            both = labels[later] + labels[later - 1]
            moves = np.array([(weights[later] * ((both == v) - joint[j])).sum() for v, j in ((0, 0), (2, 3))]) / weights.sum() - penalty * stay
        step = np.concatenate((slope, moves))
        mean, square = 0.9 * mean + 0.1 * step, 0.99 * square + 0.01 * step**2
        move = 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        theta, stay = theta + move[:-2], stay + move[-2:]
    return theta, stay


def trained(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on ``rows`` (text, label). Each text weighs the same, however many chains of CHAIN lines it is cut into."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column(1).to_numpy(), 0
            for features, _, first in line_features(batch.column(0)):
                parts = [(labels[at + i], b - b0, features[a : min(a + CHAIN, b)].astype(np.float32).tobytes()) for i, (b0, b) in enumerate(zip(first[:-1], first[1:])) for a in range(b0, b, CHAIN)]
                at += len(first) - 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.int64(), pa.binary()))], names=["label", "n_lines", "lines"])

    chains = rows.select(F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(cut, "label int, n_lines long, lines binary").toArrow()
    width = 4 * LINE_FEATURES + 1
    parts = [np.frombuffer(p.as_buffer(), np.float32).reshape(-1, width) for p in chains.column("lines")]
    first = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    features, labels = np.concatenate(parts).astype(float), np.repeat(chains.column("label").to_numpy(), np.diff(first)).astype(float)
    weights = np.repeat(1 / chains.column("n_lines").to_numpy(), np.diff(first))
    # both labels weigh the same
    weights *= np.where(labels > 0, (weights * (labels == 0)).sum() / (weights * labels).sum(), 1)
    places = Chains.of(first)
    theta, stay = fitted(features, labels, weights, places, linked=False)
    looks_good = (features @ theta > 0) & (labels == 0)
    all_good = np.logical_and.reduceat(looks_good, first[:-1])
    labels[looks_good & ~np.repeat(all_good, np.diff(first))] = 1
    return fitted(features, labels, weights, places, linked=True)


def line_quality(column: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: each line's chance of being good, its length, and the first line of each text."""
    for features, lengths, first in line_features(column):
        ahead, behind = forward_backward(features @ model[0], Chains.of(first), model[1])
        yield chance(ahead + behind), lengths, first


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1, higher is better), n_lines and n_bad_lines of each document.

    ``labels``: doc_id and quality (0 or 1) of the documents to learn from; of more than
    MOST_LABELLED, or with more than MOST_LINES lines, a fixed sample is used, each text whole. Only the text is scored. Null and empty texts
    are one empty line and scored as such. Labels of one kind only, or none, give every
    document the share of good labels (0 without labels) and no bad lines. Repeated rows
    are scored each by itself; other columns play no part.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    docs, share = docs.select("doc_id", "text"), MOST_LABELLED / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, share)))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    rows = stored(docs.join(known, "doc_id").select("doc_id", "text", "label", n_lines.alias("n_lines")), "quality-labels")
    # at most MOST_LABELLED rows; the very longest come last, so that they don't take the others' place
    drawn = Window.orderBy(F.col("n_lines") > MOST_LINES // 100, F.xxhash64("doc_id", F.lit(1)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    lines = rows.select("doc_id", F.sum("n_lines").over(drawn).alias("lines")).where(F.col("lines") <= MOST_LINES)
    rows = rows.join(lines.select("doc_id").distinct(), "doc_id", "left_semi").select("text", "label")
    both = [r.label for r in rows.select("label").distinct().collect()]
    if len(both) < 2:
        return docs.select("doc_id", F.lit(float(both[0] if both else 0)).alias("score"), n_lines.cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_bad_lines"))
    model = trained(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for good, lengths, first in line_quality(batch.column(1), model):
                size = lengths + 1.0
                found.append(np.stack([np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]), np.diff(first), np.add.reduceat((good < 0.5).astype(float), first[:-1])]))
            if found:
                score, lines, bad = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array(lines.astype(np.int64)), pa.array(bad.astype(np.int64))], names=["doc_id", "score", "n_lines", "n_bad_lines"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, n_lines long, n_bad_lines long")
