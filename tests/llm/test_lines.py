"""Line de-duplication against a plain version, and line quality."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from shelfmetrics.llm.line_quality import Chains, chance, forward_backward, line_features, quality_scores
from shelfmetrics.llm.line_runs import drop_repeated_lines
from tests.llm.corpus import LOWER, documents, prose


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(2)
    common = [prose(rng, 12) + " " + "z" * 40 for _ in range(4)]
    texts = ["\n".join(rng.choice([prose(rng, 9), rng.choice(common), " " + rng.choice(common).upper() + "\t", "short"]) for _ in range(rng.randint(1, 6))) for _ in range(40)] + [None, "", "\n\n"]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    dropped = 0
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept_text) == (len(lines), len(lines) - len(stay), "\n".join(stay))
        dropped += len(lines) - len(stay)
    assert dropped > 20


def test_forward_backward_matches_all_labellings():
    rng = np.random.default_rng(3)
    stay, first = np.array([0.7, 1.3]), np.array([0, 4, 5, 11])
    evidence = rng.normal(size=11)
    ahead, behind = forward_backward(evidence, Chains.of(first), stay)
    for a, b in itertools.pairwise(first):
        total, good = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            score = np.dot(labels, evidence[a:b]) + sum(stay[x] for x, y in itertools.pairwise(labels) if x == y)
            total += np.exp(score)
            good += np.exp(score) * np.array(labels)
        assert np.allclose(chance(ahead + behind)[a:b], good / total)


def test_line_features_have_a_row_for_each_line():
    texts = ["a b\nc", "", "\n", None, "x\n\ny\n"]
    found = list(line_features(pa.array(texts)))
    lines = [line for text in texts for line in (text or "").split("\n")]
    assert [int(n) for _, lengths, _ in found for n in lengths] == [len(line) for line in lines]
    assert found[0][2].tolist() == [0, 2, 3, 5, 6, 10]


def test_quality_tells_tables_from_prose(spark):
    rng = random.Random(4)
    def text(good):
        if good:
            return "\n".join(prose(rng, 30).capitalize() + "." for _ in range(4))
        return "\n".join([prose(rng, 20) + "."] + [" | ".join(prose(rng, 1) for _ in range(20)) for _ in range(5)])

    docs = documents(spark, [text(i % 3 > 0) for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert sum((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)) >= 97
