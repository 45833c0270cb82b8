"""The shingle join against a comparison of all pairs."""

import random

import pytest

from shelfmetrics.llm import shingle_join
from shelfmetrics.llm.shingle_join import similar_documents
from tests.llm.corpus import clashing, documents, odd_documents, prose
from tests.llm.test_near_copies import brute_force, edited


def corpus(rng):
    texts = []
    for size in (1, 2, 3, 8, 70):  # groups of copies with up to six changed words
        base = prose(rng, 120)
        texts += [edited(rng, base, rng.randint(0, 6)) for _ in range(size)]
    step = prose(rng, 150)
    for _ in range(12):  # each like the one before, the last unlike the first
        texts.append(step)
        step = edited(rng, step, 2)
    passage = prose(rng, 80)
    texts += [passage + " " + prose(rng, rng.randint(5, 60)) for _ in range(60)]  # around the limit
    texts += ["Same Words", "same words", "same", None, "", "  ", texts[3], texts[3]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("common_in, task_shingles", [(1000, 1 << 22), (5, 2000)])
def test_components_match_all_pairs(spark, monkeypatch, common_in, task_shingles):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task_shingles)
    texts = corpus(random.Random(common_in))
    expected, sizes = brute_force(texts, 5, 80)
    rows = {r.doc_id: r for r in similar_documents(documents(spark, texts), common_in=common_in).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes


def test_odd_rows_and_empty_tables(spark):
    docs, n = odd_documents(spark)
    rows = similar_documents(docs).collect()
    assert len(rows) == n
    assert [r.component_id for r in rows if r.doc_id is None] == [None, None]
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == {i: i for i in range(10)}
    assert similar_documents(clashing(documents(spark, ["x"])).limit(0)).collect() == []
