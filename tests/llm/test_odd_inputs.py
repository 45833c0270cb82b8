"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import random

import pytest

import corpus_pipeline
from shelfmetrics.llm import fertility, line_quality, line_runs, mixing, near_copies, toxicity
from tests.llm.corpus import SCHEMA, clashing, odd_documents, prose


def labels(spark, name):
    return spark.createDataFrame([(i, i % 2) for i in range(10)], f"doc_id long, {name} int")


def items(spark):
    return spark.createDataFrame([(1, "one two three four five six"), (2, None)], "item_id long, text string")


ROW_FOR_ROW = {
    "quality rules": lambda s, d: fertility.quality_rules(d),
    "toxicity": lambda s, d: toxicity.toxicity_scores(d, labels(s, "toxic")),
    "line quality": lambda s, d: line_quality.quality_scores(d, labels(s, "quality")),
    "near copies": lambda s, d: near_copies.near_copies(d),
    "mix": lambda s, d: mixing.mix(d),
    "repeated lines": lambda s, d: line_runs.drop_repeated_lines(d),
}


@pytest.mark.parametrize("name", ROW_FOR_ROW)
def test_each_odd_row_gets_a_result(spark, name):
    docs, n = odd_documents(spark)
    assert len(ROW_FOR_ROW[name](spark, docs).collect()) == n


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    items(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, _ = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        result.collect()


def test_pipeline_stages_on_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    rng = random.Random(4)
    question, plain, other = prose(rng, 12), prose(rng, 40), prose(rng, 40)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = f"{other} {question} {other[:50]}"
    rows = [(1, plain)] * 3 + [(2, plain), (3, other), (None, plain), (None, leaked), (None, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], SCHEMA)
    found = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)
    in_order = lambda rows: sorted(rows, key=str)
    assert found(corpus_pipeline.near_dedup) == in_order([(1, plain), (3, other), (None, leaked), (None, None), (4, None)])
    assert found(corpus_pipeline.decontamination) == in_order(r for r in rows if r[1] != leaked)
    assert found(corpus_pipeline.source_mix) == in_order(rows)


def test_near_copies_keep_rows_without_an_id(spark):
    docs, _ = odd_documents(spark)
    rows = [r for r in near_copies.near_copies(docs).collect() if r.doc_id is None]
    assert [(r.component_id, r.kept) for r in rows] == [(None, True)] * 2
