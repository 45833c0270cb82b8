"""Streaming jobs give the batch answer whatever the batching, and survive a restart.

The feed is cut into several files in arrival order; the job first sees only some of
them, stops, and resumes from its checkpoint when the rest arrive.
"""

import os
import random
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmetrics.operators.versions import current_sales
from shelfmetrics.sources.tables import read_table
from shelfmetrics.streaming import sales as ss
from shelfmetrics.streaming import stock as sk
from shelfmetrics.streaming import tables as stream_tables
from tests.builders import D, sales, stock
from tests.conftest import data_root

PARTS = 4


def _split(df, order_col, folder, shuffle_seed=None):
    """Write ``df`` as PARTS files, in ``order_col`` order (or in a shuffled file order)."""
    with_part = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, PARTS + 1):
        path = os.path.join(folder, f"part-{p}")
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(paths)
    return paths


def _feed(paths, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(source, f"{i:03d}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_sales_ingest_and_daily_revenue_resume(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "sale_records")
    paths = _split(raw, "ingested_at", str(tmp_path / "parts"))
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(paths, source, 2)
    ss.stream_daily_store_revenue(spark, source, out, files_per_batch=1)
    _feed(paths, source, PARTS)
    daily = ss.stream_daily_store_revenue(spark, source, out, files_per_batch=1)
    want = ss.daily_store_revenue(current_sales(raw)).select("store_id", "date", "revenue", "sale_count")
    assert _rows(daily) == _rows(want)
    ingested = ss.stream_sales_ingest(spark, source, str(tmp_path / "ingest"), files_per_batch=3)
    assert _rows(ingested) == _rows(current_sales(raw))


def test_cutoff_stream_diverts_late_rows_once(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "sale_records")
    paths = _split(raw, "ingested_at", str(tmp_path / "parts"))
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(paths, source, 3)
    ss.stream_daily_revenue_with_cutoff(spark, source, out, files_per_batch=1)
    _feed(paths, source, PARTS)
    got = ss.stream_daily_revenue_with_cutoff(spark, source, out, files_per_batch=1)
    on_time = raw.where(ss.on_time(7))
    want = ss.daily_store_revenue(current_sales(on_time)).select("store_id", "date", "revenue", "sale_count")
    assert _rows(got) == _rows(want)
    assert ss.late_rows(spark, out).count() == raw.where(~ss.on_time(7)).count()


def test_reorder_alerts_judge_rows_in_date_order_whatever_the_arrival(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "sf0.001"), "inventory_daily")
    paths = _split(raw, "date", str(tmp_path / "parts"), shuffle_seed=3)
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(paths, source, 2)
    sk.stream_reorder_alerts(spark, source, out, files_per_batch=1)
    _feed(paths, source, PARTS)
    got = sk.stream_reorder_alerts(spark, source, out, files_per_batch=1)
    judged = sk.judge(raw.select(*sk.SNAPSHOT).dropDuplicates())
    want = judged.where("alert").select("store_id", "product_id", "date", "closing_stock", "reorder_point")
    assert _rows(got) == _rows(want)


def test_alerts_with_repeats_and_missing_values_over_batches(spark, tmp_path):
    def row(day, closing, **more):
        return {"date": D(2024, 1, day), "store_id": "S1", "product_id": "P1", "closing_stock": closing} | more

    batches = [[row(2, 3), row(2, 3), row(4, 3), row(6, 9), row(6, 9), row(1, 3, store_id=None), row(1, 3, product_id=None)],
               [row(2, 3), row(3, 3, reorder_point=None), row(7, 3), row(3, 3, reorder_point=None), row(5, 2)],
               [row(7, 3), row(3, 3, reorder_point=None)],  # nothing new
               [row(1, 4), row(8, 1, date=None, product_id="P2"), row(8, 1, product_id="P2"), row(9, 1, product_id="P3")]]
    source, out, alerts = str(tmp_path / "source"), str(tmp_path / "out"), []
    for batch in batches:
        stock(spark, batch).coalesce(1).write.mode("append").parquet(source)
        alerts.append(sorted((r.product_id, r.date.day) for r in sk.stream_reorder_alerts(spark, source, out).collect()))
    assert alerts == [[("P1", 2)], [("P1", 2), ("P1", 4), ("P1", 7)], [("P1", 2), ("P1", 4), ("P1", 7)],
                      [("P1", 1), ("P1", 4), ("P1", 7), ("P3", 9)]]


def test_a_first_batch_of_snapshots_is_shuffled_once(spark, tmp_path, monkeypatch):
    plans, rejudge = [], sk.rejudge

    def seen(batch, state):
        rows = rejudge(batch, state)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(sk, "rejudge", seen)
    sk.apply_snapshot_batch(stock(spark, [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1"}]), str(tmp_path / "table"), str(tmp_path / "stage"))
    plan, = plans
    assert plan.count("Exchange hashpartitioning(store_id") == plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", ["sales", "alerts"])
def test_a_batch_stopped_while_partitions_are_replaced_is_finished(spark, tmp_path, monkeypatch, job):
    """The stop is made up: it comes after the old partitions are gone and before the new ones are there."""
    day, source, out = D(2024, 1, 1), str(tmp_path / "source"), tmp_path / "out"
    if job == "sales":
        parts = [sales(spark, [(1, day, "S1", "P1", 1, 10)]), sales(spark, [(2, day, "S1", "P1", 2, 20)])]
        run, table = (lambda: ss.stream_sales_ingest(spark, source, str(out), 1)), out / "sales"
    else:
        parts = [stock(spark, [{"date": day, "store_id": s, "product_id": "P1", "closing_stock": 1}]) for s in ("S1", "S2")]
        run, table = (lambda: sk.stream_reorder_alerts(spark, source, str(out), 1)), out / "snapshots"
    parts[0].coalesce(1).write.parquet(source)
    assert run().count() == 1

    def stop(*_):
        shutil.rmtree(table / "date=2024-01-01")
        raise RuntimeError("stopped")

    parts[1].coalesce(1).write.mode("append").parquet(source)
    with monkeypatch.context() as broken:
        broken.setattr(stream_tables, "replace_partitions", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert run().count() == 2
