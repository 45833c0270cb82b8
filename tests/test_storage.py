"""Stored tables: typed loads with quarantine, upserts, date-partitioned reloads, exports.

Hand-built rows are made up for the tests.
"""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from shelfmetrics.operators.versions import current_sales
from shelfmetrics.plans import star
from shelfmetrics.sources import storage
from shelfmetrics.sources.tables import RetailTables
from shelfmetrics.sources.uploads import conform_sale_uploads, write_conformed_uploads
from tests.builders import D, money, products, sales, stock, stores
from tests.conftest import data_root


def test_load_quarantines_nulls_and_conflicting_keys(spark, tmp_path):
    t0 = datetime.datetime(2024, 1, 2, 8)
    raw = {
        "stores": stores(spark, [("S1", "North"), ("S1", "North"), ("S2", None)]),
        "products": products(spark, [("P1", "A", 2), ("P2", "A", None)]),
        "inventory_daily": stock(spark, [
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 4},
            {"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 5},
            {"date": D(2024, 1, 2), "store_id": "S1", "product_id": "P1", "received_qty": None}]),
        "sales": sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 10), (1, D(2024, 1, 1), "S1", "P1", 2, 20, t0),
                               (2, D(2024, 1, 1), "S1", "P1", 1, 10)]),
    }
    counts = {r.table_name: (r.rows_in, r.rows_written, r.rows_quarantined)
              for r in storage.load_retail_tables(raw, str(tmp_path)).collect()}
    assert counts == {"stores": (3, 1, 1), "products": (2, 1, 1), "inventory_daily": (3, 0, 3), "sales": (3, 2, 0)}
    kept = spark.read.parquet(str(tmp_path / "sales")).where("sale_id = 1").first()
    assert kept.quantity == 2


def test_load_of_empty_tables_counts_nothing(spark, tmp_path):
    stock(spark, []).write.parquet(str(tmp_path / "stock"))
    raw = {"stores": stores(spark, []), "sales": sales(spark, []).limit(0), "inventory_daily": spark.read.parquet(str(tmp_path / "stock"))}
    assert sorted(map(tuple, storage.load_retail_tables(raw, str(tmp_path / "out")).collect())) == [("inventory_daily", 0, 0, 0), ("sales", 0, 0, 0), ("stores", 0, 0, 0)]


def test_load_reads_its_input_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(store):
        reads.add(1)
        return store

    rows = stock(spark, [{"date": D(2024, m, 1), "store_id": "S1", "product_id": "P1"} for m in (1, 1, 2, 3)])
    kept = rows.where(read.asNondeterministic()("store_id") == "S1")
    assert tuple(storage.load_retail_tables({"inventory_daily": kept}, str(tmp_path)).first()) == ("inventory_daily", 4, 3, 0)
    assert reads.value == 4
    assert sorted(r.year_month for r in spark.read.parquet(str(tmp_path / "inventory_daily")).collect()) == ["2024-01", "2024-02", "2024-03"]


def test_merge_prefers_latest_stamp_then_feed_and_is_idempotent(spark, tmp_path):
    feed = sales(spark, [(1, D(2024, 1, 1), "S1", "P1", 1, 10, datetime.datetime(2024, 1, 2))])
    uploads = spark.createDataFrame(
        [(1, D(2024, 1, 1), "S1", "P1", 3, money(10), 0.0, money(30), datetime.datetime(2024, 1, 5), "U1", 2),
         (2, D(2024, 1, 1), "S1", "P1", 1, money(10), 0.0, money(10), datetime.datetime(2024, 1, 5), "U1", 3),
         (2, D(2024, 1, 1), "S1", "P1", 4, money(10), 0.0, money(40), datetime.datetime(2024, 1, 5), "U0", 3)],
        "sale_id long, date date, store_id string, product_id string, quantity long, unit_price decimal(18,2), "
        "discount_pct double, revenue decimal(18,2), updated_at timestamp, upload_id string, line_no long")
    root = str(tmp_path / "sales")
    first = storage.upsert_sales_table(storage.feed_candidates(feed), uploads, root)
    got = {r.sale_id: (r.quantity, r.source) for r in first.collect()}
    assert got == {1: (3, "upload"), 2: (1, "upload")}
    again = storage.upsert_sales_table(first, uploads, root)
    assert sorted(map(tuple, again.select(*storage.MERGED_COLUMNS).collect())) == \
        sorted(map(tuple, first.select(*storage.MERGED_COLUMNS).collect()))


def test_uploads_merge_into_the_real_feed(spark, tmp_path):
    t = RetailTables(spark, os.path.join(data_root(), "sf0.01"))
    write_conformed_uploads(conform_sale_uploads(t.sale_uploads), str(tmp_path / "uploads"))
    accepted = spark.read.parquet(str(tmp_path / "uploads/accepted"))
    merged = storage.merge_sale_uploads(storage.feed_candidates(t.sale_records), accepted)
    assert merged.count() == merged.select("sale_id").distinct().count()
    assert merged.count() == t.sale_records.select("sale_id").union(accepted.select("sale_id")).distinct().count()


def test_reloading_a_date_replaces_only_that_date(spark, tmp_path):
    path = str(tmp_path / "inv")
    day1 = [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 4}]
    day2 = [{"date": D(2024, 1, 2), "store_id": "S1", "product_id": "P1", "closing_stock": 7}]
    storage.load_inventory_dates(stock(spark, day1 + day2), path)
    changed = [{"date": D(2024, 1, 1), "store_id": "S1", "product_id": "P1", "closing_stock": 9}] * 2
    storage.load_inventory_dates(stock(spark, changed), path, [D(2024, 1, 1)])
    got = {r.date: r.closing_stock for r in storage.read_inventory_table(spark, path).collect()}
    assert got == {D(2024, 1, 1): 9, D(2024, 1, 2): 7}


def test_export_keeps_every_value_and_the_order(spark, tmp_path):
    texts = ["Toys", " Toys", "Toys ", 'a "b", c', "two\nlines", "", None, "é\\"]
    df = spark.createDataFrame([(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "i int, k string, v double").orderBy("i")
    read = storage.export_csv({"demo": df, "empty": df.limit(0)}, str(tmp_path))
    assert [tuple(r) for r in read["demo"].orderBy("i").collect()] == [tuple(r) for r in df.collect()]
    assert read["empty"].count() == 0
    lines = [open(tmp_path / "demo" / f, newline="").read() for f in sorted(os.listdir(tmp_path / "demo")) if f.endswith(".csv")]
    assert lines[0].startswith("i,k,v\n0,Toys,0.0\n1, Toys,\n")
    empty = [f for f in os.listdir(tmp_path / "empty") if f.endswith(".csv")]
    assert open(tmp_path / "empty" / empty[0]).read() == "i,k,v\n"


def test_partitioned_writes_make_few_files_for_a_date(spark, tmp_path):
    rows = [{"date": D(2024, 1, 1 + d), "store_id": f"S{s}", "product_id": f"P{p}"} for d in range(20) for s in range(5) for p in range(6)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        storage.load_inventory_dates(stock(spark, rows).repartition(8), str(tmp_path / "inv"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f for _, _, names in os.walk(tmp_path / "inv") for f in names if f.endswith(".parquet")]
    assert len(files) <= 20 + 8


def test_star_schema_counts(spark, tmp_path):
    t = RetailTables(spark, os.path.join(data_root(), "sf0.001"))
    counts = {r.table_name: r.row_count for r in
              star.build_star_schema(t.stores, t.products, t.inventory_daily, t.sale_records, str(tmp_path)).collect()}
    assert counts["fact_sales"] == current_sales(t.sale_records).count()
    assert counts["dim_store"] == t.stores.distinct().count()
    bounds = t.inventory_daily.select("date").union(t.sale_records.select("date")).agg(
        F.datediff(F.max("date"), F.min("date")).alias("d")).first().d
    assert counts["dim_date"] == bounds + 1


def test_csv_tables_bind_by_header_and_bad_values_go_to_quarantine(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(
        "store_id,date,till_no,product_id,opening_stock,received_qty,sold_qty,closing_stock,reorder_point,reorder_qty,stockout_flag\n"
        '"S1 ",2024-01-01,7,P1,10,3.0,1,12,5,10,0\n'
        "S1,2024-13-01,7,P1,10,3,1,12,5,10,0\n"
        "S1,2024-01-03,7,P1,10,many,1,12,5,10,0\n")
    rows = storage.read_csv_table(spark, str(tmp_path / "stock.csv"), "inventory_daily")
    assert rows.schema == stock(spark, []).schema
    first = rows.where("received_qty = 3 and date is not null").first()
    assert (first.date, first.store_id, first.product_id, first.closing_stock) == (D(2024, 1, 1), "S1 ", "P1", 12)
    counts = storage.load_retail_tables({"inventory_daily": rows}, str(tmp_path / "out")).first()
    assert (counts.rows_in, counts.rows_written, counts.rows_quarantined) == (3, 1, 2)


def test_csv_table_without_a_column_is_an_error(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id,store_name\nS1,One\n")
    with pytest.raises(ValueError, match="region"):
        storage.read_csv_table(spark, str(tmp_path / "stores.csv"), "stores")
