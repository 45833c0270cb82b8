"""Loading CSV files: odd values unchanged, lines that don't fit kept aside. The rows are made up for the test."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from shelfmetrics.sources import storage
from shelfmetrics.sources.tables import PRODUCTS, SALE_RECORDS

ODD = ['a,b', 'say "no"', ' outer ', "", None, "two\nlines", "cr\r\nlf", "bare\rcr", "Café – 5″", '"', "\\", '\\"', "'", "\t", "null", ",", '""', "#x", "\n", "x\\,y"]


def test_every_value_comes_back_unchanged(spark, tmp_path):
    rows = [(f"P{i}", v, "c", v, None if i % 3 else Decimal("0.10"), Decimal("12.00"), v, None if i % 2 else i, 0.1 * i) for i, v in enumerate(ODD)]
    rows += rows[:3]
    sent = spark.createDataFrame(rows, PRODUCTS).coalesce(2)
    moment = datetime.datetime(2024, 3, 31, 2, 30, 0, 123456)
    sold = spark.createDataFrame([(1, moment.date(), "S", "P", 2, Decimal("1.00"), None, Decimal("2.00"), moment)], SALE_RECORDS)
    storage.export_csv({"products": sent.select(*sorted(sent.columns)), "sale_records": sold}, str(tmp_path / "files"))
    tables, refused = storage.load_csv_tables(spark, {t: str(tmp_path / "files" / t) for t in ("products", "sale_records")}, str(tmp_path / "out"))
    back = tables["products"].collect()
    assert sorted(map(repr, back)) == sorted(map(repr, sent.collect()))
    assert tables["products"].schema.simpleString() == StructType(PRODUCTS.fields).simpleString()
    assert tables["sale_records"].collect() == sold.collect()
    assert refused.count() == 0


def test_large_tables_are_written_as_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "CSV_FILE_ROWS", 10)
    back = storage.export_csv({"numbers": spark.range(0, 35, 1, 1)}, str(tmp_path))["numbers"]
    assert sorted(r.id for r in back.collect()) == list(range(35))
    assert len(back.inputFiles()) == 4


def test_lines_that_do_not_fit_are_kept_with_their_text(spark, tmp_path):
    header = "store_id,till_no,store_name,region,sqft,opened_date,store_type,popularity_index\n"
    good = 'S1,4,"Two\nlines",North,100,2020-01-31,Express,\n'
    bad = ["S2,4,Few,North\n", "S3,4,Many,North,100,2020-01-31,Express,1.5,9\n", "S4,4,Size,North,large,2020-01-31,Express,1.5\n", "S5,4,Day,North,100,2020-13-31,Express,1.5\n"]
    (tmp_path / "stores.csv").write_text(header + good + "".join(bad) + good)
    tables, refused = storage.load_csv_tables(spark, {"stores": str(tmp_path / "stores.csv")}, str(tmp_path / "out"))
    assert [(r.store_id, r.store_name, r.sqft, r.popularity_index) for r in tables["stores"].collect()] == [("S1", "Two\nlines", 100, None)] * 2
    assert sorted((r.table_name, r.raw_line.strip()) for r in refused.collect()) == [("stores", b.strip()) for b in bad]


def test_a_missing_column_stops_the_load(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id,store_name\nS1,One\n")
    with pytest.raises(ValueError, match="region"):
        storage.load_csv_tables(spark, {"stores": str(tmp_path / "stores.csv")}, str(tmp_path / "out"))


def test_control_totals(spark):
    df = spark.createDataFrame([("é", 2, None), ("é", None, None), ("", 5, None), (None, 5, None)], "t string, n long, d date")
    found = {r.column_name: tuple(r)[2:] for r in storage.control_totals({"x": df}).collect()}
    assert found == {"t": (4, 3, 2, 2.0), "n": (4, 3, 2, 12.0), "d": (4, 0, 0, None)}
    assert [tuple(r)[2:] for r in storage.control_totals({"x": df.limit(0)}).collect()] == [(0, 0, 0, None)] * 3


def test_control_totals_of_every_kind_of_column(spark):
    moment = datetime.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(1, moment.date(), "S", "P", -2, Decimal("1.10"), 0.5, Decimal("2.00"), moment), (1, None, "", "P", -2, Decimal("1.10"), -0.0, None, moment + datetime.timedelta(microseconds=1)),
            (2**60, moment.date(), "é5", None, 3, None, 0.0, Decimal("9999999999999999.99"), None)]
    found = {r.column_name: tuple(r)[2:] for r in storage.control_totals({"x": spark.createDataFrame(rows, SALE_RECORDS)}).collect()}
    assert found == {"sale_id": (3, 3, 2, 2.0**60), "date": (3, 2, 1, None), "store_id": (3, 3, 3, 3.0), "product_id": (3, 2, 1, 2.0), "quantity": (3, 3, 2, -1.0),
                     "unit_price": (3, 2, 1, 2.2), "discount_pct": (3, 3, 3, 0.5), "revenue": (3, 2, 2, 1e16 + 2), "ingested_at": (3, 2, 2, None)}


def test_values_are_short_while_they_are_counted(spark):
    """The names of columns and the texts of ids and times would fill each task's memory."""
    plan = storage.control_totals({"x": spark.createDataFrame([], SALE_RECORDS)})._jdf.queryExecution().optimizedPlan().toString()
    assert "cast(sale_id" not in plan and "cast(ingested_at" not in plan
    counted = next(line for line in reversed(plan.splitlines()) if "Aggregate [" in line)
    assert "column_name" not in counted and "amount" not in counted
