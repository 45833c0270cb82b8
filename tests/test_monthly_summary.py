"""The stored monthly summary follows late sales and corrections, and survives a batch that stopped midway."""

import datetime
import glob
from decimal import Decimal

import pytest

from shelfmetrics.sources.monthly_summary import read_summary, refresh_summary
from tests.builders import D, sales


def when(day):
    return datetime.datetime(2024, 5, day, 12)


FIRST = [(1, D(2024, 1, 5), "S", "P", 1, 10, when(1)), (2, D(2024, 1, 6), "S", "P", 2, 20, when(1)), (3, D(2024, 2, 1), "S", "P", 1, 5, when(1)),
         (4, D(2024, 3, 1), "S", "P", 1, 7, when(1)), (5, D(2024, 4, 1), "S", "P", 1, 7, when(2))]
LATER = [(2, D(2024, 1, 6), "S", "P", 2, 15, when(4)), (2, D(2024, 1, 6), "S", "P", 2, 15, when(4)),  # a correction, repeated
         (3, D(2024, 1, 7), "T", "P", 1, 5, when(4)),  # moves to another month and store
         (5, D(2024, 4, 1), "S", "P", 9, 99, when(1)),  # older than the known version
         (4, D(2024, 3, 2), "S", "P", 1, 7, when(4))]  # another day of the same month: no figure changes
CHANGED = [("2024-01", "S", "P", "changed", 2, 3, Decimal(25), Decimal(30)), ("2024-01", "T", "P", "added", 1, 1, Decimal(5), None),
           ("2024-02", "S", "P", "removed", 0, 0, Decimal(0), Decimal(5))]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_refresh_changes_only_what_new_rows_change(spark, tmp_path):
    out = str(tmp_path)
    assert {r[3] for r in rows(refresh_summary(sales(spark, FIRST), out, 0))} == {"added"}
    files = lambda month: glob.glob(f"{out}/summary/sales_month={month}/*.parquet")
    before = {month: files(month) for month in ("2024-01", "2024-03", "2024-04")}
    assert rows(refresh_summary(sales(spark, LATER), out, 1)) == CHANGED
    assert {month for month, names in before.items() if files(month) != names} == {"2024-01"}
    whole = str(tmp_path / "whole")
    refresh_summary(sales(spark, FIRST + LATER), whole, 0)
    assert rows(read_summary(spark, out)) == rows(read_summary(spark, whole))
    assert rows(refresh_summary(sales(spark, LATER), out, 2)) == []
    # a sale comes back to a month that had lost all of its own
    back = refresh_summary(sales(spark, [(3, D(2024, 2, 1), "S", "P", 1, 6, when(6))]), out, 3)
    assert [r[:4] for r in rows(back)] == [("2024-01", "T", "P", "removed"), ("2024-02", "S", "P", "added")]


@pytest.mark.parametrize("step", ["sales", "staged", "staged-batches", "summary"])
def test_a_batch_that_stopped_midway_is_run_again(spark, tmp_path, monkeypatch, step):
    from pyspark.sql import DataFrameWriter

    out, write = str(tmp_path), DataFrameWriter.parquet
    refresh_summary(sales(spark, FIRST), out, 0)

    def stops(self, path, *args, **kwargs):
        if path in (f"{out}/{step}", f"{out}/{step}/version=1"):
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stops)
        with pytest.raises(OSError):
            refresh_summary(sales(spark, LATER), out, 1)
    assert rows(refresh_summary(sales(spark, LATER), out, 1)) == CHANGED
    assert rows(refresh_summary(sales(spark, LATER), out, 1)) == CHANGED  # the last batch can be repeated
    assert [r[3:] for r in rows(read_summary(spark, out))][:2] == [(2, 3, Decimal(25)), (1, 1, Decimal(5))]
    with pytest.raises(ValueError):
        refresh_summary(sales(spark, FIRST), out, 0)
