"""Small hand-built tables for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from shelfmetrics.sources.tables import INVENTORY_DAILY, PRODUCTS, SALE_RECORDS, STORES

D = datetime.date
T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def sales(spark, rows):
    """rows: (sale_id, date, store_id, product_id, quantity, revenue[, ingested_at])."""
    out = []
    for r in rows:
        sid, day, store, prod, qty, rev = r[:6]
        ts = r[6] if len(r) > 6 else datetime.datetime.combine(day, datetime.time(18, 0))
        out.append((sid, day, store, prod, qty, money(10), 0.0, money(rev), ts))
    return spark.createDataFrame(out, SALE_RECORDS)


def products(spark, rows):
    """rows: (product_id, category[, unit_cost[, lead_time_days]])."""
    out = []
    for r in rows:
        pid, cat = r[0], r[1]
        cost = money(r[2]) if len(r) > 2 and r[2] is not None else None
        lead = r[3] if len(r) > 3 else 5
        out.append((pid, f"name {pid}", cat, "sub", cost, money(10), "SUP1", lead, 1.0))
    return spark.createDataFrame(out, PRODUCTS)


def stores(spark, rows):
    """rows: (store_id, region[, sqft])."""
    out = [(r[0], f"store {r[0]}", r[1], "Standard", r[2] if len(r) > 2 else 1000, D(2020, 1, 1), 1.0)
           for r in rows]
    return spark.createDataFrame(out, STORES)


def stock(spark, rows):
    """rows: dicts with date, store_id, product_id and any stock columns (others default)."""
    base = {"opening_stock": 10, "received_qty": 0, "sold_qty": 0, "closing_stock": 10,
            "reorder_point": 5, "reorder_qty": 10, "stockout_flag": 0}
    out = []
    for r in rows:
        v = {**base, **r}
        out.append(tuple(v[f.name] for f in INVENTORY_DAILY.fields))
    return spark.createDataFrame(out, INVENTORY_DAILY)
