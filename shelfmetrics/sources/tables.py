"""Declared schemas of the five raw tables and a reader that binds columns by name.

Every table is read with its declared schema, never inferred, so a stored file with
reordered columns still loads correctly, and Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("sqft", T.LongType()),
    T.StructField("opened_date", T.DateType()),
    T.StructField("popularity_index", T.DoubleType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("unit_price", MONEY),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("lead_time_days", T.LongType()),
    T.StructField("base_daily_demand", T.DoubleType()),
])

INVENTORY_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("opening_stock", T.LongType()),
    T.StructField("received_qty", T.LongType()),
    T.StructField("sold_qty", T.LongType()),
    T.StructField("closing_stock", T.LongType()),
    T.StructField("reorder_point", T.LongType()),
    T.StructField("reorder_qty", T.LongType()),
    T.StructField("stockout_flag", T.LongType()),
])

SALE_COLUMNS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("revenue", MONEY),
])

SALE_RECORDS = T.StructType(SALE_COLUMNS.fields + [T.StructField("ingested_at", T.TimestampType())])

SALE_UPLOADS = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "stores": STORES,
    "products": PRODUCTS,
    "inventory_daily": INVENTORY_DAILY,
    "sale_records": SALE_RECORDS,
    "sale_uploads": SALE_UPLOADS,
}

# Keys of each table: the columns that identify one row.
KEYS: dict[str, list[str]] = {
    "stores": ["store_id"],
    "products": ["product_id"],
    "inventory_daily": ["date", "store_id", "product_id"],
    "sale_records": ["sale_id"],
}

# Columns that must never be null in a loaded table.
REQUIRED: dict[str, list[str]] = {
    "stores": ["store_id", "store_name", "region", "store_type"],
    "products": ["product_id", "product_name", "category", "subcategory", "unit_cost", "unit_price"],
    "inventory_daily": [f.name for f in INVENTORY_DAILY.fields],
    "sale_records": [f.name for f in SALE_COLUMNS.fields],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class RetailTables:
    """Lazily read raw tables of one folder; each attribute is a DataFrame."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def stores(self) -> DataFrame:
        return self._get("stores")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def inventory_daily(self) -> DataFrame:
        return self._get("inventory_daily")

    @property
    def sale_records(self) -> DataFrame:
        return self._get("sale_records")

    @property
    def sale_uploads(self) -> DataFrame:
        return self._get("sale_uploads")


def table_stream_path(folder: str, name: str) -> str:
    """A path a file stream can watch for one table of ``folder``.

    File streams watch folders or glob patterns, not single files; the one-character
    class ``[t]`` turns the table's file name into a pattern that matches only it.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
