"""Stored tables: typed loads with quarantine, upserts, date-partitioned appends and exports.

Every writer takes its output folder as an argument and writes only below it. Writes
are whole-job commits (Spark's output committer), so a failed or lost executor leaves
either the previous table or the new one, and a rerun produces the same files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType, LongType, NumericType, StringType, StructField, StructType, TimestampType

from shelfmetrics.functions.columns import month_label
from shelfmetrics.sources.tables import KEYS, SALE_COLUMNS, SCHEMAS

# Columns that must be present for a row to be stored; a null sends the row to quarantine.
LOAD_REQUIRED: dict[str, list[str]] = {
    "stores": ["store_name", "region", "store_type"],
    "products": ["product_name", "category", "subcategory", "unit_cost", "unit_price"],
    "inventory_daily": [f.name for f in SCHEMAS["inventory_daily"].fields],
    "sales": [f.name for f in SALE_COLUMNS.fields],
}
LOAD_KEYS = {"stores": KEYS["stores"], "products": KEYS["products"],
             "inventory_daily": KEYS["inventory_daily"], "sales": KEYS["sale_records"]}
FACT_TABLES = {"inventory_daily", "sales"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def classify_rows(df: DataFrame, table: str, received: Observation | None = None) -> DataFrame:
    """Collapse exact repeats (and older sale versions), then mark each row with a quarantine reason or null.

    ``received`` gets ``rows_in``, the number of rows of ``df``, when the result is written.
    """
    key = LOAD_KEYS[table]
    # One shuffle by key serves the de-duplication, the newest-version filter and the key count.
    rows = df.repartition(*key)
    if received is not None:  # after the shuffle, where a task that runs again isn't counted twice
        rows = rows.observe(received, F.count("*").alias("rows_in"))
    rows = rows.dropDuplicates()
    if table == "sales":
        newest = F.max("ingested_at").over(Window.partitionBy("sale_id"))
        rows = rows.withColumn("_newest", newest).where(F.col("ingested_at") == F.col("_newest")).drop("_newest")
    holders = F.count("*").over(Window.partitionBy(*key))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in LOAD_REQUIRED[table]]))
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("null required column: "), F.array_join(missing, ",")))
               .when(F.col("_holders") > 1, F.lit("key held by another row")))
    return rows.withColumn("_holders", holders).withColumn("_reason", reason).drop("_holders")


def _write_table(df: DataFrame, table: str, path: str) -> None:
    if table in FACT_TABLES:
        # ranges of month, store and product: a month is in few files, and a long one is spread over tasks
        (df.withColumn("year_month", month_label(F.col("date")))
           .repartitionByRange("year_month", "store_id", "product_id")
           .sortWithinPartitions("year_month", "store_id", "product_id", "date")
           .write.mode("overwrite").partitionBy("year_month").parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)


def load_retail_tables(raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Load the four raw tables into typed stored tables under ``out``, quarantining bad rows.

    ``raw`` maps stores, products, inventory_daily and sales to DataFrames read with
    their declared schemas. Each table is classified once and written once, with a
    status column; the kept table and the quarantine are then projections of that
    written stage, so the classification never runs twice. Returns per-table counts
    of rows in, written and quarantined, which are also written to ``out/_counts``.
    Rows are counted while the stage is written, not by further reads.
    """
    spark = next(iter(raw.values())).sparkSession
    counts = []
    for table, df in raw.items():
        stage, received, judged = f"{out}/_stage/{table}", Observation(), Observation()
        classify_rows(df, table, received).observe(
            judged, F.count_if(F.col("_reason").isNull()).alias("rows_written"),
            F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined")).write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        _write_table(staged.where(F.col("_reason").isNull()).drop("_reason"), table, f"{out}/{table}")
        staged.where(F.col("_reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*[c for c in staged.columns if c != "_reason"])).alias("row")) \
            .write.mode("overwrite").parquet(f"{out}/_quarantine/{table}")
        if staged.isEmpty():  # Spark counts nothing on the way if no row arrives
            counts.append((table, df.count(), 0, 0))
        else:
            counts.append((table, received.get["rows_in"], judged.get["rows_written"], judged.get["rows_quarantined"]))
    spark.createDataFrame(counts, "table_name string, rows_in long, rows_written long, rows_quarantined long") \
        .write.mode("overwrite").parquet(f"{out}/_counts")
    return spark.read.parquet(f"{out}/_counts")


# ------------------------------------------------------------------ sales upserts

MERGED_COLUMNS = [f.name for f in SALE_COLUMNS.fields] + ["updated_at", "source"]


def feed_candidates(sale_records: DataFrame) -> DataFrame:
    """Sale feed rows as merge candidates, stamped with ``ingested_at``."""
    return sale_records.select(*[f.name for f in SALE_COLUMNS.fields],
                               F.col("ingested_at").alias("updated_at"), F.lit("feed").alias("source"),
                               F.lit(None).cast("string").alias("upload_id"), F.lit(None).cast("long").alias("line_no"))


def merge_sales(candidates: DataFrame) -> DataFrame:
    """One row per ``sale_id``: the latest stamp wins; on equal stamps the feed beats an upload,
    and among uploads the larger ``upload_id``, then ``line_no``.

    The ordering is total, so merging a merged table again with the same uploads
    returns the same rows. One shuffle, on ``sale_id``.
    """
    order = [F.col("updated_at").desc(), (F.col("source") == "feed").desc(),
             F.col("upload_id").desc_nulls_last(), F.col("line_no").desc_nulls_last()]
    w = Window.partitionBy("sale_id").orderBy(*order)
    return candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def merge_sale_uploads(stored: DataFrame, accepted_uploads: DataFrame) -> DataFrame:
    """Upsert accepted upload lines into stored sales (with provenance columns ``upload_id``, ``line_no``)."""
    uploads = accepted_uploads.select(*[f.name for f in SALE_COLUMNS.fields], "updated_at",
                                      F.lit("upload").alias("source"), "upload_id", "line_no")
    return merge_sales(stored.select(*MERGED_COLUMNS, "upload_id", "line_no").unionByName(uploads))


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under a versioned table root, or None if there is none."""
    try:
        versions = spark.read.parquet(root).select("version").distinct().agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if versions is None else int(versions)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of a versioned table (``root/version=N``)."""
    df.write.mode("overwrite").parquet(f"{root}/version={version}")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/version={version}")


def upsert_sales_table(stored: DataFrame, accepted_uploads: DataFrame, root: str) -> DataFrame:
    """Merge uploads into a versioned sales table and commit the result as the next version.

    The previous version stays readable until the new one is committed; readers take the
    highest version. Returns the committed version's rows.
    """
    spark = stored.sparkSession
    latest = current_version(spark, root)
    nxt = 0 if latest is None else latest + 1
    write_version(merge_sale_uploads(stored, accepted_uploads), root, nxt)
    return read_version(spark, root, nxt)


# ------------------------------------------------------------------ date-partitioned stock loads

def load_inventory_dates(inventory_daily: DataFrame, path: str, dates: list | None = None) -> None:
    """Store snapshots of the given dates (all when None) in a table partitioned by ``date``.

    Exact repeats are stored once. The write replaces only the date partitions present
    in this load (dynamic partition overwrite), so reloading a date replaces it and
    leaves every other date untouched; reloading is idempotent.
    """
    rows = inventory_daily if dates is None else inventory_daily.where(F.col("date").isin(dates))
    (rows.dropDuplicates()
         .repartitionByRange("date", "store_id", "product_id")
         .sortWithinPartitions("date", "store_id", "product_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(path))


def read_inventory_table(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned stock table with the raw table's column order and types."""
    cols = [f.name for f in SCHEMAS["inventory_daily"].fields]
    df = spark.read.schema(SCHEMAS["inventory_daily"]).parquet(path)
    return df.select(*cols)


# ------------------------------------------------------------------ CSV exports

#: How CSV files are written and read: every value unchanged, null as an empty field, an empty text as "".
CSV = {"header": True, "nullValue": "", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


#: Most rows of a CSV file that is written.
CSV_FILE_ROWS = 500_000

#: Stands for a quoted empty field while a file is read, as an unquoted one is null.
EMPTY = "\x00"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files as ``CSV`` writes them, with every value unchanged."""
    df = spark.read.schema(schema).options(**CSV, emptyValue=EMPTY, multiLine=True).csv(path)
    texts = {f.name for f in schema.fields if f.dataType == StringType()}
    return df.select(*[F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def _typed(text: Column, kind: DataType) -> Column:
    """A CSV field as ``kind``, null if it can't be read. Whole numbers may be written as 3.0."""
    if kind == StringType():
        return F.when(text == EMPTY, F.lit("")).otherwise(text)
    if kind == LongType():
        number = text.try_cast("decimal(38,6)")
        return F.when(number == F.floor(number), number).try_cast(kind)
    return text.try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table from headed CSV files, with its columns bound by their names in the header.

    All files of ``path`` have the same header, and no field holds a line break, so that
    large files are split over tasks. A column that the header lacks is an error; unknown ones
    are left out. Values that aren't of the declared type become null, and
    ``load_retail_tables`` puts their rows in quarantine where a value is required.
    """
    rows = spark.read.options(**CSV, emptyValue=EMPTY, enforceSchema=False).csv(path)
    named = {c.strip().lower(): c for c in rows.columns}
    missing = [f.name for f in SCHEMAS[table].fields if f.name not in named]
    if missing:
        raise ValueError(f"{table}: the header of {path} lacks {', '.join(missing)}")
    return rows.select(*[_typed(rows[f"`{named[f.name]}`"], f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


RAW_LINE = "_raw_line"


def read_csv_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files into ``schema``, its columns bound by name; fields may span lines.

    Adds ``_raw_line``, the text of a line that doesn't fit, else null. A column that the
    header lacks is an error, and so is a file whose header differs from the others'. Unknown
    columns are left out. A file is read by one task, so large feeds should come in many files.
    """
    header = spark.read.options(**CSV).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema.fields}
    in_file = StructType([StructField(c, declared.get(c, StringType())) for c in header] + [StructField(RAW_LINE, StringType())])
    rows = spark.read.schema(in_file).options(**CSV, emptyValue=EMPTY, multiLine=True, enforceSchema=False, columnNameOfCorruptRecord=RAW_LINE).csv(path)
    value = lambda c: F.when(F.col(c) == EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if declared[c] == StringType() else F.col(c)
    return rows.select(*[value(f.name) for f in schema.fields], RAW_LINE)


def load_csv_tables(spark: SparkSession, files: dict[str, str], out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load raw tables from headed CSV files into typed tables below ``out``.

    ``files``: the path of each table's files. Returns the stored tables, every fitting row as
    often as it was delivered, and the quarantine: table_name, raw_line and reason of each line
    with too few or too many fields, or a value that isn't of its column's type. Each table is
    written once, split by whether a line fits.
    """
    tables, refused = {}, []
    for name, path in files.items():
        schema = SCHEMAS[name]
        read_csv_lines(spark, path, schema).withColumn("fits", F.col(RAW_LINE).isNull()).write.partitionBy("fits").parquet(f"{out}/{name}")
        stored = spark.read.schema(StructType([*schema.fields, StructField(RAW_LINE, StringType()), StructField("fits", BooleanType())])).parquet(f"{out}/{name}")
        tables[name] = stored.where("fits").select(*schema.fieldNames())
        refused.append(stored.where("not fits").select(F.lit(name).alias("table_name"), F.col(RAW_LINE).alias("raw_line"), F.lit("a field is missing, left over or not of its column's type").alias("reason")))
    return tables, _union(refused)


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, to compare a load with what was sent.

    table_name, column_name, row_count, filled (non-null values), distinct_values and
    control_total: the sum of a number column or the summed length of a text column, null for
    dates and where nothing is filled. Values are counted once per task before they are
    shuffled, so a value that fills a third of a table costs one row a task. A task holds its
    different values until then, so they are short: a column is named by its position, and
    whole numbers, dates and times are held as numbers, not as text.
    """
    totals = []
    for name, df in tables.items():
        fields = list(enumerate(df.schema.fields))
        values = df.select(F.inline(F.array(*[_short_value(i, f) for i, f in fields]))).groupBy("position", "number", "text").agg(F.count("*").alias("n"))
        amount = F.coalesce(*[F.when(F.col("position") == i, _amount(f.dataType)) for i, f in fields])
        has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
        found = values.groupBy("position").agg(F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(has_value, F.col("n"))), F.lit(0)).alias("filled"),
                                               F.count_if(has_value).alias("distinct_values"), F.sum(amount * F.col("n")).alias("control_total"))
        columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in fields], "position int, column_name string")
        totals.append(columns.join(found, "position", "left").na.fill(0, ["row_count", "filled", "distinct_values"])
                      .select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled", "distinct_values", "control_total"))
    return _union(totals)


def _short_value(position: int, f: StructField) -> Column:
    """A column's value as ``number`` or else ``text``; both are null for a null."""
    value = F.col(f.name)
    number = value if isinstance(f.dataType, IntegralType) else F.unix_date(value) if f.dataType == DateType() else F.unix_micros(value) if f.dataType == TimestampType() else None
    return F.struct(F.lit(position).alias("position"), (F.lit(None) if number is None else number).cast("long").alias("number"),
                    (value if number is None else F.lit(None)).cast("string").alias("text"))


def _amount(kind: DataType) -> Column:
    """What a value of ``_short_value`` adds to its column's control total."""
    amount = F.length("text") if kind == StringType() else F.col("number") if isinstance(kind, IntegralType) else F.col("text") if isinstance(kind, NumericType) else F.lit(None)
    return amount.cast("double")


def export_csv(results: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each named result as headed CSV files and return the tables read back from them.

    The rows stay in their stated order over the part files, each of which has a header;
    a small result is one file. No file has more than ``CSV_FILE_ROWS`` rows, as one task reads a
    whole file. Later steps use the returned tables, so a result is
    computed once and judged as it was delivered.
    """
    read = {}
    for name, df in results.items():
        df.write.mode("overwrite").options(**CSV, emptyValue='""', maxRecordsPerFile=CSV_FILE_ROWS).csv(f"{out}/{name}")
        read[name] = read_csv(df.sparkSession, f"{out}/{name}", df.schema)
    return read
