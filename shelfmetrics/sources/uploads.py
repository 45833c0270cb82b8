"""Raw CSV sale files sent in again by stores: parse each file by its own header.

Each file arrives as one row per text line (``upload_id``, ``line_no``, ``line``,
``received_at``); line 1 is the header. Columns are bound by the header's names, in
whatever order the store wrote them, never by position. A file whose header is not
exactly the eight sale columns is rejected whole; a line that does not parse is
rejected alone. The work is one shuffle by ``upload_id`` (a file is one store-day, a
small group), then column expressions; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The eight columns a sale file must name, in the stored table's order.
SALE_FILE_COLUMNS = ["sale_id", "date", "store_id", "product_id", "quantity", "unit_price", "discount_pct", "revenue"]

INTEGER = r"^[+-]?[0-9]+$"
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _clean_field(x: Column) -> Column:
    t = F.trim(x)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: trailing CR dropped, split on commas, blanks and one quote pair stripped."""
    stripped = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(stripped, ",", -1), _clean_field)


def conform_sale_uploads(sale_uploads: DataFrame) -> DataFrame:
    """Typed sale rows for every non-header line, with ``status`` ok, bad_file or bad_line.

    Also returns the raw ``line`` and a ``reason`` for rejected lines, for quarantine.
    """
    fields = split_fields(F.col("line"))
    header = F.first(F.when(F.col("line_no") == 1, fields), ignorenulls=True).over(Window.partitionBy("upload_id"))
    parsed = sale_uploads.select("upload_id", "line_no", "line", "received_at",
                                 fields.alias("f"), header.alias("h"))
    expected = F.array(*[F.lit(c) for c in sorted(SALE_FILE_COLUMNS)])
    good_header = F.coalesce((F.size("h") == len(SALE_FILE_COLUMNS)) & (F.array_sort("h") == expected), F.lit(False))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("h"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("f"), pos))

    raw = {c: field(c) for c in SALE_FILE_COLUMNS}
    typed = {
        "sale_id": F.when(raw["sale_id"].rlike(INTEGER), raw["sale_id"].try_cast("long")),
        "date": F.when(raw["date"].rlike(ISO_DATE), F.try_to_date(raw["date"], "yyyy-MM-dd")),
        "store_id": F.when(F.length(raw["store_id"]) > 0, raw["store_id"]),
        "product_id": F.when(F.length(raw["product_id"]) > 0, raw["product_id"]),
        "quantity": F.when(raw["quantity"].rlike(INTEGER), raw["quantity"].try_cast("long")),
        "unit_price": F.when(raw["unit_price"].rlike(MONEY_TEXT), raw["unit_price"].try_cast("decimal(18,2)")),
        "discount_pct": F.when(raw["discount_pct"].rlike(NUMBER), raw["discount_pct"].try_cast("double")),
        "revenue": F.when(raw["revenue"].rlike(MONEY_TEXT), raw["revenue"].try_cast("decimal(18,2)")),
    }
    bad_fields = F.array_compact(F.array(*[F.when(v.isNull(), F.lit(k)) for k, v in typed.items()]))
    reason = (F.when(~good_header, F.lit("header does not name exactly the eight sale columns"))
               .when(F.size("f") != len(SALE_FILE_COLUMNS),
                     F.format_string("expected 8 fields, found %d", F.size("f")))
               .when(F.size(bad_fields) > 0, F.concat(F.lit("unparsable: "), F.array_join(bad_fields, ","))))
    status = (F.when(~good_header, F.lit("bad_file")).when(reason.isNotNull(), F.lit("bad_line"))
               .otherwise(F.lit("ok")))
    lines = parsed.where(F.col("line_no") != 1).select(
        "upload_id", "line_no", "received_at", "line", status.alias("status"), reason.alias("reason"),
        *[v.alias(k) for k, v in typed.items()])
    ok = F.col("status") == "ok"
    return lines.select("upload_id", "line_no", "received_at", "status",
                        *[F.when(ok, F.col(c)).alias(c) for c in SALE_FILE_COLUMNS], "line", "reason")


CONFORMED_COLUMNS = ["upload_id", "line_no", "received_at", "status"] + SALE_FILE_COLUMNS


def write_conformed_uploads(conformed: DataFrame, out: str) -> None:
    """Write accepted lines as typed sale rows and rejected ones, raw line and reason, to quarantine.

    The conformed lines are written once (``all``); the accepted and quarantined views
    are projections of that written table, so parsing runs a single time.
    """
    conformed.write.mode("overwrite").parquet(f"{out}/all")
    written = conformed.sparkSession.read.parquet(f"{out}/all")
    written.where(F.col("status") == "ok").select(
        *SALE_FILE_COLUMNS, F.col("received_at").alias("updated_at"), "upload_id", "line_no") \
        .write.mode("overwrite").parquet(f"{out}/accepted")
    written.where(F.col("status") != "ok").select(
        "upload_id", "line_no", "received_at", "status", "reason", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
