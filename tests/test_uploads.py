"""Parsing raw sale files by their own headers. The file contents are made up for the tests."""

import datetime

from shelfmetrics.sources.tables import SALE_UPLOADS
from shelfmetrics.sources.uploads import conform_sale_uploads

T = datetime.datetime(2024, 2, 1, 8, 0)


def _upload(spark, files):
    rows = []
    for upload_id, lines in files.items():
        rows += [(upload_id, i + 1, line, T) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SALE_UPLOADS)


def _status(spark, files):
    out = conform_sale_uploads(_upload(spark, files)).collect()
    return {(r.upload_id, r.line_no): r for r in out}


def test_binds_columns_by_header_name(spark):
    got = _status(spark, {"U1": ["revenue,quantity,sale_id,date,store_id,product_id,unit_price,discount_pct",
                                 "20.00,2,77,2024-01-05,S1,P1,10.00,0.0"]})
    r = got[("U1", 2)]
    assert (r.status, r.sale_id, r.quantity, str(r.revenue), r.date) == ("ok", 77, 2, "20.00", datetime.date(2024, 1, 5))


def test_quotes_blanks_and_carriage_returns_are_stripped(spark):
    header = "sale_id,date,store_id,product_id,quantity,unit_price,discount_pct,revenue\r"
    got = _status(spark, {"U1": [header, ' "5" , "2024-01-05" ,S1, P1 ,1,"9.99",0.1,8.99\r']})
    r = got[("U1", 2)]
    assert (r.status, r.sale_id, r.store_id, r.product_id, str(r.unit_price)) == ("ok", 5, "S1", "P1", "9.99")


def test_unknown_column_rejects_the_whole_file(spark):
    got = _status(spark, {"U1": ["sale_id,date,store_id,product_id,quantity,unit_price,discount_pct,revenue,till_no",
                                 "5,2024-01-05,S1,P1,1,9.99,0.1,8.99,3"]})
    r = got[("U1", 2)]
    assert r.status == "bad_file" and r.sale_id is None


def test_bad_lines_are_rejected_alone(spark):
    header = "sale_id,date,store_id,product_id,quantity,unit_price,discount_pct,revenue"
    lines = [header,
             "1,2024-13-01,S1,P1,1,9.99,0.0,9.99",      # impossible month
             "2,05/01/2024,S1,P1,1,9.99,0.0,9.99",      # other date format
             "3,2024-01-05,S1,P1,,9.99,0.0,9.99",       # empty quantity
             "4,2024-01-05,S1,P1,1.5,9.99,0.0,9.99",    # non-integer quantity
             "5,2024-01-05,S1,P1,1,9.99,0.0,",          # empty revenue
             "6,2024-01-05,S1,P1,1,9.99",               # two fields missing
             "7,2024-01-05,S1,P1,1,9.999,0.0,9.99",     # three decimal places
             "8,2024-01-05,S1,P1,1,9.99,0.0,9.99"]
    got = _status(spark, {"U1": lines})
    assert [got[("U1", i)].status for i in range(2, 10)] == ["bad_line"] * 7 + ["ok"]
