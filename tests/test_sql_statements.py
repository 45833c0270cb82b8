"""Every analysis that has a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from shelfmetrics import analyses
from shelfmetrics.plans import sql_statement, sql_statement_names
from tests.compare import duck, rows_equal
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_statement_names())
def test_matches_sql_statement(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(analyses, name)(spark, path)
    expected = duck(path).execute(sql_statement(name))
    names = [d[0] for d in expected.description]
    assert df.columns == names
    ok, why = rows_equal(df.collect(), expected.fetchall())
    assert ok, why
