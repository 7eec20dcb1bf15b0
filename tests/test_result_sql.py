"""Every query that plain SQL can state is checked against its SQL statement, row for row."""

import pytest

from helpers import data_dir, same_rows
from tillsight import catalog, resultsql

NAMES = resultsql.available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, duck, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    res = duck(path).execute(resultsql.result_sql(name, catalog.FULL_PERIOD))
    assert [c[0] for c in res.description] == df.columns
    ok, diff, n_spark, n_sql = same_rows(df.collect(), res.fetchall())
    assert ok, (n_spark, n_sql, diff)
