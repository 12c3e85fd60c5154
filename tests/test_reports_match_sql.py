"""Every report with a reference query returns exactly that query's rows and columns.

The reports run on Spark and the reference SQL on DuckDB over the same Parquet tables:
the clean scale set and the small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from salescope.plans import refresh, reports
from salescope.plans.reference_sql import REPORT_SQL, report_sql
from tests.helpers import assert_same_rows, duckdb_over

TABLE_SETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    con = duckdb_over(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference_sql(spark, table_set, name):
    folder, con = table_set
    job = getattr(reports, name, None) or getattr(refresh, name)
    df = job(spark, folder)
    expected = con.execute(report_sql(name))
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected_rows, name)
