"""File ingest, distributor groups and rebuilt reports, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.operators.resolve import resolve_distributors
from salescope.plans import refresh
from tests.helpers import assert_same_rows

# A normal file; one whose header line is blank, so that its next line is data; one with an open quote.
SALES_FILES = {
    "a.csv": "date;code;customer;seller;quantity;amount\r\n2024-01-02;1;7;Ana;1;10.5\r\n02/01/2024;1;8;\"Ana; Bia\";2;3\r\n",
    "b.csv": "\n2024-02-03;2;7;Caio;1;4\n2024-01-02;1;7;Ana;1;10.5",
    "deep/c.csv": "2024-03-01;1;1;header;1;1\n2024-02-04;2;9;\"Caio;1;5\nbroken\n2024-02-05;1;9;;;\n",
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    for name, text in SALES_FILES.items():
        path = root / "sales" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    (root / "distributors.csv").write_text('anything;at all\n1;"North ""A""; Ltd"\n2;"two\nlines"\n;nobody\n')
    out = str(root / "clean")
    return refresh.ingest_files(spark, str(root / "sales"), str(root / "distributors.csv"), out), out


def test_sales_files_become_clean_sales(spark, stored):
    rows = stored[0].select(F.col("sale_date").cast("string"), "distributor_id", "customer_id", "seller_name", "quantity", "amount").collect()
    expected = [
        ("2024-01-02", 1, 7, "Ana", 1.0, 10.5),
        ("2024-01-02", 1, 8, "Ana; Bia", 2.0, 3.0),
        ("2024-02-03", 2, 7, "Caio", 1.0, 4.0),
        ("2024-02-04", 2, 9, "Caio;1;5", None, None),
        ("2024-02-05", 1, 9, None, None, None),
    ]
    assert_same_rows(rows, expected)
    assert_same_rows(spark.read.parquet(f"{stored[1]}/distributors").collect(), [(1, 'North "A"; Ltd'), (2, "two\nlines")])


def test_reports_are_rebuilt_from_stored_tables(spark, stored, tmp_path):
    tables = [spark.read.parquet(f"{stored[1]}/{name}") for name in ("sales", "distributors")]
    # five (name, customer) pairs are new; the amounts are 10.5, 3 and 4
    expected = [
        ("new_customers", 5, 5.0),
        ("top_sellers_annual", 4, 17.5),
        ("top_sellers_monthly", 5, 17.5),
        ("top_sellers_quarterly", 5, 17.5),
    ]
    for _ in range(2):
        rows = {r.report: r for r in refresh.rebuild_reports(*tables, str(tmp_path)).collect()}
        assert set(rows) == {"new_customers", "selling_days", *(name for name, *_ in expected)}
        for name in rows:
            assert rows[name].row_count == spark.read.parquet(f"{tmp_path}/{name}").count()
        assert rows["new_customers"][1:] == expected[0][1:]
        assert all(rows[name].measure_total == total for name, _, total in expected)
    # without February there is one month column less; the stored matrix follows
    refresh.rebuild_reports(tables[0].where("sale_date < '2024-02-01'"), tables[1], str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/new_customers").columns == ["distributor_name", "customer_id", "2024|01"]


def test_reports_of_no_sales(spark, stored, tmp_path):
    sales, distributors = (spark.read.parquet(f"{stored[1]}/{name}") for name in ("sales", "distributors"))
    rows = refresh.rebuild_reports(sales.where("false"), distributors, str(tmp_path)).collect()
    assert [(r.row_count, r.measure_total) for r in rows] == [(0, 0.0)] * 5


def test_distributor_groups_follow_chains(spark):
    # 9 and 4 share a name, 4 and 6 another, 6 and 2 a third; blank and missing names link nothing
    rows = [(9, "Alfa"), (4, "ALFA "), (4, "Beta"), (6, "béta"), (6, "béta"), (6, "beta"), (2, " BETA"), (2, "Zeta"), (1, ""), (3, " "), (5, None), (7, None)]
    found = resolve_distributors(spark.createDataFrame(rows, "distributor_id int, distributor_name string"))
    groups = [(i, 2, " BETA", 4) for i in (2, 4, 6, 9)]
    assert_same_rows(found.collect(), groups + [(1, 1, "", 1), (3, 3, " ", 1), (5, 5, None, 1), (7, 7, None, 1)])
