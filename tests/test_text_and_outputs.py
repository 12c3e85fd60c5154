"""Raw-line parsing against a plain Python parser, and the stored outputs read back."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from salescope.sources.jdbc import read_jdbc
from salescope.plans import incremental, refresh, reports
from tests.helpers import assert_same_rows


def split_fields(line: str) -> list[str]:
    """Reference splitter: a field starting with a quote runs to the next quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            close = line.find('"', i + 1)
            value = line[i + 1 :] if close < 0 else line[i + 1 : close]
            end = line.find(";", close + 1 if close >= 0 else n)
        else:
            end = line.find(";", i)
            value = line[i:] if end < 0 else line[i:end]
        fields.append(value)
        if end < 0:
            return fields
        i = end + 1


def parse_date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date.fromisoformat(s)
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
            return dt.date(int(s[6:]), int(s[3:5]), int(s[:2]))
    except ValueError:
        return None
    return None


def parse_int(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_num(s):
    return float(s) if s is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None


def brute_force_lines(path: str):
    table = pq.read_table(path).to_pylist()
    clean, malformed = set(), []
    for row in table:
        line = row["line"]
        if line.endswith("\r"):
            line = line[:-1]
        if row["line_no"] == 1 or line == "":
            continue
        fields = split_fields(line)
        if len(fields) != 6:
            malformed.append((row["file_name"], row["line_no"], len(fields)))
        f = [(fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(6)]
        tup = (
            parse_date(f[0]),
            parse_int(f[1]),
            parse_int(f[2]),
            f[3].strip(" ") if f[3] is not None else None,
            parse_num(f[4]),
            parse_num(f[5]),
        )
        if tup[0] is not None and tup[1] is not None and tup[2] is not None:
            clean.add(tup)
    return clean, malformed


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_text_ingest_matches_brute_force(spark, tables_root, table_set):
    folder = f"{tables_root}/{table_set}"
    clean, malformed = brute_force_lines(f"{folder}/feed_lines.parquet")
    assert_same_rows(reports.ingest_sales_text(spark, folder).collect(), clean, "ingest_sales_text")
    assert_same_rows(reports.malformed_feed_lines(spark, folder).collect(), malformed, "malformed_feed_lines")


def test_splitter_keeps_quoted_separators():
    # Made-up lines.
    assert split_fields('a;"b;c";d') == ["a", "b;c", "d"]
    assert split_fields(";;") == ["", "", ""]
    assert split_fields('"open;x') == ["open;x"]


def test_selling_days_csv_file(spark, tables_root, scratch):
    folder = f"{tables_root}/odd"
    out = f"{scratch}/csv"
    lines = [r.line for r in refresh.selling_days_csv(spark, folder, out).collect()]
    data_files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(data_files) == 1
    assert lines[0] == '"Distribuidor";"Ano|Mês";"Dias Totais";"Dias com Venda";"Dias sem Venda"'
    report = reports.selling_days(spark, folder).collect()

    def quote(v):
        v = "" if v is None else str(v)
        return '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"'

    assert sorted(lines[1:]) == sorted(";".join(quote(v) for v in r) for r in report)


def test_publish_partitioned_round_trip(spark, tables_root, scratch):
    folder = f"{tables_root}/odd"
    out = f"{scratch}/published"
    back = refresh.publish_sales_partitioned(spark, folder, out)
    clean = reports.ingest_sales(spark, folder)
    assert back.columns == clean.columns + ["sale_year", "sale_month"]
    assert_same_rows(back.drop("sale_year", "sale_month").collect(), clean.collect(), "published")
    one = spark.read.parquet(f"{out}/sale_year=2023/sale_month=2")
    expected = [r for r in clean.collect() if r.sale_date.year == 2023 and r.sale_date.month == 2]
    assert_same_rows(one.collect(), expected, "one partition")


def test_ingestion_counts(spark, tables_root, scratch):
    folder = f"{tables_root}/odd"
    rows = {r.output: r for r in refresh.ingestion(spark, folder, f"{scratch}/ing").collect()}
    assert rows["sales"].rows_written == reports.ingest_sales(spark, folder).count()
    assert rows["distributors"].rows_written == reports.ingest_distributors(spark, folder).count()
    for r in rows.values():
        assert r.rows_read >= r.rows_kept >= r.rows_written


def test_full_refresh_counts_and_rerun(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.001"
    db = refresh.Database("jdbc:derby:memory:refresh_test;create=true", driver="org.apache.derby.jdbc.EmbeddedDriver")
    first = {r.output: r.row_count for r in refresh.full_refresh(spark, folder, f"{scratch}/fr", db).collect()}
    assert list(first) == refresh.REFRESH_OUTPUTS
    assert first["sales"] == reports.ingest_sales(spark, folder).count()
    assert first["selling_days"] == reports.selling_days(spark, folder).count()
    assert first["new_customers"] == reports.new_customers(spark, folder).count()
    assert first["top_sellers_annual"] == reports.top_sellers_annual(spark, folder).count()
    second = {r.output: r.row_count for r in refresh.full_refresh(spark, folder, f"{scratch}/fr", db).collect()}
    assert first == second
    stored = read_jdbc(spark, db.options("top_sellers_annual"))
    assert_same_rows(stored.collect(), reports.top_sellers_annual(spark, folder).collect(), "database table")


def test_incremental_resume_equals_full_ingest(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.001"
    from salescope.plans.tables import clean_tables
    from salescope.sources.feeds import read_sale_feed

    dist = clean_tables(spark, folder).distributors
    feed = read_sale_feed(spark, folder)
    store = incremental.IncrementalStore(spark, f"{scratch}/inc", dist, ("selling_days", "new_customers"))
    assert store.apply(feed, batches=4, max_batches=1) == 1
    last, _ = store.last_applied()
    assert_same_rows(store.sales().collect(), reports.ingest_sales_as_of(spark, folder, last).collect(), "as of")
    resumed = incremental.IncrementalStore(spark, f"{scratch}/inc", dist, ("selling_days", "new_customers"))
    resumed.apply(feed, batches=4)
    assert resumed.apply(feed, batches=4) == 0
    assert_same_rows(resumed.sales().collect(), reports.ingest_sales(spark, folder).collect(), "sales")
    assert_same_rows(resumed.selling_days().collect(), reports.selling_days(spark, folder).collect(), "selling days")
    assert_same_rows(
        resumed.new_customer_months().collect(), reports.new_customer_months(spark, folder).collect(), "new customers"
    )
