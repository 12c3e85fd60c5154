"""Reference SQL for the reports, written for DuckDB over the delivered tables.

Each constant states what one report returns as a plain SQL query over views named
``sale_feed``, ``feed_lines`` and ``distributor_feed``. The tests run them on DuckDB and
compare the Spark jobs' results with them. They are a specification, not a code path:
no job runs them.

``CLEAN_TABLES_SQL`` opens a ``WITH`` list with the clean tables (``kept_sales``,
``sales``, ``distributors``, ``named_sales``); each report body continues that list or
starts its ``SELECT`` directly.
"""

from __future__ import annotations

CLEAN_TABLES_SQL = r"""
WITH parsed_feed AS (
  SELECT
    COALESCE(
      CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(sale_date, '%d/%m/%Y') AS DATE) END) AS sale_date,
    CASE WHEN regexp_full_match(distributor_code, '-?[0-9]+')
         THEN TRY_CAST(distributor_code AS INTEGER) END AS distributor_id,
    CASE WHEN regexp_full_match(customer_code, '-?[0-9]+')
         THEN TRY_CAST(customer_code AS INTEGER) END AS customer_id,
    trim(NULLIF(seller_name, ''), ' ') AS seller_name,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(amount AS DOUBLE) END AS amount,
    file_name, line_no, received_at,
    sale_feed.sale_date AS raw_sale_date, distributor_code AS raw_distributor_code,
    customer_code AS raw_customer_code
  FROM sale_feed
),
kept_sales AS (
  SELECT * FROM parsed_feed
  WHERE sale_date IS NOT NULL AND distributor_id IS NOT NULL AND customer_id IS NOT NULL
),
sales AS (
  SELECT DISTINCT sale_date, distributor_id, customer_id, seller_name, quantity, amount FROM kept_sales
),
distributors AS (
  SELECT DISTINCT distributor_id, distributor_name FROM (
    SELECT CASE WHEN regexp_full_match(distributor_code, '-?[0-9]+')
                THEN TRY_CAST(distributor_code AS INTEGER) END AS distributor_id,
           trim(NULLIF(distributor_name, ''), ' ') AS distributor_name
    FROM distributor_feed)
  WHERE distributor_id IS NOT NULL AND distributor_name IS NOT NULL
),
named_sales AS (
  SELECT s.*, d.distributor_name FROM sales s LEFT JOIN distributors d USING (distributor_id)
)
"""

INGEST_SALES_SQL = "SELECT * FROM sales"

INGEST_DISTRIBUTORS_SQL = "SELECT * FROM distributors"

DAILY_TOTALS_SQL = """
SELECT distributor_name, sale_date,
       CAST(sum(CAST(quantity AS DECIMAL(38,12))) AS DOUBLE) AS net_quantity,
       CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DOUBLE) AS net_amount
FROM named_sales GROUP BY distributor_name, sale_date
"""

ACTIVE_DAYS_SQL = """
SELECT distributor_name, sale_date FROM named_sales
GROUP BY distributor_name, sale_date
HAVING sum(CAST(quantity AS DECIMAL(38,12))) > 0 OR sum(CAST(amount AS DECIMAL(38,12))) > 0
"""


def _selling_days_sql(keys: str, zero_for_null: bool) -> str:
    counted = "count(*) FILTER (WHERE sells)"
    if zero_for_null:
        counted = f"CASE WHEN {keys} IS NULL THEN 0 ELSE {counted} END"
    return f"""
, daily AS (
  SELECT {keys}, sale_date,
         COALESCE(sum(CAST(quantity AS DECIMAL(38,12))) > 0, false)
           OR COALESCE(sum(CAST(amount AS DECIMAL(38,12))) > 0, false) AS sells
  FROM named_sales GROUP BY {keys}, sale_date
)
SELECT {keys},
       strftime(date_trunc('month', min(sale_date)), '%Y|%m') AS year_month,
       CAST(day(last_day(min(sale_date))) AS INTEGER) AS total_days,
       CAST({counted} AS BIGINT) AS selling_days,
       CAST(day(last_day(min(sale_date))) - ({counted}) AS BIGINT) AS idle_days
FROM daily GROUP BY {keys}, date_trunc('month', sale_date)
"""


SELLING_DAYS_SQL = _selling_days_sql("distributor_name", True)
SELLING_DAYS_TRUE_COUNT_SQL = _selling_days_sql("distributor_name", False)
SELLING_DAYS_BY_CODE_SQL = _selling_days_sql("distributor_id", False)

MONTHLY_SALES_TOTALS_SQL = """
SELECT distributor_name, strftime(date_trunc('month', min(sale_date)), '%Y|%m') AS year_month,
       CAST(sum(CAST(quantity AS DECIMAL(38,12))) AS DOUBLE) AS net_quantity,
       CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DOUBLE) AS net_amount,
       count(*) AS sales_rows, count(DISTINCT customer_id) AS customers
FROM named_sales GROUP BY distributor_name, date_trunc('month', sale_date)
"""

FIRST_SEEN_DATES_SQL = """
SELECT distributor_id, customer_id, min(sale_date) AS first_sale_date,
       strftime(min(sale_date), '%Y|%m') AS first_month, count(*) AS sales_rows
FROM sales GROUP BY distributor_id, customer_id
"""

NEW_CUSTOMER_MONTHS_SQL = """
, firsts AS (SELECT distributor_id, customer_id, min(sale_date) AS d FROM sales GROUP BY 1, 2)
SELECT DISTINCT dd.distributor_name, f.customer_id, strftime(f.d, '%Y|%m') AS year_month
FROM firsts f LEFT JOIN distributors dd USING (distributor_id)
"""

NEW_CUSTOMER_MONTHS_BY_NAME_SQL = """
SELECT distributor_name, customer_id, strftime(min(sale_date), '%Y|%m') AS year_month
FROM named_sales GROUP BY distributor_name, customer_id
"""

NEW_CUSTOMER_COUNTS_SQL = (
    NEW_CUSTOMER_MONTHS_SQL.replace("SELECT DISTINCT", ", months AS (SELECT DISTINCT", 1)
    + """)
SELECT distributor_name, year_month, count(DISTINCT customer_id) AS new_customers
FROM months GROUP BY distributor_name, year_month
"""
)

RETURNING_CUSTOMERS_MONTHLY_SQL = """
, cm AS (SELECT DISTINCT distributor_name, customer_id, date_trunc('month', sale_date) AS m FROM named_sales),
firsts AS (SELECT distributor_name, customer_id, min(m) AS f FROM cm GROUP BY 1, 2)
SELECT cm.distributor_name, strftime(cm.m, '%Y|%m') AS year_month,
       count(*) AS active_customers,
       count(*) FILTER (WHERE cm.m = fi.f) AS new_customers,
       count(*) - count(*) FILTER (WHERE cm.m = fi.f) AS returning_customers
FROM cm JOIN firsts fi
  ON cm.customer_id = fi.customer_id AND cm.distributor_name IS NOT DISTINCT FROM fi.distributor_name
GROUP BY cm.distributor_name, cm.m
"""

CUSTOMER_COHORTS_SQL = """
, cm AS (SELECT DISTINCT distributor_name, customer_id, date_trunc('month', sale_date) AS m FROM named_sales),
firsts AS (SELECT distributor_name, customer_id, min(m) AS f FROM cm GROUP BY 1, 2)
SELECT cm.distributor_name, strftime(fi.f, '%Y|%m') AS cohort_month,
       CAST((year(cm.m) - year(fi.f)) * 12 + month(cm.m) - month(fi.f) AS INTEGER) AS months_since,
       count(*) AS customers
FROM cm JOIN firsts fi
  ON cm.customer_id = fi.customer_id AND cm.distributor_name IS NOT DISTINCT FROM fi.distributor_name
GROUP BY 1, 2, 3
"""

MULTI_DISTRIBUTOR_CUSTOMERS_SQL = """
SELECT customer_id, count(DISTINCT distributor_id) AS distributors, min(sale_date) AS first_sale_date
FROM sales GROUP BY customer_id HAVING count(DISTINCT distributor_id) > 1
"""


def _top_sellers_sql(periods: list[tuple[str, str]], partition: list[str], order_tail: str, n: int | None) -> str:
    cols = ", ".join(f"CAST({fn}(sale_date) AS INTEGER) AS {name}" for name, fn in periods)
    names = ", ".join(name for name, _ in periods)
    cut = f"WHERE rank <= {n}" if n is not None else ""
    return f"""
, totals AS (
  SELECT distributor_name, {cols}, seller_name,
         CAST(round(sum(CAST(amount AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_amount
  FROM named_sales GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {", ".join(partition)}
           ORDER BY total_amount DESC NULLS LAST, {order_tail}) AS INTEGER) AS rank
  FROM totals
)
SELECT distributor_name, {names}, seller_name, total_amount, rank FROM ranked {cut}
"""


_PAIR_ORDER = "seller_name ASC NULLS FIRST, distributor_name ASC NULLS FIRST"
TOP_SELLERS_MONTHLY_SQL = _top_sellers_sql([("month", "month")], ["month"], _PAIR_ORDER, 10)
TOP_SELLERS_QUARTERLY_SQL = _top_sellers_sql([("quarter", "quarter")], ["quarter"], _PAIR_ORDER, 10)
TOP_SELLERS_ANNUAL_SQL = _top_sellers_sql([("year", "year")], ["year"], _PAIR_ORDER, 10)
TOP_SELLERS_MONTHLY_BY_YEAR_SQL = _top_sellers_sql(
    [("year", "year"), ("month", "month")], ["year", "month"], _PAIR_ORDER, 10
)
TOP_SELLERS_QUARTERLY_BY_YEAR_SQL = _top_sellers_sql(
    [("year", "year"), ("quarter", "quarter")], ["year", "quarter"], _PAIR_ORDER, 10
)
TOP_SELLERS_PER_DISTRIBUTOR_SQL = _top_sellers_sql(
    [("year", "year")], ["distributor_name", "year"], "seller_name ASC NULLS FIRST", 10
)

SELLER_PERIOD_TOTALS_SQL = """
SELECT 'month' AS grain, CAST(month(sale_date) AS INTEGER) AS period, distributor_name, seller_name,
       CAST(round(sum(CAST(amount AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_amount
FROM named_sales GROUP BY ALL
UNION ALL
SELECT 'quarter', CAST(quarter(sale_date) AS INTEGER), distributor_name, seller_name,
       CAST(round(sum(CAST(amount AS DECIMAL(38,12))), 2) AS DOUBLE)
FROM named_sales GROUP BY ALL
UNION ALL
SELECT 'year', CAST(year(sale_date) AS INTEGER), distributor_name, seller_name,
       CAST(round(sum(CAST(amount AS DECIMAL(38,12))), 2) AS DOUBLE)
FROM named_sales GROUP BY ALL
"""

TOP_SELLERS_RANKINGS_SQL = """
, totals AS (
""" + SELLER_PERIOD_TOTALS_SQL + """
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY grain, period
           ORDER BY total_amount DESC NULLS LAST, seller_name ASC NULLS FIRST,
                    distributor_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM totals
)
SELECT grain, period, rank, distributor_name, seller_name, total_amount FROM ranked WHERE rank <= 10
"""

DISTRIBUTOR_ANNUAL_RANKING_SQL = """
, totals AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, distributor_name,
         CAST(round(sum(CAST(amount AS DECIMAL(38,12))), 2) AS DOUBLE) AS total_amount
  FROM named_sales GROUP BY ALL
)
SELECT year, distributor_name, total_amount,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST,
                                distributor_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM totals
"""

DATA_PROFILE_SQL = "SELECT min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date FROM sales"

EARLIEST_MONTHS_SQL = """
SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month
FROM sales ORDER BY year, month LIMIT 20
"""

MONTHS_COVERED_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       count(*) AS sales_rows
FROM sales GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
, lagged AS (
  SELECT distributor_id, sale_date,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) - sale_date AS INTEGER) AS lag
  FROM kept_sales
)
SELECT d.distributor_name, strftime(l.sale_date, '%Y|%m') AS year_month,
       count(*) AS late_rows, CAST(max(l.lag) AS INTEGER) AS longest_lag
FROM lagged l LEFT JOIN distributors d USING (distributor_id)
WHERE l.lag > 30
GROUP BY 1, 2
"""

SALES_REJECTS_SQL = """
, flagged AS (
  SELECT file_name, line_no, received_at,
         CASE WHEN sale_date IS NULL THEN 'sale_date'
              WHEN distributor_id IS NULL THEN 'distributor_code'
              WHEN customer_id IS NULL THEN 'customer_code' END AS field,
         CASE WHEN sale_date IS NULL THEN raw_sale_date
              WHEN distributor_id IS NULL THEN raw_distributor_code
              ELSE raw_customer_code END AS raw_value
  FROM parsed_feed
)
SELECT file_name, line_no, received_at, field,
       CASE WHEN raw_value IS NULL OR raw_value = '' THEN 'missing' ELSE 'unparseable' END AS problem,
       raw_value
FROM flagged WHERE field IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = """
, per_delivery AS (
  SELECT file_name, received_at, count(*) AS line_count,
         count(*) FILTER (WHERE sale_date IS NULL OR distributor_id IS NULL OR customer_id IS NULL) AS rejected_rows,
         min(line_no) AS first_line, max(line_no) AS last_line
  FROM parsed_feed GROUP BY file_name, received_at
)
SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY received_at) AS INTEGER) AS delivery_number
FROM per_delivery
"""

DUPLICATE_SALES_SQL = """
SELECT sale_date, distributor_id, customer_id, seller_name, quantity, amount,
       count(*) AS copies, count(DISTINCT (file_name, received_at)) AS deliveries
FROM kept_sales GROUP BY ALL HAVING count(*) > 1
"""

DISTRIBUTOR_CONFLICTS_SQL = """
SELECT distributor_id, distributor_name,
       count(*) OVER (PARTITION BY distributor_id) AS names_for_id,
       count(*) OVER (PARTITION BY distributor_name) AS ids_for_name
FROM distributors
QUALIFY names_for_id > 1 OR ids_for_name > 1
"""

UNKNOWN_DISTRIBUTOR_SALES_SQL = """
SELECT distributor_id, count(*) AS sales_rows,
       CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DOUBLE) AS total_amount,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM sales WHERE distributor_id NOT IN (SELECT distributor_id FROM distributors)
GROUP BY distributor_id
"""

IDLE_DISTRIBUTORS_SQL = """
SELECT distributor_id, distributor_name FROM distributors
WHERE distributor_id NOT IN (SELECT distributor_id FROM sales)
"""

SELLING_DAYS_RESTATED_SQL = """
, final_daily AS (
  SELECT distributor_name, sale_date,
         COALESCE(sum(CAST(quantity AS DECIMAL(38,12))) > 0, false)
           OR COALESCE(sum(CAST(amount AS DECIMAL(38,12))) > 0, false) AS sells
  FROM named_sales GROUP BY 1, 2
), final AS (
  SELECT distributor_name, date_trunc('month', sale_date) AS m,
         CASE WHEN distributor_name IS NULL THEN 0 ELSE count(*) FILTER (WHERE sells) END AS n
  FROM final_daily GROUP BY 1, 2
), early_sales AS (
  SELECT DISTINCT sale_date, distributor_id, customer_id, seller_name, quantity, amount FROM kept_sales
  WHERE epoch(received_at) < (CAST(last_day(sale_date) - DATE '1970-01-01' AS BIGINT) + 5) * 86400
), early_daily AS (
  SELECT d.distributor_name, e.sale_date,
         COALESCE(sum(CAST(e.quantity AS DECIMAL(38,12))) > 0, false)
           OR COALESCE(sum(CAST(e.amount AS DECIMAL(38,12))) > 0, false) AS sells
  FROM early_sales e LEFT JOIN distributors d USING (distributor_id) GROUP BY 1, 2
), early AS (
  SELECT distributor_name, date_trunc('month', sale_date) AS m,
         CASE WHEN distributor_name IS NULL THEN 0 ELSE count(*) FILTER (WHERE sells) END AS n
  FROM early_daily GROUP BY 1, 2
)
SELECT f.distributor_name, strftime(f.m, '%Y|%m') AS year_month,
       CAST(e.n AS BIGINT) AS selling_days_at_close, CAST(f.n AS BIGINT) AS selling_days_final
FROM final f LEFT JOIN early e
  ON f.m = e.m AND f.distributor_name IS NOT DISTINCT FROM e.distributor_name
WHERE e.n IS NULL OR e.n <> f.n
"""

UNPARSED_FIELD_COUNTS_SQL = """
, bad AS (
  SELECT file_name, 'sale_date' AS field, sale_date AS value FROM sale_feed
  WHERE sale_date <> '' AND NOT (
    (regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL)
    OR (regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(sale_date, '%d/%m/%Y') IS NOT NULL))
  UNION ALL
  SELECT file_name, 'distributor_code', distributor_code FROM sale_feed
  WHERE distributor_code <> '' AND NOT (regexp_full_match(distributor_code, '-?[0-9]+')
                                        AND TRY_CAST(distributor_code AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT file_name, 'customer_code', customer_code FROM sale_feed
  WHERE customer_code <> '' AND NOT (regexp_full_match(customer_code, '-?[0-9]+')
                                     AND TRY_CAST(customer_code AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT file_name, 'quantity', quantity FROM sale_feed
  WHERE quantity <> '' AND NOT regexp_full_match(quantity, '-?[0-9]+(\\.[0-9]+)?')
  UNION ALL
  SELECT file_name, 'amount', amount FROM sale_feed
  WHERE amount <> '' AND NOT regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?')
)
SELECT file_name, field, count(*) AS bad_values, min(value) AS example FROM bad GROUP BY 1, 2
"""

SELLER_NAME_VARIANTS_SQL = r"""
, names AS (
  SELECT distributor_id, seller_name, count(*) AS sales_rows,
         trim(regexp_replace(lower(nfc_normalize(seller_name)), '[\s\x{00a0}\x{000b}]+', ' ', 'g'), ' ') AS match_key
  FROM sales WHERE seller_name IS NOT NULL GROUP BY 1, 2
)
SELECT distributor_id, seller_name, match_key, sales_rows FROM names
QUALIFY count(*) OVER (PARTITION BY distributor_id, match_key) > 1
"""

DISTRIBUTOR_NAME_VARIANTS_SQL = r"""
, names AS (
  SELECT distributor_name, count(DISTINCT distributor_id) AS ids,
         trim(regexp_replace(lower(nfc_normalize(distributor_name)), '[\s\x{00a0}\x{000b}]+', ' ', 'g'), ' ') AS match_key
  FROM distributors GROUP BY 1
)
SELECT distributor_name, match_key, ids FROM names
QUALIFY count(*) OVER (PARTITION BY match_key) > 1
"""

# Report name -> body continuing ``CLEAN_TABLES_SQL``.
REPORT_SQL = {
    "ingest_sales": INGEST_SALES_SQL,
    "ingest_distributors": INGEST_DISTRIBUTORS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "active_days": ACTIVE_DAYS_SQL,
    "selling_days": SELLING_DAYS_SQL,
    "selling_days_true_count": SELLING_DAYS_TRUE_COUNT_SQL,
    "selling_days_by_code": SELLING_DAYS_BY_CODE_SQL.replace("FROM named_sales", "FROM sales"),
    "monthly_sales_totals": MONTHLY_SALES_TOTALS_SQL,
    "first_seen_dates": FIRST_SEEN_DATES_SQL,
    "new_customer_months": NEW_CUSTOMER_MONTHS_SQL,
    "new_customer_months_by_name": NEW_CUSTOMER_MONTHS_BY_NAME_SQL,
    "new_customer_counts": NEW_CUSTOMER_COUNTS_SQL,
    "returning_customers_monthly": RETURNING_CUSTOMERS_MONTHLY_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "multi_distributor_customers": MULTI_DISTRIBUTOR_CUSTOMERS_SQL,
    "top_sellers_monthly": TOP_SELLERS_MONTHLY_SQL,
    "top_sellers_quarterly": TOP_SELLERS_QUARTERLY_SQL,
    "top_sellers_annual": TOP_SELLERS_ANNUAL_SQL,
    "top_sellers_monthly_by_year": TOP_SELLERS_MONTHLY_BY_YEAR_SQL,
    "top_sellers_quarterly_by_year": TOP_SELLERS_QUARTERLY_BY_YEAR_SQL,
    "top_sellers_per_distributor": TOP_SELLERS_PER_DISTRIBUTOR_SQL,
    "seller_period_totals": SELLER_PERIOD_TOTALS_SQL,
    "top_sellers_rankings": TOP_SELLERS_RANKINGS_SQL,
    "distributor_annual_ranking": DISTRIBUTOR_ANNUAL_RANKING_SQL,
    "data_profile": DATA_PROFILE_SQL,
    "earliest_months": EARLIEST_MONTHS_SQL,
    "months_covered": MONTHS_COVERED_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "sales_rejects": SALES_REJECTS_SQL,
    "feed_file_summary": FEED_FILE_SUMMARY_SQL,
    "duplicate_sales": DUPLICATE_SALES_SQL,
    "distributor_conflicts": DISTRIBUTOR_CONFLICTS_SQL,
    "unknown_distributor_sales": UNKNOWN_DISTRIBUTOR_SALES_SQL,
    "idle_distributors": IDLE_DISTRIBUTORS_SQL,
    "selling_days_restated": SELLING_DAYS_RESTATED_SQL,
    "unparsed_field_counts": UNPARSED_FIELD_COUNTS_SQL,
    "seller_name_variants": SELLER_NAME_VARIANTS_SQL,
    "distributor_name_variants": DISTRIBUTOR_NAME_VARIANTS_SQL,
}


def report_sql(name: str) -> str:
    """The complete DuckDB query stating what report ``name`` returns."""
    body = REPORT_SQL[name].strip()
    return CLEAN_TABLES_SQL + ("\n" if body.startswith(",") else "\n") + body
