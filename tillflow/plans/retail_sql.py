"""Reference SQL (DuckDB dialect) for the reports in ``retail`` and ``retail_runs``.

An independent, single-machine statement of what each report returns, over
the retail tables registered as views under their own names.  The tests run
these statements and compare them with the Spark jobs.  They share one
chain of common table expressions: per-line cleaning, per-file headers and
verdicts, data rows bound to their file's header, typed sales and the
enriched fact.
"""

from __future__ import annotations

# The eight mandatory column names, in canonical order, as a DuckDB list.
REQUIRED_LIST_SQL = (
    "['customer_id', 'store_id', 'product_name', 'sales_date', "
    "'sales_person_id', 'price', 'quantity', 'total_cost']"
)

_SPLIT = (
    "list_transform(regexp_extract_all({line} || ',', '((?:[^,\"]|\"[^\"]*\")*),', 1), "
    "lambda x: CASE WHEN regexp_matches(x, '^\"(?:[^\"]|\"\")*\"$') "
    "THEN replace(x[2:-2], '\"\"', '\"') ELSE replace(x, '\"', '') END)"
)

FILE_CTES_SQL = f"""
clean AS (
  SELECT file_id, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS c,
         line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first
  FROM landing_lines
),
texts AS (
  SELECT *, CASE WHEN is_first AND starts_with(c, chr(65279)) THEN substr(c, 2) ELSE c END AS t
  FROM clean
),
headers AS (
  SELECT file_id, arg_min(t, line_no) AS header_text, min(line_no) AS header_no
  FROM texts WHERE t <> '' GROUP BY file_id
),
sizes AS (
  SELECT file_id, sum(strlen(line) + 1) AS length FROM landing_lines GROUP BY file_id
),
listed AS (
  SELECT f.file_id, f.file_location, f.file_name, f.modified_at,
         CAST(coalesce(s.length, 0) AS BIGINT) AS length, h.header_text, h.header_no
  FROM landing_files f LEFT JOIN sizes s USING (file_id) LEFT JOIN headers h USING (file_id)
  WHERE coalesce(s.length, 0) >= 1
    AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
),
classified AS (
  SELECT *, ends_with(file_name, '.csv') AS is_csv,
         CASE WHEN NOT ends_with(file_name, '.csv') THEN NULL
              WHEN header_text IS NULL THEN []::VARCHAR[]
              ELSE {_SPLIT.format(line="header_text")} END AS header
  FROM listed
),
checked AS (
  SELECT *,
    CASE WHEN is_csv THEN list_filter({REQUIRED_LIST_SQL}, lambda x: NOT list_contains(header, x)) END
      AS missing_columns,
    CASE WHEN is_csv THEN list_filter({REQUIRED_LIST_SQL},
      lambda x: len(list_filter(header, lambda h: h = x)) > 1) END AS duplicate_columns
  FROM classified
),
verdicts AS (
  SELECT *, CASE WHEN NOT is_csv THEN 'not_csv'
                 WHEN len(missing_columns) > 0 THEN 'missing_columns'
                 WHEN len(duplicate_columns) > 0 THEN 'duplicate_columns'
                 ELSE 'accepted' END AS verdict
  FROM checked
)"""

ROW_CTES_SQL = f"""
data_lines AS (
  SELECT v.file_id, v.file_location, v.header, x.line_no, x.c AS line,
         {_SPLIT.format(line="x.c")} AS raw_values
  FROM verdicts v JOIN clean x ON x.file_id = v.file_id AND x.line_no > v.header_no
  WHERE v.verdict = 'accepted' AND x.c <> ''
),
bound AS (
  SELECT *, list_transform(raw_values, lambda x: nullif(x, '')) AS vals,
         list_filter(range(1, len(header) + 1),
                     lambda i: NOT list_contains({REQUIRED_LIST_SQL}, header[i])) AS extra_pos
  FROM data_lines
),
folded AS (
  SELECT file_id, file_location, line_no,
    vals[list_position(header, 'customer_id')] AS customer_id,
    vals[list_position(header, 'store_id')] AS store_id,
    vals[list_position(header, 'product_name')] AS product_name,
    vals[list_position(header, 'sales_date')] AS sales_date,
    vals[list_position(header, 'sales_person_id')] AS sales_person_id,
    vals[list_position(header, 'price')] AS price,
    vals[list_position(header, 'quantity')] AS quantity,
    vals[list_position(header, 'total_cost')] AS total_cost,
    CASE WHEN len(extra_pos) = 0 THEN NULL
         ELSE array_to_string(list_filter(list_transform(extra_pos, lambda i: vals[i]),
                                          lambda v: v IS NOT NULL), ',') END AS additional_columns
  FROM bound
),
conformed AS (
  SELECT file_id, file_location, line_no,
    CASE WHEN regexp_matches(trim(customer_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_matches(trim(store_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(store_id) AS BIGINT) END AS store_id,
    product_name,
    CASE WHEN regexp_matches(trim(sales_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(trim(sales_date) AS DATE) END AS sales_date,
    CASE WHEN regexp_matches(trim(sales_person_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(sales_person_id) AS BIGINT) END AS sales_person_id,
    CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\\.[0-9]{{1,2}})?$') THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
    CASE WHEN regexp_matches(trim(total_cost), '^[+-]?[0-9]+(\\.[0-9]{{1,2}})?$') THEN TRY_CAST(trim(total_cost) AS DECIMAL(10,2)) END AS total_cost,
    additional_columns
  FROM folded
),
enriched AS (
  SELECT s.file_id, s.customer_id, s.store_id, s.sales_person_id, s.sales_date, s.total_cost, s.additional_columns,
         c.first_name, c.last_name, c.address, c.pincode, c.phone_number,
         st.address AS store_address, st.store_manager_name,
         t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,
         t.address AS sales_person_address, t.pincode AS sales_person_pincode,
         t.manager_id, t.is_manager, t.joining_date
  FROM conformed s
  JOIN shoppers c ON c.customer_id = s.customer_id
  JOIN shops st ON st.id = s.store_id
  JOIN sales_team t ON t.id = s.sales_person_id
),
customer_detail AS (
  SELECT customer_id, first_name, last_name, address, pincode, phone_number, sales_date, total_cost
  FROM enriched
),
team_detail AS (
  SELECT store_id, sales_person_id, sales_person_first_name, sales_person_last_name, store_manager_name,
         manager_id, is_manager, sales_person_address, sales_person_pincode, sales_date, total_cost,
         strftime(sales_date, '%Y-%m') AS sales_month
  FROM enriched
),
customer_monthly AS (
  SELECT customer_id, any_value(first_name || ' ' || last_name) AS full_name,
         any_value(address) AS address, any_value(phone_number) AS phone_number,
         strftime(sales_date, '%Y-%m') AS sales_date_month,
         CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS sales_count
  FROM customer_detail GROUP BY customer_id, strftime(sales_date, '%Y-%m')
),
customer_daily AS (
  SELECT customer_id, sales_date, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS sales_count
  FROM customer_detail GROUP BY customer_id, sales_date
),
team_monthly AS (
  SELECT store_id, sales_person_id,
         any_value(sales_person_first_name || ' ' || sales_person_last_name) AS full_name,
         sales_month, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_sales, count(*) AS sales_count
  FROM team_detail GROUP BY store_id, sales_person_id, sales_month
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_FILES = _with(FILE_CTES_SQL)
_ROWS = _with(FILE_CTES_SQL, ROW_CTES_SQL)

FILE_MANIFEST_SQL = _FILES + " SELECT file_location, file_name, length, modified_at FROM verdicts"

FILE_CLASSIFY_SQL = _FILES + " SELECT file_location, is_csv FROM verdicts"

CSV_HEADER_SCAN_SQL = _FILES + " SELECT file_location, header FROM verdicts WHERE is_csv"

HEADER_VALIDATE_SQL = _FILES + (
    " SELECT file_location, missing_columns, duplicate_columns, verdict = 'accepted' AS accepted"
    " FROM verdicts WHERE is_csv"
)

QUARANTINE_FILES_SQL = _FILES + (
    " SELECT file_location, file_name, verdict AS reason,"
    " CASE WHEN is_csv THEN missing_columns END AS missing_columns"
    " FROM verdicts WHERE verdict <> 'accepted'"
)

BASE_NAME_COLLISIONS_SQL = _FILES + (
    " SELECT file_location, file_name, copies FROM ("
    "   SELECT file_location, file_name, count(*) OVER (PARTITION BY file_name) AS copies FROM verdicts"
    " ) WHERE copies > 1"
)

LANDING_VALIDATION_RUN_SQL = _FILES + (
    " SELECT file_location, file_name, is_csv, header, missing_columns, verdict FROM verdicts"
)

FOLD_EXTRA_COLUMNS_SQL = _ROWS + (
    " SELECT file_location, customer_id, store_id, product_name, sales_date, sales_person_id,"
    " price, quantity, total_cost, additional_columns FROM folded"
)

CONFORM_SCHEMA_SQL = _ROWS + (
    " SELECT file_location, customer_id, store_id, product_name, sales_date, sales_person_id,"
    " price, quantity, total_cost, additional_columns FROM conformed"
)

UNION_FILES_SQL = _ROWS + (
    " SELECT customer_id, store_id, product_name, sales_date, sales_person_id,"
    " price, quantity, total_cost, additional_columns FROM conformed"
)

UNPARSEABLE_VALUES_SQL = _ROWS + """
, pairs AS (
  SELECT f.file_location, u.column_name, u.raw, u.parsed FROM folded f JOIN conformed c
    ON c.file_id = f.file_id AND c.line_no = f.line_no,
  LATERAL (VALUES
    ('customer_id', f.customer_id, CAST(c.customer_id AS VARCHAR)),
    ('store_id', f.store_id, CAST(c.store_id AS VARCHAR)),
    ('sales_date', f.sales_date, CAST(c.sales_date AS VARCHAR)),
    ('sales_person_id', f.sales_person_id, CAST(c.sales_person_id AS VARCHAR)),
    ('price', f.price, CAST(c.price AS VARCHAR)),
    ('quantity', f.quantity, CAST(c.quantity AS VARCHAR)),
    ('total_cost', f.total_cost, CAST(c.total_cost AS VARCHAR))) AS u(column_name, raw, parsed)
)
SELECT file_location, column_name, count(*) AS bad_values FROM pairs
WHERE raw IS NOT NULL AND parsed IS NULL GROUP BY file_location, column_name"""

REPEATED_SALE_ROWS_SQL = _ROWS + (
    " SELECT file_location, line, count(*) AS copies FROM data_lines"
    " GROUP BY file_location, line HAVING count(*) > 1"
)

JOIN_CUSTOMER_SQL = _ROWS + (
    " SELECT s.customer_id, s.store_id, s.sales_person_id, s.sales_date, s.total_cost, s.additional_columns,"
    " c.first_name, c.last_name, c.address, c.pincode, c.phone_number"
    " FROM conformed s JOIN shoppers c ON c.customer_id = s.customer_id"
)

JOIN_STORE_SQL = _ROWS + (
    " SELECT s.customer_id, s.store_id, s.sales_person_id, s.sales_date, s.total_cost, s.additional_columns,"
    " st.address AS store_address, st.store_manager_name"
    " FROM conformed s JOIN shops st ON st.id = s.store_id"
)

JOIN_SALES_TEAM_SQL = _ROWS + (
    " SELECT s.customer_id, s.store_id, s.sales_person_id, s.sales_date, s.total_cost, s.additional_columns,"
    " t.first_name AS sales_person_first_name, t.last_name AS sales_person_last_name,"
    " t.address AS sales_person_address, t.pincode AS sales_person_pincode,"
    " t.manager_id, t.is_manager, t.joining_date"
    " FROM conformed s JOIN sales_team t ON t.id = s.sales_person_id"
)

ENRICH_SALES_SQL = _ROWS + (
    " SELECT customer_id, store_id, sales_person_id, sales_date, total_cost, additional_columns,"
    " first_name, last_name, address, pincode, phone_number, store_address, store_manager_name,"
    " sales_person_first_name, sales_person_last_name, sales_person_address, sales_person_pincode,"
    " manager_id, is_manager, joining_date FROM enriched"
)

ORPHAN_SALES_SQL = _ROWS + """
SELECT * FROM (
  SELECT s.customer_id, s.store_id, s.product_name, s.sales_date, s.sales_person_id, s.price, s.quantity,
         s.total_cost, s.additional_columns,
         list_filter([
           CASE WHEN c.customer_id IS NULL THEN 'customer' END,
           CASE WHEN st.id IS NULL THEN 'store' END,
           CASE WHEN t.id IS NULL THEN 'sales_person' END], lambda x: x IS NOT NULL) AS unmatched
  FROM conformed s
  LEFT JOIN shoppers c ON c.customer_id = s.customer_id
  LEFT JOIN shops st ON st.id = s.store_id
  LEFT JOIN sales_team t ON t.id = s.sales_person_id
) WHERE len(unmatched) > 0"""

CUSTOMER_DETAIL_MART_SQL = _ROWS + " SELECT * FROM customer_detail"

SALES_TEAM_DETAIL_MART_SQL = _ROWS + " SELECT * FROM team_detail"

CUSTOMER_MONTHLY_SALES_SQL = _ROWS + (
    " SELECT customer_id, full_name, address, phone_number, sales_date_month, total_sales FROM customer_monthly"
)

CUSTOMER_DAILY_SALES_SQL = _ROWS + " SELECT customer_id, sales_date, total_sales FROM customer_daily"

SALES_TEAM_MONTHLY_SALES_SQL = _ROWS + (
    " SELECT store_id, sales_person_id, full_name, sales_month, total_sales FROM team_monthly"
)

MANAGER_TEAM_SALES_SQL = _with(FILE_CTES_SQL, ROW_CTES_SQL, """
managers AS (
  SELECT m.id, m.first_name || ' ' || m.last_name AS full_name FROM sales_team m
  WHERE EXISTS (SELECT 1 FROM sales_team p WHERE p.manager_id = m.id AND p.id <> m.id)
),
teams AS (
  SELECT id AS manager_id, id AS member_id FROM managers
  UNION
  SELECT t.manager_id, p.id FROM teams t JOIN sales_team p ON p.manager_id = t.member_id
)
SELECT t.manager_id, any_value(m.full_name) AS full_name, d.sales_month,
       CAST(sum(d.total_cost) AS DECIMAL(18,2)) AS total_sales
FROM teams t JOIN managers m ON m.id = t.manager_id JOIN team_detail d ON d.sales_person_id = t.member_id
GROUP BY t.manager_id, d.sales_month""").replace("WITH", "WITH RECURSIVE", 1)

SALES_TEAM_INCENTIVE_SQL = _ROWS + """
SELECT store_id, sales_person_id, full_name, sales_month, total_sales,
  CASE WHEN total_sales IS NULL THEN NULL
       WHEN rank() OVER (PARTITION BY store_id, sales_month ORDER BY total_sales DESC NULLS LAST) <= 1
         THEN CAST(round(total_sales * 0.05, 2) AS DECIMAL(18,2))
       ELSE CAST(0 AS DECIMAL(18,2)) END AS incentive
FROM team_monthly"""

SALES_TEAM_INCENTIVE_FLAT_SQL = _ROWS + (
    " SELECT store_id, sales_person_id, full_name, sales_month, total_sales,"
    " CAST(round(total_sales * 0.05, 2) AS DECIMAL(18,2)) AS incentive FROM team_monthly"
)

CUSTOMER_MONTH_TOTAL_SQL = _ROWS + """
SELECT d.*, strftime(d.sales_date, '%Y-%m') AS sales_date_month,
  CAST(sum(d.total_cost) OVER (PARTITION BY d.customer_id, strftime(d.sales_date, '%Y-%m')) AS DECIMAL(18,2))
    AS month_total
FROM customer_detail d"""

CUSTOMER_MART_DATE_MONTH_SQL = _ROWS + (
    " SELECT customer_id, full_name, address, phone_number,"
    " CAST(strptime(sales_date_month || '-01', '%Y-%m-%d') AS DATE) AS sales_date_month, total_sales"
    " FROM customer_monthly"
)

MART_RECONCILIATION_SQL = _ROWS + """
SELECT 'enrich_sales' AS output, count(*) AS source_rows, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total FROM enriched
UNION ALL SELECT 'customer_detail_mart', count(*), CAST(sum(total_cost) AS DECIMAL(18,2)) FROM customer_detail
UNION ALL SELECT 'sales_team_detail_mart', count(*), CAST(sum(total_cost) AS DECIMAL(18,2)) FROM team_detail
UNION ALL SELECT 'customer_monthly_sales', CAST(sum(sales_count) AS BIGINT), CAST(sum(total_sales) AS DECIMAL(18,2)) FROM customer_monthly
UNION ALL SELECT 'customer_daily_sales', CAST(sum(sales_count) AS BIGINT), CAST(sum(total_sales) AS DECIMAL(18,2)) FROM customer_daily
UNION ALL SELECT 'sales_team_monthly_sales', CAST(sum(sales_count) AS BIGINT), CAST(sum(total_sales) AS DECIMAL(18,2)) FROM team_monthly"""

LEDGER_LATEST_STATE_SQL = """
SELECT file_location, file_name, status, created_date, updated_date FROM (
  SELECT *, row_number() OVER (PARTITION BY file_location
                               ORDER BY created_date DESC, CASE WHEN status = 'I' THEN 0 ELSE 1 END) AS rn
  FROM file_ledger
) WHERE rn = 1"""

_LATEST_CTE = "latest AS (" + LEDGER_LATEST_STATE_SQL + ")"

LEDGER_STALE_FILES_SQL = _with(FILE_CTES_SQL, _LATEST_CTE) + (
    " SELECT v.file_location, v.file_name, l.created_date FROM verdicts v"
    " JOIN latest l ON l.file_location = v.file_location WHERE l.status = 'A'"
)

_PENDING_CTE = (
    "pending AS (SELECT v.* FROM verdicts v WHERE NOT EXISTS ("
    " SELECT 1 FROM latest l WHERE l.file_location = v.file_location AND l.status = 'I'))"
)

LEDGER_PENDING_FILES_SQL = _with(FILE_CTES_SQL, _LATEST_CTE, _PENDING_CTE) + (
    " SELECT file_location, file_name, modified_at FROM pending"
)

TOUCHED_MONTHS_SQL = _with(FILE_CTES_SQL, ROW_CTES_SQL, _LATEST_CTE, _PENDING_CTE) + (
    " SELECT DISTINCT strftime(sales_date, '%Y-%m') AS sales_month FROM enriched"
    " WHERE file_id IN (SELECT file_id FROM pending)"
)

WRITE_PARTITIONED_SQL = _ROWS + (
    " SELECT sales_month, store_id, count(*) AS rows, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost"
    " FROM team_detail GROUP BY sales_month, store_id"
)

PUBLISH_SNAPSHOT_SQL = _ROWS + (
    " SELECT 'customer_detail_mart' AS mart, CAST(1738368000000 AS BIGINT) AS version, count(*) AS rows"
    " FROM customer_detail UNION ALL"
    " SELECT 'sales_team_detail_mart', CAST(1738368000000 AS BIGINT), count(*) FROM team_detail"
)

SALES_ROSTER_EXPORT_SQL = _ROWS + (
    " SELECT DISTINCT sales_person_id, sales_person_first_name || ' ' || sales_person_last_name"
    " AS sales_person_name, store_id FROM team_detail"
)

SALES_BATCH_RUN_SQL = _with(FILE_CTES_SQL, ROW_CTES_SQL, _LATEST_CTE, _PENDING_CTE) + """
, taken AS (SELECT file_id FROM pending WHERE verdict = 'accepted'),
data_counts AS (SELECT file_id, count(*) AS data_rows FROM conformed GROUP BY file_id),
enriched_counts AS (
  SELECT file_id, count(*) AS enriched_rows, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost
  FROM enriched GROUP BY file_id)
SELECT v.file_location,
  CASE WHEN l.status = 'I' THEN 'done' ELSE v.verdict END AS verdict,
  CASE WHEN t.file_id IS NOT NULL THEN coalesce(d.data_rows, 0) END AS data_rows,
  CASE WHEN t.file_id IS NOT NULL THEN coalesce(e.enriched_rows, 0) END AS enriched_rows,
  CASE WHEN t.file_id IS NOT NULL THEN e.total_cost END AS total_cost
FROM verdicts v
LEFT JOIN latest l ON l.file_location = v.file_location
LEFT JOIN taken t ON t.file_id = v.file_id
LEFT JOIN data_counts d ON d.file_id = v.file_id
LEFT JOIN enriched_counts e ON e.file_id = v.file_id"""

# Reference SQL of every report that has one, by report name.
REFERENCE_SQL: dict[str, str] = {
    "file_manifest": FILE_MANIFEST_SQL,
    "file_classify": FILE_CLASSIFY_SQL,
    "csv_header_scan": CSV_HEADER_SCAN_SQL,
    "header_validate": HEADER_VALIDATE_SQL,
    "quarantine_files": QUARANTINE_FILES_SQL,
    "base_name_collisions": BASE_NAME_COLLISIONS_SQL,
    "landing_validation_run": LANDING_VALIDATION_RUN_SQL,
    "fold_extra_columns": FOLD_EXTRA_COLUMNS_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "union_files": UNION_FILES_SQL,
    "unparseable_values": UNPARSEABLE_VALUES_SQL,
    "repeated_sale_rows": REPEATED_SALE_ROWS_SQL,
    "join_customer": JOIN_CUSTOMER_SQL,
    "join_store": JOIN_STORE_SQL,
    "join_sales_team": JOIN_SALES_TEAM_SQL,
    "enrich_sales": ENRICH_SALES_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "customer_detail_mart": CUSTOMER_DETAIL_MART_SQL,
    "sales_team_detail_mart": SALES_TEAM_DETAIL_MART_SQL,
    "customer_monthly_sales": CUSTOMER_MONTHLY_SALES_SQL,
    "customer_daily_sales": CUSTOMER_DAILY_SALES_SQL,
    "sales_team_monthly_sales": SALES_TEAM_MONTHLY_SALES_SQL,
    "manager_team_sales": MANAGER_TEAM_SALES_SQL,
    "sales_team_incentive": SALES_TEAM_INCENTIVE_SQL,
    "sales_team_incentive_flat": SALES_TEAM_INCENTIVE_FLAT_SQL,
    "customer_month_total": CUSTOMER_MONTH_TOTAL_SQL,
    "customer_mart_date_month": CUSTOMER_MART_DATE_MONTH_SQL,
    "mart_reconciliation": MART_RECONCILIATION_SQL,
    "ledger_latest_state": LEDGER_LATEST_STATE_SQL,
    "ledger_stale_files": LEDGER_STALE_FILES_SQL,
    "ledger_pending_files": LEDGER_PENDING_FILES_SQL,
    "touched_months": TOUCHED_MONTHS_SQL,
    "write_table": ENRICH_SALES_SQL,
    "write_partitioned": WRITE_PARTITIONED_SQL,
    "publish_snapshot": PUBLISH_SNAPSHOT_SQL,
    "sales_roster_export": SALES_ROSTER_EXPORT_SQL,
    "customer_mart_job": CUSTOMER_MONTHLY_SALES_SQL,
    "sales_team_mart_job": SALES_TEAM_INCENTIVE_SQL,
    "sales_batch_run": SALES_BATCH_RUN_SQL,
}
