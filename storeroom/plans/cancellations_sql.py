"""Expected results in SQL (DuckDB dialect) for the cancelled-orders plans.

Each constant states, in plain SQL over the stage tables registered as
views, what the matching DataFrame plan in ``cancellations`` returns.  The
test suite runs both and compares the rows.
"""

CODES = "('OP05', 'OP06', 'OP08')"

LATEST_SALES_SQL = """
SELECT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at
FROM stage_sales
QUALIFY row_number() OVER (
  PARTITION BY sale_id
  ORDER BY sale_date DESC NULLS LAST, original_sale_id DESC NULLS LAST, remark DESC NULLS LAST,
           type_code DESC NULLS LAST, client_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
"""

LATEST_SALES_CALENDAR_SQL = """
SELECT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at
FROM stage_sales
QUALIFY row_number() OVER (
  PARTITION BY sale_id
  ORDER BY CASE WHEN regexp_full_match(sale_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                THEN try_strptime(sale_date, '%d.%m.%Y') END DESC NULLS LAST,
           original_sale_id DESC NULLS LAST, remark DESC NULLS LAST,
           type_code DESC NULLS LAST, client_id DESC NULLS LAST, loaded_at DESC NULLS LAST,
           sale_date DESC NULLS LAST) = 1
"""

LATEST_PRODUCTS_SQL = """
SELECT sale_id, product_id, barcode, model, load_date
FROM stage_products
QUALIFY row_number() OVER (
  PARTITION BY sale_id, product_id
  ORDER BY load_date DESC NULLS LAST, model DESC NULLS LAST, barcode DESC NULLS LAST) = 1
"""

BLANK_PLACEHOLDER_DATES_SQL = f"""
SELECT sale_id, client_id, original_sale_id, type_code,
       CASE WHEN sale_date = '00.00.0000' THEN '' ELSE sale_date END AS sale_date,
       remark, loaded_at
FROM ({LATEST_SALES_SQL})
"""


def _cancelled_sales(latest_sql: str) -> str:
    return f"""
SELECT sale_id AS cancelled_sale_id, client_id, original_sale_id,
       CASE WHEN sale_date = '00.00.0000' THEN '' ELSE sale_date END AS cancelled_on,
       remark AS reason, type_code
FROM ({latest_sql})
WHERE type_code IN {CODES} AND sale_id <> ''
"""


def _cancelled_orders(latest_sql: str, run_date: str) -> str:
    return f"""
SELECT s.cancelled_sale_id, s.original_sale_id, s.cancelled_on, s.reason,
       p.product_id, p.barcode, p.model, CAST(0 AS INTEGER) AS flag, '{run_date}' AS run_date
FROM ({_cancelled_sales(latest_sql)}) s
JOIN ({LATEST_PRODUCTS_SQL}) p ON p.sale_id = s.cancelled_sale_id
"""


CANCELLED_SALES_SQL = _cancelled_sales(LATEST_SALES_SQL)
CANCELLED_ORDERS_SNAPSHOT_SQL = _cancelled_orders(LATEST_SALES_SQL, "20240115")
CANCELLED_ORDERS_CALENDAR_SQL = _cancelled_orders(LATEST_SALES_CALENDAR_SQL, "20240115")

REINSTATED_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM stage_sales WHERE sale_id IS NOT NULL AND sale_id <> ''),
c AS (SELECT sale_id, count(*) FILTER (WHERE type_code IN {CODES}) AS cancel_versions FROM d GROUP BY sale_id)
SELECT l.sale_id, l.type_code AS latest_type_code, c.cancel_versions
FROM c JOIN ({LATEST_SALES_SQL}) l ON l.sale_id = c.sale_id
WHERE c.cancel_versions > 0 AND (l.type_code IS NULL OR l.type_code NOT IN {CODES})
"""

SALE_VERSION_SUMMARY_SQL = """
WITH r AS (
  SELECT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at, count(*) AS copies
  FROM stage_sales GROUP BY ALL)
SELECT sale_id, CAST(sum(copies) AS BIGINT) AS versions, count(*) AS distinct_versions,
       list_sort(list_distinct(list(type_code))) AS codes, max(loaded_at) AS last_loaded_at
FROM r GROUP BY sale_id
"""

ORPHAN_PRODUCT_ROWS_SQL = f"""
SELECT * FROM ({LATEST_PRODUCTS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stage_sales s WHERE s.sale_id = p.sale_id)
"""

CANCELLATION_COUNTS_SQL = f"""
SELECT strftime(CASE WHEN regexp_full_match(o.cancelled_on, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
                     THEN try_strptime(o.cancelled_on, '%d.%m.%Y') END, '%Y%m') AS month,
       s.type_code,
       count(DISTINCT o.cancelled_sale_id) AS sales, count(*) AS lines, count(DISTINCT o.product_id) AS products
FROM ({CANCELLED_ORDERS_SNAPSHOT_SQL}) o
JOIN ({CANCELLED_SALES_SQL}) s ON s.cancelled_sale_id = o.cancelled_sale_id
GROUP BY ALL
"""

TOP_CANCELLED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, lines
FROM (SELECT product_id, count(*) AS lines FROM ({CANCELLED_ORDERS_SNAPSHOT_SQL}) GROUP BY product_id)
ORDER BY lines DESC, product_id
LIMIT 20
"""

STAGE_EXACT_DUPLICATES_SQL = """
SELECT 'stage_sales' AS table_name, (SELECT count(*) FROM stage_sales) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_sales)) AS distinct_rows,
       (SELECT count(*) FROM stage_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_sales)) AS repeated
UNION ALL
SELECT 'stage_products', (SELECT count(*) FROM stage_products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_products)),
       (SELECT count(*) FROM stage_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_products))
"""

STAGE_SAMPLE_SQL = """
SELECT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at
FROM stage_sales
ORDER BY sale_id NULLS FIRST, sale_date NULLS FIRST, original_sale_id NULLS FIRST, type_code NULLS FIRST,
         remark NULLS FIRST, client_id NULLS FIRST, loaded_at NULLS FIRST
LIMIT 20
"""

SNAPSHOT_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day, strftime(d, '%Y%m%d') AS run_date
              FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) AS t(d)),
sales AS (
  SELECT run_date, s.* FROM days JOIN stage_sales s
    ON CAST(s.loaded_at AS TIMESTAMP) < CAST(day AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 3 HOUR
  QUALIFY row_number() OVER (
    PARTITION BY run_date, sale_id
    ORDER BY sale_date DESC NULLS LAST, original_sale_id DESC NULLS LAST, remark DESC NULLS LAST,
             type_code DESC NULLS LAST, client_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1),
loads AS (
  SELECT *, CASE WHEN regexp_full_match(load_date, '[0-9]{{8}}') THEN try_strptime(load_date, '%Y%m%d') END AS arrived
  FROM stage_products),
products AS (
  SELECT run_date, l.* FROM days JOIN loads l ON l.arrived IS NULL OR l.arrived <= day
  QUALIFY row_number() OVER (
    PARTITION BY run_date, sale_id, product_id
    ORDER BY load_date DESC NULLS LAST, model DESC NULLS LAST, barcode DESC NULLS LAST) = 1)
SELECT s.sale_id AS cancelled_sale_id, s.original_sale_id,
       CASE WHEN s.sale_date = '00.00.0000' THEN '' ELSE s.sale_date END AS cancelled_on, s.remark AS reason,
       p.product_id, p.barcode, p.model, CAST(0 AS INTEGER) AS flag, s.run_date
FROM sales s JOIN products p ON p.run_date = s.run_date AND p.sale_id = s.sale_id
WHERE s.type_code IN {CODES} AND s.sale_id <> ''
"""
