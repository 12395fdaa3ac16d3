"""Expected results in SQL (DuckDB dialect) for the customer report plans.

Each constant states in plain SQL over the work tables what the matching
DataFrame plan in ``customer_report`` returns; the tests compare the two.
"""

INACTIVE_ORDER_LINES_SQL = """
SELECT customer_id, order_id, product, is_active, updated_on
FROM work_orders WHERE updated_on = '20240115' AND is_active = 'false'
"""

ORDER_LINE_COUNTS_SQL = f"""
SELECT customer_id, order_id, product, count(*) AS qtd
FROM ({INACTIVE_ORDER_LINES_SQL}) GROUP BY customer_id, order_id, product
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, '20240115' AS updated_on,
       list_sort(list_distinct(list(CASE WHEN product IS NOT NULL
                                         THEN {{'qtd': qtd, 'products': product}} END))) AS summary
FROM ({ORDER_LINE_COUNTS_SQL}) GROUP BY customer_id
"""

CUSTOMERS_FOR_DAY_SQL = """
SELECT reverse(customer_id) AS doc_id, customer_id, coalesce(name, '') AS name,
       CASE WHEN is_enabled IS NULL THEN true WHEN lower(is_enabled) = 'true' THEN true
            WHEN lower(is_enabled) = 'false' THEN false END AS is_enabled
FROM work_customers WHERE updated_on = '20240115'
"""

CUSTOMER_REPORT_SQL = f"""
SELECT c.doc_id, c.name, c.customer_id, c.is_enabled, s.summary, '20240201' AS updated_on
FROM ({CUSTOMERS_FOR_DAY_SQL}) c JOIN ({CUSTOMER_ORDER_SUMMARY_SQL}) s ON s.customer_id = c.customer_id
"""

CUSTOMER_REPORT_BACKFILL_SQL = """
WITH lines AS (
  SELECT updated_on, customer_id, order_id, product, count(*) AS qtd
  FROM work_orders WHERE updated_on IS NOT NULL AND is_active = 'false'
  GROUP BY ALL),
summ AS (
  SELECT updated_on, customer_id,
         list_sort(list_distinct(list(CASE WHEN product IS NOT NULL
                                           THEN {'qtd': qtd, 'products': product} END))) AS summary
  FROM lines GROUP BY updated_on, customer_id)
SELECT c.updated_on AS run_date, reverse(c.customer_id) AS doc_id, coalesce(c.name, '') AS name, c.customer_id,
       CASE WHEN c.is_enabled IS NULL THEN true WHEN lower(c.is_enabled) = 'true' THEN true
            WHEN lower(c.is_enabled) = 'false' THEN false END AS is_enabled,
       s.summary, '20240201' AS updated_on
FROM work_customers c JOIN summ s ON s.customer_id = c.customer_id AND s.updated_on = c.updated_on
"""

CONFLICTING_DOCUMENTS_SQL = f"""
WITH r AS (SELECT doc_id, name, customer_id, is_enabled, summary, updated_on, count(*) AS copies
           FROM ({CUSTOMER_REPORT_SQL}) GROUP BY ALL)
SELECT doc_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants
FROM r GROUP BY doc_id HAVING count(*) >= 2
"""

CUSTOMER_DAY_REPEATS_SQL = """
SELECT customer_id, updated_on, count(*) AS rows, list_sort(list_distinct(list(name))) AS names
FROM work_customers GROUP BY customer_id, updated_on HAVING count(*) > 1
"""

DAY_KEY_AUDIT_SQL = """
SELECT 'work_orders' AS table_name, updated_on, count(*) AS rows,
       coalesce(regexp_full_match(updated_on, '[0-9]{8}') AND try_strptime(updated_on, '%Y%m%d') IS NOT NULL, false) AS valid
FROM work_orders GROUP BY updated_on
UNION ALL
SELECT 'work_customers', updated_on, count(*),
       coalesce(regexp_full_match(updated_on, '[0-9]{8}') AND try_strptime(updated_on, '%Y%m%d') IS NOT NULL, false)
FROM work_customers GROUP BY updated_on
"""

DOCUMENT_IDS_SQL = """
SELECT DISTINCT customer_id, reverse(customer_id) AS doc_id FROM work_customers
"""

CUSTOMER_REPORT_JSON_SQL = f"""
SELECT doc_id, name, customer_id, is_enabled, CAST(to_json(summary) AS VARCHAR) AS summary, updated_on
FROM ({CUSTOMER_REPORT_SQL})
"""

ORDER_ITEM_JSON_SQL = f"""
SELECT customer_id, order_id, product, qtd,
       CASE WHEN product IS NOT NULL THEN CAST(json_object('qtd', qtd, 'products', product) AS VARCHAR) END AS item
FROM ({ORDER_LINE_COUNTS_SQL})
"""
