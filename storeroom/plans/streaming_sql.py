"""Expected results in SQL (DuckDB dialect) for the final results of the streaming jobs.

A streaming job's result after all rows have arrived equals a batch query;
these state it, and the tests compare the two.
"""

from storeroom.plans.cancellations_sql import CANCELLED_ORDERS_SNAPSHOT_SQL, LATEST_SALES_SQL
from storeroom.plans.retention_sql import ARCHIVE_PLAN_SQL
from storeroom.plans.index_load_sql import BULK_RECEIPTS_SQL

STREAM_LATEST_SALES_SQL = LATEST_SALES_SQL
STREAM_CANCELLED_ORDERS_SQL = CANCELLED_ORDERS_SNAPSHOT_SQL
STREAM_ARCHIVE_PLAN_SQL = ARCHIVE_PLAN_SQL

STREAM_CUSTOMER_SUMMARIES_SQL = """
WITH lines AS (
  SELECT customer_id, updated_on, order_id, product, count(*) AS qtd
  FROM work_orders WHERE updated_on IS NOT NULL AND is_active = 'false' GROUP BY ALL)
SELECT customer_id, updated_on,
       list_sort(list_distinct(list(CASE WHEN product IS NOT NULL THEN {'qtd': qtd, 'products': product} END))) AS summary
FROM lines GROUP BY customer_id, updated_on
"""

STREAM_BULK_ERROR_COUNTS_SQL = f"""
SELECT error_type, count(*) AS items, max(sent_at) AS last_sent_at FROM ({BULK_RECEIPTS_SQL}) GROUP BY error_type
"""

STREAM_LOAD_VOLUME_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE type_code IN ('OP05', 'OP06', 'OP08')) AS cancellations
FROM stage_sales GROUP BY 1
"""
