"""Expected results of the snapshot comparisons, in SQL."""

_CONTENT = "cancelled_sale_id, original_sale_id, cancelled_on, reason, product_id, barcode, model, flag"

SNAPSHOT_DAY_DIFF_SQL = f"""
SELECT {_CONTENT}, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(n) AS BIGINT) AS copies
FROM (SELECT {_CONTENT}, count(*) FILTER (run_date = '20240116') - count(*) FILTER (run_date = '20240115') AS n
      FROM order_snapshots GROUP BY ALL)
WHERE n <> 0
"""

SNAPSHOT_HISTORY_SQL = f"""
WITH held AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY run_date) AS run FROM order_snapshots),
series AS (SELECT *, run - row_number() OVER (PARTITION BY {_CONTENT} ORDER BY run) AS series FROM held)
SELECT {_CONTENT}, min(run_date) AS valid_from, max(run_date) AS valid_to,
       max(run_date) = (SELECT max(run_date) FROM order_snapshots) AS is_current
FROM series GROUP BY {_CONTENT}, series
"""
