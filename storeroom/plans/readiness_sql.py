"""Expected results in SQL (DuckDB dialect) for the readiness of the daily inputs."""

INPUT_READINESS_SQL = """
WITH arrived AS (
  SELECT 'stage_sales' AS table_name, strftime(loaded_at - INTERVAL 3 HOUR, '%Y%m%d') AS day FROM stage_sales
  UNION ALL SELECT 'stage_products', load_date FROM stage_products
  UNION ALL SELECT 'work_orders', updated_on FROM work_orders
  UNION ALL SELECT 'work_customers', updated_on FROM work_customers
  UNION ALL SELECT 'landing_files', strftime(modified_at - INTERVAL 3 HOUR, '%Y%m%d') FROM landing_files
),
calendar AS (
  SELECT table_name, strftime(DATE '2024-01-01' + INTERVAL (d) DAY, '%Y%m%d') AS day
  FROM (SELECT DISTINCT table_name FROM arrived), range(31) t(d)
),
counts AS (
  SELECT table_name, day, (SELECT count(*) FROM arrived a WHERE a.table_name = c.table_name AND a.day = c.day) AS rows FROM calendar c
),
judged AS (
  SELECT *, list_sort(list(rows) OVER (PARTITION BY table_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))[4] AS usual FROM counts
)
SELECT table_name, day, rows, usual,
       CASE WHEN rows = 0 THEN 'missing' WHEN rows * 2 < usual THEN 'low' WHEN rows > 2 * usual THEN 'high' ELSE 'usual' END AS state
FROM judged WHERE day >= '20240108'
"""
