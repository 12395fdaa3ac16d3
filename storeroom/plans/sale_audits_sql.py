"""Expected results in SQL (DuckDB dialect) for the sale audits."""

from storeroom.plans.cancellations_sql import (
    CANCELLED_ORDERS_CALENDAR_SQL,
    CANCELLED_ORDERS_SNAPSHOT_SQL,
    CANCELLED_SALES_SQL,
    LATEST_SALES_SQL,
)

_MEANT = "upper(trim({code}, ' ')) IN ('OP05', 'OP06', 'OP08')"

CANCELLATION_OUTCOMES_SQL = f"""
WITH s AS (SELECT cancelled_sale_id AS id, count(*) AS n FROM ({CANCELLED_ORDERS_SNAPSHOT_SQL}) GROUP BY 1),
c AS (SELECT DISTINCT cancelled_sale_id AS id FROM ({CANCELLED_ORDERS_CALENDAR_SQL})),
k AS (SELECT cancelled_sale_id AS id FROM ({CANCELLED_SALES_SQL})),
e AS (SELECT DISTINCT sale_id FROM stage_sales WHERE {_MEANT.format(code="type_code")})
SELECT e.sale_id,
       CASE WHEN coalesce(e.sale_id, '') = '' THEN 'no id'
            WHEN s.id IS NOT NULL AND c.id IS NOT NULL THEN 'published'
            WHEN s.id IS NOT NULL THEN 'only by text order'
            WHEN c.id IS NOT NULL THEN 'lost by text order'
            WHEN k.id IS NOT NULL THEN 'no products'
            WHEN {_MEANT.format(code="l.type_code")} AND l.type_code NOT IN ('OP05', 'OP06', 'OP08') THEN 'misspelt code'
            ELSE 'reinstated' END AS outcome,
       l.type_code AS latest_type_code, coalesce(s.n, 0) AS lines
FROM e JOIN ({LATEST_SALES_SQL}) l ON e.sale_id IS NOT DISTINCT FROM l.sale_id
LEFT JOIN s ON s.id = e.sale_id LEFT JOIN c ON c.id = e.sale_id LEFT JOIN k ON k.id = e.sale_id
"""

CANCELLATION_REASONS_SQL = f"""
WITH sales AS ({CANCELLED_SALES_SQL}),
parts AS (
  SELECT DISTINCT cancelled_sale_id, regexp_replace(
    trim(regexp_replace(strip_accents(lower(part)), '\\s+', ' ', 'g')), ' - protocolo [0-9]+$', '') AS reason
  FROM (SELECT cancelled_sale_id, unnest(string_split(reason, '|')) AS part FROM sales)
),
named AS (SELECT * FROM parts WHERE reason <> '')
SELECT n.reason, count(*) AS sales, count(*) / (SELECT count(*) FROM sales) AS share
FROM sales s LEFT JOIN named n USING (cancelled_sale_id) GROUP BY 1
"""

TYPED_SALES_SQL = """
WITH clean AS (
  SELECT nullif(trim(sale_id, ' '), '') AS sale_id, nullif(trim(client_id, ' '), '') AS client_id,
         nullif(trim(original_sale_id, ' '), '') AS original_sale_id, upper(nullif(trim(type_code, ' '), '')) AS type_code,
         nullif(trim(sale_date, ' '), '') AS day, nullif(trim(remark, ' '), '') AS remark, loaded_at
  FROM (SELECT DISTINCT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at FROM stage_sales)
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN try_strptime(day, '%d.%m.%Y')::DATE
                 WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS sale_date
  FROM clean
)
SELECT sale_id, client_id, original_sale_id, type_code, sale_date, remark, loaded_at,
       list_filter([CASE WHEN day <> '00.00.0000' AND sale_date IS NULL THEN 'sale_date' END, CASE WHEN sale_id IS NULL THEN 'sale_id' END,
                    CASE WHEN NOT regexp_full_match(type_code, 'OP0[1-8]') THEN 'type_code' END], lambda x: x IS NOT NULL) AS faults
FROM dated
"""
