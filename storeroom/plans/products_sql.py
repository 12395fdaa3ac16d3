"""Expected results of the product reports, in SQL."""

PRODUCT_BARCODES_SQL = """
WITH texts AS (SELECT *, trim(barcode, ' ') AS t FROM (SELECT DISTINCT * FROM stage_products)),
codes AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '[0-9]{13}') THEN t
    WHEN regexp_full_match(t, '[0-9]{12}') THEN
      (SELECT d || t FROM (SELECT unnest(range(10)) AS d)
       WHERE (d + list_sum([CAST(t[i] AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) FOR i IN range(1, 13)])) % 10 = 0)
    END AS code FROM texts),
checked AS (
  SELECT product_id, barcode, CASE
    WHEN list_sum([CAST(code[i] AS INT) * (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) FOR i IN range(1, 14)]) % 10 = 0 THEN code
    END AS valid FROM codes),
best AS (
  SELECT product_id, valid FROM checked WHERE valid IS NOT NULL GROUP BY product_id, valid
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, valid) = 1)
SELECT c.product_id, any_value(b.valid) AS barcode, count(DISTINCT c.valid) AS variants,
       count(*) FILTER (c.barcode <> c.valid) AS repaired,
       count(*) FILTER (c.barcode IS NOT NULL AND c.valid IS NULL) AS unusable,
       count(*) FILTER (c.barcode IS NULL) AS missing
FROM checked c LEFT JOIN best b ON c.product_id IS NOT DISTINCT FROM b.product_id
GROUP BY c.product_id
"""

PRODUCT_CANCEL_RATES_SQL = """
WITH latest AS (
  SELECT sale_id, coalesce(type_code IN ('OP05', 'OP06', 'OP08'), false) AS gone FROM stage_sales
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date DESC NULLS LAST, original_sale_id DESC NULLS LAST,
    remark DESC NULLS LAST, type_code DESC NULLS LAST, client_id DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1),
counts AS (
  SELECT product_id, count(*) AS sales, count(*) FILTER (gone) AS cancelled
  FROM (SELECT DISTINCT sale_id, product_id FROM stage_products WHERE sale_id <> '') JOIN latest USING (sale_id)
  GROUP BY product_id)
SELECT product_id, sales, cancelled, cancelled / sales AS rate,
       CASE WHEN cancelled = 0 THEN 0.0::DOUBLE ELSE
         (cancelled / sales + 3.8416::DOUBLE / (2 * sales)
          - 1.96::DOUBLE * sqrt((cancelled / sales) * (1 - cancelled / sales) / sales + 3.8416::DOUBLE / (4 * sales * sales)))
         / (1 + 3.8416::DOUBLE / sales) END AS rate_low
FROM counts
"""
