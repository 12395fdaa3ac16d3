"""Expected results in SQL (DuckDB dialect) for the index-load plans.

Each constant states in plain SQL over the raw tables what the matching
DataFrame plan in ``index_load`` returns; the tests compare the two.  JSON
text columns are compared after parsing.
"""

from storeroom.plans.cancellations_sql import CANCELLED_ORDERS_SNAPSHOT_SQL, CANCELLED_SALES_SQL
from storeroom.plans.customer_report_sql import CUSTOMER_REPORT_BACKFILL_SQL, CUSTOMER_REPORT_SQL

BULK_RECEIPTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, sent_at, body FROM bulk_responses),
ok AS (
  SELECT request_id, sent_at, json_extract(body, '$.items[*]') AS items FROM r
  WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN json_type(body, '$.items') = 'ARRAY' ELSE false END),
it AS (SELECT request_id, sent_at, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS item_no FROM ok),
kv AS (SELECT request_id, sent_at, item_no, json_keys(item)[1] AS action, item FROM it)
SELECT request_id, sent_at, CAST(item_no AS INTEGER) AS item_no, action,
       json_extract_string(item, '$.' || action || '._id') AS doc_id,
       CAST(json_extract(item, '$.' || action || '.status') AS INTEGER) AS status,
       json_extract_string(item, '$.' || action || '.error.type') AS error_type,
       json_extract_string(item, '$.' || action || '.error.reason') AS reason
FROM kv
"""

MALFORMED_BULK_BODIES_SQL = """
SELECT DISTINCT request_id, sent_at, CAST(length(body) AS INTEGER) AS body_chars
FROM bulk_responses
WHERE NOT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
               THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END
"""

MISSING_DOCUMENT_IDS_SQL = f"""
SELECT DISTINCT doc_id FROM ({BULK_RECEIPTS_SQL})
WHERE action = 'update' AND error_type = 'document_missing_exception'
"""

REPORTED_ERROR_IDS_SQL = """
SELECT doc_id, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, unnest(regexp_extract_all(body, '\\[customer\\]\\[([^\\]]+)\\]', 1)) AS doc_id
      FROM bulk_responses)
GROUP BY doc_id
"""

BULK_OUTCOME_COUNTS_SQL = f"""
SELECT action, status, error_type, count(*) AS items, count(DISTINCT request_id) AS requests
FROM ({BULK_RECEIPTS_SQL}) GROUP BY action, status, error_type
"""

BULK_ERROR_RATES_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', sent_at) - INTERVAL 3 HOUR, '%Y%m%d') AS day_key, count(*) AS items,
       count(*) FILTER (WHERE status >= 300) AS errors,
       CAST(count(*) FILTER (WHERE status >= 300) AS DOUBLE) / count(*) AS error_rate
FROM ({BULK_RECEIPTS_SQL}) GROUP BY 1
"""

RETRY_CANDIDATES_SQL = f"""
SELECT doc_id, action, sent_at FROM (
  SELECT * FROM ({BULK_RECEIPTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY doc_id
                             ORDER BY sent_at DESC NULLS LAST, request_id DESC NULLS LAST, item_no DESC NULLS LAST) = 1)
WHERE status = 429
"""

DOCUMENTS_TO_INSERT_SQL = f"""
SELECT * FROM ({CUSTOMER_REPORT_SQL}) r
WHERE r.customer_id IN (SELECT reverse(doc_id) FROM ({MISSING_DOCUMENT_IDS_SQL}))
"""

UNACKNOWLEDGED_DOCUMENTS_SQL = f"""
WITH rc AS ({BULK_RECEIPTS_SQL}),
ids AS (SELECT DISTINCT doc_id FROM ({CUSTOMER_REPORT_SQL})),
latest AS (SELECT doc_id, status FROM rc
           QUALIFY row_number() OVER (PARTITION BY doc_id
                                      ORDER BY sent_at DESC NULLS LAST, request_id DESC NULLS LAST, item_no DESC NULLS LAST) = 1)
SELECT ids.doc_id, latest.status AS last_status
FROM ids LEFT JOIN latest ON latest.doc_id = ids.doc_id
WHERE ids.doc_id NOT IN (SELECT doc_id FROM rc WHERE status IN (200, 201) AND doc_id IS NOT NULL)
"""

_ACCEPTED = f"""
WITH rep AS ({CUSTOMER_REPORT_SQL}),
d AS (SELECT DISTINCT doc_id, name, customer_id, is_enabled, summary, updated_on FROM rep),
n AS (SELECT doc_id, count(*) AS variants FROM d GROUP BY doc_id),
acc AS (SELECT d.* FROM d JOIN n USING (doc_id) WHERE n.variants = 1)
"""

INDEX_CHANGE_SET_SQL = f"""
{_ACCEPTED}
SELECT doc_id, 'reject' AS change FROM n WHERE variants > 1
UNION ALL
SELECT a.doc_id,
       CASE WHEN i.doc_id IS NULL THEN 'insert'
            WHEN a.name IS NOT DISTINCT FROM i.name AND a.customer_id IS NOT DISTINCT FROM i.customer_id
             AND a.is_enabled IS NOT DISTINCT FROM i.is_enabled AND a.summary IS NOT DISTINCT FROM i.summary
             AND a.updated_on IS NOT DISTINCT FROM i.updated_on THEN 'same'
            ELSE 'update' END AS change
FROM acc a LEFT JOIN index_documents i ON i.doc_id = a.doc_id
"""

CUSTOMER_INDEX_UPSERT_SQL = f"""
{_ACCEPTED}
SELECT i.doc_id,
       CASE WHEN a.doc_id IS NOT NULL THEN a.name ELSE i.name END AS name,
       CASE WHEN a.doc_id IS NOT NULL THEN a.customer_id ELSE i.customer_id END AS customer_id,
       CASE WHEN a.doc_id IS NOT NULL THEN a.is_enabled ELSE i.is_enabled END AS is_enabled,
       CASE WHEN a.doc_id IS NOT NULL THEN a.summary ELSE i.summary END AS summary,
       CASE WHEN a.doc_id IS NOT NULL THEN a.updated_on ELSE i.updated_on END AS updated_on,
       i.segment
FROM index_documents i LEFT JOIN acc a ON a.doc_id = i.doc_id
UNION ALL
SELECT a.doc_id, a.name, a.customer_id, a.is_enabled, a.summary, a.updated_on, CAST(NULL AS VARCHAR) AS segment
FROM acc a WHERE a.doc_id NOT IN (SELECT doc_id FROM index_documents)
"""

LOAD_ACTION_COUNTS_SQL = f"""
{_ACCEPTED}
SELECT 'update' AS action, (SELECT count(*) FROM acc) AS actions
UNION ALL
SELECT 'index', (SELECT count(*) FROM acc WHERE doc_id NOT IN (SELECT doc_id FROM index_documents))
"""

_DOC = """json_object('name', {p}name, 'customerId', {p}customer_id, 'flagEnabled', {p}is_enabled,
                      'summary', {p}summary, 'ultimaAtualizacao', {p}updated_on)"""

CUSTOMER_INDEX_LOAD_SQL = f"""
{_ACCEPTED}
SELECT doc_id, 'update' AS action, CAST(json_object('doc', {_DOC.format(p='')}) AS VARCHAR) AS payload FROM acc
UNION ALL
SELECT doc_id, 'index', CAST({_DOC.format(p='')} AS VARCHAR) FROM acc
WHERE doc_id NOT IN (SELECT doc_id FROM index_documents)
"""

BULK_UPDATE_ACTIONS_SQL = f"""
SELECT doc_id, CAST(json_object('update', json_object('_id', doc_id)) AS VARCHAR) || chr(10)
               || CAST(json_object('doc', {_DOC.format(p='')}) AS VARCHAR) || chr(10) AS action
FROM ({CUSTOMER_REPORT_SQL})
"""

BULK_INDEX_ACTIONS_SQL = f"""
SELECT doc_id, CAST(json_object('index', json_object('_id', doc_id)) AS VARCHAR) || chr(10)
               || CAST({_DOC.format(p='')} AS VARCHAR) || chr(10) AS action
FROM ({CUSTOMER_REPORT_SQL})
"""

FULL_INDEX_EXPORT_SQL = """
SELECT doc_id, CAST(json_object('index', json_object('_id', doc_id)) AS VARCHAR) || chr(10)
               || CAST(json_object('name', name, 'customerId', customer_id,
                                   'flagEnabled', coalesce(is_enabled, true),
                                   'summary', coalesce(summary, []), 'ultimaAtualizacao', updated_on,
                                   'segment', segment) AS VARCHAR) || chr(10) AS action
FROM index_documents
"""

ACKNOWLEDGEMENT_LATENCY_DAILY_SQL = f"""
WITH per_doc AS (
  SELECT doc_id, min(sent_at) AS first_attempt, min(sent_at) FILTER (WHERE status IN (200, 201)) AS first_ack
  FROM ({BULK_RECEIPTS_SQL}) GROUP BY doc_id)
SELECT strftime(timezone('UTC', first_attempt) - INTERVAL 3 HOUR, '%Y%m%d') AS day_key,
       count(*) AS documents, count(first_ack) AS acknowledged,
       max(CAST(floor(epoch(first_ack)) AS BIGINT) - CAST(floor(epoch(first_attempt)) AS BIGINT)) AS max_latency_seconds
FROM per_doc GROUP BY 1
"""

INDEX_SEGMENT_COVERAGE_SQL = f"""
{_ACCEPTED}
SELECT i.segment, count(*) AS documents, count(a.doc_id) AS updated,
       CAST(count(a.doc_id) AS DOUBLE) / count(*) AS updated_share
FROM index_documents i LEFT JOIN acc a ON a.doc_id = i.doc_id
GROUP BY i.segment
"""

BULK_RESEND_SQL = f"""
WITH receipts AS ({BULK_RECEIPTS_SQL}),
items AS (
  SELECT request_id, sent_at, unnest(range(len(actions))) AS item_no, unnest(actions) AS a
  FROM (SELECT DISTINCT * FROM bulk_requests)),
last AS (
  SELECT * FROM items WHERE a.doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.doc_id ORDER BY sent_at DESC, request_id DESC, item_no DESC) = 1),
answered AS (
  SELECT l.a, CASE
    WHEN r.request_id IS NULL THEN 'unanswered'
    WHEN l.a.action = 'update' AND r.error_type = 'document_missing_exception' THEN 'missing'
    WHEN r.status = 429 THEN 'rejected' END AS cause
  FROM last l LEFT JOIN receipts r ON l.request_id = r.request_id AND l.item_no = r.item_no)
SELECT a.doc_id AS doc_id, CASE WHEN cause = 'missing' THEN 'index' ELSE a.action END AS action, cause, a.name AS name,
       a.customer_id AS customer_id, a.is_enabled AS is_enabled, a.summary AS summary, a.updated_on AS updated_on
FROM answered WHERE cause IS NOT NULL
"""

_MERGED = """
SELECT coalesce(i.doc_id, l.doc_id) AS doc_id,
       CASE WHEN l.doc_id IS NOT NULL THEN l.name ELSE i.name END AS name,
       CASE WHEN l.doc_id IS NOT NULL THEN l.customer_id ELSE i.customer_id END AS customer_id,
       CASE WHEN l.doc_id IS NOT NULL THEN l.is_enabled ELSE i.is_enabled END AS is_enabled,
       CASE WHEN l.doc_id IS NOT NULL THEN l.summary ELSE i.summary END AS summary,
       CASE WHEN l.doc_id IS NOT NULL THEN l.updated_on ELSE i.updated_on END AS updated_on,
       CASE WHEN l.replaced THEN NULL ELSE i.segment END AS segment
FROM index_documents i FULL JOIN last l ON l.doc_id = i.doc_id
"""

CUSTOMER_INDEX_CATCH_UP_SQL = f"""
WITH r AS (
  SELECT DISTINCT run_date, doc_id, name, customer_id, is_enabled, summary FROM ({CUSTOMER_REPORT_BACKFILL_SQL})
  WHERE regexp_full_match(run_date, '[0-9]{{8}}') AND try_strptime(run_date, '%Y%m%d') IS NOT NULL),
accepted AS (SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY run_date, doc_id) = 1),
last AS (
  SELECT *, run_date AS updated_on, false AS replaced FROM accepted
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_date DESC) = 1)
{_MERGED}
"""

INDEX_RECOVERY_SQL = f"""
WITH receipts AS ({BULK_RECEIPTS_SQL}),
items AS (
  SELECT request_id, sent_at, unnest(range(len(actions))) AS item_no, unnest(actions) AS a
  FROM (SELECT DISTINCT * FROM bulk_requests)),
confirmed AS (
  SELECT i.request_id, i.sent_at, i.item_no, unnest(i.a) FROM items i
  JOIN receipts r ON r.request_id = i.request_id AND r.item_no = i.item_no
  WHERE r.status IN (200, 201) AND i.a.doc_id IS NOT NULL AND i.a.action IN ('update', 'index')),
last AS (
  SELECT *, bool_or(action = 'index') OVER (PARTITION BY doc_id) AS replaced FROM confirmed
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sent_at DESC, request_id DESC, item_no DESC) = 1)
{_MERGED}
"""


FAILED_DOCUMENTS_SQL = f"""
WITH sent AS (
  SELECT r.request_id, r.sent_at, i.n - 1 AS item_no, r.actions[i.n] AS a
  FROM (SELECT DISTINCT request_id, sent_at, actions FROM bulk_requests) r, LATERAL (SELECT unnest(range(1, len(r.actions) + 1)) AS n) i
),
last AS (
  SELECT * FROM sent WHERE a.doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.doc_id ORDER BY sent_at DESC, request_id DESC, item_no DESC) = 1
)
SELECT a.doc_id, a.action, b.status, b.error_type, b.reason, a.name, a.customer_id, a.is_enabled, a.summary, a.updated_on,
       d.updated_on AS index_updated_on
FROM last JOIN ({BULK_RECEIPTS_SQL}) b USING (request_id, item_no) LEFT JOIN index_documents d ON d.doc_id = a.doc_id
WHERE b.status NOT IN (200, 201, 429) AND NOT (a.action = 'update' AND b.error_type IS NOT DISTINCT FROM 'document_missing_exception')
"""

CUSTOMER_INDEX_CANCELLATIONS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT s.client_id, l.cancelled_sale_id, l.product_id
  FROM ({CANCELLED_ORDERS_SNAPSHOT_SQL}) l JOIN ({CANCELLED_SALES_SQL}) s USING (cancelled_sale_id) WHERE s.client_id IS NOT NULL
),
products AS (SELECT client_id, product_id, count(*) AS qtd FROM lines GROUP BY ALL),
nested AS (SELECT client_id, list(struct_pack(qtd := qtd, product_id := product_id) ORDER BY qtd, product_id) AS cancelled FROM products GROUP BY 1),
sales AS (SELECT client_id, count(DISTINCT cancelled_sale_id) AS n FROM lines GROUP BY 1)
SELECT d.*, coalesce(s.n, 0) AS cancelled_count, coalesce(n.cancelled, []) AS cancelled
FROM index_documents d LEFT JOIN sales s ON s.client_id = d.customer_id LEFT JOIN nested n ON n.client_id = d.customer_id
"""
