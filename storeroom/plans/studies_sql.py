"""Expected results in SQL (DuckDB dialect) for the study migration plans; the tests compare them."""

_QUANTITY = """CASE WHEN regexp_full_match(quantity, '\\s*-?[0-9]+\\s*')
                 THEN TRY_CAST(regexp_extract(quantity, '^\\s*(-?[0-9]+)\\s*$', 1) AS BIGINT) END"""

STUDIES_CONFORM_SQL = f"""
SELECT doc_id, name, CASE WHEN length(name) <= 256 THEN name END AS name_keyword,
       {_QUANTITY} AS quantity,
       quantity IS NOT NULL AND ({_QUANTITY}) IS NULL AS cast_failed,
       updated_on, CASE WHEN length(updated_on) <= 256 THEN updated_on END AS updated_on_keyword,
       legacy_code, tags
FROM studies
"""

STUDIES_MIGRATION_SQL = f"""
SELECT doc_id, name, name_keyword, quantity, updated_on, updated_on_keyword FROM ({STUDIES_CONFORM_SQL})
"""

STUDIES_REINDEX_SQL = """
SELECT doc_id, name, quantity, updated_on FROM studies
"""

STUDIES_CAST_FAILURES_SQL = f"""
SELECT doc_id, quantity FROM studies WHERE quantity IS NOT NULL AND ({_QUANTITY}) IS NULL
"""

STUDIES_KEYWORD_OVERFLOW_SQL = """
SELECT 'name' AS field, count(*) FILTER (WHERE length(name) > 256) AS over_limit,
       CAST(max(length(name)) AS INTEGER) AS max_chars FROM studies
UNION ALL
SELECT 'updated_on', count(*) FILTER (WHERE length(updated_on) > 256),
       CAST(max(length(updated_on)) AS INTEGER) FROM studies
"""

STUDIES_ALIAS_SWITCH_SQL = f"""
WITH checks AS (SELECT count(*) FILTER (WHERE cast_failed) AS failed FROM ({STUDIES_CONFORM_SQL}))
SELECT alias, CASE WHEN failed = 0 THEN 'new' ELSE 'source' END AS target
FROM checks, (VALUES ('studies'), ('studies_back_office')) AS a(alias)
"""


def _failures(table: str, field: str, fits: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{field}' AS field, count({field}) AS given, "
        f"count(*) FILTER ({field} IS NOT NULL AND NOT coalesce({fits}, false)) AS failed FROM {table}"
    )


def _long(field: str) -> str:
    return f"regexp_full_match({field}, '\\s*-?[0-9]+\\s*') AND try_cast(trim({field}) AS BIGINT) IS NOT NULL"


def _boolean(field: str) -> str:
    return f"lower(trim({field})) IN ('true', 'false')"


def _date(field: str) -> str:
    return f"regexp_full_match({field}, '[0-9]{{8}}') AND try_strptime({field}, '%Y%m%d') IS NOT NULL"


MAPPING_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    [
        _failures("studies", "name", "true"),
        _failures("studies", "quantity", _long("quantity")),
        _failures("studies", "updated_on", "true"),
        _failures("work_customers", "customer_id", _long("customer_id")),
        _failures("work_customers", "name", "true"),
        _failures("work_customers", "is_enabled", _boolean("is_enabled")),
        _failures("work_customers", "updated_on", _date("updated_on")),
        _failures("work_orders", "customer_id", _long("customer_id")),
        _failures("work_orders", "is_active", _boolean("is_active")),
        _failures("work_orders", "updated_on", _date("updated_on")),
    ]
)
