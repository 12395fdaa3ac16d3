"""Expected results in SQL (DuckDB dialect) for the retention plans; the tests compare them.

Parameters: as of 2024-02-01, archive after 10 days, purge after 180 days,
at most 100 purges per run, backup root ``/lake/backup/study``.  The
instant is first read as UTC wall-clock time with ``timezone('UTC', ts)``, so
``- INTERVAL 3 HOUR`` gives the business day at UTC-03:00 whatever the
session's time zone.
"""

LANDING_CSV_FILES_SQL = """
SELECT DISTINCT path, modified_at, size_bytes FROM landing_files WHERE suffix(path, '.csv')
"""

_CANDIDATES = f"""
SELECT path, size_bytes, strftime(timezone('UTC', modified_at) - INTERVAL 3 HOUR, '%Y%m%d') AS day_key
FROM ({LANDING_CSV_FILES_SQL})
WHERE CAST(timezone('UTC', modified_at) - INTERVAL 3 HOUR AS DATE) < DATE '2024-02-01' - INTERVAL 10 DAY
"""

ARCHIVE_PLAN_SQL = f"""
SELECT path, day_key, '/lake/backup/study/' || day_key AS target FROM ({_CANDIDATES})
"""

BACKUP_FOLDERS_NEEDED_SQL = f"""
SELECT '/lake/backup/study/' || day_key AS target, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM ({_CANDIDATES}) GROUP BY 1
"""

_EXPIRED = """
SELECT path, seg AS day_key FROM (SELECT path, string_split(path, '/')[-1] AS seg FROM backup_dirs)
WHERE regexp_full_match(seg, '[0-9]{8}') AND try_strptime(seg, '%Y%m%d') IS NOT NULL
  AND CAST(try_strptime(seg, '%Y%m%d') AS DATE) < DATE '2024-02-01' - INTERVAL 180 DAY
"""

PURGE_PLAN_SQL = f"""
SELECT path, day_key, CAST(row_number() OVER (ORDER BY day_key, path) AS INTEGER) AS rank
FROM ({_EXPIRED}) ORDER BY day_key, path LIMIT 100
"""

PURGE_SCHEDULE_SQL = f"""
SELECT path, day_key, CAST(1 + floor((row_number() OVER (ORDER BY day_key, path) - 1) / 100) AS INTEGER) AS run
FROM ({_EXPIRED})
"""

RETENTION_RUN_SQL = f"""
SELECT path, 'archive' AS action, target FROM ({ARCHIVE_PLAN_SQL})
UNION ALL
SELECT path, 'purge', CAST(NULL AS VARCHAR) FROM ({PURGE_PLAN_SQL})
"""

RUN_DAY_KEYS_SQL = """
SELECT DISTINCT path, modified_at, strftime(timezone('UTC', modified_at) - INTERVAL 3 HOUR, '%Y%m%d') AS day_key FROM landing_files
"""

LANDING_VOLUME_DAILY_SQL = """
SELECT strftime(timezone('UTC', modified_at) - INTERVAL 3 HOUR, '%Y%m%d') AS day_key, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, count(*) FILTER (WHERE suffix(path, '.csv')) AS csv_files
FROM (SELECT DISTINCT * FROM landing_files) GROUP BY 1
"""
