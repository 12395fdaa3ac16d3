"""Parameters the ready-made job entry points use unless told otherwise.

The daily jobs normally run for today's business day (see
``functions.dates.default_run_date``); the entry points in ``storeroom.jobs``
report on a fixed day instead so their results are reproducible.
"""

# Day the daily transform and load jobs report on.
RUN_DATE = "20240115"
# Processing day stamped on documents and used as "today" by retention.
AS_OF = "20240201"
AS_OF_ISO = "2024-02-01"

# Retention: landing files older than this many days are archived, backup
# folders older than PURGE_DAYS are purged, at most PURGE_LIMIT per run.
ARCHIVE_DAYS = 10
PURGE_DAYS = 180
PURGE_LIMIT = 100
BACKUP_ROOT = "/lake/backup/study"

# Snapshot partitions kept by the cancelled-orders retention.
SNAPSHOT_KEEP_DAYS = 10

# Actions per bulk request or NDJSON file.
MAX_ACTIONS = 500

# Document type named in the index's error messages.
DOC_TYPE = "customer"

# Rounds the retry ledger allows before giving up on a document.
RETRY_ROUNDS = 5
