"""Table scans.

Every input is one Parquet dataset per table under a data folder, or one table
of a catalog database.  Reads are lazy and select columns by name, so Catalyst prunes the scan to the columns a
job needs and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The back-office tables and the columns each one carries.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "stage_sales": (
        "sale_id", "client_id", "original_sale_id", "type_code", "sale_date", "remark", "loaded_at",
    ),
    "stage_products": ("sale_id", "product_id", "barcode", "model", "load_date"),
    "work_orders": ("customer_id", "order_id", "product", "is_active", "updated_on"),
    "work_customers": ("customer_id", "name", "is_enabled", "updated_on"),
    "index_documents": (
        "doc_id", "name", "customer_id", "is_enabled", "summary", "updated_on", "segment",
    ),
    "bulk_requests": ("request_id", "sent_at", "actions"),
    "bulk_responses": ("request_id", "sent_at", "body"),
    "order_snapshots": (
        "run_date", "cancelled_sale_id", "original_sale_id", "cancelled_on", "reason", "product_id", "barcode", "model", "flag",
    ),
    "studies": ("doc_id", "name", "quantity", "updated_on", "legacy_code", "tags"),
    "landing_files": ("path", "modified_at", "size_bytes"),
    "backup_dirs": ("path", "modified_at"),
}


def table_path(source: str, name: str) -> str:
    """Where a table lies: its path in a data folder, or its name in a catalog database.

    ``source`` is a database if it holds neither ``/`` nor ``:``.
    """
    return f"{source.rstrip('/')}/{name}.parquet" if "/" in source or ":" in source else f"{source}.{name}"


def read_table(spark: SparkSession, source: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table of a data folder or catalog database, keeping its declared column order."""
    place = table_path(source, name)
    df = spark.read.parquet(place) if "/" in place else spark.table(place)
    wanted = list(columns) if columns is not None else list(TABLE_COLUMNS.get(name, df.columns))
    return df.select(*wanted)
