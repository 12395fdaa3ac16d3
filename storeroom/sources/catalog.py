"""Partitioned tables, dated snapshots and versioned tables behind views.

All writes go through Spark SQL on a catalog table whose files live at a
given location:

- ``replace_partition`` computes one partition's rows straight into the
  table folder with dynamic partition overwrite: Spark stages the files and
  swaps the partition only when the job commits, so readers see the old
  rows until the new ones are complete.  The same job counts the rows; an
  empty result then empties the partition.
- ``overwrite_partition`` replaces exactly one partition with a static
  ``INSERT OVERWRITE ... PARTITION`` spec.  An empty result empties that
  partition, and every other partition is untouched.
- ``drop_partitions`` removes a partition's files and its catalog entry; an
  absent partition is not an error.
- ``publish_version`` writes a new version of a table under its own folder
  and repoints a view at it, the table-format-free way to replace a table
  that is being read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from storeroom.session import file_system


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """``table`` or ``database.table``, quoted part by part."""
    return ".".join(map(quote, name.split(".")))


def literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_partitioned_table(
    spark: SparkSession, table: str, schema: str, partition_column: str, location: str | None
) -> None:
    """Create ``table`` unless the catalog has it already, with the partitions that ``location`` holds.

    Without a location the catalog chooses the folder and manages its files.
    An existing table keeps the folder that the catalog names.
    """
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"CREATE TABLE {quote_table(table)} ({schema}) USING parquet PARTITIONED BY ({quote(partition_column)})"
        + (f" LOCATION {literal(location)}" if location else "")
    )
    if location and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {quote_table(table)} RECOVER PARTITIONS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``, on whatever file system Spark uses for it."""
    files, jvm_path = file_system(spark, path)
    return files.exists(jvm_path)


def _described(spark: SparkSession, table: str, what: str) -> str:
    """One entry of what the catalog tells about ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").where(F.col("col_name") == what)
    return rows.tail(1)[0]["data_type"]  # columns come first, and one may have that name


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that the catalog names for ``table``."""
    return _described(spark, table, "Location")


def replace_partition(df: DataFrame, table: str, partition_column: str, value: str) -> int:
    """Replace partition ``partition_column=value`` of ``table`` with ``df``; returns the number of rows written."""
    return replace_partitions({value: df}, table, partition_column)[value]


def replace_partitions(parts: Mapping[str, DataFrame], table: str, partition_column: str) -> dict[str, int]:
    """Replace each named partition of ``table`` with its rows, in the table's own folder and in one job.

    Returns the rows written per partition; one without rows is emptied.
    Only the named partitions change: dynamic overwrite leaves every
    partition that the job did not write as it was.
    """
    if not parts:
        return {}
    spark = next(iter(parts.values())).sparkSession
    data_columns = [f.name for f in spark.table(table).schema.fields if f.name != partition_column]
    counters = {value: Observation(f"partition_rows_{uuid.uuid4().hex}") for value in parts}
    rows = [
        df.select(*data_columns).observe(counters[value], F.count(F.lit(1)).alias("rows")).select("*", F.lit(value).alias(partition_column))
        for value, df in parts.items()
    ]
    reduce(DataFrame.union, rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    ).parquet(table_location(spark, table))
    written = {value: int(counter.get["rows"]) for value, counter in counters.items()}
    for value in (v for v, n in written.items() if n == 0):
        overwrite_partition(parts[value].where(F.lit(False)), table, partition_column, value)
    specs = " ".join(f"PARTITION ({quote(partition_column)} = {literal(v)})" for v, n in written.items() if n)
    if specs:
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return written


def overwrite_partition(df: DataFrame, table: str, partition_column: str, value: str) -> None:
    """Replace partition ``partition_column=value`` of ``table`` with the rows of ``df``.

    ``df`` must hold the table's data columns (not the partition column).
    Only the named partition changes; an empty ``df`` leaves it empty.
    """
    spark = df.sparkSession
    view = f"__storeroom_partition_{abs(hash((table, value)))}"
    data_columns = [f.name for f in spark.table(table).schema.fields if f.name != partition_column]
    df.select(*data_columns).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote_table(table)} PARTITION ({quote(partition_column)} = {literal(value)}) "
            f"SELECT {', '.join(quote(c) for c in data_columns)} FROM {quote(view)}"
        )
    finally:
        spark.catalog.dropTempView(view)


def drop_partitions(spark: SparkSession, table: str, partition_column: str, values: Iterable[str]) -> list[str]:
    """Drop the named partitions, files included; absent ones are skipped silently.

    One statement drops them all.  The catalog removes the files of a table
    that it manages.  Those of an external table it would leave, so each such
    partition is first emptied by a static overwrite.  Returns the values that
    existed.
    """
    existing = set(partition_values(spark, table, partition_column))
    dropped = [value for value in dict.fromkeys(values) if value in existing]
    if not dropped:
        return []
    if _described(spark, table, "Type") != "MANAGED":
        nothing = spark.createDataFrame([], spark.table(table).drop(partition_column).schema)
        for value in dropped:
            overwrite_partition(nothing, table, partition_column, value)
    specs = ", ".join(f"PARTITION ({quote(partition_column)} = {literal(v)})" for v in dropped)
    spark.sql(f"ALTER TABLE {quote_table(table)} DROP IF EXISTS {specs}")
    return dropped


def partition_values(spark: SparkSession, table: str, partition_column: str) -> list[str]:
    """Values of the table's partitions: a list bounded by the number of partitions, not rows."""
    prefix = f"{partition_column}="
    rows = spark.sql(f"SHOW PARTITIONS {quote_table(table)}").collect()
    return [r[0][len(prefix):] for r in rows if r[0].startswith(prefix)]


def publish_version(df: DataFrame, version_path: str, views: Iterable[str]) -> DataFrame:
    """Write ``df`` as a new table version and point each view at it; returns the version."""
    df.write.mode("errorifexists").parquet(version_path)
    spark = df.sparkSession
    version = spark.read.parquet(version_path)
    for view in views:
        point_view(spark, view, version_path)
    return version


def point_view(
    spark: SparkSession, view: str, source: str, properties: dict[str, str] | None = None, columns: Sequence[str] | None = None
) -> None:
    """Make the catalog view ``view`` show the Parquet table at a path, or another catalog table, for later sessions too.

    ``properties`` change together with what the view shows.  It shows all
    columns, or only the given ones.
    """
    shown = f"parquet.{quote(source)}" if "/" in source else quote_table(source)
    define_view(spark, view, f"SELECT {', '.join(map(quote, columns)) if columns else '*'} FROM {shown}", properties)


def define_view(spark: SparkSession, view: str, query: str, properties: dict[str, str] | None = None) -> None:
    """Make the catalog view ``view`` show the rows of a query, for later sessions too; ``properties`` change with it."""
    marks = ", ".join(f"{literal(k)} = {literal(v)}" for k, v in (properties or {}).items())
    marks = f"TBLPROPERTIES ({marks}) " if marks else ""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table(view)} {marks}AS {query}")


def view_property(spark: SparkSession, view: str, name: str) -> str | None:
    """One property of a catalog view; None if the view or the property doesn't exist."""
    if not spark.catalog.tableExists(view):
        return None
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(view)}").collect()}.get(name)


def view_text(spark: SparkSession, view: str) -> str:
    """The query behind a catalog view."""
    return _described(spark, view, "View Text")
