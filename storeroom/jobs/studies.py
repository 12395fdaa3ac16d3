"""Entry points of the study index migration, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeroom.functions.mappings import Field, cast_failure_counts
from storeroom.plans import studies as plan
from storeroom.session import new_run_folder
from storeroom.sources.tables import read_table, table_path


def _studies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "studies")


def studies_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study documents under the new mapping."""
    return plan.conform(_studies(spark, data_dir))


def studies_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every study with its id and only name, quantity and update day."""
    return plan.reindex_projection(_studies(spark, data_dir))


def studies_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study quantities that do not fit the integer type."""
    return plan.cast_failures(_studies(spark, data_dir))


def studies_keyword_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values too long for their keyword twin."""
    return plan.keyword_overflow(_studies(spark, data_dir))


# Mappings under which the customer work area would be indexed.
CUSTOMER_MAPPING = (
    Field("customer_id", "long"), Field("name", keyword=plan.KEYWORD_IGNORE_ABOVE), Field("is_enabled", "boolean"), Field("updated_on", "date"),
)
ORDER_MAPPING = (Field("customer_id", "long"), Field("is_active", "boolean"), Field("updated_on", "date"))


def mapping_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, field, given, failed): what would be lost if each table were indexed under its mapping."""
    tables = {"studies": plan.STUDY_MAPPING, "work_customers": CUSTOMER_MAPPING, "work_orders": ORDER_MAPPING}
    counts = [
        cast_failure_counts(read_table(spark, data_dir, table), mapping).select(F.lit(table).alias("table_name"), "*")
        for table, mapping in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def migrate_studies(
    spark: SparkSession, data_dir: str, aliases: Sequence[str] = plan.STUDY_ALIASES
) -> tuple[plan.MigrationAudit, str]:
    """Run one migration; returns its checks and where the new version lies."""
    version_path = f"{new_run_folder(spark, 'studies')}/version"
    return plan.migrate(spark, _studies(spark, data_dir), table_path(data_dir, "studies"), version_path, aliases), version_path


def studies_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the study index: write and check the new version, then move the aliases if it passed."""
    _, version_path = migrate_studies(spark, data_dir)
    return spark.read.parquet(version_path)


def studies_alias_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the two study aliases point after a migration attempt."""
    audit, _ = migrate_studies(spark, data_dir)
    return plan.alias_targets(spark, audit)
