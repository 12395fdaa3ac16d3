"""Study index migration: conform to a new mapping, copy, check, then move the aliases.

The new mapping types ``quantity`` as a 64-bit integer and gives each text
field a ``keyword`` twin that is absent when the text is longer than 256
characters.  The migration writes the conformed documents as a new version,
checks that it holds as many rows as the source and that no value failed
its cast, and only then repoints the aliases.  If a check fails the aliases
keep showing the version they showed before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from storeroom.functions.mappings import Field, cast_failed
from storeroom.functions.mappings import conform as conform_to
from storeroom.sources.catalog import literal, point_view, quote_table, view_property, view_text

# Longest text the keyword twin of a field keeps.
KEYWORD_IGNORE_ABOVE = 256
# Aliases readers use to reach the study index.
STUDY_ALIASES = ("studies", "studies_back_office")
FOLLOWS = "follows"  # the view property that names the pointer an alias shows
# Fields the new version carries.
MIGRATED_FIELDS = ("name", "quantity", "updated_on")
# The new mapping of the study index.
STUDY_MAPPING = (
    Field("name", keyword=KEYWORD_IGNORE_ABOVE),
    Field("quantity", "long"),
    Field("updated_on", keyword=KEYWORD_IGNORE_ABOVE),
)


def conform(studies: DataFrame) -> DataFrame:
    """Studies under the new mapping: typed quantity, keyword twins, other fields kept."""
    return conform_to(studies, STUDY_MAPPING).select(
        "doc_id", "name", "name_keyword", "quantity", (F.size("failed_casts") > 0).alias("cast_failed"),
        "updated_on", "updated_on_keyword", "legacy_code", "tags",
    )


def reindex_projection(studies: DataFrame, fields: Sequence[str] = MIGRATED_FIELDS) -> DataFrame:
    """Every document with its id and only ``fields``, values untouched."""
    return studies.select("doc_id", *fields)


def migrated_version(studies: DataFrame) -> DataFrame:
    """The rows of the new version: id, the three fields typed, and their keyword twins."""
    return conform(studies).select(
        "doc_id", "name", "name_keyword", "quantity", "updated_on", "updated_on_keyword"
    )


def cast_failures(studies: DataFrame) -> DataFrame:
    """Documents whose quantity text does not fit the integer type, with the raw text."""
    return studies.where(cast_failed(Field("quantity", "long"))).select("doc_id", "quantity")


def keyword_overflow(studies: DataFrame, fields: Sequence[str] = ("name", "updated_on")) -> DataFrame:
    """Per text field: values too long for the keyword twin, and the longest value."""
    aggs = []
    for f in fields:
        length = F.char_length(F.col(f))
        aggs += [
            F.count(F.when(length > F.lit(KEYWORD_IGNORE_ABOVE), F.lit(1))).alias(f"{f}__over"),
            F.max(length).cast("int").alias(f"{f}__max"),
        ]
    stats = studies.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__over`, `{f}__max`" for f in fields)
    return stats.selectExpr(f"stack({len(fields)}, {stack}) AS (field, over_limit, max_chars)")


@dataclass(frozen=True)
class MigrationAudit:
    source_rows: int
    new_rows: int
    failed_casts: dict[str, int]
    switched: bool

    @property
    def target(self) -> str:
        return "new" if self.switched else "source"


def follow_pointer(spark: SparkSession, aliases: Sequence[str], source: str) -> str:
    """Make all ``aliases`` show one pointer view, and return its name; moving it moves them all in one statement.

    A new pointer shows what the first alias showed before, or ``source`` if
    there was no such alias.
    """
    pointer = f"{aliases[0]}_current"
    if not spark.catalog.tableExists(pointer):
        if spark.catalog.tableExists(aliases[0]):
            spark.sql(f"CREATE VIEW {quote_table(pointer)} AS {view_text(spark, aliases[0])}")
        else:
            point_view(spark, pointer, source)
    for alias in aliases:
        if view_property(spark, alias, FOLLOWS) != pointer:
            # Versions differ in their columns, so the alias takes over those of whatever the pointer shows.
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_table(alias)} TBLPROPERTIES ({literal(FOLLOWS)} = {literal(pointer)}) "
                f"WITH SCHEMA EVOLUTION AS SELECT * FROM {quote_table(pointer)}"
            )
    return pointer


def migrate(
    spark: SparkSession,
    studies: DataFrame,
    source_path: str,
    version_path: str,
    aliases: Sequence[str] = STUDY_ALIASES,
) -> MigrationAudit:
    """Write the new version, check it, and move ``aliases`` to it only if every check passes.

    The source is read once: its rows and failed casts are counted while the
    version is written.  All aliases move together, as they show one pointer view.
    Aliases that do not exist yet first show the source, the version they
    showed before the migration.
    """
    pointer = follow_pointer(spark, aliases, source_path)
    typed = [field for field in STUDY_MAPPING if field.type != "text"]
    counts = Observation(f"migration_{uuid.uuid4().hex}")
    counted = studies.observe(
        counts, F.count(F.lit(1)).alias("rows"), *[F.count_if(cast_failed(field)).alias(f"failed_{field.name}") for field in typed]
    )
    migrated_version(counted).write.mode("errorifexists").parquet(version_path)
    new_rows, source_rows = spark.read.parquet(version_path).count(), int(counts.get["rows"])
    failed = {field.name: int(counts.get[f"failed_{field.name}"]) for field in typed}
    audit = MigrationAudit(source_rows, new_rows, failed, new_rows == source_rows and not any(failed.values()))
    write_audit(spark, audit, f"{version_path.rstrip('/')}_audit")
    if audit.switched:
        point_view(spark, pointer, version_path)
    return audit


def write_audit(spark: SparkSession, audit: MigrationAudit, path: str) -> None:
    """Record the checks of a migration attempt: one row per check, with its value and outcome."""
    rows = [("source_rows", audit.source_rows, True), ("new_rows", audit.new_rows, audit.new_rows == audit.source_rows)]
    rows += [(f"failed_casts.{field}", count, count == 0) for field, count in sorted(audit.failed_casts.items())]
    spark.createDataFrame(rows, "check string, value bigint, passed boolean").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(path)


def alias_targets(spark: SparkSession, audit: MigrationAudit, aliases: Sequence[str] = STUDY_ALIASES) -> DataFrame:
    """One row per alias with where it points after the migration attempt."""
    return spark.createDataFrame([(a, audit.target) for a in aliases], "alias string, target string")
