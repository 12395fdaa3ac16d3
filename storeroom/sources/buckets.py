"""Tables with unique keys in hash buckets, of which a change rewrites only those it touches.

A version of such a table is a catalog table partitioned by bucket.  Its
partitions name the folder that holds each bucket at present, so a new version
takes over the folders of all buckets that stayed as they were.  Readers use a
view, which moves from version to version in one statement; the files of a
published version are never changed.  Bloom filters on the key let readers that
look for a few keys skip the rest of a bucket.

Changes that touch most buckets but few rows of each can wait in layers: the
view then merges them into the buckets as it is read, and the next rewrite takes
them in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storeroom.session import file_system
from storeroom.sources.catalog import define_view, literal, point_view, quote, quote_table, view_property, view_text

BUCKET = "__bucket"
ROWS_PER_BUCKET = 100_000
VERSION, BUCKETS, LAYERS = "version_table", "buckets", "has_layers"  # properties of the view

Merge = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedVersion:
    """The catalog table of one version, its number of buckets, and the folder of each bucket that holds rows.

    If changes wait in layers, ``merged`` is the query that merges them into the table's rows.
    """

    table: str
    buckets: int
    folders: dict[int, str]
    merged: str | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.merged) if self.merged else spark.table(self.table).drop(BUCKET)

    def find(self, spark: SparkSession, key: str, values: Sequence[str]) -> DataFrame:
        """The rows with these keys; reads only their buckets, and in them only row groups whose Bloom filter holds a key."""
        wanted = spark.createDataFrame([(v,) for v in values], [key]) if values else self.rows(spark).select(key).limit(0)
        buckets = [r[0] for r in wanted.select(bucket_of(key, self.buckets)).distinct().collect()]
        any_of = reduce(Column.__or__, [F.col(key) == v for v in values], F.lit(False))
        if self.merged:
            return self.rows(spark).where(any_of)
        return spark.table(self.table).where(F.col(BUCKET).isin(buckets) & any_of).drop(BUCKET)


def buckets_for(rows: int) -> int:
    """How many buckets a new table gets; the number then stays."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def published_version(spark: SparkSession, view: str) -> BucketedVersion | None:
    """The version that ``view`` shows; None if there is no such view or it shows something else."""
    table = view_property(spark, view, VERSION)
    if table is None:
        return None
    found = {unquote(file).rsplit("/", 1)[0] for file in spark.table(table).inputFiles()}  # one folder per bucket
    merged = view_text(spark, view) if view_property(spark, view, LAYERS) else None
    return BucketedVersion(table, int(view_property(spark, view, BUCKETS)), {int(f.rsplit("=", 1)[1]): f for f in found}, merged)


def write_buckets(rows: DataFrame, key: str, buckets: int, folder: str) -> dict[int, str]:
    """Write rows as one subfolder per bucket of a new ``folder``; returns the subfolders."""
    numbered = rows.withColumn(BUCKET, bucket_of(key, buckets)).repartition(BUCKET)
    numbered.write.option(f"parquet.bloom.filter.enabled#{key}", "true").option(
        "parquet.bloom.filter.adaptive.enabled", "true"
    ).partitionBy(BUCKET).parquet(folder)
    files, path = file_system(rows.sparkSession, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return {int(name.rsplit("=", 1)[1]): f"{folder}/{name}" for name in names if name.startswith(f"{BUCKET}=")}


def merged_buckets(
    spark: SparkSession, version: BucketedVersion, changes: DataFrame, key: str, merge: Merge, folder: str
) -> dict[int, str]:
    """Merge ``changes`` into the buckets that hold their keys; returns the folders of all buckets afterwards.

    A version with layers has all its buckets rewritten, with the layers merged in.
    """
    if version.merged:
        return write_buckets(merge(version.rows(spark), changes), key, version.buckets, folder)
    touched = [r[0] for r in changes.select(bucket_of(key, version.buckets)).distinct().collect()]  # at most one per bucket
    held = spark.table(version.table).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    written = write_buckets(merge(held, changes), key, version.buckets, folder)
    return {b: f for b, f in version.folders.items() if b not in touched} | written


def publish_buckets(
    rows: DataFrame, view: str, buckets: int, folders: dict[int, str], home: str, properties: dict[str, str] | None = None
) -> BucketedVersion:
    """Register a version made of ``folders``, with the columns of ``rows``, and move ``view`` to it.

    ``home`` is a folder of this run, which the catalog asks for; the version's
    files lie wherever ``folders`` says.
    """
    spark = rows.sparkSession
    table = f"{view}_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(
        f"CREATE TABLE {quote_table(table)} ({columns}, {quote(BUCKET)} int) USING parquet "
        f"PARTITIONED BY ({quote(BUCKET)}) LOCATION {literal(home)}"
    )
    parts = " ".join(f"PARTITION ({quote(BUCKET)} = {b}) LOCATION {literal(f)}" for b, f in sorted(folders.items()))
    if parts:
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD {parts}")
    point_view(spark, view, table, {**(properties or {}), VERSION: table, BUCKETS: str(buckets)}, rows.columns)
    return BucketedVersion(table, buckets, folders)


def publish_layers(
    spark: SparkSession, view: str, version: BucketedVersion, key: str, changes: str, layers: tuple[str, str, str],
    properties: dict[str, str] | None = None,
) -> BucketedVersion:
    """Move ``view`` to ``version``'s buckets with some partitions of the Parquet table at ``changes`` on top.

    ``layers`` names its partition column and the first and last value to take;
    greater values win.  A layer holds each key once, with the columns that it
    replaces.  New keys are added, and the other columns stay.  No file is
    written or changed.
    """
    layer, first, last = layers
    types = {f.name: f.dataType.simpleString() for f in spark.table(version.table).schema.fields if f.name != BUCKET}
    replaced = [c for c in spark.read.parquet(changes).columns if c not in (key, layer)]
    kept = [c for c in types if c != key and c not in replaced]
    names = lambda found: ", ".join(map(quote, found))
    over = ", ".join([names([key, *replaced]), *(f"CAST(NULL AS {types[c]}) AS {quote(c)}" for c in kept)])
    merged = (
        f"SELECT {', '.join(f'__last.{quote(c)} AS {quote(c)}' if c in replaced else quote(c) for c in types)} FROM ("
        f"SELECT {quote(key)}, {''.join(f'any_value({quote(c)}, true) AS {quote(c)}, ' for c in kept)}"
        f"max_by(struct({names(replaced)}), __layer) AS __last FROM ("
        f"SELECT {names([key, *replaced, *kept])}, '' AS __layer FROM {quote_table(version.table)} UNION ALL "
        f"SELECT {over}, CAST({quote(layer)} AS STRING) AS __layer FROM parquet.{quote(changes)} "
        f"WHERE {quote(layer)} BETWEEN {literal(first)} AND {literal(last)}) GROUP BY {quote(key)})"
    )
    define_view(spark, view, merged, {**(properties or {}), VERSION: version.table, BUCKETS: str(version.buckets), LAYERS: "1"})
    return BucketedVersion(version.table, version.buckets, version.folders, merged)
