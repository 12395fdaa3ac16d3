"""Incremental jobs on Structured Streaming.

Each job keeps its state in the streaming state store (RocksDB when the
session selects it) and emits, per micro-batch, only the keys whose value
changed.  A ``foreachBatch`` sink writes each batch's changes under
``changes/batch_id=<n>`` with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the
checkpoint this gives exactly-once results across stops and restarts.

Every stateful value kept here only grows (a greatest version, a count), so
the current result is the greatest emitted value per key, which
``resolve_*`` reads back from the change log with one aggregation.
``compact_changes`` folds the log the same way, so reads start from the
folded log and only the batches after it.  No
watermark is set: late rows must still count, so state is kept per key for
as long as the key can change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from storeroom.functions.dates import day_key, local_date, retention_cutoff
from storeroom.functions.receipts import parse_receipts
from storeroom.operators.nesting import nest_distinct
from storeroom.plans.cancellations import (
    CANCELLATION_CODES,
    PLACEHOLDER_SALE_DATE,
    SALE_COLUMNS,
    SALE_TIE_BREAK,
)
from storeroom.plans.retention import CSV_SUFFIX
from storeroom.session import file_system

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def stream_parquet(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Read the Parquet files at ``path`` (a folder or a pattern) as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch).load(path)


def _write_changes(output: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a failure rewrites only the folder this query wrote for it.
        batch.write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    return sink


def run_to_completion(changes: DataFrame, output: str, mode: str = "update") -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress lives in ``<output>/checkpoint``: starting again with the same
    output resumes after the last committed batch.
    """
    query = (
        changes.writeStream.outputMode(mode)
        .foreachBatch(_write_changes(output))
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _complete_folders(spark: SparkSession, output: str, parent: str, prefix: str) -> list[tuple[int, str]]:
    """``(number, path)`` of the folders ``<output>/<parent>/<prefix><number>`` whose write finished."""
    folder = f"{output}/{parent}"
    files, root = file_system(spark, folder)
    if not files.exists(root):
        return []
    found = []
    for info in files.listStatus(root):
        name = info.getPath().getName()
        if not info.isDirectory() or not name.startswith(prefix) or not name[len(prefix):].isdigit():
            continue
        if files.exists(file_system(spark, f"{folder}/{name}/_SUCCESS")[1]):
            found.append((int(name[len(prefix):]), f"{folder}/{name}"))
    return sorted(found)


def read_changes(spark: SparkSession, output: str, schema) -> DataFrame:
    """The change rows still needed: the newest folded log plus every batch after it.

    Empty when no batch has run.  Without a folded log this is every batch.
    """
    folded = _complete_folders(spark, output, "compacted", "upto=")
    after = folded[-1][0] if folded else -1
    paths = [folded[-1][1]] if folded else []
    paths += [path for batch, path in _complete_folders(spark, output, "changes", "batch_id=") if batch > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact_changes(spark: SparkSession, output: str, schema, keys: Sequence[str]) -> int | None:
    """Fold the change log into one row per key and return the last batch it covers.

    Every value kept here only grows, so the greatest value per key is the
    current one and folding loses nothing.  Later reads start from the
    newest folded log and skip the batches it covers; the folders already
    written stay where they are.
    """
    batches = _complete_folders(spark, output, "changes", "batch_id=")
    if not batches:
        return None
    last = batches[-1][0]
    current = read_changes(spark, output, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    folded = current.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values]) if values else current.dropDuplicates(list(keys))
    folded.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(f"{output}/compacted/upto={last}")
    return last


# --- latest version per key ------------------------------------------------------

def _sale_version() -> Column:
    """The sale ranking as a struct: struct ordering puts NULL lowest, so max() is 'greatest, NULL last'."""
    payload = [c for c in SALE_COLUMNS if c not in ("sale_id", "sale_date", *SALE_TIE_BREAK)]
    return F.struct(F.col("sale_date"), *[F.col(c) for c in SALE_TIE_BREAK], *[F.col(c) for c in payload])


def latest_sale_changes(sales: DataFrame) -> DataFrame:
    """Streaming state: the greatest version of each sale id seen so far."""
    return sales.groupBy("sale_id").agg(F.max(_sale_version()).alias("version"))


def resolve_latest_sales(changes: DataFrame) -> DataFrame:
    """The current latest version of every sale, whole row, from the change log."""
    latest = changes.groupBy("sale_id").agg(F.max("version").alias("version"))
    return latest.select("sale_id", *[F.col(f"version.{c}").alias(c) for c in SALE_COLUMNS if c != "sale_id"]).select(*SALE_COLUMNS)


def latest_product_changes(products: DataFrame) -> DataFrame:
    """Streaming state: the greatest load of each (sale, product) seen so far."""
    return products.groupBy("sale_id", "product_id").agg(
        F.max(F.struct("load_date", "model", "barcode")).alias("version")
    )


def resolve_latest_products(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("sale_id", "product_id").agg(F.max("version").alias("version"))
    return latest.select("sale_id", "product_id", "version.barcode", "version.model", "version.load_date")


def resolve_cancelled_orders(
    sale_changes: DataFrame, product_changes: DataFrame, run_date: str, codes: Sequence[str] = CANCELLATION_CODES
) -> DataFrame:
    """The cancelled-orders snapshot over the current latest sales and products."""
    sales = resolve_latest_sales(sale_changes)
    date = F.col("sale_date")
    cancelled = sales.where(F.col("type_code").isin(list(codes)) & (F.col("sale_id") != F.lit(""))).select(
        F.col("sale_id").alias("cancelled_sale_id"),
        "original_sale_id",
        F.when(date == F.lit(PLACEHOLDER_SALE_DATE), F.lit("")).otherwise(date).alias("cancelled_on"),
        F.col("remark").alias("reason"),
    )
    products = resolve_latest_products(product_changes)
    joined = cancelled.join(products, cancelled["cancelled_sale_id"] == products["sale_id"], "inner")
    return joined.select(
        "cancelled_sale_id", "original_sale_id", "cancelled_on", "reason", "product_id", "barcode", "model",
        F.lit(0).cast("int").alias("flag"), F.lit(run_date).alias("run_date"),
    )


# --- counts ----------------------------------------------------------------------

def order_line_count_changes(orders: DataFrame) -> DataFrame:
    """Streaming state: inactive lines per (customer, day, order, product)."""
    lines = orders.where(F.col("updated_on").isNotNull() & (F.col("is_active") == F.lit("false")))
    return lines.groupBy("customer_id", "updated_on", "order_id", "product").agg(F.count(F.lit(1)).alias("qtd"))


def resolve_customer_summaries(changes: DataFrame) -> DataFrame:
    """Per (customer, day): the sorted set of (qtd, product) pairs of the current counts."""
    counts = changes.groupBy("customer_id", "updated_on", "order_id", "product").agg(F.max("qtd").alias("qtd"))
    return nest_distinct(counts, ["customer_id", "updated_on"])


def error_count_changes(responses: DataFrame) -> DataFrame:
    """Streaming state: receipts per error type; a request id seen again adds nothing."""
    receipts = parse_receipts(responses.dropDuplicates(["request_id"]))
    return receipts.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("items"), F.max("sent_at").alias("last_sent_at")
    )


def resolve_error_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("error_type").agg(F.max("items").alias("items"), F.max("last_sent_at").alias("last_sent_at"))


def hourly_volume_changes(sales: DataFrame, codes: Sequence[str] = CANCELLATION_CODES) -> DataFrame:
    """Streaming state: stage rows and cancellations per aligned UTC hour of loading."""
    return sales.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("type_code").isin(list(codes)), F.lit(1))).alias("cancellations"),
    ).select(F.col("w.start").alias("window_start"), "rows", "cancellations")


def resolve_hourly_volume(changes: DataFrame) -> DataFrame:
    return changes.groupBy("window_start").agg(F.max("rows").alias("rows"), F.max("cancellations").alias("cancellations"))


# --- stateless plan with de-duplication --------------------------------------------

def archive_plan_changes(listing: DataFrame, as_of: str, archive_days: int, backup_root: str) -> DataFrame:
    """Streaming archive plan: aged CSV files, each path planned once however often it is listed."""
    cutoff = retention_cutoff(as_of, archive_days)
    aged = listing.where(F.col("path").endswith(CSV_SUFFIX) & (local_date("modified_at") < F.lit(cutoff)))
    planned = aged.dropDuplicates(["path"]).select("path", day_key("modified_at").alias("day_key"))
    return planned.withColumn("target", F.concat(F.lit(backup_root.rstrip("/") + "/"), F.col("day_key")))


def resolve_archive_plan(changes: DataFrame) -> DataFrame:
    """Appended plan rows; a replayed batch rewrites its own folder, so each path appears once."""
    return changes.select("path", "day_key", "target").dropDuplicates(["path"])
