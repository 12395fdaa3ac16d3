"""Cancelled orders: the daily transform job and the stage audits around it.

The stage tables hold several versions of each sale and several loads of
each (sale, product) pair.  The job keeps the latest version of each,
blanks the placeholder sale date, keeps cancellations, attaches the latest
products and labels the result with the run date.  Deduplication happens
before the cancellation filter, so a cancellation superseded by a later
version is excluded.  The run date only labels the output: each snapshot is
the full set of current cancellations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storeroom.functions.dates import DAY_KEY_FORMAT, local_date, parse_day_key, parse_sale_date, to_date
from storeroom.operators.chains import follow_links
from storeroom.operators.dedup import greatest_first, latest_per_key, row_digest
from storeroom.operators.skew import HEAVY_ROWS, heavy_keys
from storeroom.session import materialize

# Type codes that mark a sale as cancelled.  Compared exactly: case and
# surrounding spaces count.
CANCELLATION_CODES = ("OP05", "OP06", "OP08")

# The placeholder the sale stage uses for an unknown sale date.
PLACEHOLDER_SALE_DATE = "00.00.0000"

SALE_COLUMNS = ("sale_id", "client_id", "original_sale_id", "type_code", "sale_date", "remark", "loaded_at")
PRODUCT_COLUMNS = ("sale_id", "product_id", "barcode", "model", "load_date")

# After the sale date, versions are ranked by these columns, greatest first.
SALE_TIE_BREAK = ("original_sale_id", "remark", "type_code", "client_id", "loaded_at")


def sale_version_order(calendar: bool = False) -> list[Column]:
    """Ranking of sale versions: latest sale date first, NULL last, then the tie-break.

    By default dates compare as raw text, so ``31.01.2024`` beats
    ``01.02.2024``.  ``calendar=True`` ranks by the ``dd.MM.yyyy`` date
    instead; text that is not such a date ranks with NULL, last.
    """
    if not calendar:
        return greatest_first("sale_date", *SALE_TIE_BREAK)
    # The raw text comes last only to make the order total; it never
    # overrides the calendar date or the documented tie-break.
    return greatest_first(parse_sale_date("sale_date"), *SALE_TIE_BREAK, "sale_date")


def latest_sales(sales: DataFrame, calendar: bool = False) -> DataFrame:
    """The latest version of every sale, whole row; NULL and '' ids each form one group."""
    return latest_per_key(sales.select(*SALE_COLUMNS), ["sale_id"], sale_version_order(calendar))


def latest_products(products: DataFrame) -> DataFrame:
    """The latest load of every (sale, product): greatest load day text, then model, then barcode."""
    return _latest_loads(products.select(*PRODUCT_COLUMNS))


def blank_placeholder_dates(latest: DataFrame, sentinel: str = PLACEHOLDER_SALE_DATE) -> DataFrame:
    """Replace the exact placeholder sale date by ''; NULL and other text stay as they are."""
    date = F.col("sale_date")
    return latest.withColumn("sale_date", F.when(date == F.lit(sentinel), F.lit("")).otherwise(date))


def cancelled_sales(
    sales: DataFrame, codes: Sequence[str] = CANCELLATION_CODES, calendar: bool = False
) -> DataFrame:
    """Latest sale versions that are cancellations and have a usable sale id."""
    cleaned = blank_placeholder_dates(latest_sales(sales, calendar))
    return cleaned.where(
        F.col("type_code").isin(list(codes)) & (F.col("sale_id") != F.lit(""))
    ).select(
        F.col("sale_id").alias("cancelled_sale_id"),
        "client_id",
        "original_sale_id",
        F.col("sale_date").alias("cancelled_on"),
        F.col("remark").alias("reason"),
        "type_code",
    )


def cancelled_order_lines(
    sales: DataFrame,
    products: DataFrame,
    codes: Sequence[str] = CANCELLATION_CODES,
    calendar: bool = False,
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Current cancellations joined to their latest product loads, with the sale's type code.

    The cancellations (one row per sale id) join the raw product loads on
    the sale id, and the latest load per (sale, product) is then picked
    among the joined rows.  That equals ranking the product stage first,
    because the product key contains the sale id, but it ranks only the
    loads of cancelled sales, computes the cancellations once, and the
    window reuses the join's sale-id partitioning instead of shuffling
    again.  The join keeps the cancellations of a partition in memory, at
    most one row per sale, so the many loads need no sorting for it.

    Sales with more than ``heavy_rows`` loads would make such a task very
    long.  There are few of them, so their loads are spread by product,
    reduced to the latest ones and joined to a copy of their cancellations in
    every task.
    """
    cancelled = cancelled_sales(sales, codes, calendar).drop("client_id")
    loads = products.select(*PRODUCT_COLUMNS)
    heavy = heavy_keys(loads, "sale_id", heavy_rows)
    in_memory = cancelled.hint("shuffle_hash")
    if not heavy:
        return _latest_lines(in_memory.join(loads, in_memory["cancelled_sale_id"] == loads["sale_id"]))
    is_heavy = F.col("sale_id").isin(heavy)
    usual, latest = loads.where(~is_heavy), _latest_loads(loads.where(is_heavy))
    few = F.broadcast(cancelled.where(F.col("cancelled_sale_id").isin(heavy)))  # at most one row per heavy sale
    lines = _latest_lines(in_memory.join(usual, in_memory["cancelled_sale_id"] == usual["sale_id"]))
    return lines.unionByName(latest.join(few, few["cancelled_sale_id"] == latest["sale_id"]))


def _latest_loads(loads: DataFrame, keys: Sequence[str] = ("sale_id", "product_id")) -> DataFrame:
    return latest_per_key(loads, keys, greatest_first("load_date", "model", "barcode"))


def _latest_lines(lines: DataFrame) -> DataFrame:
    """The latest loads among lines that lie together by sale; sale ids start alike, and their hashes sort faster than their text."""
    hashed = lines.withColumn("__sale_hash", F.xxhash64("sale_id"))
    return _latest_loads(hashed, ["__sale_hash", "sale_id", "product_id"]).drop("__sale_hash")


def cancelled_orders(
    sales: DataFrame,
    products: DataFrame,
    run_date: str,
    codes: Sequence[str] = CANCELLATION_CODES,
    calendar: bool = False,
) -> DataFrame:
    """One row per current cancellation and each of its latest products, labelled with the run date."""
    return cancelled_order_lines(sales, products, codes, calendar).select(
        "cancelled_sale_id",
        "original_sale_id",
        "cancelled_on",
        "reason",
        "product_id",
        "barcode",
        "model",
        F.lit(0).cast("int").alias("flag"),
        F.lit(run_date).alias("run_date"),
    )


def cancelled_order_spans(
    sales: DataFrame, products: DataFrame, first_day: str, last_day: str, codes: Sequence[str] = CANCELLATION_CODES
) -> DataFrame:
    """The snapshot rows of every day from ``first_day`` to ``last_day``, with the days ``since`` .. ``until`` each is in.

    A day's snapshot holds what had arrived by its end; ``cancelled_orders_on`` picks it.

    Sale versions count from the business day they were loaded, product loads
    from their load day, or always if that is no real day.  Every version is
    the latest one for a span of days; the spans of a sale and its products
    are joined once, so the stage is read and shuffled once and a row that
    many days share is kept once, however many days are asked for.
    """
    first, last = (F.lit(to_date(day)) for day in (first_day, last_day))
    versions = _latest_spans(
        sales.where(F.col("sale_id") != ""), ["sale_id"], local_date("loaded_at"), ("sale_date", *SALE_TIE_BREAK), first, last
    )
    loads = _latest_spans(
        products.where(F.col("sale_id") != ""), ["sale_id", "product_id"], parse_day_key("load_date"),
        ("load_date", "model", "barcode"), first, last,
    ).withColumnsRenamed({"since": "load_since", "until": "load_until"})
    both = blank_placeholder_dates(versions.where(F.col("type_code").isin(list(codes)))).join(loads, "sale_id")
    return both.select(
        F.col("sale_id").alias("cancelled_sale_id"), "original_sale_id", F.col("sale_date").alias("cancelled_on"),
        F.col("remark").alias("reason"), "product_id", "barcode", "model", F.lit(0).cast("int").alias("flag"),
        F.greatest("since", "load_since").alias("since"), F.least("until", "load_until").alias("until"),
    ).where("since <= until")


def cancelled_orders_on(spans: DataFrame, run_date: str) -> DataFrame:
    """One day's snapshot out of ``cancelled_order_spans``."""
    day = F.lit(to_date(run_date))
    return spans.where(day.between(F.col("since"), F.col("until"))).select(
        "cancelled_sale_id", "original_sale_id", "cancelled_on", "reason", "product_id", "barcode", "model", "flag",
        F.lit(run_date).alias("run_date"),
    )


def _latest_spans(rows: DataFrame, keys: list[str], arrived: Column, ranking: Sequence[str], first: Column, last: Column) -> DataFrame:
    """The greatest row per key by ``ranking`` among those arrived so far, with the days ``since`` .. ``until`` it stays so.

    Rows of one key and day are reduced to the greatest before the shuffle.
    """
    since = F.greatest(arrived, first)  # ignores NULL: such rows count from the start
    per_day = rows.groupBy(*keys, since.alias("since")).agg(F.max(F.struct(*ranking)).alias("latest")).where(F.col("since") <= last)
    in_time = Window.partitionBy(*keys).orderBy("since")
    return per_day.select(
        *keys, "since",
        F.coalesce(F.date_sub(F.lead("since").over(in_time), 1), last).alias("until"),
        F.max("latest").over(in_time).alias("latest"),
    ).select(*keys, "since", "until", "latest.*")


# --- stage audits -----------------------------------------------------------


def reinstated_sales(sales: DataFrame, codes: Sequence[str] = CANCELLATION_CODES) -> DataFrame:
    """Sales cancelled in some version whose latest version is not a cancellation.

    One aggregation per sale: the latest version is found with ``max`` over a
    struct whose fields follow the version ranking (struct ordering puts NULL
    lowest, which is exactly 'greatest first, NULL last').  Before that, the
    rows of a sale are brought down to one per distinct cancelling row, told
    apart by digest, and one for all others.  Both steps combine map-side.
    """
    ranked = F.struct(
        *[F.col(c) for c in ("sale_date", *SALE_TIE_BREAK)], F.col("type_code").alias("latest_type")
    )
    is_cancel = F.col("type_code").isin(list(codes))
    versions = (
        sales.select(*SALE_COLUMNS)
        .where(F.col("sale_id") != F.lit(""))
        .groupBy("sale_id", F.when(is_cancel, row_digest(*SALE_COLUMNS)).alias("cancel_version"))
        .agg(F.max(ranked).alias("latest"))
    )
    per_sale = versions.groupBy("sale_id").agg(
        F.max("latest").alias("latest"), F.count("cancel_version").alias("cancel_versions")
    )
    latest_type = F.col("latest.latest_type")
    return per_sale.where(
        (F.col("cancel_versions") > 0) & ~F.coalesce(latest_type.isin(list(codes)), F.lit(False))
    ).select("sale_id", latest_type.alias("latest_type_code"), "cancel_versions")


def sale_version_summary(sales: DataFrame) -> DataFrame:
    """Per sale id: versions, distinct versions, distinct type codes and last load time.

    Exact duplicates are first counted per distinct row, told apart by digest
    so that long remarks are not shuffled, then rolled up per sale.
    """
    per_row = sales.groupBy("sale_id", row_digest(*SALE_COLUMNS).alias("version")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("type_code").alias("type_code"), F.max("loaded_at").alias("loaded_at")
    )
    return per_row.groupBy("sale_id").agg(
        F.sum("copies").cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.array_sort(F.collect_set("type_code")).alias("codes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def orphan_product_rows(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Latest product loads whose sale id appears in no version of the sale stage."""
    known = sales.select("sale_id").where(F.col("sale_id").isNotNull())
    return latest_products(products.join(known, "sale_id", "left_anti"))


def cancellation_counts(lines: DataFrame) -> DataFrame:
    """Cancelled lines per month of the cancellation date and cancellation code.

    ``lines`` are ``cancelled_order_lines``: the snapshot rows with their
    sale's type code, so the cancellations are computed once.  A sale has one
    month and code, so its first line stands for it, found within the lines'
    own partitioning; products are counted after one aggregation per product.
    """
    month = F.date_format(parse_sale_date("cancelled_on"), "yyyyMM")
    line = F.row_number().over(Window.partitionBy("sale_id").orderBy("product_id"))
    per_product = (
        lines.select("type_code", "product_id", month.alias("month"), (line == 1).cast("int").alias("is_first"))
        .groupBy("month", "type_code", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("is_first").alias("sales"))
    )
    return per_product.groupBy("month", "type_code").agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.count("product_id").alias("products")
    )


def top_cancelled_products(snapshot: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most cancelled lines; ties by product id text.

    Counting combines map-side; the top-n is a TakeOrderedAndProject that
    keeps ``n`` rows per task, so no task ever holds more than ``n`` products.
    The rank is numbered over those ``n`` rows only.
    """
    counts = snapshot.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(n)
    order = Window.orderBy(F.col("lines").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "product_id", "lines")


def stage_exact_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each named table."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(row_digest(*df.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stage_sample(sales: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stage rows in a fixed order (all columns ascending, NULL first)."""
    order = [F.col(c).asc_nulls_first() for c in (
        "sale_id", "sale_date", "original_sale_id", "type_code", "remark", "client_id", "loaded_at",
    )]
    return sales.select(*SALE_COLUMNS).orderBy(*order).limit(n)


def original_sale_roots(sales: DataFrame) -> DataFrame:
    """Each sale's chain of ``original_sale_id`` links followed back to its first sale.

    Links come from the latest versions: a sale points to its original when
    that id is set, is not the sale itself, and is a staged sale.  ``hops``
    counts links followed; a chain that loops gets a NULL root.
    """
    latest = materialize(
        latest_sales(sales)
        .where(F.col("sale_id").isNotNull() & (F.col("sale_id") != F.lit("")))
        .select("sale_id", "original_sale_id"),
        "sale-links",
    )
    nodes = latest.select(F.col("sale_id").alias("id"))
    parent = F.col("original_sale_id")
    links = latest.where(
        parent.isNotNull() & (parent != F.lit("")) & (parent != F.col("sale_id"))
    ).select(F.col("sale_id").alias("id"), parent.alias("parent"))
    links = links.join(nodes.select(F.col("id").alias("parent")), "parent", "left_semi")
    return follow_links(nodes, links).select(F.col("id").alias("sale_id"), "root", "hops")
