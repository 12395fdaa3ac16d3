"""Approximate profiles of the stages and listings, for monitoring and capacity planning.

Each profile is one aggregation with map-side partial aggregation: a
HyperLogLog++ sketch for distinct counts and a quantile summary
(``percentile_approx``) for distributions, so no group ever has to be
gathered whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from storeroom.functions.dates import month_key, parse_sale_date
from storeroom.plans.cancellations import CANCELLATION_CODES

QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error is about rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cancelling_clients(sales: DataFrame, codes: Sequence[str] = CANCELLATION_CODES) -> DataFrame:
    """Estimated distinct clients staging a cancellation, per month (UTC) of loading."""
    rows = sales.where(F.col("type_code").isin(list(codes)) & F.col("client_id").isNotNull())
    return rows.groupBy(month_key("loaded_at").alias("month")).agg(
        F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("clients")
    )


def heavy_products(products: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all stage rows, with their row counts.

    Counts combine map-side, so a product holding a large share of rows is
    reduced per task before the shuffle.  The total is one scalar.
    """
    total = products.count()
    counts = products.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def load_lag_quantiles(sales: DataFrame) -> DataFrame:
    """Quantiles of hours from the sale date's midnight (UTC) to arrival, per raw type code."""
    date = parse_sale_date("sale_date")
    lag = (F.unix_micros(F.col("loaded_at")) - F.unix_date(date).cast("bigint") * F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)
    rows = sales.where(date.isNotNull()).select("type_code", lag.cast("double").alias("lag_hours"))
    stats = rows.groupBy("type_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_hours", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select("type_code", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def file_size_quantiles(listing: DataFrame) -> DataFrame:
    """Files and size quantiles per lower-cased extension, over distinct listing rows."""
    segment = F.substring_index(F.col("path"), "/", -1)
    extension = F.lower(F.regexp_extract(segment, "\\.([^.]*)$", 1))
    rows = listing.distinct().select(extension.alias("extension"), F.col("size_bytes").cast("double").alias("size"))
    stats = rows.groupBy("extension").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx("size", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select("extension", "files", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
