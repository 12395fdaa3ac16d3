"""Products across the stages: their barcodes, and how often their sales are cancelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from storeroom.plans.cancellations import CANCELLATION_CODES, latest_sales

Z_95 = 1.96  # standard normal quantile of a two-sided 95% interval


def valid_barcode(barcode: str) -> Column:
    """The EAN-13 code a staged barcode stands for, or NULL.

    Spaces around it are ignored, and a code of 12 digits gets back the first
    digit that makes its check digit right.
    """
    text = F.trim(barcode)
    digits = F.lpad(text, 13, "0")
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(13)),
        F.lit(0),
        lambda total, i: total + F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 1).otherwise(3),
    )
    return F.when(text.rlike(r"^[0-9]{13}\z"), F.when(weighted % 10 == 0, text)).when(
        text.rlike(r"^[0-9]{12}\z"), F.concat(F.pmod(-weighted, F.lit(10)).cast("string"), text)
    )


def product_barcodes(products: DataFrame) -> DataFrame:
    """Each product's most frequent valid barcode, and how many distinct stage rows were repaired, unusable or without one.

    Rows are counted per barcode text first, so codes are checked once per
    distinct text and a popular product is reduced before it is gathered.
    """
    raw, valid, rows = F.col("barcode"), F.col("valid"), F.col("rows")
    texts = products.distinct().groupBy("product_id", "barcode").agg(F.count(F.lit(1)).alias("rows"))
    codes = texts.withColumn("valid", valid_barcode("barcode")).groupBy("product_id", "valid").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(raw != valid, rows).otherwise(0)).alias("repaired"),
        F.sum(F.when(raw.isNotNull() & valid.isNull(), rows).otherwise(0)).alias("unusable"),
        F.sum(F.when(raw.isNull(), rows).otherwise(0)).alias("missing"),
    )
    return codes.groupBy("product_id").agg(
        F.min(F.when(valid.isNotNull(), F.struct((-rows).alias("order"), "valid")))["valid"].alias("barcode"),
        F.count("valid").alias("variants"),
        *(F.sum(name).alias(name) for name in ("repaired", "unusable", "missing")),
    )


def product_cancel_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each product's staged sales that are cancelled now, with the lower end of its 95% Wilson interval."""
    sold = products.where("sale_id <> ''").select("sale_id", "product_id").distinct()
    state = latest_sales(sales).select(
        "sale_id", F.coalesce(F.col("type_code").isin(list(CANCELLATION_CODES)), F.lit(False)).cast("long").alias("is_cancelled")
    )
    counts = sold.join(state, "sale_id").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("is_cancelled").alias("cancelled")
    )
    n, p, z2 = F.col("sales"), F.col("rate"), Z_95**2
    low = (p + z2 / (2 * n) - Z_95 * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    return counts.withColumn("rate", F.col("cancelled") / n).withColumn(
        "rate_low", F.when(F.col("cancelled") == 0, 0.0).otherwise(low)
    )
