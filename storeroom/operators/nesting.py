"""Counting order lines and nesting them into per-customer summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def count_lines(df: DataFrame, keys: Sequence[str], name: str = "qtd") -> DataFrame:
    """Rows per distinct ``keys`` (NULLs form groups); a line count, not a summed quantity."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def nest_distinct(
    df: DataFrame, keys: Sequence[str], qtd: str = "qtd", item: str = "product", name: str = "summary"
) -> DataFrame:
    """Per ``keys``: the sorted set of (qtd, item) pairs with a non-NULL item.

    ``collect_set`` aggregates partially on each map task, so equal pairs
    collapse before the shuffle on ``keys`` and only one exchange is needed
    after the counting step.  A group whose items are all NULL keeps its row
    with an empty array.  The array is the document's content, so its size
    is the number of distinct pairs of one key.
    """
    element = F.when(F.col(item).isNotNull(), F.struct(F.col(qtd).alias("qtd"), F.col(item).alias("products")))
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(element)).alias(name))
