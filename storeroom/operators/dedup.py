"""Keeping the latest version of each key.

``latest_per_key`` is a ``row_number() == 1`` window.  Catalyst turns that
shape into a WindowGroupLimit that runs before the shuffle as well as after
it, so each map task already reduces every key to one candidate row: a key
holding a large share of the input does not ship all its versions to one
task.  Callers name every tie-break column, so the winner never depends on
input order and the scan can still prune unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_RANK = "__version_rank"


def greatest_first(*cols: str | Column) -> list[Column]:
    """Sort expressions for 'greatest value wins, NULL loses'."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value: the first row under ``order_by``.

    NULL keys form one group, as in SQL grouping.  Rows equal in every
    ordering column and key are interchangeable only if they are equal in
    every column, so pass enough ordering columns to make the winner unique.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def row_digest(*columns: str) -> Column:
    """A 32-byte digest that tells rows apart by these columns, NULL and '' included.

    Grouping by it instead of by the columns keeps long text out of the shuffle.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256))
