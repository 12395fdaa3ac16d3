"""Index mappings: the type of each field, how text becomes a value of it, and which values don't fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from storeroom.functions.dates import parse_day_key

# Optional minus sign and digits, surrounded by optional white space.
_INTEGER_TEXT = "^\\s*(-?[0-9]+)\\s*$"


@dataclass(frozen=True)
class Field:
    """A field of a mapping: ``text``, ``long``, ``boolean`` or ``date`` (a yyyyMMdd day).

    A text field may have a keyword twin for exact matches, which leaves out
    values of more than ``keyword`` characters.
    """

    name: str
    type: str = "text"
    keyword: int | None = None


def integer_value(text: Column | str) -> Column:
    """The bigint value of integer text, else NULL (decimals, words, overflow)."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, _INTEGER_TEXT, 1)
    return F.when(c.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def keyword_twin(text: Column | str, ignore_above: int) -> Column:
    """The text itself when at most ``ignore_above`` characters long, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.char_length(c) <= F.lit(ignore_above), c)


def field_value(field: Field) -> Column:
    """The column's text as a value of the field's type; NULL where it doesn't fit."""
    text = F.col(field.name)
    if field.type == "text":
        return text
    if field.type == "long":
        return integer_value(text)
    if field.type == "boolean":
        word = F.lower(F.trim(text))
        return F.when(word == "true", True).when(word == "false", False)
    if field.type == "date":
        return parse_day_key(text)
    raise ValueError(f"unknown field type {field.type!r}")


def cast_failed(field: Field) -> Column:
    return F.col(field.name).isNotNull() & field_value(field).isNull()


def conform(rows: DataFrame, mapping: Sequence[Field], failures: str = "failed_casts") -> DataFrame:
    """Rows under ``mapping``: typed values, each keyword twin after its field, and the names of fields that failed.

    Columns that the mapping doesn't name stay as they are.
    """
    fields = {field.name: field for field in mapping}
    if unknown := set(fields) - set(rows.columns):
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    columns: list[Column] = []
    for name in rows.columns:
        field = fields.get(name)
        columns.append(F.col(name) if field is None else field_value(field).alias(name))
        if field and field.keyword is not None:
            columns.append(keyword_twin(name, field.keyword).alias(f"{name}_keyword"))
    failed = F.array_compact(F.array(*[F.when(cast_failed(f), F.lit(f.name)) for f in mapping]))
    return rows.select(*columns, failed.alias(failures))


def cast_failure_counts(rows: DataFrame, mapping: Sequence[Field]) -> DataFrame:
    """(field, given, failed): per field, the values that are not NULL, and how many of them don't fit its type."""
    totals = rows.agg(
        *[F.count(f.name).alias(f"given_{i}") for i, f in enumerate(mapping)],
        *[F.count_if(cast_failed(f)).alias(f"failed_{i}") for i, f in enumerate(mapping)],
    )
    per_field = [
        F.struct(F.lit(f.name).alias("field"), F.col(f"given_{i}").alias("given"), F.col(f"failed_{i}").alias("failed"))
        for i, f in enumerate(mapping)
    ]
    return totals.select(F.inline(F.array(*per_field)))
