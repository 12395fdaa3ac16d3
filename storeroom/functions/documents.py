"""Customer documents: ids, flags and JSON rendering as column expressions.

Documents are built as typed, nested columns and serialised once with
``to_json``, so quotes, backslashes, percent signs and accents in the data
are escaped correctly and the encoding stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Element type of a customer's order summary.
SUMMARY_TYPE = "array<struct<qtd:bigint,products:string>>"

# Field names of the customer document in the search index.  Consumers of the
# index read these names, so they are kept as the index defines them.
DOC_NAME = "name"
DOC_CUSTOMER_ID = "customerId"
DOC_ENABLED = "flagEnabled"
DOC_SUMMARY = "summary"
DOC_UPDATED = "ultimaAtualizacao"
DOC_SEGMENT = "segment"
ITEM_QTD = "qtd"
ITEM_PRODUCTS = "products"

# to_json drops NULL fields unless told otherwise; documents keep every field.
_KEEP_NULLS = {"ignoreNullFields": "false"}


def reversed_doc_id(customer_id: Column | str) -> Column:
    """Document id: the customer id text reversed ('120' gives '021'); NULL gives ''."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.reverse(F.coalesce(c.cast("string"), F.lit("")))


def enabled_flag(text: Column | str) -> Column:
    """Read 'true'/'false' in any case as a boolean; NULL means enabled.

    Text that is neither fails the query instead of guessing.
    """
    c = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(True))
        .when(lowered == F.lit("true"), F.lit(True))
        .when(lowered == F.lit("false"), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable enabled flag: "), c)).cast("boolean"))
    )


def order_item_json(qtd: Column | str = "qtd", product: Column | str = "product") -> Column:
    """One counted line as ``{"qtd": n, "products": "p"}``; a NULL product gives NULL."""
    q = F.col(qtd) if isinstance(qtd, str) else qtd
    p = F.col(product) if isinstance(product, str) else product
    return F.when(p.isNotNull(), F.to_json(F.struct(q.alias(ITEM_QTD), p.alias(ITEM_PRODUCTS))))


def empty_summary() -> Column:
    return F.array().cast(SUMMARY_TYPE)


def summary_items(summary: Column | str) -> Column:
    """The summary as JSON-ready items ``{"qtd", "products"}``; NULL becomes []."""
    s = F.col(summary) if isinstance(summary, str) else summary
    return F.transform(
        F.coalesce(s, empty_summary()),
        lambda item: F.struct(item["qtd"].alias(ITEM_QTD), item["products"].alias(ITEM_PRODUCTS)),
    )


def summary_json(summary: Column | str) -> Column:
    """A summary rendered as a JSON array; NULL or empty gives '[]'."""
    return F.to_json(summary_items(summary), _KEEP_NULLS)


def document(
    name: Column | str = "name",
    customer_id: Column | str = "customer_id",
    is_enabled: Column | str = "is_enabled",
    summary: Column | str = "summary",
    updated_on: Column | str = "updated_on",
    segment: Column | str | None = None,
) -> Column:
    """The index document as a struct with the index's field names."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    fields = [
        c(name).alias(DOC_NAME),
        c(customer_id).alias(DOC_CUSTOMER_ID),
        c(is_enabled).alias(DOC_ENABLED),
        summary_items(summary).alias(DOC_SUMMARY),
        c(updated_on).alias(DOC_UPDATED),
    ]
    if segment is not None:
        fields.append(c(segment).alias(DOC_SEGMENT))
    return F.struct(*fields)


def document_json(doc: Column) -> Column:
    """One document as JSON text, NULL fields written as JSON null."""
    return F.to_json(doc, _KEEP_NULLS)


def action_header(action: str, doc_id: Column | str = "doc_id") -> Column:
    """Bulk action header line ``{"<action>":{"_id":<doc_id>}}``."""
    d = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.to_json(F.struct(F.struct(d.alias("_id")).alias(action)))


def update_body(doc: Column) -> Column:
    """Partial-update body ``{"doc": <document>}``."""
    return F.to_json(F.struct(doc.alias("doc")), _KEEP_NULLS)


def action_text(header: Column, body: Column) -> Column:
    """Header line and body line, each ending in a newline."""
    return F.concat(header, F.lit("\n"), body, F.lit("\n"))
