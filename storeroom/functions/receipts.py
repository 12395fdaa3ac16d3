"""Bulk responses: parsing them into per-item receipts, and scraping ids from raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Shape of a bulk response body: each item is an object with one key, the
# action, whose value describes the outcome for one document.
BULK_RESPONSE_SCHEMA = (
    "items array<map<string, struct<_id:string, status:int, error:struct<type:string, reason:string>>>>"
)

# The item error that means "update of a document the index does not hold".
DOCUMENT_MISSING = "document_missing_exception"

RECEIPT_COLUMNS = ("request_id", "sent_at", "item_no", "action", "doc_id", "status", "error_type", "reason")


def parsed_items(body: Column | str) -> Column:
    """The items array of a bulk response, or NULL when the body is not such a response.

    Empty bodies, HTML error pages and cut-off text all give NULL; a valid
    response with no items gives an empty array.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, BULK_RESPONSE_SCHEMA)["items"]


def parse_receipts(responses: DataFrame, body: str = "body", keys: tuple[str, ...] = ("request_id", "sent_at")) -> DataFrame:
    """One receipt row per item of every parseable response body.

    ``item_no`` is the 0-based position in ``items``; ``action`` is the
    item's single key.  Bodies that do not parse give no rows.
    """
    items = responses.select(*keys, F.posexplode(parsed_items(body)).alias("item_no", "item"))
    entries = items.select(*keys, "item_no", F.explode("item").alias("action", "outcome"))
    return entries.select(
        *keys,
        F.col("item_no").cast("int").alias("item_no"),
        "action",
        F.col("outcome._id").alias("doc_id"),
        F.col("outcome.status").alias("status"),
        F.col("outcome.error.type").alias("error_type"),
        F.col("outcome.error.reason").alias("reason"),
    )


def bracketed_ids(text: Column | str, doc_type: str) -> Column:
    """Every ``x`` written as ``[<doc_type>][x]`` in the text, as an array."""
    t = F.col(text) if isinstance(text, str) else text
    pattern = "\\[\\Q" + doc_type + "\\E\\]\\[([^\\]]+)\\]"
    return F.regexp_extract_all(t, F.lit(pattern), 1)
