"""Customer index load: bulk actions, delivery receipts and the keyed upsert.

The daily load sends every report document as a partial update, reads the
receipts, and resends as whole-document inserts only the documents the index
reported missing.  Everything here is a DataFrame operation: encoding runs
in the JVM with ``to_json``, receipts are parsed with ``from_json`` and
``explode``, and the insert set is a semi-join, so nothing is gathered on
the driver however many documents a day carries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from storeroom.functions.dates import day_key
from storeroom.functions.documents import (
    action_header,
    action_text,
    document,
    document_json,
    reversed_doc_id,
    update_body,
)
from storeroom.functions.receipts import DOCUMENT_MISSING, RECEIPT_COLUMNS, bracketed_ids, parse_receipts, parsed_items
from storeroom.operators.dedup import greatest_first, latest_per_key
from storeroom.sources.bulk import batch_actions, deliver

DOCUMENT_FIELDS = ("name", "customer_id", "is_enabled", "summary", "updated_on")
ACKNOWLEDGED = (200, 201)
REJECTED_FOR_LOAD = 429

# --- encoding --------------------------------------------------------------


def bulk_actions(report: DataFrame, kind: str) -> DataFrame:
    """``(doc_id, action)``: header line plus body line per report row.

    ``kind='update'`` wraps the document as ``{"doc": ...}`` (a partial
    update); ``kind='index'`` writes the bare document (a whole-document
    write).
    """
    header, body = action_lines(kind)
    return report.select("doc_id", action_text(header, body).alias("action"))


def action_lines(kind: str) -> tuple[Column, Column]:
    """Header and body columns of a bulk action over report columns."""
    if kind == "update":
        return action_header("update"), update_body(document())
    if kind == "index":
        return action_header("index"), document_json(document())
    raise ValueError(f"unknown bulk action {kind!r}")


def full_index_export(index: DataFrame) -> DataFrame:
    """Whole-document index actions for every document of the index.

    A NULL summary is written as [], a NULL enabled flag as true and a NULL
    segment as JSON null.
    """
    doc = document(
        is_enabled=F.coalesce(F.col("is_enabled"), F.lit(True)),
        segment="segment",
    )
    return index.select("doc_id", action_text(action_header("index"), document_json(doc)).alias("action"))


# --- receipts ----------------------------------------------------------------


def bulk_receipts(responses: DataFrame) -> DataFrame:
    """One receipt per item of every parseable response; resent copies count once.

    Copies of a request are identical, so duplicates are removed on the
    small receipt rows after parsing instead of shuffling whole bodies.
    """
    return parse_receipts(responses).dropDuplicates(["request_id", "item_no"]).select(*RECEIPT_COLUMNS)


def malformed_bulk_bodies(responses: DataFrame) -> DataFrame:
    """Responses whose body is not a JSON object with an items array."""
    return (
        responses.where(parsed_items("body").isNull())
        .select("request_id", "sent_at", F.char_length("body").alias("body_chars"))
        .distinct()
    )


def missing_document_ids(receipts: DataFrame) -> DataFrame:
    """Ids whose update the index rejected as a missing document."""
    return (
        receipts.where((F.col("action") == F.lit("update")) & (F.col("error_type") == F.lit(DOCUMENT_MISSING)))
        .select("doc_id")
        .distinct()
    )


def reported_error_ids(responses: DataFrame, doc_type: str) -> DataFrame:
    """Ids written as ``[doc_type][id]`` anywhere in any body, with how many requests name them."""
    found = responses.select("request_id", F.explode(bracketed_ids("body", doc_type)).alias("doc_id"))
    return found.groupBy("doc_id").agg(F.countDistinct("request_id").alias("requests"))


def bulk_outcome_counts(receipts: DataFrame) -> DataFrame:
    """Receipts and distinct requests per (action, status, error type)."""
    return receipts.groupBy("action", "status", "error_type").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("request_id").alias("requests")
    )


def bulk_error_rates_daily(receipts: DataFrame) -> DataFrame:
    """Items, errors (status 300 or more) and error rate per business day of sending."""
    daily = receipts.groupBy(day_key("sent_at").alias("day_key")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("status") >= 300, F.lit(1))).alias("errors"),
    )
    return daily.withColumn("error_rate", (F.col("errors") / F.col("items")).cast("double"))


def acknowledgement_latency_daily(receipts: DataFrame) -> DataFrame:
    """Per business day of a document's first attempt: documents, acknowledged ones, slowest acknowledgement.

    A document's first attempt is its earliest receipt; its acknowledgement
    is its earliest 200/201 receipt at or after that.  Latency is whole
    seconds between the two.  One aggregation per document, then one per
    day, both combining map-side.
    """
    acked = F.col("status").isin(list(ACKNOWLEDGED))
    per_doc = receipts.groupBy("doc_id").agg(
        F.min("sent_at").alias("first_attempt"),
        F.min(F.when(acked, F.col("sent_at"))).alias("first_ack"),
    )
    latency = F.unix_seconds("first_ack") - F.unix_seconds("first_attempt")
    return per_doc.groupBy(day_key("first_attempt").alias("day_key")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("first_ack").alias("acknowledged"),
        F.max(latency).alias("max_latency_seconds"),
    )


def latest_receipt(receipts: DataFrame) -> DataFrame:
    """Each document's most recent receipt: greatest sent_at, request_id, item_no."""
    return latest_per_key(receipts, ["doc_id"], greatest_first("sent_at", "request_id", "item_no"))


def retry_candidates(receipts: DataFrame) -> DataFrame:
    """Documents whose latest item was rejected for load (429)."""
    latest = latest_receipt(receipts.select("doc_id", "action", "sent_at", "request_id", "item_no", "status"))
    return latest.where(F.col("status") == F.lit(REJECTED_FOR_LOAD)).select("doc_id", "action", "sent_at")


def unacknowledged_documents(report: DataFrame, receipts: DataFrame) -> DataFrame:
    """The day's documents no receipt acknowledged (200/201), with their latest status.

    Receipts accumulate over many days; they are narrowed to the day's ids
    with a semi-join, then one aggregation per document finds whether any
    receipt acknowledged it and which receipt is the latest (greatest
    sent_at, request_id, item_no), combining map-side.
    """
    ids = report.select("doc_id").distinct()
    relevant = receipts.join(ids, "doc_id", "left_semi")
    per_doc = relevant.groupBy("doc_id").agg(
        F.max(F.col("status").isin(list(ACKNOWLEDGED))).alias("acknowledged"),
        F.max(F.struct("sent_at", "request_id", "item_no", "status")).alias("latest"),
    )
    return (
        ids.join(per_doc, "doc_id", "left")
        .where(~F.coalesce(F.col("acknowledged"), F.lit(False)))
        .select("doc_id", F.col("latest.status").alias("last_status"))
    )


def sent_actions(requests: DataFrame) -> DataFrame:
    """One row per action of the request log that names a document; repeated log rows repeat their actions."""
    sent = requests.select("request_id", "sent_at", F.posexplode("actions").alias("item_no", "sent"))
    return sent.select("request_id", "sent_at", "item_no", "sent.*").where("doc_id IS NOT NULL")


def last_sent_actions(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each document's last action in the request log, with the index's answer (``answered`` false if there is none).

    Log rows that repeat give equal actions, of which one is kept.
    """
    last = latest_per_key(sent_actions(requests), ["doc_id"], greatest_first("sent_at", "request_id", "item_no"))
    answers = receipts.select("request_id", "item_no", "status", "error_type", "reason", F.lit(True).alias("answered"))
    return last.join(answers, ["request_id", "item_no"], "left").withColumn("answered", F.coalesce("answered", F.lit(False)))


def resend_cause() -> Column:
    """Why a last action must be sent again: missing, rejected or unanswered; NULL if it need not or cannot."""
    missing = (F.col("action") == "update") & (F.col("error_type") == DOCUMENT_MISSING)
    return (
        F.when(~F.col("answered"), "unanswered").when(missing, "missing").when(F.col("status") == REJECTED_FOR_LOAD, "rejected")
    )


def actions_to_resend(last_sent: DataFrame) -> DataFrame:
    """The next requests' actions; documents that an update missed are inserted whole."""
    again = last_sent.withColumn("cause", resend_cause()).where("cause IS NOT NULL")
    action = F.when(F.col("cause") == "missing", "index").otherwise(F.col("action"))
    return again.select("doc_id", action.alias("action"), "cause", *DOCUMENT_FIELDS)


def failed_for_good(last_sent: DataFrame) -> DataFrame:
    """Last actions refused for a reason that sending them again would not mend."""
    refused = F.col("answered") & ~F.coalesce(F.col("status").isin(list(ACKNOWLEDGED)), F.lit(False))
    return last_sent.where(refused & resend_cause().isNull()).select(
        "doc_id", "action", "status", "error_type", "reason", *DOCUMENT_FIELDS
    )


def failed_documents(last_sent: DataFrame, index: DataFrame) -> DataFrame:
    """``failed_for_good`` with the day of the state that the index still shows, NULL if it holds no such document.

    The index is only read for the failed documents' ids.
    """
    failed = failed_for_good(last_sent)
    shown = keep_ids(index.select("doc_id", F.col("updated_on").alias("index_updated_on")), "doc_id", failed)
    return failed.join(shown, "doc_id", "left")


def with_cancellations(index: DataFrame, lines: DataFrame, cancelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, unknown)``: the index with each customer's cancelled products, and cancelling clients without a document.

    ``lines`` are the snapshot's rows and ``cancelled`` the current cancellations
    with their clients.  Each document gets cancelled_count, its customer's
    cancelled sales, and cancelled, an array of (qtd, product_id).
    """
    sold = lines.select("cancelled_sale_id", "product_id").join(cancelled.select("cancelled_sale_id", "client_id"), "cancelled_sale_id")
    sold = sold.where("client_id IS NOT NULL")
    products = sold.groupBy("client_id", "product_id").agg(F.countDistinct("cancelled_sale_id").alias("qtd"))
    nested = products.groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct("qtd", "product_id"))).alias("cancelled"))
    clients = sold.groupBy("client_id").agg(F.countDistinct("cancelled_sale_id").alias("cancelled_count")).join(nested, "client_id")
    documents = index.join(clients, F.col("customer_id") == F.col("client_id"), "left").select(
        *index.columns, F.coalesce("cancelled_count", F.lit(0)).alias("cancelled_count"),
        F.coalesce("cancelled", F.array().cast(nested.schema["cancelled"].dataType)).alias("cancelled"),
    )
    return documents, clients.select("client_id").join(index, F.col("customer_id") == F.col("client_id"), "left_anti")

def retry_rounds(receipts: DataFrame, max_rounds: int) -> DataFrame:
    """Each document's resends, split into series that end when nothing more is to be sent.

    Each receipt of a document is one round, in sending order.  A series ends
    with an acknowledged round (``accepted``), an error that sending again
    would not mend (``failed``) or its ``max_rounds``-th round (``exhausted``);
    the next receipt starts a new one.  A last series that still waits for a
    resend is ``pending``.  Every receipt belongs to exactly one series, so
    ``last_status`` of a document's last series is its last status.
    """
    order = Window.partitionBy("doc_id").orderBy("sent_at", "request_id", "item_no")
    accepted = F.coalesce(F.col("status").isin(list(ACKNOWLEDGED)), F.lit(False))
    retryable = F.coalesce((F.col("status") == REJECTED_FOR_LOAD) | (F.col("error_type") == DOCUMENT_MISSING), F.lit(False))
    outcome = F.when(accepted, "accepted").when(~retryable, "failed")
    settled = F.count(F.col("outcome")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rounds = receipts.select("doc_id", "sent_at", "request_id", "item_no", "status", outcome.alias("outcome")).withColumn("settled", settled)
    number = F.row_number().over(Window.partitionBy("doc_id", "settled").orderBy("sent_at", "request_id", "item_no"))
    series = (
        rounds.withColumn("number", number)
        .groupBy("doc_id", "settled", F.floor((F.col("number") - 1) / max_rounds).alias("attempt"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("rounds"),
            F.min("sent_at").alias("first_sent_at"),
            F.max(F.struct("number", "sent_at", "status", "outcome")).alias("last"),
        )
    )
    return series.select(
        "doc_id",
        F.row_number().over(Window.partitionBy("doc_id").orderBy("settled", "attempt")).alias("series"),
        "rounds",
        "first_sent_at",
        F.col("last.sent_at").alias("last_sent_at"),
        F.col("last.status").alias("last_status"),
        F.coalesce("last.outcome", F.when(F.col("rounds") >= max_rounds, "exhausted").otherwise("pending")).alias("outcome"),
    )


# --- documents, conflicts and the keyed upsert -------------------------------


def _row(fields: Sequence[str]) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def split_conflicts(report: DataFrame, *keys: str, fields: Sequence[str] = DOCUMENT_FIELDS) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: exact repeats collapse; a key (by default ``doc_id``) with two different rows is rejected.

    One aggregation per key keeps the smallest and greatest row; the key is
    unambiguous exactly when the two are equal.  Both aggregates combine
    map-side, so repeated keys never gather in one task.
    """
    keys = keys or ("doc_id",)
    per_key = report.groupBy(*keys).agg(F.min(_row(fields)).alias("lo"), F.max(_row(fields)).alias("hi"))
    same = F.col("lo").eqNullSafe(F.col("hi"))
    accepted = per_key.where(same).select(*keys, *[F.col(f"lo.{f}").alias(f) for f in fields])
    rejected = per_key.where(~same).select(*keys)
    return accepted, rejected


def upsert(target: DataFrame, changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Matched keys take the supplied ``fields`` and keep every other column; new keys are added.

    A supplied NULL overwrites (a marker column, not ``coalesce``, detects
    the match).  Nothing is deleted, and applying the same changes twice
    gives the same table.  The day's changes are small next to the target,
    so the update is a left join the planner can broadcast, and the insert
    set only needs the target's key column.
    """
    supplied = changes.select(key, *[F.col(f).alias(f"__new_{f}") for f in fields], F.lit(True).alias("__matched"))
    updated = target.join(supplied, key, "left").select(
        *[
            F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
            for c in target.columns
        ]
    )
    new_rows = changes.join(_present_keys(target, changes, key), key, "left_anti")
    inserted = new_rows.select(
        *[F.col(c) if (c == key or c in fields) else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    return updated.unionByName(inserted)


def _present_keys(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keys of ``changes`` that ``target`` holds.

    The big target is the streamed side of a semi-join against the small
    key set, so the planner can broadcast the day's keys instead of hashing
    or shuffling every key of the target.
    """
    return target.select(key).join(changes.select(key), key, "left_semi")


def recovered_index(backup: DataFrame, requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """The index rebuilt from a backup and the logged actions that the index confirmed.

    Per document only the last confirmed action matters, as each sets all
    document fields; one aggregation finds it and whether any action replaced
    the whole document, which clears the columns that actions never supply.
    Both combine map-side, so a document sent very often is no burden.
    """
    confirmed = receipts.where(F.col("status").isin(list(ACKNOWLEDGED))).select("request_id", "item_no")
    applied = sent_actions(requests).where(F.col("action").isin("update", "index")).join(confirmed, ["request_id", "item_no"], "left_semi")
    per_doc = applied.groupBy("doc_id").agg(
        F.max_by(_row(DOCUMENT_FIELDS), F.struct("sent_at", "request_id", "item_no")).alias("__last"),
        F.max(F.col("action") == "index").alias("__replaced"),
    )
    columns = []
    for name in backup.columns:
        if name in DOCUMENT_FIELDS:
            columns.append(F.when(F.col("__replaced").isNotNull(), F.col(f"__last.{name}")).otherwise(F.col(name)).alias(name))
        elif name == "doc_id":
            columns.append(F.col(name))
        else:
            columns.append(F.when(~F.coalesce("__replaced", F.lit(False)), F.col(name)).alias(name))
    return backup.join(per_doc, "doc_id", "full_outer").select(*columns)


def unknown_outcomes(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Logged actions that no readable response answers: the index may or may not hold them."""
    answered = receipts.select("request_id", "item_no")
    unknown = sent_actions(requests).join(answered, ["request_id", "item_no"], "left_anti")
    return unknown.select("request_id", "item_no", "sent_at", "action", "doc_id").distinct()


def index_change_set(report: DataFrame, index: DataFrame) -> DataFrame:
    """What the load would do to each doc id: insert, update, same or reject.

    The index is only ever the streamed side: matched documents come from an
    inner join with the day's documents, and the inserts are the day's ids
    minus the matched ones.
    """
    accepted, rejected = split_conflicts(report)
    current = index.select("doc_id", *[F.col(f).alias(f"__cur_{f}") for f in DOCUMENT_FIELDS])
    matched = current.join(accepted, "doc_id", "inner")
    equal = None
    for f in DOCUMENT_FIELDS:
        cond = F.col(f).eqNullSafe(F.col(f"__cur_{f}"))
        equal = cond if equal is None else equal & cond
    compared = matched.select("doc_id", F.when(equal, F.lit("same")).otherwise(F.lit("update")).alias("change"))
    inserts = accepted.join(matched.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.lit("insert").alias("change")
    )
    rejects = rejected.select("doc_id", F.lit("reject").alias("change"))
    return compared.unionByName(inserts).unionByName(rejects)


def keep_ids(df: DataFrame, key: str, ids: DataFrame, reversed_ids: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is one of the ``doc_id`` values of ``ids``; no ids give no rows.

    With ``reversed_ids`` the ids are document ids and ``key`` holds the
    un-reversed value, so ``key`` is compared with each id reversed.  A
    semi-join keeps the plan the same size however many ids there are.
    """
    wanted = reversed_doc_id("doc_id") if reversed_ids else F.col("doc_id")
    keys = ids.select(wanted.alias("__id"))
    return df.join(keys, F.col(key).cast("string") == F.col("__id"), "left_semi")


def index_segment_coverage(report: DataFrame, index: DataFrame) -> DataFrame:
    """Per segment of the index: documents, how many the day's load updates, and that share.

    Only accepted documents (no conflicting ids) update the index.  The
    index is the streamed side: the day's matched ids come from a semi-join
    against the small key set.
    """
    accepted, _ = split_conflicts(report)
    touched = _present_keys(index, accepted, "doc_id").withColumn("__touched", F.lit(True))
    counts = index.select("doc_id", "segment").join(touched, "doc_id", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("documents"), F.count("__touched").alias("updated")
    )
    return counts.withColumn("updated_share", (F.col("updated") / F.col("documents")).cast("double"))


def documents_to_insert(report: DataFrame, missing_ids: DataFrame) -> DataFrame:
    """Report rows whose customer id is a missing document id reversed; no ids give no rows."""
    return keep_ids(report, "customer_id", missing_ids, reversed_ids=True)


def pending_actions(actions: DataFrame, sent: DataFrame) -> DataFrame:
    """Actions not yet delivered: every copy of an already sent action is removed."""
    return actions.join(sent.select("doc_id", "action"), ["doc_id", "action"], "left_anti")


UNREADABLE_RESPONSE = "unreadable_response"

# --- the two-pass load -------------------------------------------------------

ReceiptSource = Callable[[DataFrame], DataFrame]


def index_table_receipts(index: DataFrame, doc_type: str) -> ReceiptSource:
    """Receipts an index holding ``index``'s documents gives for a set of actions.

    Updates of absent ids fail with a missing-document error; other updates
    succeed (200); whole-document writes create or replace (201).
    """
    def receipts(actions: DataFrame) -> DataFrame:
        present = _present_keys(index, actions, "doc_id").withColumn("__present", F.lit(True))
        joined = actions.select("doc_id", "action").join(present, "doc_id", "left")
        missing = (F.col("action") == F.lit("update")) & F.col("__present").isNull()
        return joined.select(
            "doc_id",
            "action",
            F.when(F.col("action") == F.lit("index"), F.lit(201)).when(missing, F.lit(404)).otherwise(F.lit(200)).alias("status"),
            F.when(missing, F.lit(DOCUMENT_MISSING)).alias("error_type"),
            F.when(missing, F.concat(F.lit(f"[{doc_type}]["), F.col("doc_id"), F.lit("]: document missing"))).alias("reason"),
        )

    return receipts


def transport_receipts(transport, log_root: str, max_items: int) -> ReceiptSource:
    """Receipts from really delivering the actions through ``transport``.

    Actions are cut into batches of at most ``max_items``, each batch is
    sent by an executor, the delivery log (with each response body) is
    written once under ``log_root``, and the bodies are parsed into one
    receipt per item.  Batch ids stand in for request ids.
    """
    passes = {"n": 0}

    def receipts(actions: DataFrame) -> DataFrame:
        passes["n"] += 1
        header = F.to_json(F.create_map(F.col("action"), F.struct(F.col("doc_id").alias("_id"))))
        lines = actions.select("doc_id", "action", F.concat(header, F.lit("\n"), F.col("payload"), F.lit("\n")).alias("text"))
        batched = batch_actions(lines, max_items, order_by=("doc_id", "text"))
        log = deliver(batched, transport, f"{log_root}/pass-{passes['n']}", text="text")
        responses = log.select(
            F.col("batch_id").alias("request_id"), F.current_timestamp().alias("sent_at"), F.col("response").alias("body")
        )
        read = parse_receipts(responses)
        # An answer that can't be read acknowledges nothing: each action of such a batch failed.
        unread = batched.join(read.select(F.col("request_id").alias("batch_id")).distinct(), "batch_id", "left_anti")
        failed = unread.select(
            "doc_id", "action", F.lit(None).cast("int").alias("status"), F.lit(UNREADABLE_RESPONSE).alias("error_type"),
            F.lit("the response could not be read").alias("reason"),
        )
        return read.select("doc_id", "action", "status", "error_type", "reason").unionByName(failed)

    return receipts


def two_pass_load(documents: DataFrame, receipts_for: ReceiptSource) -> tuple[DataFrame, DataFrame]:
    """``(actions, receipts)`` of the two-pass load over ``(doc_id, doc)`` rows.

    Pass 1 sends every document as an update.  Pass 2 sends, as
    whole-document inserts, only the documents whose update failed with a
    missing-document error; version conflicts and other errors never cause
    an insert.  Every receipt of both passes is returned, failures included.
    Callers should materialise ``documents`` once so both passes read the
    same rows.
    """
    first = documents.select(
        "doc_id", F.lit("update").alias("action"), update_body(F.col("doc")).alias("payload")
    )
    first_receipts = receipts_for(first)
    missing = first_receipts.where(
        (F.col("action") == F.lit("update")) & (F.col("error_type") == F.lit(DOCUMENT_MISSING))
    ).select("doc_id")
    second = documents.join(missing, "doc_id", "left_semi").select(
        "doc_id", F.lit("index").alias("action"), document_json(F.col("doc")).alias("payload")
    )
    second_receipts = receipts_for(second)
    return first.unionByName(second), first_receipts.unionByName(second_receipts)


def action_counts(actions: DataFrame) -> DataFrame:
    """Actions per pass, 'update' and 'index', with 0 for a pass that sent nothing."""
    totals = actions.agg(
        F.count(F.when(F.col("action") == F.lit("update"), F.lit(1))).alias("u"),
        F.count(F.when(F.col("action") == F.lit("index"), F.lit(1))).alias("i"),
    )
    return totals.selectExpr("stack(2, 'update', u, 'index', i) AS (action, actions)")
