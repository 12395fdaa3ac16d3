"""Load documents through an index that may reject, miss or never answer them, losing none and repeating no answered action.

Every request is logged before it is sent, and its answer is stored by the task
that got it before that task sends another.  A run that stopped, or a task that
Spark starts again, therefore sends only what has no answer yet.  Each round
sends what the answers so far call for: updates first, whole documents for
those the index lacks, and rejected actions again after a growing pause.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import time
import uuid
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storeroom.functions.documents import action_header, document_json, update_body
from storeroom.functions.receipts import DOCUMENT_MISSING, parse_receipts
from storeroom.session import file_system, intermediate_tables, materialize, materialize_at
from storeroom.sources.bulk import Transport, batch_actions
from storeroom.sources.catalog import path_exists
from storeroom.sources.paths import open_path

REJECTED_FOR_LOAD = 429
ANSWER = "request_id bigint, body string"
ATTEMPT = "doc_id string, action string, sending int, status int, error_type string"


class LoadStopped(RuntimeError):
    """Some requests got no answer; running the load again with the same log goes on from there."""


def _logged_rounds(spark: SparkSession, log: str) -> list[str]:
    """Folders of the rounds logged so far, in order; a round whose log was cut off was never sent and doesn't count."""
    if not path_exists(spark, log):
        return []
    files, path = file_system(spark, log)
    names = sorted(status.getPath().getName() for status in files.listStatus(path))
    return [f"{log}/{n}" for n in names if n.startswith("round-") and path_exists(spark, f"{log}/{n}/requests/_SUCCESS")]


def _sender(transport: Transport, answers: str):
    """Send each request that has no stored answer, and store what comes back; returns (request_id, answered)."""

    def send(group: pd.DataFrame) -> pd.DataFrame:
        request_id = int(group["request_id"].iloc[0])
        disk, folder = open_path(answers)
        place = posixpath.join(folder, f"{request_id}.json")
        if disk.get_file_info(place).type == fs.FileType.NotFound:
            text = "".join(group.sort_values("item_no")["text"])
            try:
                _, body = transport(request_id, text)
            except OSError:  # no connection, no answer: the request stays open
                return pd.DataFrame({"request_id": [request_id], "answered": [False]})
            staged = posixpath.join(folder, f".{request_id}-{uuid.uuid4().hex}")
            disk.create_dir(folder, recursive=True)
            with disk.open_output_stream(staged) as out:
                out.write(json.dumps({"request_id": request_id, "body": body}).encode())
            disk.move(staged, place)
        return pd.DataFrame({"request_id": [request_id], "answered": [True]})

    return send


def _attempts(spark: SparkSession, round_folder: str) -> DataFrame:
    """What became of each action of an answered round; status is null where the answer can't be read."""
    sent = spark.read.parquet(f"{round_folder}/requests").drop("text")
    bodies = spark.read.schema(ANSWER).json(f"{round_folder}/answers")
    items = parse_receipts(bodies, keys=("request_id",)).select("request_id", "item_no", "status", "error_type")
    return sent.join(items, ["request_id", "item_no"], "left").select("doc_id", "action", "sending", "status", "error_type")


def _due(documents: DataFrame, attempts: DataFrame, start: Column, most_rejections: int) -> DataFrame:
    """(doc_id, action, sending, text) of the actions that the answers so far call for."""
    order = F.struct((F.col("action") == "index").alias("is_index"), "sending")  # whole documents follow updates
    last = attempts.groupBy("doc_id").agg(F.max_by(F.struct("action", "sending", "status", "error_type"), order).alias("last"))
    missing = (F.col("last.action") == "update") & (F.col("last.error_type") == DOCUMENT_MISSING)
    rejected = F.coalesce(F.col("last.status"), F.lit(REJECTED_FOR_LOAD)) == REJECTED_FOR_LOAD
    again = rejected & (F.col("last.sending") < most_rejections)
    step = lambda action, sending: F.struct(action.alias("action"), sending.alias("sending"))
    following = (
        F.when(F.col("last").isNull(), step(start, F.lit(1)))
        .when(missing, step(F.lit("index"), F.lit(1)))
        .when(again, step(F.col("last.action"), F.col("last.sending") + 1))
    )
    due = documents.join(last, "doc_id", "left").withColumn("next", following).where("next IS NOT NULL")
    newline = F.lit("\n")
    lines = F.when(
        F.col("next.action") == "update", F.concat(action_header("update"), newline, update_body(F.col("doc")), newline)
    ).otherwise(F.concat(action_header("index"), newline, document_json(F.col("doc")), newline))
    return due.select("doc_id", "next.action", "next.sending", lines.alias("text"))


def load_documents(
    documents: DataFrame,
    transport: Transport,
    log: str,
    max_items: int = 500,
    most_rejections: int = 3,
    first: Column | str = "update",
    tasks: int = 32,
    pause: float = 1.0,
    wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Bring ``documents`` (doc_id, doc) into the index, and return how each action went.

    Returns (doc_id, action, sendings, status, given_up), one row per document
    and action sent.  Each document starts with action ``first``, a column or
    one value for all.  A rejected action (status 429, or an answer that can't
    be read) is sent again until it gets another answer or its
    ``most_rejections``-th rejection, when it is given up; the pause before a
    round doubles each time.  ``log`` is the folder of this load: calling again
    with it goes on where a stopped run left off.  Raises ``LoadStopped`` if the
    transport could not deliver some requests (``OSError``).  At most ``tasks``
    requests are under way at once.

    A request counts as answered once its answer is stored.  Should a machine
    fail between those two steps, that one request is sent again, which the
    index takes without harm, as equal actions on a document change nothing.
    """
    spark = documents.sparkSession
    start = first if isinstance(first, Column) else F.lit(first)
    rounds = _logged_rounds(spark, log)
    attempts = spark.createDataFrame([], ATTEMPT)
    with intermediate_tables(spark):
        for number in itertools.count():
            if number == len(rounds):
                due = materialize(_due(documents, attempts, start, most_rejections), "due-actions")
                if due.isEmpty():
                    return materialize_at(_outcomes(attempts, most_rejections), "load-outcomes")[0]
                if number:
                    wait(pause * 2 ** (number - 1))
                rounds.append(_log_round(due, log, number, max_items))
            if number == len(rounds) - 1:  # a round is only logged once all before it are answered
                _send_round(spark, rounds[number], transport, tasks)
            attempts = attempts.union(materialize(_attempts(spark, rounds[number]), "attempts"))


def _log_round(due: DataFrame, log: str, number: int, max_items: int) -> str:
    """Write down the requests of a round before any is sent; returns its folder."""
    folder = f"{log}/round-{number:04d}-{uuid.uuid4().hex[:8]}"
    batched = batch_actions(due, max_items, order_by=("doc_id", "action"))
    batched.withColumnsRenamed({"batch_id": "request_id", "batch_pos": "item_no"}).write.parquet(f"{folder}/requests")
    return folder


def _send_round(spark: SparkSession, folder: str, transport: Transport, tasks: int) -> None:
    logged = spark.read.parquet(f"{folder}/requests").select("request_id", "item_no", "text")
    requests = logged.repartition(min(tasks, logged.where("item_no = 0").count()), "request_id")
    sent = requests.groupBy("request_id").applyInPandas(_sender(transport, f"{folder}/answers"), "request_id bigint, answered boolean")
    unanswered = sent.agg(F.count_if(~F.col("answered"))).first()[0]
    if unanswered:
        raise LoadStopped(f"{unanswered} requests have no answer")


def _outcomes(attempts: DataFrame, most_rejections: int) -> DataFrame:
    last = attempts.groupBy("doc_id", "action").agg(
        F.max("sending").cast("bigint").alias("sendings"), F.max_by("status", "sending").alias("status")
    )
    rejected = F.coalesce("status", F.lit(REJECTED_FOR_LOAD)) == REJECTED_FOR_LOAD
    return last.withColumn("given_up", rejected & (F.col("sendings") >= most_rejections))
