"""Delivering bulk actions as NDJSON, one request (or file) per batch.

Batches are delivered by the executors in parallel: the actions are grouped
by batch id and each group, at most ``max_items`` actions, is handed to a
transport.  The default transport writes one UTF-8 NDJSON file per batch
with a stable name, so a retried task or a rerun rewrites the same file
instead of adding one.  Delivery is at-least-once; the delivery log is
written once and read back, so later steps never re-send by recomputing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from storeroom.operators.batching import assign_batches, bucket_count
from storeroom.sources.paths import open_path

DELIVERY_SCHEMA = "batch_id bigint, target string, actions bigint, bytes bigint, response string"

# transport(batch_id, ndjson_text) -> (target, response body or None)
Transport = Callable[[int, str], tuple[str, "str | None"]]


class NdjsonFileTransport:
    """Writes each batch to ``<folder>/batch-<id>.ndjson`` through ``pyarrow.fs``.

    The file is written under a temporary name and then moved into place, so
    a reader never sees half a batch.  Works for any filesystem pyarrow can
    open from a URI (local, HDFS, object stores).
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch_id: int, text: str) -> tuple[str, str | None]:
        filesystem, root = open_path(self.folder)
        filesystem.create_dir(root, recursive=True)
        final = posixpath.join(root, f"batch-{batch_id:016d}.ndjson")
        staging = posixpath.join(root, f".batch-{batch_id:016d}.{uuid.uuid4().hex}.tmp")
        with filesystem.open_output_stream(staging) as out:
            out.write(text.encode("utf-8"))
        filesystem.move(staging, final)
        return f"{self.folder}/batch-{batch_id:016d}.ndjson", None


class HttpBulkTransport:
    """Posts each batch to ``<base_url>/<index>[/<type>]/_bulk`` and returns the response body.

    ``opener`` defaults to ``urllib.request.urlopen``; pass another callable
    taking ``(request, timeout)`` to add authentication or a custom client.
    A failed request raises, so the task is retried and the run fails if the
    retries run out; delivery is at-least-once, and the index applies the
    same action with the same id idempotently.
    """

    def __init__(self, base_url: str, index: str, doc_type: str | None = None, timeout: float = 240.0, opener=None):
        path = f"{index}/{doc_type}/_bulk" if doc_type else f"{index}/_bulk"
        self.url = f"{base_url.rstrip('/')}/{path}"
        self.timeout = timeout
        self.opener = opener

    def __call__(self, batch_id: int, text: str) -> tuple[str, str | None]:
        import urllib.request

        request = urllib.request.Request(
            self.url, data=text.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/x-ndjson"},
        )
        open_url = self.opener or urllib.request.urlopen
        with open_url(request, timeout=self.timeout) as response:
            body = response.read().decode("utf-8")
        return self.url, body


def batch_actions(actions: DataFrame, max_items: int, key: str = "doc_id", order_by: tuple[str, ...] = ("doc_id", "action")) -> DataFrame:
    """Assign batch ids of at most ``max_items`` actions, sized from the action count."""
    buckets = bucket_count(actions.count(), max_items)
    return assign_batches(actions, max_items, key, list(order_by), buckets)


def deliver(
    batched: DataFrame, transport: Transport, log_path: str, text: str = "action", tasks: int = 32
) -> DataFrame:
    """Send every batch through ``transport``; write and return the delivery log.

    ``batched`` needs ``batch_id``, ``batch_pos`` and the ``text`` column
    holding each action's lines.  One log row per batch; ``log_path`` must
    not exist yet.  ``tasks`` tasks send at the same time.
    """

    def send(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("batch_pos")
        body = "".join(group[text].tolist())
        batch_id = int(group["batch_id"].iloc[0])
        target, response = transport(batch_id, body)
        return pd.DataFrame(
            {
                "batch_id": [batch_id],
                "target": [target],
                "actions": [len(group)],
                "bytes": [len(body.encode("utf-8"))],
                "response": [response],
            }
        )

    spread = batched.select("batch_id", "batch_pos", text).repartition(tasks, "batch_id")
    log = spread.groupBy("batch_id").applyInPandas(send, DELIVERY_SCHEMA)
    log.write.mode("errorifexists").parquet(log_path)
    spark: SparkSession = batched.sparkSession
    return spark.read.parquet(log_path)
