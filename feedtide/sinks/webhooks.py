"""Deliver the outbox to chat webhooks from the executors.

Each post is attempted once, in no fixed order; see :mod:`feedtide.sinks.retries` for ordering and retries.
A task that fails after posting but before its receipts are stored sends duplicates. Transports and the
send loop are closures, which Spark serializes by value, so executors do not need this package installed.
"""

from __future__ import annotations

import math
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.messages import stable_id
from feedtide.operators.notify import live_routes
from feedtide.sinks.tables import Workspace

# Posts a JSON payload to a URL with a timeout in seconds. Returns the HTTP status or raises.
Transport = Callable[[str, str, float], int]

TIMEOUT_SECONDS = 10.0
POSTS_PER_CHUNK = 5_000_000
DELIVERED = "delivered"
REFUSED = "refused"
ERRORED = "errored"

POST_SCHEMA = "feed string, scope string, poll_id bigint, subject string, channel string, delivery_id string"
_RESPONSE_SCHEMA = f"{POST_SCHEMA}, http_status int, error string"
RECEIPT_SCHEMA = f"{_RESPONSE_SCHEMA}, outcome string"

# HTTP status returned in a dry run, keyed by URL prefix.
DRY_RUN_RESPONSES = {"https://hooks.": 200, "https://gone.": 410}


def make_http_transport() -> Transport:
    """Create a transport that sends HTTP POST requests."""

    def post(url: str, payload: str, timeout: float) -> int:
        if not url.startswith(("https://", "http://")):
            raise ValueError("not an HTTP URL")
        headers = {"Content-Type": "application/json", "User-Agent": "feedtide"}
        request = urllib.request.Request(url, payload.encode(), headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status
        except urllib.error.HTTPError as exc:
            return exc.code

    return post


def make_dry_run_transport(
    responses: Mapping[str, int] = DRY_RUN_RESPONSES,
) -> Transport:
    """Create a stub transport that returns a status by URL prefix, or raises ``ConnectionError``."""

    def post(url: str, payload: str, timeout: float) -> int:
        for prefix, status in responses.items():
            if url.startswith(prefix):
                return status
        raise ConnectionError("unknown host")

    return post


def route_posts(outbox: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one post, with a ``delivery_id``, per outbox row and ``url`` of its channel."""
    return outbox.join(live_routes(routes).distinct(), ["scope", "channel"]).select(
        "feed",
        "scope",
        "poll_id",
        "subject",
        "channel",
        stable_id("alert_id", "channel", "url").alias("delivery_id"),
        "url",
        "payload",
    )


def read_single_attempt_receipts(workspace: Workspace) -> DataFrame:
    """Read the receipts of all posts attempted once, by :func:`deliver` or by streaming micro-batches."""
    receipts, batch_receipts = (
        workspace.table(name, RECEIPT_SCHEMA).read()
        for name in ("receipts", "batch_receipts")
    )
    return receipts.unionByName(batch_receipts)


def deliver_batch(
    outbox: DataFrame,
    routes: DataFrame,
    workspace: Workspace,
    batch_id: int,
    transport: Transport,
) -> None:
    """Deliver a batch's outbox, deduplicating only against its own receipts, and append to ``batch_receipts``."""
    receipts = deliver(
        outbox, routes, workspace.child(f"deliveries/{batch_id}"), transport
    )
    workspace.table("batch_receipts").append(receipts, batch_id)


def deliver(
    outbox: DataFrame,
    routes: DataFrame,
    workspace: Workspace,
    transport: Transport,
    timeout: float = TIMEOUT_SECONDS,
    posts_per_wave: int = POSTS_PER_CHUNK,
) -> DataFrame:
    """Post each outbox row to every URL of its channel that has no receipt for it yet.

    Returns all ``receipts`` in the workspace. Receipts store only a hash of the URL and the exception
    type, since error messages often contain the URL. A large outbox is sent in chunks, with receipts
    written after each, so an interruption causes at most one chunk to be resent.
    """
    receipts = workspace.table("receipts", RECEIPT_SCHEMA)
    completed = workspace.table("journal", "delivery_id string").read()
    posts = route_posts(outbox, routes).join(completed, "delivery_id", "left_anti")
    outcome = (
        F.when(F.isnotnull("error"), ERRORED)
        .when(F.col("http_status").between(200, 299), DELIVERED)
        .otherwise(REFUSED)
    )
    num_partitions = workspace.spark.sparkContext.defaultParallelism
    num_chunks = math.ceil(outbox.count() / posts_per_wave)
    for chunk_id in range(num_chunks):
        chunk = posts.where(F.pmod(F.xxhash64("delivery_id"), num_chunks) == chunk_id)
        pending = chunk.join(
            read_single_attempt_receipts(workspace), "delivery_id", "left_anti"
        )
        # Posting is I/O-bound, so repartition across all task slots regardless of data size.
        partitioned = pending.repartition(
            num_partitions, "delivery_id"
        ).sortWithinPartitions("poll_id")
        responses = partitioned.mapInPandas(
            _make_batch_sender(transport, timeout), _RESPONSE_SCHEMA
        )
        receipts.append(responses.withColumn("outcome", outcome))
    return receipts.read()


def _make_batch_sender(transport: Transport, timeout: float) -> Callable:
    def try_post(url: str, payload: str) -> tuple[int | None, str | None]:
        try:
            return int(transport(url, payload, timeout)), None
        except Exception as exc:
            return None, type(exc).__name__

    def post_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for posts in batches:
            responses = list(map(try_post, posts.pop("url"), posts.pop("payload")))
            yield posts.assign(
                http_status=pd.array(
                    [status for status, _ in responses], dtype="Int32"
                ),
                error=pd.array([error for _, error in responses], dtype="string"),
            )

    return post_batches
