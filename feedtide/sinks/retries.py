"""Ordered delivery that retries transient failures and abandons persistently failing webhooks.

Each webhook receives its posts sequentially, so it is handled by a single task that streams them from a
sorted partition. Every completed post is recorded in the ``journal``, so a later run can resume each
webhook where it left off. The send loop is a closure, so executors do not need this package installed.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.operators.frames import empty_frame, fill_nulls_with_zero
from feedtide.operators.skew import skew_join
from feedtide.sinks.tables import Table, Workspace
from feedtide.sinks.webhooks import (
    DELIVERED,
    POSTS_PER_CHUNK,
    POST_SCHEMA,
    REFUSED,
    TIMEOUT_SECONDS,
    Transport,
    route_posts,
    read_single_attempt_receipts,
)
from feedtide.sources.tables import SCHEMAS

EXHAUSTED, ABANDONED = "exhausted", "abandoned"
# HTTP statuses that can be retried, and those that indicate a webhook no longer exists.
RETRYABLE_STATUSES = frozenset([429, *range(500, 600)])
GONE_STATUSES = frozenset([404, 410])

# Per webhook, ``calls`` is the cumulative call count and ``streak`` counts consecutive exhausted posts.
JOURNAL_SCHEMA = (
    f"{POST_SCHEMA}, webhook string, outcome string, tries array<struct<http_status:int,error:string>>, "
    "gave_up boolean, payload string, calls bigint, streak bigint"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits: ``max_attempts`` per post and ``max_exhausted`` consecutive exhausted posts per webhook."""

    max_attempts: int = 5
    max_exhausted: int = 3
    pause_seconds: float = 1.0
    timeout: float = TIMEOUT_SECONDS


def deliver_in_order(
    outbox: DataFrame,
    routes: DataFrame,
    workspace: Workspace,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    replies: DataFrame | None = None,
) -> DataFrame:
    """Process all pending posts in order per webhook and return the full ``journal``.

    Derives ``attempt_receipts``, ``given_up_webhooks`` and ``undelivered_posts`` from the journal. All identify
    a webhook only by its SHA-256 hash. A post already tried by single-attempt delivery is retried only if its
    failure is retryable. For simulations, ``replies`` stubs the responses to specific calls, bypassing the transport.
    """
    spark = workspace.spark
    journal = workspace.table("journal", JOURNAL_SCHEMA)
    url_hash = F.sha2("url", 256)
    posts = route_posts(outbox, routes).withColumn("webhook", url_hash)
    non_retryable = read_single_attempt_receipts(workspace).where(
        ~F.col("http_status").isin(*RETRYABLE_STATUSES)
    )
    if replies is None:
        replies = empty_frame(spark, SCHEMAS["webhook_replies"])
    replies = replies.withColumn("webhook", url_hash).drop("url")

    num_buckets = math.ceil(outbox.count() / POSTS_PER_CHUNK)
    for bucket in range(num_buckets):
        completed = journal.read()
        webhook_states = completed.groupBy("webhook").agg(
            F.max("calls").alias("calls"),
            F.max_by("streak", "calls").alias("streak"),
            F.bool_or("gave_up").alias("is_given_up"),
        )
        completed_ids = completed.select("delivery_id").union(
            non_retryable.select("delivery_id")
        )
        pending = skew_join(
            posts.join(completed_ids, "delivery_id", "left_anti"),
            webhook_states,
            ["webhook"],
            "left",
        )
        queue = (
            fill_nulls_with_zero(pending, "calls", "streak")
            .unionByName(replies, allowMissingColumns=True)
            .where(F.pmod(F.xxhash64("webhook"), num_buckets) == bucket)
            .repartition(spark.sparkContext.defaultParallelism, "webhook")
            .sortWithinPartitions(
                "webhook", F.asc_nulls_first("poll_id"), "subject", "channel"
            )
        )
        journal.append(
            queue.mapInArrow(_make_sender(transport, policy), JOURNAL_SCHEMA)
        )
    _update_derived_tables(journal, workspace)
    return journal.read()


def _update_derived_tables(journal: Table, workspace: Workspace) -> None:
    """Append unprocessed journal versions to each derived table, including any from an interrupted run."""
    last_status = F.try_element_at("tries.http_status", F.lit(-1))
    reason = F.when(F.col("outcome") == EXHAUSTED, "stays_down").otherwise("gone")
    transforms = {
        "attempt_receipts": lambda posts: posts.select(
            "delivery_id", "webhook", F.posexplode("tries")
        ).select(
            "delivery_id", "webhook", (F.col("pos") + 1).alias("attempt"), "col.*"
        ),
        "given_up_webhooks": lambda posts: posts.where("gave_up").select(
            "webhook", reason.alias("reason"), last_status.alias("last_status")
        ),
        "undelivered_posts": lambda posts: posts.where(
            F.col("outcome") != DELIVERED
        ).drop("tries", "gave_up", "calls", "streak"),
    }
    latest_version = journal.next_version() - 1
    for name, transform in transforms.items():
        table = workspace.table(name)
        if table.next_version() <= latest_version:
            table.append(
                transform(journal.read(since=table.next_version())), latest_version
            )


def _make_sender(transport: Transport, policy: RetryPolicy) -> Callable:
    max_attempts, max_exhausted, pause_seconds, timeout = astuple(policy)
    schema = to_arrow_schema(StructType.fromDDL(JOURNAL_SCHEMA))

    def send_once(post: dict, call_no: int, stubs: dict) -> dict:
        if call_no in stubs:
            return {
                "http_status": stubs[call_no],
                "error": None if stubs[call_no] else "NoAnswer",
            }
        try:
            return {
                "http_status": int(transport(post["url"], post["payload"], timeout))
            }
        except Exception as exc:
            return {"http_status": None, "error": type(exc).__name__}

    def send_with_retries(
        post: dict, prior_calls: int, stubs: dict
    ) -> tuple[str, list[dict]]:
        attempts = []
        while len(attempts) < max_attempts:
            if attempts:
                time.sleep(pause_seconds)
            attempts.append(send_once(post, prior_calls + len(attempts) + 1, stubs))
            status = attempts[-1]["http_status"]
            if status is not None and status not in RETRYABLE_STATUSES:
                return DELIVERED if 200 <= status <= 299 else REFUSED, attempts
        return EXHAUSTED, attempts

    def process_post(post: dict, state: dict, stubs: dict) -> dict:
        outcome, attempts = (
            (ABANDONED, [])
            if state["is_given_up"]
            else send_with_retries(post, state["calls"], stubs)
        )
        streak = state["streak"] + 1 if outcome == EXHAUSTED else 0
        gave_up = (
            streak >= max_exhausted
            or outcome == REFUSED
            and attempts[-1]["http_status"] in GONE_STATUSES
        )
        return post | {
            "outcome": outcome,
            "tries": attempts,
            "gave_up": gave_up,
            "payload": None if outcome == DELIVERED else post["payload"],
            "calls": state["calls"] + len(attempts),
            "streak": streak,
            "is_given_up": gave_up or state["is_given_up"],
        }

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        webhook, stubs, last_entry = None, {}, None
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                if row["webhook"] != webhook:
                    webhook = row["webhook"]
                    stubs = {}
                    last_entry = None
                if row["call_no"] is None:
                    last_entry = process_post(row, last_entry or row, stubs)
                    entries.append(last_entry)
                else:
                    stubs[row["call_no"]] = row["http_status"]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return send_partition
