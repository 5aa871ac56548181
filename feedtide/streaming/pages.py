"""Streaming assembly of pages into polls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.feeds import POLL_KEYS
from feedtide.session import checkpoint
from feedtide.sinks.tables import Table, Workspace
from feedtide.sources.pages import is_valid_page
from feedtide.sources.tables import Tables, read_stream
from feedtide.streaming.batches import (
    REPLAY_BATCHES,
    replay,
    start_stream,
    split_by_time,
)

_PAGE_GROUP_KEY = [*POLL_KEYS, "page_count"]
_PAGE_GROUP_SCHEMA = "feed string, scope string, poll_id bigint, page_count int"
READY_SCHEMA = f"{_PAGE_GROUP_SCHEMA}, ready_at timestamp_ntz, body_bytes bigint"
PENDING_SCHEMA = (
    f"{_PAGE_GROUP_SCHEMA}, page int, copy struct<landed_at:timestamp_ntz,bytes:int>"
)


def start_page_assembly(
    workspace: Workspace, inbox: str, interval: float | None = None
) -> StreamingQuery:
    """Write each poll to ``ready_polls`` exactly once, when a valid copy of every page has landed."""
    pages = read_stream(workspace.spark, "raw_pages", inbox)
    ready = workspace.table("ready_polls", READY_SCHEMA)
    waiting = workspace.table("waiting_pages", PENDING_SCHEMA)
    return start_stream(
        pages, workspace, partial(assemble_batch, ready, waiting), interval
    )


def assemble_batch(
    ready: Table, waiting: Table, batch: DataFrame, batch_id: int
) -> None:
    """Merge a batch's valid pages with the pending ones and emit the polls that are now complete.

    A page may be refetched days later, so no watermark is used. State stays small because
    ``waiting_pages`` stores only page timestamps and sizes, and only for incomplete polls.
    """
    page_metadata = F.struct("landed_at", F.octet_length("body").alias("bytes"))
    pages = checkpoint(
        waiting.read(batch_id - 1)
        .unionByName(
            batch.filter(is_valid_page()).select(
                *_PAGE_GROUP_KEY, "page", page_metadata.alias("copy")
            )
        )
        .groupBy(*_PAGE_GROUP_KEY, "page")
        .agg(F.min("copy").alias("copy"))
    )
    (min_poll_id,) = pages.agg(F.min("poll_id")).first()
    emitted_polls = ready.read(batch_id - 1).filter(F.col("poll_id") >= min_poll_id)
    pending_pages = pages.join(emitted_polls, _PAGE_GROUP_KEY, "left_anti")
    polls = pending_pages.groupBy(*_PAGE_GROUP_KEY).agg(
        F.count("*").alias("pages"),
        F.max("copy.landed_at").alias("ready_at"),
        F.sum("copy.bytes").alias("body_bytes"),
    )
    complete_polls = checkpoint(
        polls.filter(F.col("pages") == F.col("page_count")).drop("pages")
    )
    ready.accumulate(complete_polls, batch_id)
    waiting.write(
        pending_pages.join(complete_polls, _PAGE_GROUP_KEY, "left_anti"), batch_id
    )
    waiting.discard_own(keep={batch_id - 1, batch_id})


def stream_page_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the raw pages and return each complete poll with its completion time and size."""
    workspace = Workspace(spark, out_dir)
    micro_batches = split_by_time(
        Tables(spark, data_dir)["raw_pages"], "landed_at", batches
    )
    replay(micro_batches, workspace, partial(start_page_assembly, workspace))
    return workspace.table("ready_polls", READY_SCHEMA).read()
