"""Per-feed failure rates over sliding windows of poll time, to detect outages and rate limiting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import MICROS_PER_HOUR, epoch_micros, micros_between
from feedtide.session import temporary_settings
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables, read_stream
from feedtide.streaming.batches import (
    REPLAY_BATCHES,
    RunningTotals,
    replay,
    start_stream,
    split_by_time,
)

WINDOW = "2 hours"
SLIDE = "1 hour"
# Polls that land with a longer delay are too stale to reflect current health and are dropped.
MAX_DELAY_HOURS = 6
# A window is an outage when both its failure count and its failure rate reach these thresholds.
OUTAGE_MIN_FAILED = 3
OUTAGE_MIN_FAILURE_RATE = 0.5

# State is only a few rows per feed and hour, regardless of poll volume, so it needs neither the
# session's shuffle partition count nor no-data micro-batches for state eviction.
_STREAM_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_COUNT_SCHEMA = "feed string, window_start timestamp_ntz, clock_hour timestamp, attempts bigint, failed bigint"


def start_failure_watch(
    workspace: Workspace, inbox: str, interval: float | None = None
) -> StreamingQuery:
    """Start a stream that updates ``failure_counts`` from the polls arriving in ``inbox``.

    Lateness is computed from each poll's own ``polled_at`` and ``landed_at``, so it is independent
    of batch size; the watermark only evicts state. Its event time is capped at the landing time,
    because one collector with clock skew would otherwise make all other polls look late.
    """
    polled_at = F.col("polled_at")
    landed_at = F.col("landed_at")
    counts = (
        read_stream(workspace.spark, "polls", inbox)
        .filter(
            micros_between(polled_at, landed_at) <= MAX_DELAY_HOURS * MICROS_PER_HOUR
        )
        .withColumn("window_start", F.window(polled_at, WINDOW, SLIDE)["start"])
        .withColumn(
            "clock", F.timestamp_micros(epoch_micros(F.least(polled_at, landed_at)))
        )
        .withWatermark("clock", f"{MAX_DELAY_HOURS} hours")
        .groupBy("feed", "window_start", F.window("clock", SLIDE))
        .agg(F.count("*").alias("attempts"), F.count_if(~F.col("ok")).alias("failed"))
        .withColumn("clock_hour", F.col("window.start"))
        .drop("window")
    )
    with temporary_settings(workspace.spark, _STREAM_SETTINGS):
        return start_stream(
            counts, workspace, _get_counts_table(workspace).add, interval
        )


def read_failure_rates(workspace: Workspace) -> DataFrame:
    """Return the current failure rate and an ``outage`` flag for each feed and window."""
    window_counts = (
        _get_counts_table(workspace)
        .read()
        .groupBy("feed", "window_start")
        .agg(F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    )
    failure_rate = F.col("failed") / F.col("attempts")
    is_outage = (F.col("failed") >= OUTAGE_MIN_FAILED) & (
        failure_rate >= OUTAGE_MIN_FAILURE_RATE
    )
    return window_counts.withColumns(
        {"failure_rate": failure_rate, "outage": is_outage}
    )


def stream_poll_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored polls as a stream and return :func:`read_failure_rates`."""
    workspace = Workspace(spark, out_dir)
    micro_batches = split_by_time(
        Tables(spark, data_dir)["polls"], "landed_at", batches
    )
    replay(micro_batches, workspace, partial(start_failure_watch, workspace))
    return read_failure_rates(workspace)


def _get_counts_table(workspace: Workspace) -> RunningTotals:
    """Return the counts table, merged by max since the stream emits cumulative counts that only grow."""
    return RunningTotals(
        workspace.table("failure_counts", _COUNT_SCHEMA),
        {"attempts": F.max, "failed": F.max},
    )
