"""Backfill a live monitor's alerts to account for late-arriving polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import ALERT_KEYS, POLL_KEYS, SERIES_KEYS
from feedtide.operators.alerts import detect_alerts
from feedtide.operators.polls import (
    unpivot_poll_pairs,
    build_poll_timeline,
    filter_successful_polls,
)
from feedtide.operators.running import max_before, with_running_aggregates
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import (
    build_selective_poll_filter,
    build_poll_filter,
    read_readings,
)
from feedtide.sources.tables import Tables


def late_poll_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``alerts`` as raised without late polls, then apply and return the corrections.

    Only the poll pairs affected by a late poll are recomputed: its own and its successor's.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    polls = _with_actual_and_live_predecessors(tables["polls"])
    live_pairs = polls.withColumn("prev_poll_id", F.col("live_prev_poll_id"))
    affected_pairs = polls.filter(
        ~F.col("prev_poll_id").eqNullSafe(F.col("live_prev_poll_id"))
    )

    def write_live_alerts() -> DataFrame:
        pairs = live_pairs.filter(F.isnotnull("prev_poll_id"))
        return workspace.write("alerts", detect_alerts(read_readings(tables), pairs))

    def recompute_affected_alerts() -> DataFrame:
        readings = read_readings(
            tables, keep=build_selective_poll_filter(unpivot_poll_pairs(affected_pairs))
        )
        return checkpoint(detect_alerts(readings, affected_pairs))

    live_alerts, recomputed_alerts = run_concurrently(
        spark, write_live_alerts, recompute_affected_alerts
    )
    corrections = workspace.write(
        "corrections",
        diff_alerts(build_poll_filter(affected_pairs)(live_alerts), recomputed_alerts),
    )
    workspace.write("alerts", merge_corrections(live_alerts, corrections))
    return corrections.select(
        "feed",
        "scope",
        "poll_id",
        "subject",
        "action",
        "old_count",
        "new_count",
        "message",
    )


def diff_alerts(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Return changed alerts with their new values and an ``action``: insert, update or delete."""
    old_values = old_alerts.select(
        *ALERT_KEYS,
        F.col("new_count").alias("old_count"),
        F.col("message").alias("old_message"),
    )
    action = (
        F.when(F.isnull("old_message"), "insert")
        .when(F.isnull("message"), "delete")
        .when(F.col("message") != F.col("old_message"), "update")
    )
    changes = new_alerts.join(old_values, ALERT_KEYS, "full").withColumn(
        "action", action
    )
    return changes.filter(F.isnotnull("action")).drop("old_message")


def merge_corrections(alerts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``corrections`` to ``alerts``. The merge is idempotent."""
    upserts = corrections.filter(F.col("action") != "delete").select(*alerts.columns)
    return upserts.unionByName(alerts.join(corrections, ALERT_KEYS, "left_anti"))


def _with_actual_and_live_predecessors(polls: DataFrame) -> DataFrame:
    """Return successful polls with their actual ``prev_poll_id`` and the one a live monitor used."""
    timeline = checkpoint(
        build_poll_timeline(filter_successful_polls(polls)).select(
            *POLL_KEYS, "polled_at", "prev_poll_id", "late"
        )
    )
    is_on_time = ~F.col("late")
    aggregates = {"live_prev_poll_id": max_before(F.when(is_on_time, F.col("poll_id")))}
    pairs = with_running_aggregates(timeline, SERIES_KEYS, "poll_id", aggregates)
    return checkpoint(
        pairs.withColumn(
            "live_prev_poll_id", F.when(is_on_time, F.col("live_prev_poll_id"))
        )
    )
