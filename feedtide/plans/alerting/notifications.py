"""Queue, deliver and log alerts computed from the stored poll history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.notify import build_log, build_outbox
from feedtide.plans.alerting.monitors import build_historical_alerts
from feedtide.sinks.retries import RetryPolicy, deliver_in_order
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import (
    DELIVERED,
    ERRORED,
    REFUSED,
    TIMEOUT_SECONDS,
    Transport,
    deliver,
    make_dry_run_transport,
)
from feedtide.sources.tables import Tables


def route_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``outbox``, with one Slack or Discord payload per alert and channel that has a URL."""
    return _write_outbox(Tables(spark, data_dir), Workspace(spark, out_dir)).drop(
        "alert_id"
    )


def deliver_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Queue all alerts, send those without a delivery receipt, and count outcomes per outbox row.

    If ``transport`` is omitted, this is a dry run and no requests are sent.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    outbox = _write_outbox(tables, workspace)
    if transport is None:
        # Store dry-run receipts separately so a later run does not treat them as real deliveries.
        transport = make_dry_run_transport()
        workspace = workspace.child("rehearsal")
    receipts = deliver(outbox, tables["routes"], workspace, transport, timeout)
    return receipts.groupBy("feed", "scope", "poll_id", "subject", "channel").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (DELIVERED, REFUSED, ERRORED)
        )
    )


def delivery_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Queue all alerts, deliver them in order per webhook with retries, and return each final outcome.

    If ``transport`` is omitted, this is a dry run with no retry delays, using simulated responses
    from ``webhook_replies``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    outbox = _write_outbox(tables, workspace)
    mock_responses = None
    if transport is None:
        transport = make_dry_run_transport()
        workspace = workspace.child("rehearsal")
        policy = replace(policy, pause_seconds=0)
        mock_responses = tables["webhook_replies"]
    return deliver_in_order(
        outbox, tables["routes"], workspace, transport, policy, mock_responses
    ).select(
        "feed",
        "scope",
        "poll_id",
        "subject",
        "channel",
        "webhook",
        "outcome",
        F.size("tries").alias("attempts"),
        F.try_element_at("tries.http_status", F.lit(-1)).alias("last_status"),
        "gave_up",
    )


def alert_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``alert_log`` with one line per alert, including scopes that have no webhook."""
    tables = Tables(spark, data_dir)
    log_lines = build_log(build_historical_alerts(tables), tables["routes"])
    return Workspace(spark, out_dir).write("alert_log", log_lines).drop("alert_id")


def _write_outbox(tables: Tables, workspace: Workspace) -> DataFrame:
    return workspace.write(
        "outbox", build_outbox(build_historical_alerts(tables), tables["routes"])
    )
