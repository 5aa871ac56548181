"""Streaming poll monitors. Results are independent of micro-batch boundaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    COUNTER_FEEDS,
    MEMBER_FEEDS,
    PAIR_KEYS,
    POLL_KEYS,
    SERIES_KEYS,
)
from feedtide.functions.times import timestamp_ntz_literal
from feedtide.operators.alerts import (
    ALERT_SCHEMA,
    DEFAULT_RULES,
    AlertRules,
    snapshot_metrics,
)
from feedtide.operators.counters import detect_counter_growth
from feedtide.operators.frames import fill_nulls_with_zero
from feedtide.operators.members import find_new_rows
from feedtide.operators.polls import BASELINE, COMPARED, FAILED, LATE
from feedtide.operators.watch_list import of_watched_series
from feedtide.sinks.reports import METRIC_SCHEMA, PollBatch, AlertReporter
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import Transport
from feedtide.sources.tables import Tables
from feedtide.streaming.batches import (
    REPLAY_BATCHES,
    RunningTotals,
    replay,
    split_by_time,
)
from feedtide.streaming.polls import PollProcessor

DEFAULT_STOP = datetime(2025, 3, 10)

_ARRIVAL_SCHEMA = (
    "feed string, scope string, poll_id bigint, member_key string, actor string"
)
_GROWTH_SCHEMA = "feed string, scope string, subject string, alerts bigint, growth bigint, last_poll_id bigint"


def build_alert_monitor(
    tables: Tables,
    workspace: Workspace,
    rules: AlertRules = DEFAULT_RULES,
    rebaseline: bool = False,
    notify: bool = True,
    transport: Transport | None = None,
    watch_list: bool = False,
    audit: bool = False,
) -> PollProcessor:
    """Build a processor that runs all seven monitors and reports through an :class:`AlertReporter`.

    With ``watch_list``, only the series of valid projects are monitored. With a ``transport``, each
    batch delivers its outbox before committing state, so no notification is skipped.
    """
    reporter = AlertReporter(tables, workspace, rules, notify, audit, transport)
    watch_filter = of_watched_series(tables["projects"]) if watch_list else None
    return PollProcessor(
        tables, workspace, reporter, rebaseline=rebaseline, watched=watch_filter
    )


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the streaming monitor's alerts with the channel count of each. Late polls are skipped."""
    workspace = Workspace(spark, out_dir)
    _replay_polls(build_alert_monitor(Tables(spark, data_dir), workspace), batches)
    outbox = workspace.table("outbox", "alert_id string").read()
    channel_counts = outbox.groupBy("alert_id").agg(
        F.count("*").cast("int").alias("channels")
    )
    alerts = _read_alerts(workspace).join(channel_counts, "alert_id", "left")
    return fill_nulls_with_zero(alerts, "channels").drop("alert_id", "polled_at")


def stream_new_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the ``new_members`` of each incoming poll relative to the last accepted snapshot."""
    workspace = Workspace(spark, out_dir)
    table = workspace.table("new_members", _ARRIVAL_SCHEMA)

    def append_new_members(batch: PollBatch) -> None:
        table.append(
            find_new_rows(batch.readings.members, batch.pairs.select(*PAIR_KEYS)),
            batch.number,
        )

    _replay_polls(
        PollProcessor(
            Tables(spark, data_dir), workspace, append_new_members, MEMBER_FEEDS
        ),
        batches,
    )
    return table.read()


def stream_counter_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the running ``growth_totals`` of alerted downloads per file and installs per formula."""
    workspace = Workspace(spark, out_dir)
    aggregations = {"alerts": F.sum, "growth": F.try_sum, "last_poll_id": F.max}
    totals = RunningTotals(
        workspace.table("growth_totals", _GROWTH_SCHEMA), aggregations
    )

    def update_totals(batch: PollBatch) -> None:
        growth = detect_counter_growth(
            batch.readings.counters, batch.pairs.select(*PAIR_KEYS)
        ).select(
            *SERIES_KEYS,
            "subject",
            F.lit(1).alias("alerts"),
            F.col("new_count").alias("growth"),
            F.col("poll_id").alias("last_poll_id"),
        )
        totals.add(growth, batch.number)

    _replay_polls(
        PollProcessor(Tables(spark, data_dir), workspace, update_totals, COUNTER_FEEDS),
        batches,
    )
    return totals.read()


def stream_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = DEFAULT_STOP,
    batches_per_run: int = 2,
) -> DataFrame:
    """Stop the monitor at ``stop_at``, resume from its workspace, and summarize polls and alerts per series."""
    tables = Tables(spark, data_dir)
    workspace_dir = Workspace(spark, out_dir).folder
    before_stop = F.col("landed_at") < timestamp_ntz_literal(stop_at)
    micro_batches = []
    for predicate in (before_stop, ~before_stop):
        micro_batches += split_by_time(
            tables["polls"].filter(predicate), "landed_at", batches_per_run
        )
        monitor = build_alert_monitor(
            tables, Workspace(spark, workspace_dir), notify=False
        )
        replay(micro_batches, monitor.workspace, monitor.start)

    status = F.col("verdict")
    poll_counts = (
        monitor.ledger.read()
        .groupBy("feed", "scope")
        .agg(
            F.count_if(status.isin(BASELINE, COMPARED)).alias("accepted"),
            F.count_if(status == LATE).alias("late"),
            F.count_if(status == FAILED).alias("failed"),
        )
    )
    cursor = monitor.state.cursor().select(
        *SERIES_KEYS, F.col("poll_id").alias("cursor_poll_id")
    )
    alert_totals = (
        _read_alerts(monitor.workspace)
        .groupBy("feed", "scope")
        .agg(F.count("*").alias("alerts"), F.try_sum("new_count").alias("new_sum"))
    )
    summary = poll_counts.join(cursor, ["feed", "scope"], "left").join(
        alert_totals, ["feed", "scope"], "left"
    )
    return fill_nulls_with_zero(summary, "alerts", "new_sum")


def stream_rebaseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the alerts raised when each collector run silently takes a new baseline, recorded in the ledger."""
    workspace = Workspace(spark, out_dir)
    monitor = build_alert_monitor(
        Tables(spark, data_dir), workspace, rebaseline=True, notify=False
    )
    _replay_polls(monitor, batches)
    poll_runs = (
        monitor.ledger.read()
        .filter(F.col("verdict") == COMPARED)
        .select(*POLL_KEYS, "run_id")
    )
    return (
        _read_alerts(workspace)
        .join(poll_runs, POLL_KEYS)
        .select("feed", "scope", "poll_id", "subject", "run_id", "new_count", "message")
    )


def stream_bootstrap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return each series' baseline metrics (``opening_figures``), emitted on its first accepted poll."""
    workspace = Workspace(spark, out_dir)
    table = workspace.table("opening_figures", METRIC_SCHEMA)

    def append_baseline_metrics(batch: PollBatch) -> None:
        table.append(snapshot_metrics(batch.readings, batch.baselines), batch.number)

    _replay_polls(
        PollProcessor(Tables(spark, data_dir), workspace, append_baseline_metrics),
        batches,
    )
    return table.read()


def _replay_polls(processor: PollProcessor, batches: int) -> None:
    micro_batches = split_by_time(processor.tables["polls"], "landed_at", batches)
    replay(micro_batches, processor.workspace, processor.start)


def _read_alerts(workspace: Workspace) -> DataFrame:
    return workspace.table("alerts", ALERT_SCHEMA).read()
