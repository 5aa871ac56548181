"""Create, refresh and read stored snapshots, and run the incremental monitor against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import ALL_FEEDS, COUNTER_FEEDS, MEMBER_FEEDS, POLL_KEYS
from feedtide.functions.times import timestamp_ntz_literal
from feedtide.operators.alerts import DEFAULT_RULES, AlertRules, counter_metrics
from feedtide.operators.polls import (
    LATE,
    with_cursor_position,
    unpivot_poll_pairs,
    get_latest_polls,
    get_startup_polls,
    filter_successful_polls,
    with_prev_poll_id,
)
from feedtide.operators.skew import build_bloom_filter
from feedtide.operators.watch_list import of_watched_series
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.reports import PollBatch, AlertReporter
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.pages import (
    get_complete_pages,
    deduplicate_pages,
    build_poll_manifest,
    parse_page_items,
)
from feedtide.sources.readings import (
    Readings,
    RowFilter,
    drop_null_keys,
    build_selective_poll_filter,
    read_members,
    read_polls,
    read_readings,
    to_readings,
)
from feedtide.sources.tables import Tables

DEFAULT_AS_OF = datetime(2025, 3, 10)

_MEMBER_COLUMNS = ["feed", "scope", "poll_id", "member_key", "actor"]


@dataclass(frozen=True)
class StagedPolls:
    """Stored or landed (``is_landed``) ``polls`` newer than the state's cursor, and the landed ``pages``.

    ``readings`` contains the staged snapshots of those polls, along with all others in the state.
    """

    polls: DataFrame
    pages: DataFrame
    readings: Readings


def snapshot_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the startup snapshot of each series' current collector to ``member_baseline``."""
    tables = Tables(spark, data_dir)
    state = SnapshotState(Workspace(spark, out_dir), "member_baseline")
    state.replace(
        tables, get_startup_polls(read_polls(tables, MEMBER_FEEDS)), MEMBER_FEEDS
    )
    return state.snapshots().members.select(*_MEMBER_COLUMNS)


def snapshot_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``member_state`` to the latest complete landed polls and return its members."""
    workspace = Workspace(spark, out_dir).child("member_state")
    state = _refresh_state(Tables(spark, data_dir), workspace, MEMBER_FEEDS)
    return state.snapshots().members.select(*_MEMBER_COLUMNS)


def counter_snapshot_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``counter_state`` to the latest complete landed polls and return its counters.

    ``refreshed`` flags counters that come from a landed poll rather than from the stored history.
    """
    tables = Tables(spark, data_dir)
    state = _refresh_state(
        tables, Workspace(spark, out_dir).child("counter_state"), COUNTER_FEEDS
    )
    stored_polls = filter_successful_polls(read_polls(tables, COUNTER_FEEDS))
    metrics = counter_metrics(state.snapshots().counters, state.cursor()).join(
        stored_polls, POLL_KEYS, "left"
    )
    return metrics.select(
        "feed", "scope", "poll_id", "metric", "value", F.isnull("ok").alias("refreshed")
    )


def landed_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the counters of all complete landed polls to ``landed_counters`` without updating state."""
    pages = checkpoint(
        get_complete_pages(Tables(spark, data_dir)["raw_pages"], COUNTER_FEEDS)
    )
    counters = to_readings(parse_page_items(pages, COUNTER_FEEDS)).counters
    written_counters = Workspace(spark, out_dir).write("landed_counters", counters)
    return written_counters.select("feed", "scope", "poll_id", "metric", "value")


def snapshot_read(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each series' point-in-time members, from the latest poll that landed before ``as_of``."""
    tables = Tables(spark, data_dir)
    latest_polls = get_latest_polls(
        read_polls(tables, MEMBER_FEEDS).filter(
            F.col("landed_at") < timestamp_ntz_literal(as_of)
        )
    )
    members = drop_null_keys(
        read_members(tables, keep=build_selective_poll_filter(checkpoint(latest_polls)))
    )
    return (
        members.groupBy(*POLL_KEYS, "member_key")
        .agg(F.min("actor").alias("actor"), F.count("*").alias("copies"))
        .select(*_MEMBER_COLUMNS, "copies")
    )


def monitor_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
    watch_list: bool = False,
    full_report: bool = False,
) -> DataFrame:
    """Compare newly landed polls with the ``state``, append their ``alerts``, then commit the state.

    Returns only this cycle's alerts, so a rerun over the same pages returns none. A cycle interrupted
    before the commit is reprocessed in full, overwriting any alerts that it had written.

    With ``watch_list``, only the series of valid projects are read. With ``full_report``, the cycle also
    appends to ``alert_log``, ``outbox``, ``opening_figures`` and ``rejects``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    state = SnapshotState(workspace)
    watch_filter = (
        of_watched_series(tables["projects"]) if watch_list else lambda df: df
    )
    staged = stage_landed_polls(tables, workspace, state, watched=watch_filter)

    prev_poll_id = F.coalesce("prev_poll_id", "cursor_poll_id")
    polls = checkpoint(
        with_prev_poll_id(staged.polls).withColumn("prev_poll_id", prev_poll_id)
    )
    should_compare = F.col("is_landed") & F.isnotnull("prev_poll_id")
    readings = staged.readings.filtered(
        build_bloom_filter(unpivot_poll_pairs(polls).select("poll_id"))
    )
    items = parse_page_items(staged.pages, with_json=True)
    batch = PollBatch(
        state.next_version(),
        polls.filter(~should_compare),
        polls.filter(should_compare),
        items,
        readings,
    )
    alerts = AlertReporter(
        tables, workspace, rules, notify=full_report, audit=full_report
    )(batch)
    state.commit(polls)
    return alerts.drop("alert_id", "polled_at")


def stage_landed_polls(
    tables: Tables,
    workspace: Workspace,
    state: SnapshotState,
    feeds: Sequence[str] = ALL_FEEDS,
    watched: RowFilter = lambda df: df,
) -> StagedPolls:
    """Stage the polls that would advance ``state``, so that all downstream steps see the same readings.

    Stages each series' latest stored poll, if it is newer than the state, and the complete landed polls
    newer than both. The other landed polls are written to ``skipped_polls`` with a reason.
    """
    raw_pages = watched(tables["raw_pages"].filter(F.col("feed").isin(*feeds)))
    stored_polls = state.behind(watched(read_polls(tables, feeds)))
    landed_polls = checkpoint(
        with_cursor_position(build_poll_manifest(raw_pages), state.cursor(stored_polls))
    )
    is_accepted = F.col("ok") & F.col("is_newer")
    pages = checkpoint(deduplicate_pages(raw_pages, landed_polls.filter(is_accepted)))

    new_readings = to_readings(parse_page_items(pages, feeds)).union(
        read_readings(tables, feeds, build_selective_poll_filter(stored_polls))
    )
    skip_reason = F.when(F.col("ok"), LATE).otherwise(F.col("status")).alias("reason")
    readings, _ = run_concurrently(
        tables.spark,
        lambda: state.stage(new_readings),
        lambda: workspace.write(
            "skipped_polls",
            landed_polls.filter(~is_accepted).select(*POLL_KEYS, skip_reason),
        ),
    )
    accepted_polls = landed_polls.filter(is_accepted).withColumn(
        "is_landed", F.lit(True)
    )
    stored_polls = stored_polls.withColumns(
        {"ok": F.lit(True), "is_landed": F.lit(False)}
    )
    return StagedPolls(
        accepted_polls.unionByName(stored_polls, allowMissingColumns=True),
        pages,
        readings,
    )


def _refresh_state(
    tables: Tables, workspace: Workspace, feeds: Sequence[str]
) -> SnapshotState:
    """Advance a workspace's state to the latest stored or landed poll of each series."""
    state = SnapshotState(workspace)
    state.commit(stage_landed_polls(tables, workspace, state, feeds).polls)
    return state
