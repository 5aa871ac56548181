"""Batch monitors that compare each successful poll in the stored history with the previous one.

"New" means absent from the previous snapshot. Removed members raise no alert, returning members
count as new again, and the first poll of a series only sets its baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    ALL_FEEDS,
    FOLLOWERS,
    FORKS,
    INSTALLS,
    ISSUES,
    MEMBER_FEEDS,
    PAIR_KEYS,
    POLL_KEYS,
    RELEASES,
    ROW_TABLES,
    SERIES_KEYS,
    STARGAZERS,
    WATCHERS,
)
from feedtide.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    detect_alerts,
    snapshot_metrics,
)
from feedtide.operators.frames import union_all, fill_nulls_with_zero
from feedtide.operators.members import summarize_new_members
from feedtide.operators.notify import build_log, build_outbox
from feedtide.operators.polls import (
    get_first_polls,
    get_latest_polls,
    pair_polls,
    filter_successful_polls,
)
from feedtide.operators.rejects import validate_items, find_orphan_rows
from feedtide.operators.skew import skew_join
from feedtide.operators.watch_list import (
    VALID,
    check_settings,
    invalid_projects,
    of_watched_series,
    watched_series,
)
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import (
    RowFilter,
    build_selective_poll_filter,
    read_items,
    read_members,
    read_polls,
    read_readings,
)
from feedtide.sources.tables import Tables

DIGEST_NAMES = 10

_DIGEST_COLUMNS = ["scope", "poll_id", "new_count", "total", "message"]


def stargazer_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each repository's new stargazers, with their names and the new total."""
    return run_feed_monitor(spark, data_dir, STARGAZERS, out_dir).select(
        *_DIGEST_COLUMNS
    )


def watcher_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each repository's new watchers, with their names and the new total."""
    return run_feed_monitor(spark, data_dir, WATCHERS, out_dir).select(*_DIGEST_COLUMNS)


def fork_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each repository's new fork owners, excluding accounts that already had a fork."""
    return run_feed_monitor(spark, data_dir, FORKS, out_dir).select(*_DIGEST_COLUMNS)


def issue_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each repository's new or reopened issues, with reporter names where available."""
    return run_feed_monitor(spark, data_dir, ISSUES, out_dir).select(*_DIGEST_COLUMNS)


def follower_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each owner's new followers, with their names and the new total."""
    return run_feed_monitor(spark, data_dir, FOLLOWERS, out_dir).select(
        *_DIGEST_COLUMNS
    )


def release_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each release asset's new downloads if the repository's total downloads increased."""
    alerts = run_feed_monitor(spark, data_dir, RELEASES, out_dir)
    return alerts.select(
        "scope", "poll_id", F.col("subject").alias("asset_name"), "new_count", "message"
    )


def install_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on each formula's new installs, taken as the largest increase in its three rolling totals."""
    alerts = run_feed_monitor(spark, data_dir, INSTALLS, out_dir)
    return alerts.select("scope", "poll_id", "new_count", "message")


def run_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    out_dir: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one feed's monitor, writing ``alerts``, ``rejects`` and ``state`` to its subdirectory."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir).child(feed)
    polls = read_polls(tables, [feed])

    def write_alerts_and_rejects() -> DataFrame:
        pairs = pair_polls(polls)
        readings, rejects = validate_items(read_items(tables, [feed]), polls, pairs)
        return workspace.write_all(
            {"alerts": detect_alerts(readings, pairs, rules), "rejects": rejects}
        )["alerts"]

    state = SnapshotState(workspace)
    return run_concurrently(
        spark,
        write_alerts_and_rejects,
        lambda: state.replace(tables, get_latest_polls(polls), [feed]),
    )[0]


def all_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Run all seven monitors for every polled scope and write ``alerts`` and ``rejects``.

    Orphan rows are recorded in ``rejects`` as one count per poll, which avoids joining every row to
    the manifest. The same counts are used to identify oversized snapshots.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    polls = tables["polls"]
    pairs = pair_polls(polls)
    row_poll_keys = union_all(tables[name].select(*POLL_KEYS) for name in ROW_TABLES)
    row_counts, (readings, invalid_items) = run_concurrently(
        spark,
        lambda: checkpoint(row_poll_keys.groupBy(*POLL_KEYS).count()),
        lambda: validate_items(read_items(tables, ALL_FEEDS), polls, pairs),
    )
    rejects = invalid_items.unionByName(
        find_orphan_rows(row_counts.withColumnRenamed("count", "n"), polls), True
    )
    alerts, _ = run_concurrently(
        spark,
        lambda: workspace.write(
            "alerts", detect_alerts(readings, pairs, rules, row_counts)
        ),
        lambda: workspace.write("rejects", rejects),
    )
    return alerts


def baseline_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each series' first snapshot as its ``baseline`` and return the baseline metrics."""
    tables = Tables(spark, data_dir)
    baseline = SnapshotState(Workspace(spark, out_dir), "baseline")
    baseline.replace(tables, get_first_polls(read_polls(tables)))
    return snapshot_metrics(baseline.snapshots(), baseline.cursor())


def watch_list_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each project's settings and write them to ``watch_list`` or ``invalid_projects``."""
    settings = check_settings(Tables(spark, data_dir)["projects"])
    is_valid = F.col("status") == VALID
    outputs = Workspace(spark, out_dir).write_all(
        {
            "watch_list": settings.filter(is_valid),
            "invalid_projects": settings.filter(~is_valid),
        }
    )
    return union_all(outputs.values())


def monitor_watch_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Monitor all projects with valid settings and return a run summary per project and feed.

    Writes ``invalid_projects``, ``baseline_report``, ``alerts``, ``alert_log`` and ``outbox``, and
    only then updates ``state``. Each run overwrites the previous run's tables.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    watch_list_filter = of_watched_series(tables["projects"])
    polls = checkpoint(watch_list_filter(filter_successful_polls(tables["polls"])))

    def write_baseline_report() -> None:
        first_polls = checkpoint(get_first_polls(polls))
        baselines = read_readings(tables, keep=build_selective_poll_filter(first_polls))
        workspace.write("baseline_report", snapshot_metrics(baselines, first_polls))

    alerts, *_ = run_concurrently(
        spark,
        lambda: workspace.write(
            "alerts",
            build_historical_alerts(tables, polls, rules, keep=watch_list_filter),
        ),
        lambda: workspace.write(
            "invalid_projects", invalid_projects(tables["projects"])
        ),
        write_baseline_report,
    )
    routes = tables["routes"]
    workspace.write_all(
        {"alert_log": build_log(alerts, routes), "outbox": build_outbox(alerts, routes)}
    )
    SnapshotState(workspace).replace(tables, get_latest_polls(polls))
    return _summarize_run(watched_series(tables["projects"]), polls, alerts)


def capped_digests(
    spark: SparkSession, data_dir: str, max_names: int = DIGEST_NAMES
) -> DataFrame:
    """Return new-member digests with exact counts and at most ``max_names`` names each."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, MEMBER_FEEDS)).select(*PAIR_KEYS)
    digests = summarize_new_members(read_members(tables), pairs, max_names)
    return digests.select("feed", "scope", "poll_id", "new_count", "names", "unnamed")


def build_historical_alerts(
    tables: Tables,
    polls: DataFrame | None = None,
    rules: AlertRules = DEFAULT_RULES,
    keep: RowFilter | None = None,
) -> DataFrame:
    """Compute alerts between consecutive ``polls`` (default: all stored polls) without writing them.

    ``keep`` optionally filters out rows from other series before they are parsed.
    """
    pairs = pair_polls(tables["polls"] if polls is None else polls)
    return detect_alerts(read_readings(tables, keep=keep), pairs, rules)


def _summarize_run(
    project_series: DataFrame, polls: DataFrame, alerts: DataFrame
) -> DataFrame:
    poll_counts = polls.groupBy(*SERIES_KEYS).agg(F.count("*").alias("ok_polls"))
    alert_stats = alerts.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("alerts"),
        F.try_sum("new_count").alias("new_sum"),
        F.max_by("message", F.struct("poll_id", "subject")).alias("last_message"),
    )
    summary = skew_join(
        project_series,
        poll_counts.join(alert_stats, SERIES_KEYS, "left"),
        SERIES_KEYS,
        "left",
    )
    return fill_nulls_with_zero(summary, "ok_polls", "alerts", "new_sum").select(
        "project_id", "feed", "scope", "ok_polls", "alerts", "new_sum", "last_message"
    )
