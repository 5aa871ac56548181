"""Tests for streaming guarantees: results independent of batching, and recovery from any interruption."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedtide.catalog import JOBS
from feedtide.session import run_concurrently
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import make_dry_run_transport
from feedtide.sources.tables import SCHEMAS, Tables
from feedtide.streaming.batches import RunningTotals, replay, split_by_time
from feedtide.streaming.drift import read_drift_status, start_drift_watch
from feedtide.streaming.failures import stream_poll_failures
from feedtide.streaming.monitors import build_alert_monitor
from feedtide.streaming.polls import compute_id_ranges
from tests.comparison import assert_matches_definition, collect_sorted_rows
from tests.tables import START, PollHistoryBuilder


@pytest.mark.parametrize("batches", [1, 5])
def test_batch_sizes_do_not_change_results(spark, messy_dir, batches):
    def check_job(name: str) -> None:
        assert_matches_definition(
            JOBS[name](spark, messy_dir, batches=batches), name, messy_dir
        )

    job_names = [
        "stream_rebaseline",
        "stream_counter_growth",
        "stream_page_assembly",
        "stream_poll_failures",
    ]
    run_concurrently(
        spark, *(partial(check_job, name) for name in [*job_names, "live_monitor"])
    )


def test_drift_watch_handles_listings_in_reverse_order(spark, messy_dir, out_dir):
    tables = Tables(spark, messy_dir)
    workspace = Workspace(spark, out_dir)
    batches = split_by_time(tables["observed_resources"], "listed_at")
    replay(batches[::-1], workspace, partial(start_drift_watch, tables, workspace))
    assert_matches_definition(
        read_drift_status(workspace), "stream_resource_drift", messy_dir
    )


def test_clock_skew_does_not_mark_other_polls_as_late(spark, tmp_path):
    history = PollHistoryBuilder()
    history.poll(
        "forks",
        "fast/clock",
        [],
        polled_at=START + timedelta(days=99),
        delay_hours=-99 * 24,
    )
    history.series("forks", "a/b", *[None] * 12)
    data_dir = history.write(tmp_path)
    failure_rates = stream_poll_failures(spark, data_dir, batches=4)
    assert_matches_definition(failure_rates, "stream_poll_failures", data_dir)


@pytest.fixture
def tables(spark, tmp_path):
    history = PollHistoryBuilder()
    history.series("stargazers", "a/b", ["ann"], ["ann", "bob"], ["bob", "cy"], [])
    # Use a dummy webhook URL.
    history.add("routes", scope="a/b", channel="slack", url="https://hooks.test/1")
    return Tables(spark, history.write(tmp_path))


def test_batch_failing_before_cursor_commit_is_retried_without_duplicates(
    spark, tables, out_dir
):
    workspace = Workspace(spark, out_dir)
    batches = split_by_time(tables["polls"], "landed_at", 2)

    def run_monitor(num_batches: int) -> None:
        monitor = build_alert_monitor(
            tables, workspace, transport=make_dry_run_transport()
        )
        replay(batches[:num_batches], workspace, monitor.start)

    run_monitor(1)
    with mock.patch.object(SnapshotState, "commit", side_effect=OSError("cut off")):
        with pytest.raises(StreamingQueryException, match="cut off"):
            run_monitor(2)
    state = SnapshotState(workspace)
    assert collect_sorted_rows(state.snapshots().members, "poll_id", "member_key") == [
        (2, "ann"),
        (2, "bob"),
    ]

    run_monitor(2)
    for name in ("alerts", "alert_log", "outbox"):
        assert collect_sorted_rows(workspace.table(name).read(), "poll_id") == [
            (2,),
            (3,),
        ]
    assert workspace.table("ledger").read().count() == 4
    receipts = workspace.table("deliveries/1/receipts").read()
    assert collect_sorted_rows(receipts, "poll_id", "outcome") == [(3, "delivered")]
    assert collect_sorted_rows(state.cursor(), "poll_id") == [(4,)]
    assert state.snapshots().members.isEmpty()


def test_running_monitor_reads_rows_appended_after_start(
    spark, tables, tmp_path, out_dir
):
    live_dir = tmp_path / "live"
    source_dir = str(tmp_path / "inbox")
    for name in SCHEMAS:
        tables[name].limit(0).write.parquet(str(live_dir / f"{name}.parquet"))
    tables["polls"].limit(0).write.parquet(source_dir)
    workspace = Workspace(spark, out_dir)
    query = build_alert_monitor(
        Tables(spark, str(live_dir)), workspace, notify=False
    ).start(source_dir, 0.1)
    try:
        for poll_id in (1, 2):
            for name, path in {
                "login_rows": live_dir / "login_rows.parquet",
                "polls": source_dir,
            }.items():
                tables[name].filter(F.col("poll_id") == poll_id).write.mode(
                    "append"
                ).parquet(str(path))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        workspace.table("alerts").read(), "poll_id", "new_count"
    ) == [(2, 1)]


def test_committed_batch_is_skipped_and_unexpected_batch_id_is_rejected(
    spark, tables, out_dir
):
    monitor = build_alert_monitor(tables, Workspace(spark, out_dir), notify=False)
    monitor.handle_batch(tables["polls"], 0)
    committed_versions = monitor.ledger.versions()
    monitor.handle_batch(tables["polls"], 0)
    assert monitor.ledger.versions() == committed_versions
    with pytest.raises(RuntimeError, match="expects batch 1"):
        monitor.handle_batch(tables["polls"], 5)


def test_running_totals_upsert_is_idempotent(spark, out_dir):
    table = Workspace(spark, out_dir).table("totals", "key string, total bigint")
    totals = RunningTotals(table, {"total": F.sum})
    for batch_id, key in [(0, "quiet"), (1, "busy"), (2, "busy"), (2, "busy")]:
        totals.add(spark.sql(f"SELECT '{key}' AS key, 5L AS total"), batch_id)
    assert collect_sorted_rows(totals.read()) == [("busy", 10), ("quiet", 5)]
    assert collect_sorted_rows(table.read(since=2), "key") == [("busy",)]


def test_outlier_poll_id_does_not_widen_batch_scan_ranges(spark):
    polls = spark.range(1_000_000, 1_000_500).union(spark.range(7, 8)).toDF("poll_id")
    count, ranges = compute_id_ranges(polls)
    assert count == sum(high - low + 1 for low, high in ranges) == 501
