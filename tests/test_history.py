"""Tests for poll history repair and retention."""

from __future__ import annotations

from datetime import timedelta

from feedtide.plans.alerting.monitors import build_historical_alerts
from feedtide.plans.alerting.repair import truncated_poll_repair
from feedtide.plans.ingestion.retention import history_expiry
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.tables import START, PollHistoryBuilder


def test_repair_distinguishes_truncated_polls_from_member_churn(
    spark, tmp_path, out_dir
):
    history = PollHistoryBuilder()
    history.series("watchers", "dips/x", "abcde", "a", None, "abcdef")
    history.series("watchers", "leaves/x", "abcde", "a", "ab")
    history.series("watchers", "half/x", "abcdef", "abc", "abcdef")
    history.series("watchers", "tiny/x", "ab", "", "ab")
    message = "👀 1 new repo watcher for dips/x (f)\ntotal repo watchers : 6"
    repairs_df = truncated_poll_repair(spark, history.write(tmp_path), out_dir)
    assert collect_sorted_rows(repairs_df) == [
        ("watchers", "dips/x", 2, 5, 4, 4, 5, 1, message)
    ]
    assert collect_sorted_rows(
        Workspace(spark, out_dir).table("polls").read().filter("not ok"), "poll_id"
    ) == [(2,), (3,)]


def test_expiry_preserves_recent_alerts_and_is_idempotent(spark, tmp_path, out_dir):
    history = PollHistoryBuilder()
    cutoff = START + timedelta(hours=6)
    history.series("watchers", "quiet/x", "a", "ab")
    history.series("watchers", "busy/x", "a", "ab", None, "abc")
    history.add("login_rows", feed="watchers", scope="unknown/x", poll_id=0, login="a")
    summary_df = history_expiry(spark, history.write(tmp_path), out_dir, cutoff)
    assert collect_sorted_rows(summary_df.drop("feed")) == [
        ("busy/x", 4, 3, 1, 5, 1),
        ("quiet/x", 2, 1, 1, 2, 1),
        ("unknown/x", None, 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(
        build_historical_alerts(Tables(spark, out_dir)), "poll_id", "new_count"
    ) == [(6, 1)]
    assert (
        collect_sorted_rows(
            history_expiry(spark, out_dir, cut=cutoff), "polls_dropped", "rows_dropped"
        )
        == [(0, 0)] * 3
    )
