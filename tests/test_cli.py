"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import signal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.streaming import StreamingQuery

from feedtide.cli import main
from feedtide.plans.alerting.backfill import late_poll_backfill
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.tables import START, PollHistoryBuilder


@pytest.fixture
def history():
    history = PollHistoryBuilder()
    history.series("stargazers", "a/b", [], ["ann", "bob"])
    history.page("stargazers", "a/b", 9, [{"login": "cy"}])
    history.add("projects", project_id=1, owner="a", repo="b", sleep_interval="5")
    # Dummy webhook URL for testing.
    history.add("routes", scope="a/b", channel="slack", url="https://hooks.test/1")
    return history


@pytest.fixture
def run(spark, history, tmp_path, out_dir):
    return lambda *args: main(
        [*args, "--data", history.write(tmp_path / "in"), "--out", out_dir]
    )


@pytest.fixture
def written(spark, out_dir):
    return lambda name, *columns: collect_sorted_rows(
        Workspace(spark, out_dir).table(name).read(), *columns
    )


def test_monitor_then_deliver(run, written):
    assert run("monitor", "--max-names", "1") == 0
    message = "⭐ 2 new repo stargazers for a/b (ann and 1 more)\ntotal stargazers : 2"
    assert ("stargazers", message) in written("run_summary", "feed", "last_message")
    assert run("deliver") == 0
    assert written("rehearsal/receipts", "outcome") == [("delivered",)]


def test_ingest_and_cycle(run, written):
    assert run("ingest") == run("cycle") == 0
    assert written("login_rows", "login") == [("cy",)]
    assert written("alerts", "poll_id", "new_count") == [(9, 1)]
    assert written("outbox", "poll_id") == written("alert_log", "poll_id") == [(9,)]
    assert written("opening_figures", "poll_id", "value") == [(2, 2)]


def test_retracted_alerts_are_not_delivered(
    spark, history, run, written, tmp_path, out_dir
):
    late_poll_id = history.poll(
        "stargazers", "a/b", ["ann", "bob", "cy"], delay_hours=9
    )
    history.poll("stargazers", "a/b", ["ann", "bob", "cy"])
    late_poll_backfill(spark, history.write(tmp_path / "source"), out_dir)
    assert run("deliver", "--retry") == run("deliver") == 0
    assert written("rehearsal/journal", "poll_id") == [(2,), (late_poll_id,)]
    assert written("rehearsal/receipts") == []


def test_live_processes_incoming_pages(spark, history, run, written, tmp_path):
    history.page("followers", "unwatched", 10, [])
    inbox_dir = str(tmp_path / "inbox")
    Tables(spark, history.write(tmp_path / "source"))["raw_pages"].write.parquet(
        inbox_dir
    )
    assert run("live", "--inbox", inbox_dir) == 0
    assert written("rehearsal/batch_receipts", "poll_id", "outcome") == [
        (9, "delivered")
    ]
    assert written("opening_figures", "scope") == [("a/b",), ("unwatched",)]


def test_expire_and_provision_dry_run(history, run, written, out_dir):
    history.add(
        "projects",
        project_id=2,
        subscription_id="s",
        stack_prefix="p",
        new_envs=["dev"],
    )
    assert run("provision", "--dry-run") == 0
    assert not Path(out_dir).exists()
    assert run("expire", "--cut", "2025-04-01") == 0
    assert written("polls", "poll_id") == [(2,)]


def test_stream_processes_backlog_and_stops(spark, history, run, written, tmp_path):
    history.series("stargazers", "not/watched", [], ["ann", None])
    history.poll("watchers", "a/b", [None])
    inbox_dir = str(tmp_path / "inbox")
    Tables(spark, history.write(tmp_path / "source"))["polls"].write.parquet(inbox_dir)
    assert run("stream", "--inbox", inbox_dir, "--watch-list") == 0
    assert written("opening_figures", "scope", "value") == [("a/b", 0)] * 2
    assert written("rejects", "scope", "reason") == [("a/b", "null_key")]
    assert written("outbox", "poll_id", "channel") == [(2, "slack")]


def test_sigint_stops_stream_gracefully(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    original_await = StreamingQuery.awaitTermination

    def await_with_sigint(query, timeout):
        signal.raise_signal(signal.SIGINT)
        return original_await(query, timeout)

    with mock.patch.object(StreamingQuery, "awaitTermination", await_with_sigint):
        assert (
            run("stream", "--inbox", str(tmp_path / "inbox"), "--interval", "0.5") == 0
        )
    assert not spark.streams.active


def test_stack_commands(history, run, written, out_dir):
    resource_group = {
        "resource_type": "resource_group",
        "resource_group": "g",
        "name": "g",
        "parent": "",
    }
    resource_group |= {"subscription_id": "s", "location": "eastus"}
    history.add("desired_resources", **resource_group)
    assert run("test") == 1
    assert run("build", "--dry-run") == 0
    assert written("change_set", "action") == [("created",)]
    assert not Path(out_dir, "inventory").exists()
    assert run("build") == 0
    assert written("inventory", "name") == [("g",)]

    properties = '{"provisioningState":"Succeeded"}'
    history.add(
        "observed_resources", **resource_group, properties=properties, listed_at=START
    )
    assert run("test") == run("teardown") == 0
    assert written("delete_requests", "name") == [("g",)]


def test_run_writes_output_of_named_job(run, written):
    assert run("run", "poll_health") == run("run", "watch_list_load") == 0
    assert written("poll_health/result", "attempts") == [(2,)]
    assert written("watch_list_load/watch_list", "repo_scope") == [("a/b",)]
