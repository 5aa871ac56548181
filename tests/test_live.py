"""End-to-end test from page ingestion to alert delivery across batches and a restart. All URLs are fake."""

from __future__ import annotations

import json
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.plans.alerting.monitors import all_alerts
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from feedtide.streaming.batches import replay, split_by_time
from feedtide.streaming.live import LiveMonitor
from tests.comparison import collect_sorted_rows
from tests.tables import PollHistoryBuilder
from tests.test_delivery import RecordingTransport
from tests.test_ingestion import make_accounts


def test_live_monitor_processes_two_batches_and_recovers_from_failed_commit(
    spark, tmp_path, out_dir
):
    history = PollHistoryBuilder()
    history.add(
        "projects",
        project_id=1,
        owner="a",
        repo="b",
        formula_name="tool",
        sleep_interval="5",
    )
    history.add(
        "projects", project_id=2, owner="not", repo="valid", sleep_interval="soon"
    )
    history.add("routes", scope="a/b", channel="discord", url="https://good/secret")
    history.poll("stargazers", "a/b", ["ann"])
    history.poll("installs", "tool", (1, 2, 3))
    # First batch.
    history.page("stargazers", "a/b", 11, make_accounts("ann", "bob"))
    history.page("stargazers", "a/b", 13, make_accounts("ann", "bob"), page_count=2)
    history.page("stargazers", "not/valid", 14, make_accounts("ann"))
    history.page("watchers", "a/b", 15, make_accounts("ann", None))
    # Second batch.
    history.page("stargazers", "a/b", 13, make_accounts("cy"), page=2, page_count=2)
    history.page("stargazers", "a/b", 12, make_accounts("late"))
    history.page("installs", "tool", 16, {"analytics": {}})
    history.page("stargazers", "not/valid", 17, make_accounts("bob"))
    tables = Tables(spark, history.write(tmp_path / "in"))
    workspace = Workspace(spark, out_dir)
    batches = split_by_time(tables["raw_pages"], "landed_at", 2)
    recorder = RecordingTransport(tmp_path / "posts")

    def run_monitor(num_batches: int) -> LiveMonitor:
        monitor = LiveMonitor(tables, workspace, transport=recorder.transport)
        replay(batches[:num_batches], workspace, monitor.start)
        return monitor

    run_monitor(1)
    with mock.patch.object(SnapshotState, "commit", side_effect=OSError("cut off")):
        with pytest.raises(StreamingQueryException, match="cut off"):
            run_monitor(2)
    assert collect_sorted_rows(
        run_monitor(2).events(), "poll_id", "event", "value", "delivered"
    ) == [
        (1, "opening", 1, 0),
        *((2, "opening", installs, 0) for installs in (1, 2, 3)),
        (11, "alert", 1, 1),
        (13, "alert", 1, 1),
        (15, "opening", 1, 0),
        (16, "malformed", None, 0),
    ]
    assert [json.loads(payload)["content"] for _, payload, _ in recorder.posts()] == [
        "⭐ 1 new repo stargazer for a/b (bob)\ntotal stargazers : 2",
        "⭐ 1 new repo stargazer for a/b (cy)\ntotal stargazers : 3",
    ]
    expected_by_table = {
        "skipped_polls": [(12, "late")],
        "rejects": [(15, "null_key"), (16, "null_difference")],
    }
    for name, expected in expected_by_table.items():
        assert (
            collect_sorted_rows(workspace.table(name).read(), "poll_id", "reason")
            == expected
        )
    assert collect_sorted_rows(
        workspace.table("invalid_projects").read(), "status"
    ) == [("bad_interval",)]
    assert collect_sorted_rows(
        all_alerts(spark, workspace.path("history")), "poll_id", "new_count"
    ) == [(13, 1)]
