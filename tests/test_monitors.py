"""Tests for alert conditions and message text, using poll histories with hand-computed results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from feedtide.operators.alerts import AlertRules
from feedtide.plans.alerting import monitors
from feedtide.plans.alerting.backfill import late_poll_backfill, merge_corrections
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from tests.comparison import collect_sorted_rows
from tests.tables import PollHistoryBuilder

# Maps each scope to (feed, successive snapshots, expected alert messages).
SCENARIOS = {
    "first/poll": ("stargazers", [["a", "b"]], []),
    "one/arrival": (
        "stargazers",
        [["a"], ["a", "b"]],
        ["⭐ 1 new repo stargazer for one/arrival (b)\ntotal stargazers : 2"],
    ),
    "same/total": (
        "watchers",
        [["a", "b"], ["d", "c"]],
        ["👀 2 new repo watchers for same/total (c, d)\ntotal repo watchers : 2"],
    ),
    "returns": (
        "followers",
        [["a", "b"], ["a"], ["a", "b"]],
        ["🙋 1 new org follower for returns (b)\ntotal org followers : 2"],
    ),
    "empty/poll": (
        "forks",
        [["a"], [], ["a"]],
        ["🍴 1 new repo fork for empty/poll (a)\ntotal repo forks : 1"],
    ),
    "failed/poll": ("stargazers", [["a"], None, ["a"]], []),
    "null/key": ("stargazers", [["a"], ["a", None]], []),
    "repeats/and-case": (
        "stargazers",
        [["a"], ["a", "a", "b", "A", "b", None]],
        [
            "⭐ 3 new repo stargazers for repeats/and-case (A, b, b)\ntotal stargazers : 5"
        ],
    ),
    "second/fork": ("forks", [["a"], ["a", "a"]], []),
    "same/reporter": (
        "issues",
        [[(1, "a")], [(1, "z"), (2, "b"), (3, "b")]],
        [
            "📊 2 new repo issues for same/reporter (raised by b, b)\ntotal repo issues : 3"
        ],
    ),
    "no/reporter": (
        "issues",
        [[], [(1, None)]],
        ["📊 1 new repo issue for no/reporter (raised by )\ntotal repo issues : 1"],
    ),
    "shared/name": (
        "releases",
        [[{"v1/x.zip": 5}, {"v2/x.zip": 1}], [{"v1/x.zip": 5}, {"v2/x.zip": "2"}]],
        ["📦 1 new GitHub release download for x.zip"],
    ),
    "net/gate": (
        "releases",
        [[{"x.zip": 10, "y.zip": 9}], [{"x.zip": 13, "y.zip": 4}]],
        [],
    ),
    "new/asset": (
        "releases",
        [[], [{"z.zip": 7}], [{"z.zip": 9}]],
        ["📦 2 new GitHub release downloads for z.zip"],
    ),
    "asset/gap": ("releases", [[{"z.zip": 5}], [], [{"z.zip": 9}]], []),
    "junk/count": (
        "releases",
        [[{"z.zip": 5}], [{"z.zip": "n/a"}], [{"z.zip": 9}]],
        [],
    ),
    "tool@3.11": (
        "installs",
        [(10, 50, 200), (9, 52, 203)],
        ["🍺 3 new homebrew downloads for tool@3.11"],
    ),
    "shrinking": ("installs", [(10, 50, 200), (9, 50, 199)], []),
    "unreadable": ("installs", [(10, 50, 200), (12, None, 203), (13, 60, 204)], []),
}


@pytest.fixture(scope="module")
def story_dir(spark, tmp_path_factory):
    history = PollHistoryBuilder()
    for scope, (feed, snapshots, _) in SCENARIOS.items():
        history.series(feed, scope, *snapshots)
    settings = {"owner": "one", "repo": "arrival", "sleep_interval": "5"}
    history.add("projects", project_id=1, formula_name="tool@3.11", **settings)
    history.add("projects", project_id=2, **settings)
    history.add(
        "projects", project_id=3, owner="same", repo="total", sleep_interval="soon"
    )
    # Fake webhook URL for testing.
    history.add(
        "routes", scope="one/arrival", channel="discord", url="https://hooks.test/1"
    )
    return history.write(tmp_path_factory.mktemp("stories"))


def messages_by_scope(alerts) -> dict[str, list[str]]:
    messages = defaultdict(list)
    for scope, _, message in collect_sorted_rows(alerts, "scope", "poll_id", "message"):
        messages[scope].append(message)
    return messages


@pytest.fixture(scope="module")
def story_messages(spark, story_dir):
    return messages_by_scope(monitors.build_historical_alerts(Tables(spark, story_dir)))


@pytest.mark.parametrize("scope", SCENARIOS)
def test_scenario_produces_expected_messages(story_messages, scope):
    assert story_messages[scope] == SCENARIOS[scope][2]


def test_alert_rules_disable_net_increase_check_and_truncate_name_list(
    spark, story_dir
):
    rules = AlertRules(net_gate=False, max_names=2)
    messages = messages_by_scope(
        monitors.build_historical_alerts(Tables(spark, story_dir), rules=rules)
    )
    assert messages["net/gate"] == ["📦 3 new GitHub release downloads for x.zip"]
    assert messages["repeats/and-case"] == [
        "⭐ 3 new repo stargazers for repeats/and-case (A, b and 1 more)\ntotal stargazers : 5"
    ]
    assert messages["same/total"] == SCENARIOS["same/total"][2]
    assert messages["no/reporter"] == SCENARIOS["no/reporter"][2]


def test_monitor_rejects_invalid_rows_and_stores_state_for_scopes_without_alerts(
    spark, story_dir, out_dir
):
    alerts = monitors.stargazer_alerts(spark, story_dir, out_dir)
    workspace = Workspace(spark, out_dir).child("stargazers")
    assert collect_sorted_rows(
        workspace.table("alerts").read(), *alerts.columns
    ) == collect_sorted_rows(alerts)
    assert collect_sorted_rows(
        workspace.table("rejects").read(), "scope", "reason"
    ) == [
        ("null/key", "null_key"),
        ("repeats/and-case", "null_key"),
    ]
    members = SnapshotState(workspace).snapshots().members
    assert collect_sorted_rows(
        members.filter("scope = 'first/poll'"), "member_key"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(members.filter("scope = 'null/key'"), "member_key") == [
        ("a",)
    ]


def test_all_alerts_records_reject_reasons_and_is_idempotent(spark, story_dir, out_dir):
    first_run_rows = collect_sorted_rows(monitors.all_alerts(spark, story_dir, out_dir))
    monitors.all_alerts(spark, story_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    assert collect_sorted_rows(workspace.table("alerts").read()) == first_run_rows
    assert collect_sorted_rows(
        workspace.table("rejects").read(), "scope", "reason"
    ) == [
        ("junk/count", "bad_asset"),
        ("null/key", "null_key"),
        ("repeats/and-case", "null_key"),
        ("unreadable", "null_difference"),
        ("unreadable", "null_difference"),
    ]


def test_watch_list_covers_only_valid_projects_and_is_idempotent(
    spark, story_dir, out_dir
):
    monitors.monitor_watch_list(spark, story_dir, out_dir)
    summary = monitors.monitor_watch_list(spark, story_dir, out_dir)
    assert collect_sorted_rows(
        summary.filter("alerts > 0"), "project_id", "feed", "new_sum"
    ) == [
        (1, "installs", 3),
        (1, "stargazers", 1),
        (2, "stargazers", 1),
    ]
    workspace = Workspace(spark, out_dir)
    watched_scopes = [("one/arrival",), ("tool@3.11",)]
    assert (
        collect_sorted_rows(workspace.table("alerts").read(), "scope") == watched_scopes
    )
    assert (
        collect_sorted_rows(workspace.table("alert_log").read(), "scope")
        == watched_scopes
    )
    assert (
        collect_sorted_rows(SnapshotState(workspace).cursor(), "scope")
        == watched_scopes
    )
    assert collect_sorted_rows(workspace.table("outbox").read(), "channel") == [
        ("discord",)
    ]
    assert collect_sorted_rows(workspace.table("baseline_report").read(), "value") == [
        (1,),
        (10,),
        (50,),
        (200,),
    ]
    assert collect_sorted_rows(
        workspace.table("invalid_projects").read(), "status"
    ) == [("bad_interval",)]


def test_backfilled_alerts_match_full_recompute(spark, messy_dir, out_dir):
    corrections = late_poll_backfill(spark, messy_dir, out_dir)
    assert {action for (action,) in collect_sorted_rows(corrections, "action")} == {
        "insert",
        "update",
        "delete",
    }
    workspace = Workspace(spark, out_dir)
    alerts = workspace.table("alerts").read()
    expected = collect_sorted_rows(
        monitors.build_historical_alerts(Tables(spark, messy_dir))
    )
    assert collect_sorted_rows(alerts) == expected
    assert (
        collect_sorted_rows(
            merge_corrections(alerts, workspace.table("corrections").read())
        )
        == expected
    )
