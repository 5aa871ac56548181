"""Tests for raw page ingestion and the resulting snapshot state updates."""

from __future__ import annotations

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedtide.plans.alerting.monitors import all_alerts
from feedtide.plans.ingestion import pages, snapshots
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.pages import build_poll_manifest
from feedtide.sources.readings import drop_null_keys, read_readings
from feedtide.sources.tables import Tables
from tests.comparison import run_sql_definition, sort_rows, collect_sorted_rows
from tests.tables import PollHistoryBuilder


def make_accounts(*logins: str) -> list[dict]:
    return [{"login": login} for login in logins]


def test_each_feed_is_parsed_into_its_row_table(spark, tmp_path):
    history = PollHistoryBuilder()
    user = {"id": 7, "login": "ann"}
    timestamp = "2025-03-09T02:30:00Z"
    history.page(
        "forks", "a/b", 1, [{"id": 5, "full_name": "ann/b", "owner": user}, None]
    )
    history.page(
        "issues",
        "a/b",
        2,
        [{"id": 6, "title": "T", "user": None, "created_at": timestamp}],
    )
    history.page(
        "releases",
        "a/b",
        3,
        [{"id": 8, "tag_name": "v1", "published_at": timestamp, "assets": []}],
    )
    history.page("installs", "b", 4, {"name": "b", "analytics": {"install": {}}})
    data_dir = history.write(tmp_path)
    expected_ts = datetime(2025, 3, 9, 2, 30)
    assert collect_sorted_rows(pages.scan_forks(spark, data_dir)) == [
        (1, "forks", "a/b", None, None, None),
        (1, "forks", "a/b", 5, "ann/b", '{"id":7,"login":"ann"}'),
    ]
    assert collect_sorted_rows(pages.scan_issues(spark, data_dir)) == [
        (2, "issues", "a/b", 6, None, "T", expected_ts)
    ]
    assert collect_sorted_rows(pages.scan_releases(spark, data_dir)) == [
        (3, "releases", "a/b", 8, "v1", expected_ts, "[]")
    ]
    assert collect_sorted_rows(pages.scan_formula(spark, data_dir)) == [
        (4, "installs", "b", '{"install":{}}')
    ]


def test_ingestion_loads_complete_polls_once_and_quarantines_the_rest(
    spark, tmp_path, out_dir
):
    history = PollHistoryBuilder()
    history.page("stargazers", "a/b", 1, "<html>", http_status=502)
    history.page("stargazers", "a/b", 1, make_accounts("ann"))
    history.page("watchers", "a/b", 2, make_accounts("bob"), page_count=2)
    history.page("followers", "a", 3, [])
    # Intentionally truncated response body.
    history.page("followers", "a", 4, '[{"login":"cy"},')
    data_dir = history.write(tmp_path)
    pages.ingest_raw_pages(spark, data_dir, out_dir)
    manifest = pages.ingest_raw_pages(spark, data_dir, out_dir)
    assert collect_sorted_rows(manifest, "poll_id", "status", "items") == [
        (1, "complete", 1),
        (2, "missing_pages", None),
        (3, "complete", 0),
        (4, "bad_body", None),
    ]
    workspace = Workspace(spark, out_dir)
    assert collect_sorted_rows(
        workspace.table("login_rows").read(), "feed", "login"
    ) == [("stargazers", "ann")]
    quarantine = workspace.table("quarantine").read()
    assert collect_sorted_rows(quarantine, "poll_id", "reason") == [
        (2, "missing_pages"),
        (4, "bad_body"),
    ]


def test_ingested_readings_match_raw_pages(spark, sample_dir, out_dir):
    pages.ingest_raw_pages(spark, sample_dir, out_dir)
    readings = read_readings(Tables(spark, out_dir))
    poll_key = ["feed", "scope", "poll_id"]
    expected_members = sort_rows(
        row[:3] + row[5:] for row in run_sql_definition("scan_member_pages", sample_dir)
    )
    assert (
        collect_sorted_rows(
            drop_null_keys(readings.members), *poll_key, "member_key", "actor"
        )
        == expected_members
    )
    assert collect_sorted_rows(
        readings.counters, *poll_key, "metric", "value"
    ) == run_sql_definition("landed_counters", sample_dir)


def test_rejected_rows_are_stored_unchanged(spark, tmp_path, out_dir):
    history = PollHistoryBuilder()
    poll = {
        "feed": "forks",
        "scope": "a/b",
        "poll_id": history.poll("forks", "a/b", []),
    }
    # Intentionally truncated JSON.
    history.add("fork_rows", **poll, fork_id=9, owner_json='{"login":"an')
    history.add(
        "fork_rows", **poll | {"poll_id": 99}, fork_id=8, owner_json='{"login": "x"}'
    )
    pages.malformed_readings(spark, history.write(tmp_path), out_dir)
    rejects = Workspace(spark, out_dir).table("rejects").read()
    assert collect_sorted_rows(rejects, "fork_id", "owner_json", "reason") == [
        (8, '{"login": "x"}', "no_manifest"),
        (9, '{"login":"an', "null_key"),
    ]


@pytest.fixture
def landing_dir(tmp_path):
    history = PollHistoryBuilder()
    for scope in ("grows/x", "empties/x", "late/x", "partial/x"):
        history.series("stargazers", scope, ["gone", "kept"])
    history.page("stargazers", "grows/x", 11, make_accounts("kept", "new"))
    history.page("stargazers", "grows/x", 12, make_accounts("kept", "new", "newer"))
    history.page("stargazers", "empties/x", 13, [])
    history.page("stargazers", "late/x", 0, make_accounts("stale"))
    history.page("stargazers", "partial/x", 14, make_accounts("half"), page_count=2)
    history.page("stargazers", "unseen/x", 15, make_accounts("first"))
    return history.write(tmp_path)


def test_refresh_replaces_only_scopes_with_newer_polls_and_is_idempotent(
    spark, landing_dir, out_dir
):
    expected = [
        ("grows/x", "kept"),
        ("grows/x", "new"),
        ("grows/x", "newer"),
        ("late/x", "gone"),
        ("late/x", "kept"),
        ("partial/x", "gone"),
        ("partial/x", "kept"),
        ("unseen/x", "first"),
    ]
    for _ in range(2):
        members = snapshots.snapshot_refresh(spark, landing_dir, out_dir)
        assert collect_sorted_rows(members, "scope", "member_key") == expected
    workspace = Workspace(spark, out_dir).child("member_state")
    assert ("empties/x", 13) in collect_sorted_rows(
        SnapshotState(workspace).cursor(), "scope", "poll_id"
    )
    assert workspace.table("state/members").read(since=1).isEmpty()


def test_refresh_includes_polls_stored_since_last_run(spark, tmp_path, out_dir):
    history = PollHistoryBuilder()
    history.poll("releases", "a/b", [{"old.zip": 5}])
    history.page(
        "releases", "a/b", 2, [{"assets": [{"browser_download_url": "landed.zip"}]}]
    )
    state = snapshots.counter_snapshot_refresh(
        spark, history.write(tmp_path / "before"), out_dir
    )
    assert collect_sorted_rows(state, "metric", "value", "refreshed") == [
        ("landed.zip", None, True)
    ]
    history.series("releases", "a/b", [{"landed.zip": None}], [{"new.zip": 1}])
    state = snapshots.counter_snapshot_refresh(
        spark, history.write(tmp_path / "after"), out_dir
    )
    assert collect_sorted_rows(state, "metric", "value", "refreshed") == [
        ("new.zip", 1, False)
    ]


def test_interrupted_cycle_recovers_without_data_loss_or_duplicates(
    spark, landing_dir, out_dir
):
    with mock.patch.object(
        SnapshotState, "commit", side_effect=OSError("cut off")
    ), pytest.raises(OSError):
        snapshots.monitor_cycle(spark, landing_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    assert collect_sorted_rows(workspace.table("alerts").read(), "poll_id") == [
        (11,),
        (12,),
    ]

    assert collect_sorted_rows(
        snapshots.monitor_cycle(spark, landing_dir, out_dir), "poll_id"
    ) == [(11,), (12,)]
    skipped = workspace.table("skipped_polls").read()
    assert collect_sorted_rows(skipped, "poll_id", "reason") == [
        (0, "late"),
        (14, "missing_pages"),
    ]
    assert snapshots.monitor_cycle(spark, landing_dir, out_dir).isEmpty()
    assert collect_sorted_rows(workspace.table("alerts").read(), "poll_id") == [
        (11,),
        (12,),
    ]


def test_new_baseline_overwrites_previous_even_when_empty(spark, tmp_path, out_dir):
    history = PollHistoryBuilder()
    history.series("stargazers", "a/b", ["ann"], ["ann", "bob"])
    baseline = snapshots.snapshot_create(
        spark, history.write(tmp_path / "before"), out_dir
    )
    assert collect_sorted_rows(baseline, "member_key") == [("ann",)]
    restart_poll_id = history.poll("stargazers", "a/b", [], run_id=2)
    assert snapshots.snapshot_create(
        spark, history.write(tmp_path / "after"), out_dir
    ).isEmpty()
    cursor = SnapshotState(Workspace(spark, out_dir), "member_baseline").cursor()
    assert collect_sorted_rows(cursor, "poll_id") == [(restart_poll_id,)]


def test_cycle_diffs_against_polls_stored_since_last_cycle(spark, tmp_path, out_dir):
    history = PollHistoryBuilder()
    history.poll("stargazers", "a/b", ["a"])
    snapshots.monitor_cycle(spark, history.write(tmp_path / "before"), out_dir)
    history.page("stargazers", "a/b", 3, make_accounts("a", "b", "c"))
    with mock.patch.object(
        SnapshotState, "commit", side_effect=OSError("cut off")
    ), pytest.raises(OSError):
        snapshots.monitor_cycle(spark, history.write(tmp_path / "between"), out_dir)
    history.poll("stargazers", "a/b", ["a", "b"])
    snapshots.monitor_cycle(spark, history.write(tmp_path / "after"), out_dir)
    message = "⭐ 1 new repo stargazer for a/b (c)\ntotal stargazers : 3"
    assert collect_sorted_rows(
        Workspace(spark, out_dir).table("alerts").read(), "message"
    ) == [(message,)]


def test_ingestion_accumulates_polls_across_batches(spark, tmp_path, out_dir):
    first_batch = PollHistoryBuilder()
    second_batch = PollHistoryBuilder()
    first_batch.page("stargazers", "a/b", 1, make_accounts("ann"))
    first_batch.page("stargazers", "a/b", 2, make_accounts("ann"), page_count=2)
    first_batch.page("stargazers", "a/b", 3, "<html>")
    second_batch.page("stargazers", "a/b", 2, make_accounts("bob"))
    for batch_id, batch in enumerate([first_batch, first_batch, second_batch]):
        manifest = pages.ingest_raw_pages(
            spark, batch.write(tmp_path / str(batch_id)), out_dir
        )
    assert collect_sorted_rows(manifest, "poll_id", "status") == [
        (1, "complete"),
        (2, "complete"),
        (3, "bad_body"),
    ]
    ingested = Tables(spark, out_dir)
    assert collect_sorted_rows(ingested["login_rows"], "poll_id", "login") == [
        (1, "ann"),
        (2, "bob"),
    ]
    assert collect_sorted_rows(ingested["polls"], "poll_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        Workspace(spark, out_dir).table("quarantine").read(), "poll_id"
    ) == [(3,)]


def test_body_validation_accepts_duplicate_keys_and_rejects_trailing_data(
    spark, tmp_path
):
    history = PollHistoryBuilder()
    # Both response bodies are synthetic test data.
    history.page(
        "stargazers", "a/b", 1, '[{"login":"x","id":1},{"login":"y","id":2,"id":2}]'
    )
    history.page(
        "stargazers", "a/b", 2, '[{"login":"x","id":1}],1,2,3,4,5,6] <html>junk'
    )
    manifest = pages.ingest_raw_pages(spark, history.write(tmp_path))
    assert collect_sorted_rows(manifest, "poll_id", "status", "items") == [
        (1, "complete", 2),
        (2, "bad_body", None),
    ]


def test_body_exceeding_parser_limit_is_marked_too_large(spark, tmp_path):
    history = PollHistoryBuilder()
    history.page("stargazers", "a/b", 1, [])
    oversized_body = F.concat(
        F.lit("["),
        F.repeat(F.lit(f'"{"x" * 1000}",'), F.col("page") * 140_000),
        F.lit("0]"),
    )
    raw_pages = Tables(spark, history.write(tmp_path))["raw_pages"].withColumn(
        "body", oversized_body
    )
    assert collect_sorted_rows(build_poll_manifest(raw_pages), "status") == [
        ("too_large",)
    ]


def test_stored_json_preserves_invalid_counters_and_double_encoded_documents(
    spark, tmp_path
):
    history = PollHistoryBuilder()
    releases = [
        {"id": 1, "assets": [{"download_count": 4.0}]},
        7,
        {"id": 2, "assets": "[]"},
    ]
    history.page("releases", "a/b", 1, releases)
    history.page("installs", "b", 2, {"analytics": {"install": {"30d": {"b": 4.0}}}})
    data_dir = history.write(tmp_path)
    assert collect_sorted_rows(
        pages.scan_releases(spark, data_dir), "release_id", "assets_json"
    ) == [
        (None, None),
        (1, '[{"download_count":4.0}]'),
        (2, '"[]"'),
    ]
    assert collect_sorted_rows(
        pages.scan_formula(spark, data_dir), "analytics_json"
    ) == [('{"install":{"30d":{"b":4.0}}}',)]


def test_counter_overflow_does_not_fail_jobs(spark, tmp_path):
    history = PollHistoryBuilder()
    max_long = 2**63 - 1
    history.series("installs", "wild", (-5, 1, 1), (max_long, 2, 2))
    history.series(
        "releases",
        "wild/x",
        [{"a.zip": -5}],
        [{"a.zip": max_long}],
        [{"a.zip": max_long}, {"a.zip": max_long}],
    )
    history.series("installs", "tame", (1, 1, 1), (2, 2, 2))
    data_dir = history.write(tmp_path)
    assert collect_sorted_rows(all_alerts(spark, data_dir), "scope", "new_count") == [
        ("tame", 1)
    ]
    assert collect_sorted_rows(
        pages.malformed_readings(spark, data_dir), "scope", "reason"
    ) == [("wild", "null_difference")]
