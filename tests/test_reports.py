"""Edge case tests for reports, using poll histories with hand-computed results."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import accumulate

from feedtide.plans.changes.counters import release_adoption
from feedtide.plans.changes.members import departed_members, member_intervals
from feedtide.plans.reports.collectors import poll_health, stale_feeds
from feedtide.plans.reports.stars import engagement_funnel, star_bursts, star_retention
from tests.comparison import collect_sorted_rows
from tests.tables import START, PollHistoryBuilder


def test_burst_requires_enough_history_five_stars_and_four_times_median(
    spark, tmp_path
):
    gains_by_scope = {
        "short/history": [0, 0, 9],
        "too/few": [0, 0, 0, 4],
        "after/silence": [0, 0, 0, 5],
        "exactly/fourfold": [1, 2, 0, 3, 6],
        "just/below": [2, 2, 2, 7],
        "forgets/old-polls": [4, 4, 4, 4, 0, 0, 0, 8],
    }
    history = PollHistoryBuilder()
    for scope, gains in gains_by_scope.items():
        history.series(
            "stargazers",
            scope,
            *(list(map(str, range(n))) for n in accumulate([0, *gains])),
        )
    assert collect_sorted_rows(
        star_bursts(spark, history.write(tmp_path)), "scope", "new_count", "usual"
    ) == [
        ("after/silence", 5, 0.0),
        ("exactly/fourfold", 6, 1.5),
        ("forgets/old-polls", 8, 2.0),
    ]


def test_empty_poll_closes_member_interval_but_failed_poll_does_not(spark, tmp_path):
    history = PollHistoryBuilder()
    history.series("watchers", "a/b", ["ann"], None, ["ann", "ann"], [], ["ann"])
    data_dir = history.write(tmp_path)
    assert collect_sorted_rows(
        member_intervals(spark, data_dir), "from_poll_id", "valid_to", "polls_seen"
    ) == [
        (1, START + timedelta(hours=4), 2),
        (5, None, 1),
    ]
    assert collect_sorted_rows(
        departed_members(spark, data_dir), "poll_id", "member_key"
    ) == [(4, "ann")]


def test_feed_is_stale_only_after_more_than_two_intervals(spark, tmp_path):
    history = PollHistoryBuilder()
    history.poll("forks", "a/b", [])
    history.poll("issues", "a/b", [])
    history.series("forks", "a/b", None, None)
    history.add("projects", project_id=1, owner="a", repo="b", sleep_interval="3600")
    stale = stale_feeds(spark, history.write(tmp_path)).filter(
        "feed IN ('forks', 'issues', 'watchers')"
    )
    assert collect_sorted_rows(stale, "feed", "status", "failed_since") == [
        ("forks", "stale", 2),
        ("watchers", "never_read", 0),
    ]


def test_poll_health_counts_streaks_runs_late_polls_and_gaps(spark, tmp_path):
    history = PollHistoryBuilder()
    history.series("forks", "a/b", None, [], None, None)
    history.poll("forks", "a/b", [], delay_hours=5)
    history.poll("forks", "a/b", [], run_id=2)
    assert collect_sorted_rows(poll_health(spark, history.write(tmp_path))) == [
        ("forks", "a/b", 6, 3, 2, 2, 1, 3 * 3600e6)
    ]


def test_returning_stargazer_counts_as_retained(spark, tmp_path):
    history = PollHistoryBuilder()
    for day, logins in enumerate(
        [["old"], ["old", "ann", "bob"], ["ann"], ["ann", "bob"]]
    ):
        history.poll("stargazers", "a/b", logins, polled_at=START + timedelta(days=day))
    cohort = (START + timedelta(days=1)).date()
    assert collect_sorted_rows(star_retention(spark, history.write(tmp_path))) == [
        (cohort, 1, 2, 1, 0.5),
        (cohort, 2, 2, 2, 1.0),
    ]


def test_funnel_counts_only_steps_completed_in_order(spark, tmp_path):
    history = PollHistoryBuilder()
    history.poll("forks", "a/b", ["forked-first"])
    history.poll(
        "stargazers",
        "a/b",
        ["forked-first", "asked-first", "all-steps", "only-starred"],
    )
    history.poll("issues", "a/b", [(1, "asked-first")])
    history.poll("forks", "a/b", ["asked-first", "all-steps", "never-starred"])
    history.poll(
        "issues", "a/b", [(1, "asked-first"), (2, "all-steps"), (3, "only-starred")]
    )
    assert collect_sorted_rows(engagement_funnel(spark, history.write(tmp_path))) == [
        ("a/b", 4, 2, 1)
    ]


def test_adoption_distinguishes_releases_with_same_asset_name(spark, tmp_path):
    history = PollHistoryBuilder()
    for download_counts in [(100, 0), (110, 20), (5, 30)]:
        poll = {
            "feed": "releases",
            "scope": "a/b",
            "poll_id": history.poll("releases", "a/b", []),
        }
        for release_id, count in enumerate(download_counts, 1):
            assets = json.dumps(
                [
                    {
                        "browser_download_url": f"v{release_id}/x.zip",
                        "download_count": count,
                    }
                ]
            )
            history.add(
                "release_rows",
                **poll,
                release_id=release_id,
                tag_name=f"v{release_id}",
                assets_json=assets,
            )
    adoption = release_adoption(spark, history.write(tmp_path))
    assert collect_sorted_rows(adoption, "tag_name", "gained", "share") == [
        ("v1", 10, 0.25),
        ("v2", 30, 0.75),
    ]
