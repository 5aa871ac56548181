"""Check that approximate jobs match the exact results within their error bounds."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from feedtide.plans.audience.overlap import approx_similar_repos
from feedtide.plans.audience.summaries import approx_audience_reach, approx_new_members
from feedtide.plans.reports.activity import approx_growth_quantiles
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from tests.comparison import run_sql_definition, collect_sorted_rows
from tests.tables import PollHistoryBuilder


@pytest.fixture(params=["messy_dir", "large_sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_weekly_reach(spark, data_dir):
    polled_at = dict(
        collect_sorted_rows(Tables(spark, data_dir)["polls"], "poll_id", "polled_at")
    )
    logins = defaultdict(list)
    for feed, scope, poll_id, login, _ in run_sql_definition(
        "snapshot_members", data_dir
    ):
        if feed not in ("forks", "issues"):
            day = polled_at[poll_id].date()
            logins[scope.split("/")[0], day - timedelta(days=day.weekday())].append(
                login
            )
    estimates = collect_sorted_rows(approx_audience_reach(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(weekly_logins)) for key, weekly_logins in logins.items()
    )
    for owner, week, _, reach in estimates:
        assert reach == pytest.approx(len(set(logins[owner, week])), rel=0.03)


def test_growth_quantiles(spark, data_dir):
    new_counts = defaultdict(list)
    for feed, *_, polled_at, new_count, _, _ in run_sql_definition(
        "all_alerts", data_dir
    ):
        new_counts[feed, polled_at.date()].append(new_count)
    estimates = collect_sorted_rows(approx_growth_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(new_counts)
    for feed, day, count, *quantiles, max_value in estimates:
        values = sorted(new_counts[feed, day])
        assert (count, max_value) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((probability + 0.005) * count)]
            )


def check_new_members(spark, data_dir: str, out_dir: str) -> None:
    exact = set(run_sql_definition("new_logins", data_dir))
    actual = collect_sorted_rows(approx_new_members(spark, data_dir, out_dir))
    assert len(actual) == len(set(actual)) >= 0.99 * len(exact)
    assert set(actual) <= exact
    fingerprints_df = Workspace(spark, out_dir).table("fingerprints").read()
    assert "string" not in fingerprints_df.drop("feed", "scope").schema.simpleString()


def test_new_members_from_fingerprints(spark, data_dir, out_dir):
    check_new_members(spark, data_dir, out_dir)


def test_new_members_from_bucketed_fingerprints(strained, messy_dir, out_dir):
    check_new_members(strained, messy_dir, out_dir)


def check_similar_repos(spark, data_dir: str) -> int:
    exact = {
        (a, b): intersection / union
        for a, b, intersection, union in run_sql_definition(
            "audience_overlaps", data_dir
        )
    }
    rows = collect_sorted_rows(approx_similar_repos(spark, data_dir))
    estimates = {(a, b): similarity for a, b, similarity in rows}
    assert len(estimates) == len(rows)
    assert {pair for pair, similarity in exact.items() if similarity >= 0.6} <= set(
        estimates
    )
    for pair, similarity in estimates.items():
        assert exact[pair] >= 0.25 and similarity == pytest.approx(exact[pair], abs=0.2)
    return len(estimates)


def test_similar_repos(spark, data_dir):
    check_similar_repos(spark, data_dir)


def test_similar_repos_with_audiences_exceeding_sketch_size(spark, tmp_path):
    history = PollHistoryBuilder()
    rng = random.Random(1)
    for size in (5, 50, 500, 5_000, 20_000):
        logins = [f"{size}-{number}" for number in range(size)]
        for fraction in (1, 1, 0.8, 0.6, 0.2):
            scope = f"r/{len(history.rows['polls'])}"
            history.poll("stargazers", scope, rng.sample(logins, int(fraction * size)))
    assert check_similar_repos(spark, history.write(tmp_path)) >= 25
