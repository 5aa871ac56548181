"""Tests that the models outperform naive baselines on held-out data and do not leak future data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from feedtide.models.anomalies import activity_anomaly_scores
from feedtide.models.backtest import DEFAULT_CUTOFF
from feedtide.models.departures import unstar_risk
from feedtide.models.downloads import download_forecast
from feedtide.models.installs import daily_install_estimate
from feedtide.models.recommendations import repo_recommendations
from feedtide.sources.tables import SCHEMAS
from tests.comparison import (
    assert_same_rows,
    connect,
    run_sql_definition,
    collect_sorted_rows,
)
from tests.tables import START, PollHistoryBuilder, write_tables

MODELS = [
    unstar_risk,
    download_forecast,
    repo_recommendations,
    activity_anomaly_scores,
    daily_install_estimate,
]


def area_under_curve(scores, is_positive) -> float:
    num_positives = is_positive.sum()
    u_statistic = (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(scores) - num_positives)


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_non_null_values_on_messy_input_and_no_rows_on_empty_input(
    spark, messy_dir, empty_dir, model
):
    values = [value for row in model(spark, messy_dir).collect() for value in row]
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
    assert model(spark, empty_dir).isEmpty()


@pytest.fixture(scope="module")
def blank_future_dir(spark, sample_dir, tmp_path_factory):
    """Write a copy of the sample tables with all snapshots at or after the cutoff emptied."""
    with connect(sample_dir) as conn:
        rows = {name: conn.table(name).to_arrow_table().to_pylist() for name in SCHEMAS}
    pre_cutoff_poll_ids = {
        poll["poll_id"] for poll in rows["polls"] if poll["polled_at"] < DEFAULT_CUTOFF
    }
    for name in ("login_rows", "release_rows"):
        rows[name] = [
            row for row in rows[name] if row["poll_id"] in pre_cutoff_poll_ids
        ]
    return write_tables(tmp_path_factory.mktemp("blank"), rows)


@pytest.mark.parametrize(
    "model", [unstar_risk, download_forecast, repo_recommendations]
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, blank_future_dir, model
):
    with_future, without_future = (
        model(spark, d).drop("departed", "actual")
        for d in (sample_dir, blank_future_dir)
    )
    assert_same_rows(
        collect_sorted_rows(without_future), collect_sorted_rows(with_future)
    )


def test_unstar_risk_ranks_churned_above_retained_stargazers(spark, large_sample_dir):
    stars = unstar_risk(spark, large_sample_dir)
    assert collect_sorted_rows(
        stars, "scope", "login", "departed"
    ) == run_sql_definition("star_outcomes", large_sample_dir)
    stars = stars.toPandas()
    assert stars.risk.between(0, 1).all()
    assert area_under_curve(stars.risk, stars.departed) > 0.62


def test_download_forecast_outperforms_median_baseline(spark, large_sample_dir):
    forecasts = download_forecast(spark, large_sample_dir)
    assert collect_sorted_rows(forecasts, "scope", "actual") == run_sql_definition(
        "download_outcomes", large_sample_dir
    )
    log_counts = np.log1p(forecasts.drop("scope").toPandas())
    assert (log_counts.forecast >= 0).all()
    assert (
        abs(log_counts.forecast - log_counts.actual).mean()
        < 0.3 * abs(log_counts.actual.median() - log_counts.actual).mean()
    )


def test_download_forecast_discounts_spike_when_trained_on_five_repos(spark, tmp_path):
    history = PollHistoryBuilder()
    for rate in (10, 30, 100, 300, 1000):
        for half_day in range(28):
            total = rate * half_day + 100 * rate * (half_day >= 2)
            polled_at = START + timedelta(hours=12 * half_day)
            history.poll(
                "releases", f"a/{rate}", [{"x.zip": total}], polled_at=polled_at
            )
    # Extrapolating the average rate would predict over eight times the actual value.
    for _, forecast, actual in download_forecast(
        spark, history.write(tmp_path)
    ).collect():
        assert 0.7 * actual < forecast < 1.4 * actual


@pytest.mark.parametrize("tables, factor", [("large_sample_dir", 2), ("messy_dir", 0)])
def test_recommendations_are_complete_and_outperform_popularity_baseline(
    spark, request, tables, factor
):
    data_dir = request.getfixturevalue(tables)
    starred, held_out = defaultdict(set), set()
    for login, scope, is_known in run_sql_definition("known_and_later_stars", data_dir):
        if is_known:
            starred[login].add(scope)
        else:
            held_out.add((login, scope))
    star_counts = Counter(scope for scopes in starred.values() for scope in scopes)
    ranked_scopes = sorted(star_counts, key=lambda scope: (-star_counts[scope], scope))
    baseline = [
        (login, rank, scope)
        for login, user_scopes in sorted(starred.items())
        for rank, scope in enumerate(
            islice((s for s in ranked_scopes if s not in user_scopes), 5), start=1
        )
    ]
    actual = collect_sorted_rows(repo_recommendations(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    valid_pairs = {
        (login, scope)
        for login, _, scope in actual
        if scope in star_counts and scope not in starred[login]
    }
    assert len(valid_pairs) == len(actual)
    assert len(valid_pairs & held_out) >= factor * len(
        {(login, scope) for login, _, scope in baseline} & held_out
    )


def test_burst_is_anomalous_only_relative_to_scope_baseline(spark, tmp_path):
    history = PollHistoryBuilder()
    rng = random.Random(1)
    totals = Counter()
    for day in range(30):
        for scope, base_rate in {
            "quiet/repo": 3,
            "modest/repo": 30,
            "busy/repo": 300,
        }.items():
            totals[scope] += (
                300
                if day == 20
                else rng.randint(base_rate * 2 // 3, base_rate * 4 // 3)
            )
            release = {"x.zip": totals[scope]}
            history.poll(
                "releases", scope, [release], polled_at=START + timedelta(days=day)
            )
    scores = activity_anomaly_scores(spark, history.write(tmp_path))
    assert scores.count() == 3 * 29
    anomalies = collect_sorted_rows(scores.where("surprising"), "scope", "activity")
    assert anomalies == [("modest/repo", 300), ("quiet/repo", 300)]


def test_owner_follower_growth_increases_expected_repo_activity(spark, tmp_path):
    history = PollHistoryBuilder()
    for owner, followers in {"rising": 200, "still": 0}.items():
        history.series("followers", owner, [], [str(n) for n in range(followers)])
        history.series("stargazers", f"{owner}/repo", [], ["ann", "bob"])
        history.series("installs", owner, (1, 1, 1), (5, 5, 5))
    scores = activity_anomaly_scores(spark, history.write(tmp_path))
    expected = {
        (feed, scope): value
        for feed, scope, value in collect_sorted_rows(
            scores, "feed", "scope", "expected"
        )
    }
    assert (
        expected["stargazers", "rising/repo"]
        > 10 * expected["stargazers", "still/repo"]
    )
    assert expected["installs", "rising"] == expected["installs", "still"]


def test_anomaly_scores_detect_star_bursts(spark, sample_dir):
    burst_poll_ids = [
        poll_id for _, poll_id, *_ in run_sql_definition("star_bursts", sample_dir)
    ]
    scores = activity_anomaly_scores(spark, sample_dir).where("activity > 0").toPandas()
    assert 0 < scores.surprising.mean() < 0.1
    stars = scores[scores.feed == "stargazers"]
    assert area_under_curve(stars.score, stars.poll_id.isin(burst_poll_ids)) > 0.9


def test_install_estimates_outperform_lower_bound_and_mean_baselines(spark, tmp_path):
    history = PollHistoryBuilder()
    rng = np.random.default_rng(1)
    ground_truth = {f"tool{rate}": rng.poisson(rate, 440) for rate in (3, 20, 100, 800)}
    ground_truth["young"] = np.concatenate([np.zeros(395, int), rng.poisson(50, 45)])
    for scope, installs in ground_truth.items():
        for day in set(range(40)) - {7}:
            totals = [
                int(installs[401 + day - period : 401 + day].sum())
                for period in (30, 90, 365)
            ]
            history.poll(
                "installs", scope, totals, polled_at=START + timedelta(days=day)
            )
    estimates = daily_install_estimate(spark, history.write(tmp_path)).toPandas()
    assert len(estimates) == 5 * 39 and (estimates.span_days == 2).sum() == 5 * 2
    estimates["truth"] = [
        ground_truth[s][400 + (d - START.date()).days]
        for s, d in zip(estimates.scope, estimates.day)
    ]
    for scope, group in estimates[estimates.span_days == 1].groupby("scope"):
        assert (group.lower_bound <= group.truth).all() and (
            group.lower_bound <= group.estimate
        ).all()
        mae = abs(group.estimate - group.truth).mean()
        if scope == "young":
            assert mae < 0.01
        else:
            assert mae < 0.85 * abs(group.truth.mean() - group.truth).mean()
            assert mae < 0.85 * abs(group.lower_bound - group.truth).mean()
