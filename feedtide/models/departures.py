"""Churn prediction for current stargazers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import POLL_KEYS, STARGAZERS
from feedtide.functions.times import days_between, timestamp_ntz_literal
from feedtide.models.backtest import (
    DEFAULT_CUTOFF,
    linear_score,
    polled_before,
    get_training_cutoff,
    with_feature_vector,
)
from feedtide.operators.polls import filter_successful_polls
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint, run_concurrently
from feedtide.sources.readings import read_feed, read_polls
from feedtide.sources.tables import Tables

FEATURES = ("is_gained", "freshness", "log_audience")
# Exponential decay time constant: a new star's freshness falls to 1/e after this many days.
FRESHNESS_DAYS = 3.0


def unstar_risk(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the churn ``risk`` and ``departed`` label for each star that is active at ``cut``.

    The risk comes from a logistic regression whose training features and labels use only polls
    before the cutoff. ``departed`` is the actual outcome after the cutoff, for model evaluation.
    """
    tables = Tables(spark, data_dir)
    polls = filter_successful_polls(read_polls(tables, [STARGAZERS]))
    stargazers = read_feed(tables, STARGAZERS).filter(F.isnotnull("login"))

    def train_model() -> Column:
        history = polls.filter(polled_before(cut))
        return _fit_departure_risk(
            checkpoint(
                build_star_examples(
                    stargazers, history, get_training_cutoff(polls, cut)
                )
            )
        )

    risk, stars = run_concurrently(
        spark, train_model, lambda: build_star_examples(stargazers, polls, cut)
    )
    return stars.select("scope", "login", risk.alias("risk"), "departed")


def build_star_examples(
    stargazers: DataFrame, polls: DataFrame, cut: datetime
) -> DataFrame:
    """Build point-in-time features for stars active at ``cut``, labelled ``departed`` if absent from the last poll."""
    is_before_cutoff = polled_before(cut)
    poll_id = F.col("poll_id")
    boundary_ids = polls.groupBy("scope").agg(
        F.min(F.when(is_before_cutoff, poll_id)).alias("first_id"),
        F.max(F.when(is_before_cutoff, poll_id)).alias("cut_id"),
        F.max(F.when(~is_before_cutoff, poll_id)).alias("final_id"),
    )
    selected_polls = skew_join(polls, boundary_ids.dropna(), ["scope"]).filter(
        is_before_cutoff | (poll_id == F.col("final_id"))
    )
    stars = checkpoint(
        stargazers.join(selected_polls, POLL_KEYS)
        .groupBy("login", "scope")
        .agg(
            F.bool_or(poll_id == F.col("cut_id")).alias("is_held"),
            F.bool_and(poll_id != F.col("first_id")).cast("double").alias("is_gained"),
            F.bool_and(poll_id != F.col("final_id")).alias("departed"),
            F.min("polled_at").alias("since"),
        )
        .filter("is_held")
    )
    log_star_counts = stars.groupBy("scope").agg(
        F.log(F.count("*")).alias("log_audience")
    )
    age_days = days_between(F.col("since"), timestamp_ntz_literal(cut))
    return skew_join(stars, log_star_counts, ["scope"]).withColumn(
        "freshness", F.col("is_gained") * F.exp(-age_days / FRESHNESS_DAYS)
    )


def _fit_departure_risk(examples: DataFrame) -> Column:
    total_count, departed_count = examples.agg(
        F.count("*"), F.count_if("departed")
    ).first()
    if departed_count in (0, total_count):
        return F.lit((departed_count + 1) / (total_count + 2))
    labelled = examples.withColumn("label", F.col("departed").cast("double"))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        with_feature_vector(labelled, FEATURES)
    )
    return 1 / (1 + F.exp(-linear_score(model, FEATURES)))
