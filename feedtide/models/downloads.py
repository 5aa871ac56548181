"""Forecast release downloads per repository."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import POLL_KEYS, RELEASES
from feedtide.functions.times import days_between, timestamp_ntz_literal
from feedtide.models.backtest import (
    DEFAULT_CUTOFF,
    HORIZON,
    polled_before,
    get_training_cutoff,
)
from feedtide.operators.frames import fill_nulls_with_zero
from feedtide.operators.polls import with_poll_sequence
from feedtide.plans.changes.counters import compute_download_deltas
from feedtide.session import checkpoint
from feedtide.sources.readings import read_polls
from feedtide.sources.tables import Tables

FEATURES = ("typical_gap", "recent_gap")
# Exponential decay time constant: a poll's weight in the recent rate falls to 1/e after this many days.
RECENCY_DAYS = 2.0
# Minimise absolute error so that an outlier, such as a counter that resets and recovers, cannot dominate the fit.
# This uses iteratively reweighted least squares (IRLS), with absolute residuals floored at SMALL_RESIDUAL.
FIT_ITERATIONS = 6
SMALL_RESIDUAL = 0.05
# L2 regularization strength, which matters only for small training sets.
RIDGE_PENALTY = 1.0


def download_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each repository's ``forecast`` and ``actual`` downloads for the week starting at ``cut``.

    The forecast extrapolates the repository's mean download rate and applies a ridge regression
    correction. Trained only on polls before the cutoff, the regression learns the global trend and the
    weights of the median and recent rates. It accepts any number of examples; with none, the correction is zero.
    """
    tables = Tables(spark, data_dir)
    gains = (
        compute_download_deltas(tables)
        .filter(F.col("delta") > 0)
        .groupBy(*POLL_KEYS)
        .agg(F.try_sum("delta").alias("gain"))
    )
    polls = with_poll_sequence(read_polls(tables, [RELEASES])).join(
        gains, POLL_KEYS, "left"
    )
    polls = checkpoint(
        fill_nulls_with_zero(polls, "gain").select(
            "scope", "polled_at", "prev_polled_at", "gain"
        )
    )
    train_cutoff = get_training_cutoff(polls, cut)
    correction = _fit_correction(
        build_download_examples(
            polls.filter(polled_before(cut)), train_cutoff, cut - train_cutoff
        )
    )
    forecast = F.expm1(F.greatest(F.col("steady") + correction, F.lit(0.0)))
    return build_download_examples(polls, cut, HORIZON).select(
        "scope", forecast.alias("forecast"), "actual"
    )


def build_download_examples(
    polls: DataFrame, cut: datetime, horizon: timedelta
) -> DataFrame:
    """Build the features and ``actual`` downloads for each scope polled both before and after ``cut``.

    ``steady`` is the log-scale baseline: the mean rate projected over ``horizon``. ``typical_gap`` and
    ``recent_gap`` are the offsets of the median-rate and recent-rate projections from that baseline.
    """
    is_before_cutoff = polled_before(cut)
    gain = F.col("gain")
    gap_days = days_between(F.col("prev_polled_at"), F.col("polled_at"))
    is_observed = is_before_cutoff & (gap_days > 0)
    recency_weight = F.exp(
        days_between(timestamp_ntz_literal(cut), F.col("polled_at")) / RECENCY_DAYS
    )

    def weighted_rate(weight: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(is_observed, weight * gain)),
            F.sum(F.when(is_observed, weight * gap_days)),
        )

    def project_log_downloads(rate: Column) -> Column:
        return F.log1p(F.zeroifnull(rate) * (horizon / timedelta(days=1)))

    baseline = project_log_downloads(weighted_rate(F.lit(1.0)))
    examples = polls.groupBy("scope").agg(
        F.count_if(is_before_cutoff).alias("known_polls"),
        baseline.alias("steady"),
        (
            project_log_downloads(
                F.percentile_approx(F.when(is_observed, gain / gap_days), 0.5)
            )
            - baseline
        ).alias("typical_gap"),
        (project_log_downloads(weighted_rate(recency_weight)) - baseline).alias(
            "recent_gap"
        ),
        F.try_sum(F.when(~is_before_cutoff & polled_before(cut + horizon), gain)).alias(
            "actual"
        ),
    )
    return examples.filter((F.col("known_polls") >= 2) & F.isnotnull("actual"))


def _fit_correction(examples: DataFrame) -> Column:
    """Fit the correction by aggregating the normal equations in Spark and solving the small system on the driver."""
    label = F.log1p("actual") - F.col("steady")
    terms = [F.lit(1.0), *map(F.col, FEATURES)]
    examples = checkpoint(examples)
    correction = F.lit(0.0)
    for _ in range(FIT_ITERATIONS):
        weighted = examples.withColumn(
            "weight", 1 / F.greatest(F.abs(label - correction), F.lit(SMALL_RESIDUAL))
        )
        sums = (
            F.zeroifnull(F.sum(F.col("weight") * a * b))
            for a in terms
            for b in [*terms, label]
        )
        moments = np.reshape(weighted.agg(*sums).first(), (len(terms), -1))
        coefficients = np.linalg.solve(
            moments[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
        )
        correction = sum(
            term * weight for term, weight in zip(terms, coefficients.tolist())
        )
    return correction
