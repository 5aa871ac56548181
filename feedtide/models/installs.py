"""Estimate daily installs from rolling totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.feeds import INSTALLS, POLL_KEYS
from feedtide.functions.times import day_of
from feedtide.operators.polls import filter_successful_polls
from feedtide.sources.readings import (
    INSTALL_METRICS,
    extract_install_counts,
    read_feed,
    read_polls,
)
from feedtide.sources.tables import Tables

SHORT_PERIOD_DAYS = 30
# Keeps the inverse-variance weight finite when no installs can have expired from a rolling total.
_MIN_VARIANCE = 1e-6


def daily_install_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily installs per formula, using each day's last poll in which all metrics are valid."""
    tables = Tables(spark, data_dir)
    readings = extract_install_counts(read_feed(tables, INSTALLS)).dropna()
    daily_readings = (
        readings.join(
            filter_successful_polls(read_polls(tables, [INSTALLS])), POLL_KEYS
        )
        .groupBy("scope", day_of("polled_at").alias("day"))
        .agg(*(F.max_by(metric, "poll_id").alias(metric) for metric in INSTALL_METRICS))
    )
    return estimate_installs(daily_readings)


def estimate_installs(daily_readings: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each day after the first, given at most one reading per ``scope`` and ``day``.

    A rolling total's delta is new installs minus expired installs, so adding the expected expirations
    to each of the three deltas gives three estimates of new installs. The 30-day average is a fourth.
    They are combined by inverse-variance weighting, assuming Poisson-like counts (variance close to
    the mean). If the totals show that nothing can have expired from a period, its delta is exact and
    dominates the result. Estimates are floored at ``lower_bound``, the largest raw delta.

    When readings are ``span_days`` apart, both values are daily averages over that interval. Window
    partitions hold one row per day.
    """
    day_window = Window.partitionBy("scope").orderBy("day")
    scope_window = Window.partitionBy("scope")
    short_total, medium_total, long_total = (
        F.col(metric) for metric in INSTALL_METRICS
    )
    # Upper bounds on expirations: installs that expire from one period remain in the next longer one,
    # and those that expire from the longest were already outside the medium period.
    expiry_bounds = [
        medium_total - short_total,
        long_total - medium_total,
        F.lag(long_total - medium_total).over(day_window),
    ]
    deltas = daily_readings.select(
        "scope",
        "day",
        F.datediff("day", F.lag("day").over(day_window)).alias("span_days"),
        F.greatest(short_total / SHORT_PERIOD_DAYS, F.lit(0.0)).alias("average"),
        F.array(
            *(F.col(name) - F.lag(name).over(day_window) for name in INSTALL_METRICS)
        ).alias("changes"),
        F.array(*expiry_bounds).alias("reserves"),
    ).filter(F.isnotnull("span_days"))

    span_days = F.col("span_days")
    average = F.col("average")
    estimates, variances = [average], [average]
    for period_index in range(len(INSTALL_METRICS)):
        delta = F.col("changes")[period_index]
        expected_expired = average - F.sum(delta).over(scope_window) / F.sum(
            span_days
        ).over(scope_window)
        max_expired = F.greatest(
            F.col("reserves")[period_index] / span_days, F.lit(0.0)
        )
        expired = F.least(F.greatest(expected_expired, F.lit(0.0)), max_expired)
        estimates.append(delta / span_days + expired)
        variances.append(F.least(F.greatest(expired, average / 2), max_expired))
    weights = [1 / (variance + _MIN_VARIANCE) for variance in variances]
    weighted_mean = sum(
        weight * value for weight, value in zip(weights, estimates)
    ) / sum(weights)
    lower_bound = F.greatest(F.array_max("changes"), F.lit(0)) / span_days
    intervals = deltas.withColumns(
        {"lower_bound": lower_bound, "estimate": F.greatest(weighted_mean, lower_bound)}
    )
    days = F.explode(F.sequence(F.date_sub("day", span_days - 1), "day"))
    return intervals.select(
        "scope", days.alias("day"), "span_days", "lower_bound", "estimate"
    )
