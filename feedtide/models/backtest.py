"""Backtesting helpers for training without data leakage.

A model that predicts from a *cutoff* onward needs labelled examples from before it. These are built
at an earlier training cutoff, so that their labels are already known at the prediction cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import micros_between, timestamp_ntz_literal

DEFAULT_CUTOFF = datetime(2025, 3, 10)
HORIZON = timedelta(days=7)


def polled_before(cutoff: datetime) -> Column:
    """Return a predicate that matches polls made before ``cutoff``."""
    return F.col("polled_at") < timestamp_ntz_literal(cutoff)


def get_training_cutoff(polls: DataFrame, cutoff: datetime) -> datetime:
    """Return the time one horizon before ``cutoff``, or the midpoint of the preceding history if that is later."""
    past_polls = polls.filter(polled_before(cutoff))
    (history_micros,) = past_polls.agg(
        micros_between(F.min("polled_at"), timestamp_ntz_literal(cutoff))
    ).first()
    return cutoff - min(HORIZON, timedelta(microseconds=(history_micros or 0) // 2))


def with_feature_vector(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the ``features`` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)


def linear_score(model, feature_cols: Sequence[str]) -> Column:
    """Convert a fitted linear model to a column expression over ``feature_cols``."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(float(model.intercept)))
