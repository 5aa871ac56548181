"""Compute counter deltas between polls and apply the growth detection rules.

A delta or sum that overflows 64 bits is null, as is one computed from an invalid counter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import (
    COUNTER_FEEDS,
    INSTALLS,
    INSTALL_PERIODS,
    PAIR_KEYS,
    POLL_KEYS,
    RELEASES,
    SERIES_KEYS,
)
from feedtide.operators.skew import skew_join


def compare_counters(counters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per poll pair and ``metric`` present in either poll.

    Each row has the pair's columns plus ``current``, ``previous``, their signed difference ``delta``
    and ``in_both``, which distinguishes a null reading from a missing one. The previous value always
    comes from ``prev_poll_id``, so a metric missing from one poll is not compared across the gap.

    Each counter is joined to the pairs that reference its poll and both sides are combined in an
    aggregation, so the counters are computed once rather than once per side of a self-join.
    """
    unpivoted_pairs = pairs.select(
        F.struct(*pairs.drop(*SERIES_KEYS).columns).alias("pair"),
        *SERIES_KEYS,
        F.stack(F.lit(2), "poll_id", F.lit(True), "prev_poll_id", F.lit(False)).alias(
            "poll_id", "is_current"
        ),
    )
    # Force a sort-merge join: Spark estimates the counters' size from compressed JSON and could broadcast too much.
    joined = counters.hint("merge").join(unpivoted_pairs, POLL_KEYS)
    joined = joined.select("pair.*", *SERIES_KEYS, "metric", "value", "is_current")
    is_current = F.col("is_current")
    compared = joined.groupBy(*pairs.columns, "metric").agg(
        F.max(F.when(is_current, F.col("value"))).alias("current"),
        F.max(F.when(~is_current, F.col("value"))).alias("previous"),
        (F.count("*") == 2).alias("in_both"),
    )
    return compared.withColumn("delta", F.try_subtract("current", "previous"))


def with_net_delta(deltas: DataFrame) -> DataFrame:
    """Add ``net_delta``, the signed sum of all deltas in each poll pair."""
    net_deltas = deltas.groupBy(*PAIR_KEYS).agg(F.try_sum("delta").alias("net_delta"))
    return skew_join(deltas, net_deltas, PAIR_KEYS)


def passes_net_gate() -> Column:
    """Return a predicate that is true when a file's delta and its repository's net delta are both positive."""
    return F.coalesce((F.col("delta") > 0) & (F.col("net_delta") > 0), F.lit(False))


def max_install_delta() -> Column:
    """Return an aggregate expression for the maximum ``delta`` across install periods, null if any is missing.

    Old installs expire from a rolling total as new ones are added, so each period's delta is a
    lower bound on new installs and the maximum is the tightest bound.
    """
    return F.when(F.count("delta") == len(INSTALL_PERIODS), F.max("delta"))


def compare_installs(counters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each period's ``delta_*`` and the ``largest`` to every pair, null where readings are missing or invalid."""
    period_aggs = [
        F.max(F.when(F.col("metric") == f"installs_{period}", F.col("delta"))).alias(
            f"delta_{period}"
        )
        for period in INSTALL_PERIODS
    ]
    deltas = compare_counters(counters, pairs.select(*PAIR_KEYS))
    pivoted_deltas = deltas.groupBy(*PAIR_KEYS).agg(
        *period_aggs, max_install_delta().alias("largest")
    )
    return pairs.join(pivoted_deltas, PAIR_KEYS, "left")


def detect_counter_growth(
    counters: DataFrame, pairs: DataFrame, net_gate: bool = True
) -> DataFrame:
    """Return the columns of ``pairs`` plus ``subject`` and ``new_count`` for each increase that triggers an alert.

    A formula uses its largest delta and an empty subject. A release file uses its metric name as the
    subject; with ``net_gate``, it is included only if the repository's net download delta is positive.
    """
    deltas = compare_counters(
        counters, pairs.filter(F.col("feed").isin(*COUNTER_FEEDS))
    )
    pair_stats = deltas.groupBy(*PAIR_KEYS).agg(
        F.try_sum("delta").alias("net_delta"), max_install_delta().alias("largest")
    )
    # A formula's three rows share the same aggregates, so deduplicate by keeping the shortest period's row.
    is_formula = (F.col("feed") == INSTALLS) & (
        F.col("metric") == f"installs_{INSTALL_PERIODS[0]}"
    )
    is_eligible_file = (F.col("feed") == RELEASES) & (
        passes_net_gate() if net_gate else F.lit(True)
    )
    candidates = deltas.filter(is_formula | (F.col("delta") > 0))
    growth = skew_join(candidates, pair_stats, PAIR_KEYS).select(
        *pairs.columns,
        F.when(is_formula, "").otherwise(F.col("metric")).alias("subject"),
        F.when(is_formula, F.col("largest"))
        .when(is_eligible_file, F.col("delta"))
        .alias("new_count"),
    )
    return growth.filter(F.col("new_count") > 0)
