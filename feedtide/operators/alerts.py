"""Derive alerts and baseline metrics from readings, for any combination of feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import ALERT_KEYS, INSTALLS, MEMBER_FEEDS, PAIR_KEYS, POLL_KEYS
from feedtide.functions.messages import (
    format_alert_message,
    format_truncated_names,
    stable_id,
)
from feedtide.operators.counters import detect_counter_growth
from feedtide.operators.frames import union_all
from feedtide.operators.members import (
    count_new_members,
    summarize_new_members,
    snapshot_sizes,
)
from feedtide.sources.readings import INSTALL_METRICS, Readings, build_poll_filter

ALERT_SCHEMA = (
    "feed string, scope string, poll_id bigint, subject string, alert_id string, "
    "polled_at timestamp_ntz, new_count bigint, total bigint, message string"
)


@dataclass(frozen=True)
class AlertRules:
    """Settings for alert detection and message formatting.

    ``net_gate``: alert on a file's downloads only if its repository's net download delta is positive.
    ``max_names``: maximum number of new members listed in a message; None lists them all.
    """

    net_gate: bool = True
    max_names: int | None = None


DEFAULT_RULES = AlertRules()


def detect_alerts(
    readings: Readings,
    pairs: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    member_counts: DataFrame | None = None,
) -> DataFrame:
    """Generate alerts by comparing each poll in ``pairs`` with its ``prev_poll_id``.

    ``readings`` must contain the snapshots of both polls. The result follows ``ALERT_SCHEMA``. Pass
    ``member_counts``, a precomputed ``count`` of member rows per poll, to avoid recounting them.
    """
    pairs = pairs.select(*PAIR_KEYS, "polled_at")
    changes = []
    if readings.members is not None:
        summaries = summarize_new_members(
            readings.members, pairs, rules.max_names, member_counts
        )
        if rules.max_names is not None:
            summaries = summaries.withColumn(
                "names", format_truncated_names(F.col("names"), F.col("unnamed"))
            )
        changes.append(
            summaries.withColumns({"subject": F.lit(""), "about": F.col("scope")})
        )
    if readings.counters is not None:
        display_name = F.when(F.col("feed") == INSTALLS, F.col("scope")).otherwise(
            F.col("subject")
        )
        placeholder_cols = {"names": F.lit(""), "total": F.lit(None).cast("bigint")}
        growth = detect_counter_growth(readings.counters, pairs, rules.net_gate)
        changes.append(growth.withColumns({"about": display_name, **placeholder_cols}))
    message = format_alert_message(
        *map(F.col, ["feed", "new_count", "about", "names", "total"])
    )
    return union_all(changes, fill_missing=True).select(
        "feed",
        "scope",
        "poll_id",
        "subject",
        stable_id(*ALERT_KEYS).alias("alert_id"),
        "polled_at",
        "new_count",
        "total",
        message.alias("message"),
    )


def count_alerts(readings: Readings, pairs: DataFrame) -> DataFrame:
    """Return one row per alert, with the columns of ``pairs`` plus ``subject`` and ``new_count``.

    Intended for reports that need no message text: it avoids parsing, shuffling and collecting actors.
    """
    changes = []
    if readings.members is not None:
        changes.append(
            count_new_members(readings.members, pairs).withColumn("subject", F.lit(""))
        )
    if readings.counters is not None:
        changes.append(detect_counter_growth(readings.counters, pairs))
    return union_all(changes)


def counter_metrics(counters: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the counters for ``polls``, including all three install metrics even for an empty install poll."""
    placeholder_rows = polls.filter(F.col("feed") == INSTALLS).select(
        *POLL_KEYS, F.explode(F.lit(INSTALL_METRICS)).alias("metric")
    )
    metrics = build_poll_filter(polls)(counters).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    return metrics.groupBy("feed", "scope", "poll_id", "metric").agg(
        F.max("value").alias("value")
    )


def snapshot_metrics(readings: Readings, polls: DataFrame) -> DataFrame:
    """Return ``metric`` and ``value`` rows for ``polls``: a ``total`` for member feeds, otherwise the counters."""
    member_counts = snapshot_sizes(
        readings.members, polls.filter(F.col("feed").isin(*MEMBER_FEEDS))
    )
    totals = member_counts.select(
        *POLL_KEYS, F.lit("total").alias("metric"), F.col("total").alias("value")
    )
    return counter_metrics(readings.counters, polls).unionByName(totals)
