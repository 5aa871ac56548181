"""Reports on collector health and the impact of polling gaps and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import PAIR_KEYS, POLL_KEYS, SERIES_KEYS
from feedtide.functions.times import MICROS_PER_SECOND, micros_between
from feedtide.operators.alerts import count_alerts
from feedtide.operators.frames import fill_nulls_with_zero
from feedtide.operators.polls import (
    unpivot_poll_pairs,
    build_poll_timeline,
    filter_successful_polls,
)
from feedtide.operators.skew import skew_join
from feedtide.operators.watch_list import filter_scope, watched_series
from feedtide.session import checkpoint
from feedtide.sources.readings import build_selective_poll_filter, read_readings
from feedtide.sources.tables import Tables

# A feed is stale after this many of its polling intervals without a successful poll.
STALE_INTERVALS = 2


def watched_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the poll manifest to series watched by a project with a valid configuration."""
    tables = Tables(spark, data_dir)
    polls = tables["polls"]
    return filter_scope(polls, watched_series(tables["projects"])).select(
        *polls.columns
    )


def poll_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each successful poll with the previous one, with the time gap and failure count between them."""
    skipped = F.when(F.isnotnull("prev_poll_id"), F.col("failures_since"))
    return filter_successful_polls(
        build_poll_timeline(Tables(spark, data_dir)["polls"])
    ).select(
        "feed",
        "scope",
        "poll_id",
        "prev_poll_id",
        "gap_micros",
        skipped.alias("skipped"),
        "restarted",
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, longest failure streak, runs, late arrivals and longest gap per series."""
    is_ok = F.col("ok")
    failure_streak = F.when(is_ok, 0).otherwise(F.col("failures_since") + 1)
    return (
        build_poll_timeline(Tables(spark, data_dir)["polls"])
        .groupBy("feed", "scope")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~is_ok).alias("failed"),
            F.max(failure_streak).alias("longest_failure_streak"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if("late").alias("late"),
            F.max(F.when(is_ok, F.col("gap_micros"))).alias("max_gap_micros"),
        )
    )


def stale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watched feeds that are stale or were never read, as of the latest poll across all series."""
    tables = Tables(spark, data_dir)
    polls = tables["polls"]
    last_ok = (
        filter_successful_polls(polls)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("polled_at").alias("last_ok_at"))
    )
    never_read = F.isnull("last_ok_at")
    failures = (
        skew_join(polls.filter(~F.col("ok")), last_ok, SERIES_KEYS, "left")
        .filter(never_read | (F.col("polled_at") > F.col("last_ok_at")))
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("failed_since"))
    )
    health = last_ok.join(failures, SERIES_KEYS, "full")
    age_micros = micros_between(
        F.col("last_ok_at"), polls.select(F.max("polled_at")).scalar()
    )
    # Cast to decimal to avoid overflow, since the interval can be any 64-bit integer.
    max_age_micros = F.col("sleep_seconds").cast("decimal(19,0)") * (
        STALE_INTERVALS * MICROS_PER_SECOND
    )
    watched = skew_join(watched_series(tables["projects"]), health, SERIES_KEYS, "left")
    return watched.filter(never_read | (age_micros > max_age_micros)).select(
        "project_id",
        "feed",
        "scope",
        F.when(never_read, "never_read").otherwise("stale").alias("status"),
        "last_ok_at",
        F.zeroifnull("failed_since").alias("failed_since"),
    )


def missed_by_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that resetting the baseline would suppress at each collector restart."""
    tables = Tables(spark, data_dir)
    restarts = checkpoint(
        build_poll_timeline(filter_successful_polls(tables["polls"]))
        .filter("restarted")
        .select(*PAIR_KEYS, "gap_micros")
    )
    readings = read_readings(
        tables, keep=build_selective_poll_filter(unpivot_poll_pairs(restarts))
    )
    lost_alerts = (
        count_alerts(readings, restarts.drop("gap_micros"))
        .groupBy(*POLL_KEYS)
        .agg(
            F.count("*").alias("lost_alerts"),
            F.try_sum("new_count").alias("lost_count"),
        )
    )
    return fill_nulls_with_zero(
        restarts.join(lost_alerts, POLL_KEYS, "left"), "lost_alerts", "lost_count"
    ).select("feed", "scope", "poll_id", "gap_micros", "lost_alerts", "lost_count")
