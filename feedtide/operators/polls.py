"""Poll ordering. It is always derived from the manifest, because an empty snapshot has no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import SERIES_KEYS
from feedtide.functions.times import day_of, micros_between
from feedtide.operators.running import (
    RunningAggregate,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from feedtide.operators.skew import skew_join

# How an incremental run classifies an incoming poll.
FAILED = "failed"
LATE = "late"
BASELINE = "baseline"
COMPARED = "compared"


def filter_successful_polls(polls: DataFrame) -> DataFrame:
    """Return the polls that fetched a complete snapshot."""
    return polls.filter("ok")


def get_first_polls(polls: DataFrame) -> DataFrame:
    """Return the ``poll_id`` of the first successful poll in each series."""
    return (
        filter_successful_polls(polls)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("poll_id").alias("poll_id"))
    )


def get_latest_polls(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``poll_id`` and ``extra_cols`` of the latest successful poll in each series."""
    latest_values = (F.max_by(name, "poll_id").alias(name) for name in extra_cols)
    return (
        filter_successful_polls(polls)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("poll_id").alias("poll_id"), *latest_values)
    )


def get_startup_polls(polls: DataFrame) -> DataFrame:
    """Return the first successful ``poll_id`` of the latest run that read each series."""
    runs = filter_successful_polls(polls).groupBy(*SERIES_KEYS, "run_id")
    run_bounds = runs.agg(
        F.min("poll_id").alias("first_id"), F.max("poll_id").alias("last_id")
    )
    return run_bounds.groupBy(*SERIES_KEYS).agg(
        F.max_by("first_id", "last_id").alias("poll_id")
    )


def get_daily_last_polls(polls: DataFrame) -> DataFrame:
    """Return the last successful ``poll_id`` and the ``ok_polls`` count per series and ``day``."""
    polls_by_day = filter_successful_polls(polls).groupBy(
        *SERIES_KEYS, day_of("polled_at").alias("day")
    )
    return polls_by_day.agg(
        F.max("poll_id").alias("poll_id"), F.count("*").alias("ok_polls")
    )


def with_prev_poll_id(polls: DataFrame) -> DataFrame:
    """Return successful polls with ``prev_poll_id``, which is null for the first poll in a series."""
    aggregates = {"prev_poll_id": max_before(F.col("poll_id"))}
    return with_running_aggregates(
        filter_successful_polls(polls), SERIES_KEYS, "poll_id", aggregates
    )


def pair_polls(polls: DataFrame) -> DataFrame:
    """Return successful polls that have a previous poll (``prev_poll_id``) to compare against."""
    return with_prev_poll_id(polls).filter(F.isnotnull("prev_poll_id"))


def unpivot_poll_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into one row per poll. A poll that belongs to two pairs appears twice."""
    return pairs.select(
        F.explode(F.array("poll_id", "prev_poll_id")).alias("poll_id"), *SERIES_KEYS
    )


def with_poll_sequence(polls: DataFrame) -> DataFrame:
    """Return successful polls with a zero-based ``seq`` and the previous and next poll ids and timestamps."""
    poll = F.struct("poll_id", "polled_at")
    aggregates = {
        "seq": sum_before(F.lit(1)),
        "previous": max_before(poll),
        "following": min_after(poll),
    }
    return with_running_aggregates(
        filter_successful_polls(polls), SERIES_KEYS, "poll_id", aggregates
    ).select(
        *polls.columns,
        F.zeroifnull("seq").alias("seq"),
        F.col("previous.poll_id").alias("prev_poll_id"),
        F.col("previous.polled_at").alias("prev_polled_at"),
        F.col("following.poll_id").alias("next_poll_id"),
        F.col("following.polled_at").alias("next_polled_at"),
    )


def build_poll_timeline(polls: DataFrame) -> DataFrame:
    """Annotate every poll, including failed ones, relative to the previous successful poll.

    Adds ``prev_poll_id``, ``gap_micros`` and ``restarted`` (all null if there is no such poll);
    ``failures_since``, counted from that poll or the start of the series; and ``late``, true for a
    successful poll that landed after a newer one.
    """
    ok = F.col("ok")
    failures = F.zeroifnull("failures")
    poll = F.struct("poll_id", "polled_at", "run_id", failures.alias("failures"))
    timeline = with_running_aggregates(
        polls,
        SERIES_KEYS,
        "poll_id",
        {"failures": sum_before((~ok).cast("int")), **_newer_poll_aggregates()},
        {"previous": max_before(F.when(ok, poll))},
    )
    return timeline.select(
        *polls.columns,
        F.col("previous.poll_id").alias("prev_poll_id"),
        micros_between(F.col("previous.polled_at"), F.col("polled_at")).alias(
            "gap_micros"
        ),
        (F.col("run_id") != F.col("previous.run_id")).alias("restarted"),
        (failures - F.zeroifnull("previous.failures")).alias("failures_since"),
        (ok & _is_out_of_order()).alias("late"),
    )


def classify_polls(
    batch: DataFrame, cursor: DataFrame, rebaseline: bool = False
) -> DataFrame:
    """Assign each incoming poll a ``verdict`` and, if it will be compared, a ``prev_poll_id``.

    ``cursor`` holds the last accepted ``poll_id`` and ``run_id`` for each series. A successful
    poll is late if the cursor is at or past it, or a newer successful poll landed first. With
    ``rebaseline``, the first poll of every collector run is a baseline and triggers no alerts.
    """
    poll = F.struct("poll_id", "run_id")
    batch_aggregates = {
        "earlier": max_before(F.when(F.col("ok") & ~_is_out_of_order(), poll))
    }
    annotated = with_running_aggregates(
        batch, SERIES_KEYS, "poll_id", _newer_poll_aggregates(), batch_aggregates
    )
    previous = F.greatest("earlier", "stored")
    is_baseline = previous.isNull()
    if rebaseline:
        is_baseline |= previous["run_id"] != F.col("run_id")
    verdict = (
        F.when(~F.col("ok"), FAILED)
        .when(_is_out_of_order() | (F.col("poll_id") <= F.col("stored.poll_id")), LATE)
        .when(is_baseline, BASELINE)
        .otherwise(COMPARED)
    )
    return skew_join(
        annotated,
        cursor.select(*SERIES_KEYS, poll.alias("stored")),
        SERIES_KEYS,
        "left",
    ).select(
        *batch.columns,
        verdict.alias("verdict"),
        F.when(verdict == COMPARED, previous["poll_id"]).alias("prev_poll_id"),
    )


def with_cursor_position(polls: DataFrame, cursor: DataFrame) -> DataFrame:
    """Add ``cursor_poll_id`` and ``is_newer``, true if the poll is past the cursor or there is no cursor."""
    positions = cursor.select(*SERIES_KEYS, F.col("poll_id").alias("cursor_poll_id"))
    is_newer = F.coalesce(F.col("poll_id") > F.col("cursor_poll_id"), F.lit(True))
    return skew_join(polls, positions, SERIES_KEYS, "left").withColumn(
        "is_newer", is_newer
    )


def _newer_poll_aggregates() -> dict[str, RunningAggregate]:
    """Build the aggregate for the earliest ``landed_at`` among newer successful polls."""
    return {"overtaken_at": min_after(F.when(F.col("ok"), F.col("landed_at")))}


def _is_out_of_order() -> Column:
    return F.coalesce(F.col("overtaken_at") < F.col("landed_at"), F.lit(False))
