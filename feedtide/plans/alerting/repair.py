"""Exclude truncated polls and correct the false alerts they cause in subsequent polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import MEMBER_FEEDS, PAIR_KEYS, POLL_KEYS, SERIES_KEYS
from feedtide.operators.alerts import detect_alerts
from feedtide.operators.frames import with_column_once, fill_nulls_with_zero
from feedtide.operators.members import count_new_members
from feedtide.operators.packs import pack_snapshots
from feedtide.operators.polls import unpivot_poll_pairs, with_poll_sequence, pair_polls
from feedtide.operators.running import min_after, with_running_aggregates
from feedtide.session import checkpoint
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import (
    build_selective_poll_filter,
    read_members,
    read_polls,
    read_readings,
)
from feedtide.sources.tables import Tables

# A poll is truncated if, of the keys present in both adjacent polls, it is missing at least this
# many and more than half.
MIN_MISSING = 3


def truncated_poll_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return truncated membership polls, whether empty or partial, with the next alert's correction.

    A member present before and after a poll is unlikely to have left in between. Members who leave
    permanently count toward neither ``expected`` nor ``missing``. Writes the ``polls`` manifest with
    truncated polls marked as failed, and the membership ``alerts`` recomputed from it. Each run
    overwrites both.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    polls = checkpoint(
        with_poll_sequence(read_polls(tables, MEMBER_FEEDS)).select(
            *PAIR_KEYS, "next_poll_id"
        )
    )
    truncated = workspace.write(
        "truncated_polls", find_truncated_polls(read_members(tables), polls)
    )

    updated_polls = (
        tables["polls"]
        .join(truncated, POLL_KEYS, "left")
        .withColumn("ok", F.col("ok") & F.isnull("missing"))
    )
    manifest = workspace.write("polls", updated_polls.select(*tables["polls"].columns))
    pairs = pair_polls(manifest.filter(F.col("feed").isin(*MEMBER_FEEDS)))
    alerts = workspace.write(
        "alerts", detect_alerts(read_readings(tables, MEMBER_FEEDS), pairs)
    )

    affected_series_polls = (
        polls.drop("next_poll_id")
        .join(truncated, SERIES_KEYS, "left_semi")
        .join(truncated, POLL_KEYS, "left")
    )
    valid_poll = F.when(F.isnull("missing"), F.struct("poll_id", "prev_poll_id"))
    with_successor = with_running_aggregates(
        checkpoint(affected_series_polls),
        SERIES_KEYS,
        "poll_id",
        {"sequel": min_after(valid_poll)},
    )
    with_successor = checkpoint(with_successor.filter(F.isnotnull("missing")))
    successor_pairs = with_successor.select(*SERIES_KEYS, "sequel.*").distinct()
    original_counts = count_new_members(
        read_members(
            tables,
            keep=build_selective_poll_filter(unpivot_poll_pairs(successor_pairs)),
        ),
        successor_pairs,
    )
    join_keys = ["next_poll_id", *SERIES_KEYS]
    repairs = (
        with_successor.withColumn("next_poll_id", F.col("sequel.poll_id"))
        .join(
            original_counts.select(*POLL_KEYS, "new_count").toDF(
                *join_keys, "alerted_count"
            ),
            join_keys,
            "left",
        )
        .join(
            alerts.select(*POLL_KEYS, "new_count", "message").toDF(
                *join_keys, "corrected_count", "message"
            ),
            join_keys,
            "left",
        )
    )
    return fill_nulls_with_zero(repairs, "alerted_count", "corrected_count").select(
        "feed",
        "scope",
        "poll_id",
        "expected",
        "missing",
        "next_poll_id",
        "alerted_count",
        "corrected_count",
        "message",
    )


def find_truncated_polls(members: DataFrame, polls: DataFrame) -> DataFrame:
    """Return truncated polls with their ``expected`` and ``missing`` key counts.

    ``polls`` must include ``prev_poll_id`` and ``next_poll_id``.
    """
    packed_snapshots = pack_snapshots(members).hint("merge")

    def select_snapshot_keys(poll_id_col: str, keys_col: str) -> DataFrame:
        return packed_snapshots.select(*POLL_KEYS, "bucket", "keys").toDF(
            poll_id_col, *SERIES_KEYS, "bucket", keys_col
        )

    buckets = (
        polls.join(
            select_snapshot_keys("prev_poll_id", "before"),
            ["prev_poll_id", *SERIES_KEYS],
        )
        .join(
            select_snapshot_keys("next_poll_id", "after"),
            ["next_poll_id", *SERIES_KEYS, "bucket"],
        )
        .join(select_snapshot_keys("poll_id", "own"), [*POLL_KEYS, "bucket"], "left")
    )
    counts = (
        with_column_once(buckets, "stayers", F.array_intersect("before", "after"))
        .groupBy(*POLL_KEYS)
        .agg(
            F.sum(F.size("stayers")).alias("expected"),
            F.sum(
                F.size(F.array_except("stayers", F.coalesce("own", F.array())))
            ).alias("missing"),
        )
    )
    return counts.filter(
        (F.col("missing") >= MIN_MISSING) & (2 * F.col("missing") > F.col("expected"))
    )
