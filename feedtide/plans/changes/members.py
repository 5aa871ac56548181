"""Added members, removed members and membership history for the five membership feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    FORKS,
    ISSUES,
    LOGIN_FEEDS,
    MEMBER_FEEDS,
    PAIR_KEYS,
    POLL_KEYS,
    SERIES_KEYS,
)
from feedtide.operators.frames import fill_nulls_with_zero
from feedtide.operators.members import (
    find_new_members,
    find_new_keys,
    find_new_rows,
    count_changes,
    count_members,
    summarize_new_members,
)
from feedtide.operators.packs import find_oversized_polls
from feedtide.operators.polls import (
    with_poll_sequence,
    pair_polls,
    filter_successful_polls,
    with_prev_poll_id,
)
from feedtide.operators.running import max_before, with_running_aggregates
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import (
    drop_null_keys,
    build_poll_filter,
    read_items,
    read_members,
    read_polls,
)
from feedtide.sources.tables import Tables


def snapshot_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every snapshot across the five membership feeds."""
    tables = Tables(spark, data_dir)
    members = read_members(
        tables,
        keep=build_poll_filter(
            filter_successful_polls(read_polls(tables, MEMBER_FEEDS))
        ),
    )
    return drop_null_keys(members).select(
        "feed", "scope", "poll_id", "member_key", "actor"
    )


def new_members(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = MEMBER_FEEDS
) -> DataFrame:
    """Return the snapshot rows whose key is not in the previous snapshot, including duplicates."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, feeds))
    new_rows = find_new_rows(read_members(tables, feeds), pairs)
    return new_rows.select(
        "feed", "scope", "poll_id", "prev_poll_id", "member_key", "actor"
    )


def new_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new stargazers, watchers and followers."""
    logins = new_members(spark, data_dir, LOGIN_FEEDS)
    return logins.select("feed", "scope", "poll_id", F.col("actor").alias("login"))


def new_fork_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fork owners who had no fork in the previous poll."""
    owners = new_members(spark, data_dir, [FORKS])
    return owners.select("scope", "poll_id", F.col("actor").alias("login"))


def new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and reopened issues, with their reporter where known."""
    return new_members(spark, data_dir, [ISSUES]).select(
        "scope",
        "poll_id",
        F.col("member_key").cast("bigint").alias("issue_id"),
        F.col("actor").alias("reporter"),
    )


def new_member_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new-member count, total and names of each membership alert, for custom messages."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, MEMBER_FEEDS)).select(*PAIR_KEYS)
    digests = summarize_new_members(read_members(tables), pairs)
    return digests.select("feed", "scope", "poll_id", "new_count", "total", "names")


def departed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys removed since the previous poll. Removals do not trigger alerts."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, MEMBER_FEEDS))
    reversed_pairs = pairs.select("prev_poll_id", *SERIES_KEYS, "poll_id").toDF(
        *PAIR_KEYS
    )
    return find_new_keys(read_members(tables), reversed_pairs).select(
        "feed", "scope", F.col("prev_poll_id").alias("poll_id"), "member_key"
    )


def member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count and row count delta per snapshot, including empty ones."""
    tables = Tables(spark, data_dir)
    polls = with_prev_poll_id(read_polls(tables, MEMBER_FEEDS))
    counts = checkpoint(count_members(read_members(tables)))
    totals = _with_previous_value(
        polls.join(counts, POLL_KEYS, "left"), counts, "total"
    )
    total_change = F.when(
        F.isnotnull("prev_poll_id"), F.col("total") - F.col("previous")
    )
    return fill_nulls_with_zero(totals, "total", "distinct_keys").select(
        "feed",
        "scope",
        "poll_id",
        "total",
        "distinct_keys",
        total_change.alias("total_change"),
    )


def member_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and retained keys per poll. Alerts report only additions."""
    tables = Tables(spark, data_dir)
    polls = with_prev_poll_id(read_polls(tables, MEMBER_FEEDS)).select(*PAIR_KEYS)
    changes = count_changes(read_members(tables), polls)
    counts = checkpoint(changes.select(*POLL_KEYS, "distinct_keys", "new_keys"))
    pairs = polls.filter(F.isnotnull("prev_poll_id")).join(counts, POLL_KEYS, "left")
    pairs = fill_nulls_with_zero(pairs, "distinct_keys", "new_keys")
    paired_counts = _with_previous_value(pairs, counts, "distinct_keys")
    retained_count = F.col("distinct_keys") - F.col("new_keys")
    removed_count = F.col("previous") - retained_count
    return paired_counts.select(
        "feed",
        "scope",
        "poll_id",
        F.col("new_keys").alias("joined"),
        removed_count.alias("departed"),
        retained_count.alias("stayed"),
        F.try_divide(removed_count, "previous").alias("churn_rate"),
    )


def member_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact all snapshots into ``member_history``, with one row per continuous membership interval.

    An interval starts where a key is missing from the previous snapshot and ends where it is missing
    from the next, so a single diff in both directions finds the boundaries. Only boundary rows are
    shuffled by member key.
    """
    tables = Tables(spark, data_dir)
    polls = with_poll_sequence(read_polls(tables, MEMBER_FEEDS))
    directions = F.stack(
        F.lit(2),
        *(F.lit(False), F.col("prev_poll_id"), F.col("polled_at")),
        *(F.lit(True), F.col("next_poll_id"), F.col("next_polled_at")),
    ).alias("is_end", "prev_poll_id", "at")
    boundaries = find_new_keys(
        read_members(tables), polls.select(*POLL_KEYS, "seq", directions)
    )
    boundaries = checkpoint(
        boundaries.withColumn(
            "position", 2 * F.col("seq") + F.col("is_end").cast("int")
        )
    )
    start = max_before(F.when(~F.col("is_end"), F.struct("seq", "poll_id", "at")))
    intervals = with_running_aggregates(
        boundaries, ["member_key", *SERIES_KEYS], "position", {"start": start}
    )
    history = intervals.filter("is_end").select(
        "feed",
        "scope",
        "member_key",
        F.col("start.poll_id").alias("from_poll_id"),
        F.col("start.at").alias("valid_from"),
        F.col("at").alias("valid_to"),
        (F.col("seq") - F.col("start.seq") + 1).alias("polls_seen"),
    )
    return Workspace(spark, out_dir).write("member_history", history)


def new_login_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' new logins by cause: renamed account, returning login or first-time login."""
    tables = Tables(spark, data_dir)
    polls = with_prev_poll_id(read_polls(tables, LOGIN_FEEDS)).select(*PAIR_KEYS)
    login_rows = read_items(tables, LOGIN_FEEDS)["login_rows"].filter(
        F.isnotnull("login")
    )
    account_id = F.col("user_id").cast("string")
    by_login = login_rows.select(
        *POLL_KEYS, F.col("login").alias("member_key"), account_id.alias("actor")
    )
    by_account = login_rows.select(*POLL_KEYS, F.col("user_id").alias("member_key"))
    oversized_polls = find_oversized_polls(login_rows)
    has_prev_poll = F.isnotnull("prev_poll_id")
    # Include each series' first poll, so that a login's earliest addition is its first occurrence.
    added_logins, added_accounts = run_concurrently(
        spark,
        lambda: checkpoint(find_new_members(by_login, polls, oversized_polls)),
        lambda: checkpoint(
            find_new_keys(by_account, polls.filter(has_prev_poll), oversized_polls)
        ),
    )
    login_keys = ["member_key", *SERIES_KEYS]
    first_seen = added_logins.groupBy(*login_keys).agg(
        F.min("poll_id").alias("first_poll_id")
    )
    added_account_flags = added_accounts.select(
        *POLL_KEYS,
        F.col("member_key").cast("string").alias("actor"),
        F.lit(True).alias("unknown"),
    )
    enriched_logins = skew_join(
        added_logins.filter(has_prev_poll), first_seen, login_keys
    ).join(added_account_flags, [*POLL_KEYS, "actor"], "left")
    cause = (
        F.when(F.isnotnull("actor") & F.isnull("unknown"), "renamed")
        .when(F.col("first_poll_id") < F.col("poll_id"), "returned")
        .otherwise("first_time")
    )
    return enriched_logins.groupBy("feed", "scope").agg(
        F.sum("copies").alias("new_rows"),
        *(
            F.sum(F.when(cause == name, F.col("copies")).otherwise(0)).alias(name)
            for name in ("renamed", "returned", "first_time")
        ),
    )


def _with_previous_value(
    pairs: DataFrame, metrics: DataFrame, column: str
) -> DataFrame:
    """Add the previous poll's ``column`` value to each pair as ``previous``, defaulting to 0."""
    previous = metrics.select(
        F.col("poll_id").alias("prev_poll_id"),
        *SERIES_KEYS,
        F.col(column).alias("previous"),
    )
    return fill_nulls_with_zero(
        pairs.join(previous, ["prev_poll_id", *SERIES_KEYS], "left"), "previous"
    )
