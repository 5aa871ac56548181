"""Stargazer analytics: trends, bursts, retention and engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    FOLLOWERS,
    FORKS,
    ISSUES,
    LOGIN_FEEDS,
    PAIR_KEYS,
    POLL_KEYS,
    STARGAZERS,
    WATCHERS,
)
from feedtide.functions.text import scope_owner
from feedtide.functions.times import day_of
from feedtide.operators.frames import top_n_per_group, fill_nulls_with_zero
from feedtide.operators.members import find_new_keys, count_new_members
from feedtide.operators.polls import (
    get_daily_last_polls,
    get_latest_polls,
    with_poll_sequence,
    pair_polls,
    filter_successful_polls,
    with_prev_poll_id,
)
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint
from feedtide.sources.readings import (
    drop_null_keys,
    build_selective_poll_filter,
    read_members,
    read_polls,
)
from feedtide.sources.tables import Tables

TREND_DAYS = 7
TREND_TOP_N = 10

# A burst needs at least BURST_MIN_STARS new stars and BURST_FACTOR times the median of the preceding polls.
BURST_MIN_STARS = 5
BURST_FACTOR = 4
BURST_HISTORY_POLLS = 6
BURST_MIN_HISTORY_POLLS = 3


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories by new stars over a trailing seven-day window."""
    tables = Tables(spark, data_dir)
    polls = read_polls(tables, [STARGAZERS]).withColumn("day", day_of("polled_at"))
    pairs = pair_polls(polls).select(*PAIR_KEYS, "day")
    window_end_day = F.explode(F.sequence("day", F.date_add("day", TREND_DAYS - 1)))
    rolling_totals = (
        count_new_members(read_members(tables, [STARGAZERS]), pairs)
        .withColumn("day", window_end_day)
        .groupBy("scope", "day")
        .agg(F.sum("new_count").alias("stars_7d"))
    )
    top_repos = top_n_per_group(
        rolling_totals, ["day"], [F.desc("stars_7d"), "scope"], TREND_TOP_N
    )
    polled_days = filter_successful_polls(polls).select("day").distinct()
    return top_repos.join(polled_days, "day").select(
        "day", "place", "scope", "stars_7d"
    )


def star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect polls where a repository's new star count far exceeds its trailing median.

    Each poll's count is replicated to the polls whose lookback window includes it, so groups stay
    small regardless of how many polls a repository has.
    """
    tables = Tables(spark, data_dir)
    polls = with_poll_sequence(read_polls(tables, [STARGAZERS]))
    pairs = polls.filter(F.col("seq") > 0).select(*PAIR_KEYS, "seq")
    new_star_counts = count_new_members(read_members(tables, [STARGAZERS]), pairs)
    exploded = new_star_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(BURST_HISTORY_POLLS)))
    )
    is_current_poll = F.col("ahead") == 0
    candidates = exploded.groupBy(
        "scope", (F.col("seq") + F.col("ahead")).alias("seq")
    ).agg(
        F.max(F.when(is_current_poll, F.col("poll_id"))).alias("poll_id"),
        F.max(F.when(is_current_poll, F.col("new_count"))).alias("new_count"),
        F.collect_list(F.when(~is_current_poll, F.col("new_count"))).alias("earlier"),
    )
    history_size = F.least(F.col("seq") - 1, F.lit(BURST_HISTORY_POLLS)).cast("int")
    zero_padding = F.array_repeat(
        F.lit(0).cast("bigint"), history_size - F.size("earlier")
    )
    return (
        candidates.filter(F.col("new_count") >= BURST_MIN_STARS)
        .filter(history_size >= BURST_MIN_HISTORY_POLLS)
        .withColumn("usual", _array_median(F.concat(zero_padding, "earlier")))
        .filter(F.col("new_count") >= BURST_FACTOR * F.col("usual"))
        .select("scope", "poll_id", "new_count", "usual")
    )


def star_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each daily cohort of new stars on each subsequent day."""
    tables = Tables(spark, data_dir)
    polls = read_polls(tables, [STARGAZERS])
    daily_last_polls = get_daily_last_polls(polls)
    stars = checkpoint(
        find_new_stars(tables).withColumn("cohort_day", day_of("polled_at"))
    )
    is_after_cohort_day = F.col("day") > F.col("cohort_day")
    cohorts = stars.groupBy("scope", "cohort_day").count()
    observed = (
        cohorts.join(daily_last_polls.select("scope", "day"), "scope")
        .filter(is_after_cohort_day)
        .groupBy("cohort_day", "day")
        .agg(F.sum("count").alias("observed"))
    )
    daily_snapshots = read_members(tables, [STARGAZERS]).join(
        daily_last_polls, POLL_KEYS
    )
    retained = (
        daily_snapshots.select("scope", F.col("member_key").alias("login"), "day")
        .join(stars, ["login", "scope"])
        .filter(is_after_cohort_day)
        .groupBy("cohort_day", "day")
        .agg(F.count_distinct("login", "scope").alias("retained"))
    )
    return fill_nulls_with_zero(
        observed.join(retained, ["cohort_day", "day"], "left"), "retained"
    ).select(
        "cohort_day",
        F.datediff("day", "cohort_day").alias("age_days"),
        "observed",
        "retained",
        (F.col("retained") / F.col("observed")).alias("retention"),
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that starred each repository, then forked it, then opened an issue."""
    tables = Tables(spark, data_dir)
    feeds = [STARGAZERS, FORKS, ISSUES]
    polls = filter_successful_polls(read_polls(tables, feeds))
    first_seen = (
        drop_null_keys(read_members(tables, feeds))
        .join(polls, POLL_KEYS)
        .groupBy("actor", "scope", "feed", "member_key")
        .agg(F.min("polled_at").alias("at"))
    )
    # An account has one star time and one fork time; its latest issue is the most likely to follow the fork.
    accounts = first_seen.groupBy("actor", "scope").agg(
        *(
            F.max(F.when(F.col("feed") == feed, F.col("at"))).alias(feed)
            for feed in feeds
        )
    )
    forked_after_star = F.col(FORKS) >= F.col(STARGAZERS)
    funnel = accounts.groupBy("scope").agg(
        F.count(STARGAZERS).alias("starred"),
        F.count_if(forked_after_star).alias("forked"),
        F.count_if(forked_after_star & (F.col(ISSUES) >= F.col(FORKS))).alias("raised"),
    )
    repos = polls.filter(F.col("feed") == STARGAZERS).select("scope").distinct()
    return fill_nulls_with_zero(
        repos.join(funnel, "scope", "left"), "starred", "forked", "raised"
    )


def follower_star_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's current stargazers who also watch it or follow its owner."""
    tables = Tables(spark, data_dir)
    latest_polls = checkpoint(get_latest_polls(read_polls(tables, LOGIN_FEEDS)))
    memberships = checkpoint(
        drop_null_keys(
            read_members(
                tables, LOGIN_FEEDS, keep=build_selective_poll_filter(latest_polls)
            )
        )
        .groupBy("member_key", "scope")
        .agg(*(F.bool_or(F.col("feed") == feed).alias(feed) for feed in LOGIN_FEEDS))
    )
    follows = memberships.filter(FOLLOWERS).select(
        "member_key", F.col("scope").alias("owner"), FOLLOWERS
    )
    stars = (
        memberships.filter(STARGAZERS)
        .drop(FOLLOWERS)
        .withColumn("owner", scope_owner("scope"))
    )
    overlap = (
        stars.join(follows, ["member_key", "owner"], "left")
        .groupBy("scope")
        .agg(
            F.count("*").alias("stargazers"),
            F.count_if(WATCHERS).alias("also_watch"),
            F.count_if(FOLLOWERS).alias("also_follow"),
            F.count_if(F.col(WATCHERS) & F.col(FOLLOWERS)).alias("all_three"),
        )
    )
    count_columns = overlap.drop("scope").columns
    repos = latest_polls.filter(F.col("feed") == STARGAZERS).withColumn(
        "owner", scope_owner("scope")
    )
    follower_counts = follows.groupBy("owner").agg(F.count("*").alias("following"))
    report = skew_join(
        repos.join(overlap, "scope", "left"), follower_counts, ["owner"], "left"
    )
    return fill_nulls_with_zero(report, *count_columns, "following").select(
        "scope",
        *count_columns,
        (F.col("following") - F.col("also_follow")).alias("followers_only"),
    )


def find_new_stars(tables: Tables) -> DataFrame:
    """Return each ``scope`` and ``login`` first seen after the baseline, with that poll's ``polled_at``."""
    polls = with_prev_poll_id(read_polls(tables, [STARGAZERS]))
    new_keys = find_new_keys(
        read_members(tables, [STARGAZERS]), polls.select(*PAIR_KEYS, "polled_at")
    )
    stars = new_keys.groupBy(F.col("member_key").alias("login"), "scope").agg(
        F.min_by("polled_at", "poll_id").alias("polled_at"),
        F.bool_or(F.isnull("prev_poll_id")).alias("in_baseline"),
    )
    return stars.filter(~F.col("in_baseline")).drop("in_baseline")


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
