"""Current metrics, daily time series and totals for watched projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.feeds import (
    FOLLOWERS,
    FORKS,
    INSTALLS,
    ISSUES,
    MEMBER_FEEDS,
    PAIR_KEYS,
    POLL_KEYS,
    RELEASES,
    SERIES_KEYS,
    STARGAZERS,
    WATCHERS,
)
from feedtide.functions.text import scope_owner
from feedtide.functions.times import MICROS_PER_HOUR, day_of, micros_between
from feedtide.operators.alerts import count_alerts
from feedtide.operators.frames import union_all
from feedtide.operators.members import snapshot_sizes
from feedtide.operators.polls import (
    get_daily_last_polls,
    get_latest_polls,
    with_poll_sequence,
    pair_polls,
)
from feedtide.operators.running import exact_median
from feedtide.operators.skew import skew_join
from feedtide.operators.watch_list import project_series
from feedtide.session import checkpoint
from feedtide.sources.readings import (
    build_selective_poll_filter,
    read_feed,
    read_members,
    read_polls,
    read_readings,
)
from feedtide.sources.tables import Tables

GAIN_DAYS = 7
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_SCOREBOARD_COLUMNS = {
    STARGAZERS: "stargazers",
    WATCHERS: "watchers",
    FORKS: "forks",
    ISSUES: "issues",
    FOLLOWERS: "followers",
    RELEASES: "downloads",
    INSTALLS: "installs_30d",
}


def project_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's latest metrics, one column per feed (null if the feed was never read)."""
    tables = Tables(spark, data_dir)
    latest_polls = checkpoint(get_latest_polls(read_polls(tables)))
    readings = read_readings(tables, keep=build_selective_poll_filter(latest_polls))
    is_install = F.col("feed") == INSTALLS
    value_dfs = [
        # An empty snapshot counts as 0, but a missing install count stays null because it is unknown.
        latest_polls.withColumn("value", F.when(~is_install, 0)),
        readings.members.withColumn("value", F.isnotnull("member_key").cast("int")),
        readings.counters.filter(
            ~is_install | (F.col("metric") == _SCOREBOARD_COLUMNS[INSTALLS])
        ),
    ]
    metrics = (
        union_all(df.select(*SERIES_KEYS, "value") for df in value_dfs)
        .groupBy(*SERIES_KEYS)
        .agg(F.try_sum("value").alias("value"))
    )
    projects = tables["projects"].select(
        "project_id",
        F.concat("owner", F.lit("/"), "repo").alias("repo_scope"),
        F.col("owner").alias("owner_scope"),
        F.col("formula_name").alias("formula_scope"),
    )
    scoreboard = (
        skew_join(project_series(projects), metrics, SERIES_KEYS)
        .groupBy("project_id")
        .agg(
            *(
                F.max(F.when(F.col("feed") == feed, F.col("value"))).alias(column)
                for feed, column in _SCOREBOARD_COLUMNS.items()
            )
        )
    )
    return projects.select("project_id").join(scoreboard, "project_id", "left")


def daily_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily member totals for charts, forward-filling days without a poll.

    Window partitions hold one row per day, so their size is bounded by the date range, not the poll volume.
    """
    tables = Tables(spark, data_dir)
    daily_last_polls = get_daily_last_polls(read_polls(tables, MEMBER_FEEDS))
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    valid_until = F.coalesce(F.date_sub(F.lead("day").over(series_window), 1), "day")
    polled_days = snapshot_sizes(read_members(tables), daily_last_polls).withColumn(
        "until", valid_until
    )
    filled_days = polled_days.withColumnRenamed("day", "polled_day").withColumn(
        "day", F.explode(F.sequence("polled_day", "until"))
    )
    return filled_days.select(
        "feed",
        "scope",
        "day",
        F.when(F.col("day") == F.col("polled_day"), F.col("ok_polls"))
        .otherwise(0)
        .alias("ok_polls"),
        "total",
        (F.col("total") - F.lag("total", GAIN_DAYS).over(series_window)).alias(
            "gain_7d"
        ),
    )


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert activity per scope, with subtotals per owner and per feed."""
    daily_totals = (
        _get_daily_alerts(Tables(spark, data_dir))
        .groupBy(*SERIES_KEYS, "day")
        .agg(F.count("*").alias("alerts"), F.try_sum("new_count").alias("new_sum"))
        .withColumn("owner", scope_owner("scope"))
    )
    levels = ["feed", "owner", "scope"]
    level = (
        F.when(F.isnotnull("scope"), "scope")
        .when(F.isnotnull("owner"), "owner")
        .otherwise("feed")
    )
    totals = daily_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        F.sum("alerts").alias("alerts"),
        F.sum("new_sum").alias("new_sum"),
        F.count_distinct("day").alias("active_days"),
    )
    return totals.select(level.alias("level"), "*").fillna("", ["owner", "scope"])


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate alert size quantiles per feed and day, for tuning notification thresholds."""
    quantiles = F.percentile_approx(
        "new_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _get_daily_alerts(Tables(spark, data_dir))
        .groupBy("feed", "day")
        .agg(
            F.count("*").alias("alerts"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("new_count").alias("max_count"),
        )
    )


def issue_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's median hours until a new issue is detected and until it leaves the feed."""
    tables = Tables(spark, data_dir)
    polls = with_poll_sequence(read_polls(tables, [ISSUES]))
    issues = checkpoint(
        read_feed(tables, ISSUES)
        .filter(F.isnotnull("issue_id"))
        .join(polls, POLL_KEYS)
        .groupBy("issue_id", "scope")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min("created_at").alias("created_at"),
            F.min_by("polled_at", "seq").alias("noticed_at"),
            F.max_by("next_polled_at", "seq").alias("closed_at"),
        )
        .filter(F.col("first_seq") > 0)
    )
    durations = issues.unpivot(
        ["scope", "created_at"], ["noticed_at", "closed_at"], "event", "at"
    )
    durations = durations.withColumn(
        "micros", micros_between(F.col("created_at"), F.col("at"))
    )
    hours = F.col("median") / MICROS_PER_HOUR
    medians = (
        exact_median(durations, ["scope", "event"], "micros")
        .groupBy("scope")
        .agg(
            F.max(F.when(F.col("event") == "noticed_at", hours)).alias(
                "median_notice_hours"
            ),
            F.max(F.when(F.col("event") == "closed_at", hours)).alias(
                "median_open_hours"
            ),
        )
    )
    counts = issues.groupBy("scope").agg(
        F.count("*").alias("opened"), F.count("closed_at").alias("closed")
    )
    return counts.join(medians, "scope", "left")


def _get_daily_alerts(tables: Tables) -> DataFrame:
    """Return the size and ``day`` of every alert in the stored history."""
    pairs = pair_polls(tables["polls"]).select(
        *PAIR_KEYS, day_of("polled_at").alias("day")
    )
    return count_alerts(read_readings(tables), pairs)
