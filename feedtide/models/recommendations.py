"""Recommend repositories that each stargazer is likely to star next."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import STARGAZERS
from feedtide.models.backtest import DEFAULT_CUTOFF, polled_before
from feedtide.operators.frames import top_n_per_group
from feedtide.operators.graphs import propagate_labels
from feedtide.operators.polls import filter_successful_polls
from feedtide.operators.running import with_sum_before
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint
from feedtide.sources.readings import build_poll_filter, read_feed, read_polls
from feedtide.sources.tables import Tables

NUM_RECOMMENDATIONS = 5


def repo_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = DEFAULT_CUTOFF,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """For each account with a star before ``cut``, recommend the top repositories it has not starred."""
    tables = Tables(spark, data_dir)
    polls = filter_successful_polls(read_polls(tables, [STARGAZERS])).filter(
        polled_before(cut)
    )
    stars = (
        read_feed(tables, STARGAZERS, keep=build_poll_filter(polls))
        .select("login", "scope")
        .dropna()
    )
    return recommend(stars.distinct(), count)


def recommend(stars: DataFrame, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each login's top ``count`` new scopes, ranked by ``place``, given distinct ``login, scope`` rows.

    Label propagation over all stars groups repositories into communities. A login's home community is
    the one where it has the most stars, and candidates are ranked by popularity among logins with the
    same home community. Remaining slots fall back to global popularity, so every login gets ``count``
    recommendations, or all the repositories it has not starred if there are fewer.
    """
    stars = checkpoint(stars)
    home_communities = checkpoint(_assign_home_communities(stars))
    # Each login contributes to and draws candidates from two rankings: its home community's and the global one.
    ranking_keys = [
        F.struct(F.lit(is_overall).alias("is_overall"), community.alias("community"))
        for is_overall, community in [(False, F.col("community")), (True, F.lit(""))]
    ]
    memberships = home_communities.withColumn(
        "chart", F.explode(F.array(*ranking_keys))
    )
    star_counts = checkpoint(
        stars.join(memberships, "login").groupBy("chart", "scope").count()
    )
    ranked = with_sum_before(
        star_counts, "rank", F.lit(1), [F.desc("count"), "scope"], "chart"
    )

    # A login with n stars needs only the top n + count ranks, so bucket the ranks into pages and join on those.
    pages = memberships.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.ceil(F.col("stars") / count)))
    )
    top_repos = pages.join(
        ranked.withColumn("page", F.floor(F.col("rank") / count)), ["chart", "page"]
    )
    candidates = (
        top_repos.join(stars, ["login", "scope"], "left_anti")
        .groupBy("login", "scope")
        .agg(F.min(F.struct("chart.is_overall", "rank")).alias("standing"))
    )
    return top_n_per_group(candidates, ["login"], ["standing"], count).select(
        "login", "place", "scope"
    )


def _assign_home_communities(stars: DataFrame) -> DataFrame:
    """Return each login's star count and home ``community``, breaking ties by smallest community size."""
    communities = propagate_labels(
        stars.select("scope", "login").toDF("node", "group")
    ).toDF("scope", "community")
    labelled_stars = stars.join(communities, "scope")
    community_sizes = labelled_stars.groupBy("community").agg(
        F.count("*").alias("size")
    )
    star_counts = skew_join(
        labelled_stars.groupBy("login", "community").count(),
        community_sizes,
        ["community"],
    )
    top_community = F.max_by(
        "community", F.struct("count", -F.col("size"), "community")
    )
    return star_counts.groupBy("login").agg(
        top_community.alias("community"), F.sum("count").alias("stars")
    )
