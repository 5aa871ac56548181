"""Graph analytics on followers, forks and stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import FOLLOWERS, FORKS
from feedtide.operators.graphs import find_k_core, page_rank, find_roots
from feedtide.plans.reports.stars import find_new_stars
from feedtide.sources.readings import read_latest_snapshot
from feedtide.sources.tables import Tables

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85

# Minimum degrees in a star ring: newly starred repositories per account, and accounts per repository.
RING_MIN_REPOS = 4
RING_MIN_LOGINS = 8


def follower_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the current follower graph to find influential followers."""
    follows = read_latest_snapshot(Tables(spark, data_dir), FOLLOWERS).filter(
        F.col("login") != F.col("scope")
    )
    edges = follows.select("login", "scope").distinct().toDF("source", "target")
    return page_rank(edges, RANK_ITERATIONS, RANK_DAMPING).toDF(
        "account", "followers", "score"
    )


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current fork with its parent, root repository and depth.

    If several repositories list a fork, the lexicographically smallest is its parent. A fork whose
    parent chain leads into a cycle has no root.
    """
    forks = read_latest_snapshot(Tables(spark, data_dir), FORKS).filter(
        F.col("full_name") != F.col("scope")
    )
    parents = forks.groupBy(F.col("full_name").alias("node")).agg(
        F.min("scope").alias("parent")
    )
    return find_roots(parents).select(
        F.col("node").alias("repo"), "parent", "root", F.col("depth").cast("int")
    )


def star_ring_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new stars in the k-core of the account-repository graph.

    Groups of accounts that repeatedly star the same repositories may indicate purchased stars.
    """
    stars = find_new_stars(Tables(spark, data_dir)).select("scope", "login")
    return find_k_core(
        stars, {"login": RING_MIN_REPOS, "scope": RING_MIN_LOGINS}
    ).select(
        "scope",
        "login",
        F.col("login_degree").alias("login_repos"),
        F.col("scope_degree").alias("repo_logins"),
    )
