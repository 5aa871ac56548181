"""Find repositories with overlapping audiences. An audience is the set of current stargazers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import STARGAZERS
from feedtide.operators.graphs import connected_components
from feedtide.operators.polls import get_latest_polls
from feedtide.operators.similarity import (
    group_identical_sets,
    find_similar_sets,
    find_similar_sketches,
    sketch_sets,
)
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint
from feedtide.sources.readings import read_latest_snapshot, read_polls
from feedtide.sources.tables import Tables

# Minimum shared login count and Jaccard similarity for two audiences to be considered similar.
MIN_SHARED = 3
MIN_JACCARD = Fraction(1, 5)

SKETCH_BINS = 512
# Slightly above 0.5. At exactly 0.5, an account that stars many repositories would make all of its
# two-member audiences candidate pairs with each other.
MIN_SIMILARITY = Fraction(501, 1000)


def shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs whose exact audience overlap meets both similarity thresholds."""
    audiences = checkpoint(_read_stargazer_sets(Tables(spark, data_dir)).distinct())
    return find_similar_sets(audiences, MIN_JACCARD, MIN_SHARED).toDF(
        "scope_a", "scope_b", "shared", "jaccard"
    )


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repository to its connected component in the audience similarity graph.

    Identical audiences are deduplicated: one representative is compared and the rest are linked to
    it, so the edge count grows linearly rather than quadratically with the number of duplicates.
    """
    tables = Tables(spark, data_dir)
    audiences = checkpoint(_read_stargazer_sets(tables).distinct())
    duplicates = checkpoint(
        group_identical_sets(audiences)
        .filter((F.col("set_id") != F.col("leader")) & (F.col("size") >= MIN_SHARED))
        .select("set_id", "leader")
    )
    deduplicated = checkpoint(audiences.join(duplicates, "set_id", "left_anti"))
    edges = (
        find_similar_sets(deduplicated, MIN_JACCARD, MIN_SHARED)
        .select("id_a", "id_b")
        .union(duplicates)
    )
    cluster_members = connected_components(edges.toDF("a", "b")).toDF(
        "scope", "cluster"
    )
    member_counts = cluster_members.groupBy("cluster").agg(F.count("*").alias("others"))
    repos = get_latest_polls(read_polls(tables, [STARGAZERS])).join(
        cluster_members, "scope", "left"
    )
    clustered_repos = repos.withColumn("cluster", F.coalesce("cluster", "scope"))
    return skew_join(clustered_repos, member_counts, ["cluster"], "left").select(
        "scope", "cluster", (F.zeroifnull("others") + 1).alias("cluster_size")
    )


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs with similar audiences, estimated using only fixed-size sketches."""
    sketches = checkpoint(
        sketch_sets(_read_stargazer_sets(Tables(spark, data_dir)), SKETCH_BINS)
    )
    return find_similar_sketches(sketches, MIN_SIMILARITY).toDF(
        "scope_a", "scope_b", "similarity"
    )


def _read_stargazer_sets(tables: Tables) -> DataFrame:
    stargazers = read_latest_snapshot(tables, STARGAZERS).filter(F.isnotnull("login"))
    return stargazers.select(
        F.col("scope").alias("set_id"), F.col("login").alias("element")
    )
