"""Iterative graph algorithms on edge tables.

Each iteration is persisted to shared storage, which truncates the plan and limits recomputation after
an executor failure to one iteration. Loops with self-joins write a scratch table instead of a checkpoint:
a checkpoint retains its size estimate, and squaring that on every iteration soon stalls the optimizer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.frames import top_n_per_group, union_all
from feedtide.operators.skew import broadcast_if_small, skew_join
from feedtide.session import checkpoint
from feedtide.sinks.scratch import ScratchTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return each ``node`` with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which collapse even a
    long chain in a logarithmic number of iterations and never increase the edge count.
    """
    high = F.greatest("a", "b").alias("high")
    low = F.least("a", "b").alias("low")
    with ScratchTables(edges.sparkSession) as scratch:
        edges = scratch.store(edges.filter(F.col("a") != F.col("b")).select(high, low))
        while not _is_forest_of_stars(edges):
            edges = scratch.store(_small_star(checkpoint(_large_star(edges))))
        return materialize(edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame, endpoint_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def find_roots(parents: DataFrame) -> DataFrame:
    """Given one ``parent`` per ``node``, add ``root`` and ``depth`` (null if the path leads to a cycle).

    Uses pointer jumping: each iteration links a node to its ancestor's ancestor, doubling the distance
    covered. If an iteration resolves no nodes, the remaining nodes can never reach a root.
    """
    with ScratchTables(parents.sparkSession) as scratch:
        return materialize(_jump_to_roots(scratch.store(parents), scratch))


def _jump_to_roots(parents: DataFrame, scratch: ScratchTables) -> DataFrame:
    non_roots = parents.select(
        F.col("node").alias("parent"), F.lit(False).alias("is_rooted")
    )
    pointers = parents.join(non_roots, "parent", "left").select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.isnull("is_rooted").alias("is_rooted"),
    )
    resolved = []
    while True:
        pointers = scratch.store(pointers)
        resolved.append(pointers.filter("is_rooted"))
        pending = pointers.filter(~F.col("is_rooted"))
        if not all(
            pointers.agg(F.bool_or("is_rooted"), ~F.bool_and("is_rooted")).first()
        ):
            break
        ancestors = union_all([pending, *resolved]).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "is_rooted").alias("further"),
        )
        pointers = pending.join(ancestors, "root").select(
            "node",
            "parent",
            "further.root",
            (F.col("depth") + F.col("further.depth")).alias("depth"),
            "further.is_rooted",
        )
    return union_all(
        [*resolved, pending.select("node", "parent")], fill_missing=True
    ).drop("is_rooted")


def propagate_labels(members: DataFrame, iterations: int = 5) -> DataFrame:
    """Given distinct ``node, group`` rows, return each ``node`` with its community ``label``.

    For each of its nodes, a group votes for the most frequent label among its other nodes. This needs only
    the group's top two labels, so every row contributes and cost scales with rows rather than node pairs.
    A node adopts the label whose votes most exceed the number expected from that label's volume (Barber
    and Clark, 2009). Each iteration skips a quarter of the nodes to prevent label oscillation.
    """
    with ScratchTables(members.sparkSession) as scratch:
        nodes = members.groupBy("node").agg(F.count("*").alias("degree"))
        nodes, total_degree = scratch.store(
            nodes.withColumn("label", F.col("node"))
        ), max(members.count(), 1)
        for iteration in range(iterations):
            votes = scratch.store(
                _count_label_votes(members.join(nodes, "node"), F.lit(iteration))
            )
            vote_totals = votes.groupBy("node").agg(F.sum("count").alias("heard"))
            volumes = nodes.groupBy(F.col("label").alias("offer")).agg(
                F.sum("degree").alias("volume")
            )
            other_volume = F.col("volume") - F.when(
                F.col("offer") == F.col("label"), F.col("degree")
            ).otherwise(0)
            excess_votes = F.col("count") - F.col("heard") * (
                other_volume / total_degree
            )
            new_labels = (
                skew_join(skew_join(votes, vote_totals, ["node"]), volumes, ["offer"])
                .filter(F.pmod(F.xxhash64("node", F.lit(iteration)), 4) > 0)
                .groupBy("node")
                .agg(F.max_by("offer", F.struct(excess_votes, "offer")).alias("choice"))
            )
            label = F.coalesce("choice", "label").alias("label")
            nodes = scratch.store(
                nodes.join(new_labels, "node", "left").select("node", "degree", label)
            )
        return materialize(nodes.drop("degree"))


def _count_label_votes(labelled: DataFrame, seed: Column) -> DataFrame:
    """Return the ``count`` of groups voting for each candidate label (``offer``) per node."""
    counts = (
        labelled.groupBy("group", "label")
        .count()
        .withColumn("draw", F.xxhash64("group", "label", seed))
    )
    top_counts = top_n_per_group(
        counts, ["group"], [F.desc("count"), F.desc("draw")], 2
    )
    top_labels = top_counts.groupBy("group").agg(
        F.collect_list(F.struct("count", "draw", "label")).alias("leaders")
    )

    def exclude_own_vote(candidate: Column) -> Column:
        return candidate.withField(
            "count",
            candidate["count"] - (candidate["label"] == F.col("label")).cast("int"),
        )

    best = F.array_max(F.transform("leaders", exclude_own_vote))
    votes = skew_join(labelled, top_labels, ["group"]).filter(best["count"] > 0)
    return votes.groupBy(
        "node", "label", "degree", best["label"].alias("offer")
    ).count()


def find_k_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` in which each endpoint meets its minimum degree.

    Adds ``{column}_degree`` for each endpoint column. Nodes below the minimum are pruned until
    convergence, and each iteration processes only the edges remaining from the previous one.
    """
    columns = edges.columns
    edges = checkpoint(edges)
    edge_count = edges.count()
    while True:
        pruned = edges.select(*columns)
        for endpoint, min_degree in min_degrees.items():
            degree_col = f"{endpoint}_degree"
            degrees = pruned.groupBy(endpoint).agg(F.count("*").alias(degree_col))
            pruned = skew_join(
                pruned,
                degrees.filter(F.col(degree_col) >= min_degree),
                [endpoint],
                "left_semi",
            )
        edges = checkpoint(pruned)
        edge_count, prev_edge_count = edges.count(), edge_count
        if edge_count in (0, prev_edge_count):
            break
    core = edges
    for endpoint in min_degrees:
        core = skew_join(
            core,
            edges.groupBy(endpoint).agg(F.count("*").alias(f"{endpoint}_degree")),
            [endpoint],
        )
    return core


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Given distinct edges ``source, target``, return each ``node`` with its ``in_degree`` and ``score``.

    The score is a base shared by all nodes plus contributions from incoming edges. The base accounts for
    teleportation and dangling nodes, and is derived from the scores summing to 1. A node with no incoming
    edges always scores exactly the base, so edges from such nodes are pre-aggregated per target once.
    In a follower graph these are nearly all edges, and the iterations join only the rest.
    """
    edges = checkpoint(edges)
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    nodes = checkpoint(
        endpoints.groupBy("node").agg(
            F.sum("is_target").alias("in_degree"),
            F.sum(1 - F.col("is_target")).alias("out_degree"),
        )
    )
    node_count, target_count = nodes.agg(
        F.count("*"), F.count_if(F.col("in_degree") > 0)
    ).first()
    node_count = max(node_count, 1)
    edges_with_degrees = skew_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    has_in_edges = F.col("in_degree") > 0
    # Pre-aggregated edges propagate no inflow; key them by target to avoid skew.
    node = F.when(has_in_edges, F.col("source")).otherwise(F.col("target"))
    links = checkpoint(
        edges_with_degrees.groupBy(
            node.alias("node"), "target", has_in_edges.alias("relays")
        ).agg(F.sum(damping / F.col("out_degree")).alias("weight"))
    )
    base_score = 1 / node_count
    inflows = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    source_inflow = F.zeroifnull(F.when(F.col("relays"), F.col("inflow")))
    for _ in range(iterations):
        inflows = checkpoint(
            links.join(broadcast_if_small(inflows, target_count), "node", "left")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * (source_inflow + base_score)).alias("inflow"))
        )
        base_score = (1 - (inflows.agg(F.sum("inflow")).first()[0] or 0)) / node_count
    score = F.zeroifnull("inflow") + base_score
    return nodes.join(inflows, "node", "left").select(
        "node", "in_degree", score.alias("score")
    )
