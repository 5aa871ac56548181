"""Tests comparing the generic operators with pure Python references on random and adversarial inputs."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtide.operators import graphs, members, packs, running, similarity
from feedtide.session import temporary_settings
from tests.comparison import assert_same_rows, sort_rows, collect_sorted_rows
from tests.tables import make_df

MEMBER_SCHEMA = (
    "poll_id bigint, scope string, feed string, member_key string, actor string"
)
PAIR_SCHEMA = "poll_id bigint, scope string, feed string, prev_poll_id bigint"

names = st.sampled_from([None, "", "a", "A", "b", "c", "é", "𝒳"])
snapshots = st.lists(
    st.tuples(names, names) | names.map(lambda name: (name, name)), max_size=14
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(snapshots, snapshots), min_size=8, max_size=12))
def test_find_new_rows_returns_keys_absent_from_previous_snapshot(
    spark, strained, scopes
):
    rows, expected = [], []
    for scope_id, (before, after) in enumerate(scopes):
        rows += [(1, str(scope_id), "issues", *row) for row in before]
        rows += [(2, str(scope_id), "issues", *row) for row in after]
        excluded_keys = {None, *(key for key, _ in before)}
        expected += [
            (str(scope_id), *row) for row in after if row[0] not in excluded_keys
        ]
    pairs = [(2, str(scope_id), "issues", 1) for scope_id in range(len(scopes))]
    for session in (spark, strained):
        actual = members.find_new_rows(
            make_df(session, rows, MEMBER_SCHEMA), make_df(session, pairs, PAIR_SCHEMA)
        )
        assert collect_sorted_rows(actual, "scope", "member_key", "actor") == sort_rows(
            expected
        )


def test_pack_size_is_bounded_for_large_snapshot_with_hot_key(spark):
    logins = spark.range(130_000).selectExpr(
        "if(id < 50000, 1L, 2L) AS poll_id",
        "'a/b' AS scope",
        "'stargazers' AS feed",
        "if(id < 100000, string(if(id < 50000, id, id - 49997)), 'hot') AS member_key",
        "member_key AS actor",
    )
    assert packs.pack_snapshots(logins).agg(F.max(F.size("keys"))).first()[0] < 2_000
    pair = make_df(spark, [(2, "a/b", "stargazers", 1)], PAIR_SCHEMA)
    summary = members.summarize_new_members(logins, pair, max_names=5)
    assert collect_sorted_rows(summary, "new_count", "total", "names", "unnamed") == [
        (30_003, 80_000, "50000, 50001, 50002, hot, hot", 29_998)
    ]
    assert members.find_new_rows(logins, pair).count() == 30_003


def test_sort_based_diff_handles_large_burst_with_duplicate_keys_and_reporters(spark):
    rng = random.Random(1)
    before = [(str(n), str(n)) for n in range(0, 900, 7)]
    keys = [str(rng.randrange(900)) for _ in range(2000)]
    after = [(key, rng.choice([key, key, "ann", None])) for key in keys]
    rows = [
        (poll_id, "a/b", "issues", *row)
        for poll_id, snapshot in enumerate([before, after], 1)
        for row in snapshot
    ]
    actual = members.find_new_rows(
        make_df(spark, rows, MEMBER_SCHEMA),
        make_df(spark, [(2, "a/b", "issues", 1)], PAIR_SCHEMA),
    )
    assert collect_sorted_rows(actual, "member_key", "actor") == sort_rows(
        row for row in after if int(row[0]) % 7
    )


def test_pack_size_is_bounded_for_key_with_many_actors(spark):
    issues = spark.range(60_001).selectExpr(
        "if(id = 0, 1L, 2L) AS poll_id",
        "'a/b' AS scope",
        "'issues' AS feed",
        "if(id <= 30000, 'old', 'new') AS member_key",
        "string(id) AS actor",
    )
    _, bucketed = packs.pack_by_size(issues)
    assert bucketed.agg(F.max(F.size("detailed"))).first()[0] < 2_000
    pair = make_df(spark, [(2, "a/b", "issues", 1)], PAIR_SCHEMA)
    summary = members.summarize_new_members(issues, pair, max_names=2)
    assert collect_sorted_rows(summary, "new_count", "total", "names") == [
        (30_000, 60_000, "30001, 30002")
    ]


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(300).withColumn("side", F.when(F.col("id") % 3 == 0, "a"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = running.with_sum_before(df, "before", F.col("id"), ["id"], "side")
    expected = [
        (n, sum(m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)))
        for n in range(300)
    ]
    assert collect_sorted_rows(actual, "id", "before") == expected


def test_labels_propagate_within_communities_but_not_across_bridge(spark):
    rows = [
        (f"{community}{(n + step) % 6}", f"{community}{n}")
        for community in "ab"
        for n in range(30)
        for step in range(5)
    ]
    actual = graphs.propagate_labels(
        make_df(spark, [*rows, ("a0", "x"), ("b0", "x")], "node string, group string")
    )
    labels = {(node[0], label) for node, label in actual.collect()}
    assert len(labels) <= 4 and all(
        label[0] == community for community, label in labels
    )


def test_running_aggregates_are_unaffected_by_group_splitting(strained):
    rng = random.Random(1)
    positions = rng.sample(range(-(10**6), 10**6), 200) + [
        -(2**63),
        2**63 - 2,
        2**63 - 1,
    ]
    rows = [
        (rng.choice("hhhhhhhhab"), position, rng.choice([None, *range(9)]))
        for position in positions
    ]
    rows.append(("alone", 0, 1))
    value = F.col("value")
    aggregates = {
        "total": running.sum_before(value),
        "highest": running.max_before(value),
        "lowest": running.min_after(value),
    }
    expected = []
    for key, position, row_value in rows:
        group_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        before = [v for p, v in group_rows if p < position]
        after = [v for p, v in group_rows if p > position]
        total = sum(before) if before else None
        expected.append(
            (
                key,
                position,
                row_value,
                total,
                max(before, default=None),
                min(after, default=None),
            )
        )
    df = make_df(strained, rows, "key string, position bigint, value bigint")
    assert collect_sorted_rows(
        running.with_running_aggregates(df, ["key"], "position", aggregates)
    ) == sort_rows(expected)


def test_exact_median(strained):
    rng = random.Random(2)
    groups = {
        str(size): rng.choices(range(-9, 9), k=size) for size in (1, 2, 3, 4, 50, 51)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(strained, [*rows, ("only null", None)], "key string, value bigint")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert collect_sorted_rows(running.exact_median(df, ["key"], "value")) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 5), 3), (Fraction(1, 2), 1)]
)
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold, min_shared):
    rng = random.Random(3)
    weights = [1 / rank for rank in range(1, 201)]
    sets = {
        f"s{n:03}": set(rng.choices(range(200), weights, k=rng.randint(1, 60)))
        for n in range(700)
    }
    sets |= {"exact a": {1001, 1002, 1003}, "exact b": set(range(1001, 1016))}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= max(min_shared, threshold * len(sets[a] | sets[b]))
    ]
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    df = make_df(spark, rows, "set_id string, element bigint")
    assert_same_rows(
        collect_sorted_rows(similarity.find_similar_sets(df, threshold, min_shared)),
        expected,
    )


def test_elements_common_to_all_sets_generate_no_candidate_pairs(spark):
    # A self-join on either of the two common elements would produce twenty billion rows.
    sets = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, greatest(id, 1))) AS element"
    )
    assert collect_sorted_rows(
        similarity.find_similar_sets(sets, Fraction(1, 5), 3)
    ) == [(0, 1, 3, 1.0)]


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (5, 5),
        (999, 900),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 900) for node in range(901, 1000)
    ]
    assert (
        collect_sorted_rows(
            graphs.connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_find_roots_handles_long_chain_and_cycle_with_tail(spark):
    chain_edges = [(node, node - 1) for node in range(1, 40)]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100)]
    actual = graphs.find_roots(
        make_df(spark, chain_edges + cyclic_edges, "node bigint, parent bigint")
    )
    expected = [(*edge, 0, edge[0]) for edge in chain_edges] + [
        (*edge, None, None) for edge in cyclic_edges
    ]
    assert collect_sorted_rows(actual, "node", "parent", "root", "depth") == expected


def test_find_k_core_prunes_until_convergence(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(60), rng.randrange(40)) for _ in range(170)}
    actual = graphs.find_k_core(
        make_df(spark, list(edges), "a bigint, b bigint"), {"a": 2, "b": 4}
    )
    while True:
        a_degrees, b_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        edges_to_prune = {
            (a, b) for a, b in edges if a_degrees[a] < 2 or b_degrees[b] < 4
        }
        if not edges_to_prune:
            break
        edges -= edges_to_prune
    expected = sorted((a, b, a_degrees[a], b_degrees[b]) for a, b in edges)
    assert (
        expected
        and collect_sorted_rows(actual, "a", "b", "a_degree", "b_degree") == expected
    )
