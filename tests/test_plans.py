"""Tests for physical plan properties that results on small datasets cannot reveal."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedtide.catalog import JOBS
from feedtide.operators import packs
from feedtide.operators.counters import detect_counter_growth
from feedtide.operators.members import count_new_members, summarize_new_members
from feedtide.operators.skew import (
    materialize_for_join,
    skew_join,
    build_key_filter,
    build_distinct_key_filter,
)
from feedtide.plans.alerting.monitors import build_historical_alerts
from feedtide.session import checkpoint
from feedtide.sinks.reports import AlertReporter
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables
from feedtide.streaming.batches import replay
from feedtide.streaming.live import LiveMonitor
from feedtide.streaming.polls import PollProcessor
from tests.comparison import assert_matches_definition, collect_sorted_rows
from tests.tables import PollHistoryBuilder

MEMBER_COLUMNS = ["string(id) AS member_key", "string(-id) AS actor"]
SHUFFLE_BY_PAIR = r"hashpartitioning\(poll_id[^)]*prev_poll_id"


@pytest.fixture
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def get_max_exchange_rows(df) -> float:
    """Execute ``df`` and return the row count of its largest shuffle or broadcast."""
    df.collect()
    formatted_plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(map(float, re.findall(r"rowCount=([\d.E+]+)", formatted_plan)))


def make_poll_pairs(spark, first_feed: str):
    """Build 1,000 poll pairs: polls 2 and 1 in scope 0 of ``first_feed``, plus 999 ``watchers`` pairs."""
    feed_expr = f"if(id = 0, '{first_feed}', 'watchers') AS feed"
    columns = [
        "2 * id + 2 AS poll_id",
        "string(id) AS scope",
        feed_expr,
        "2 * id + 1 AS prev_poll_id",
    ]
    return checkpoint(spark.range(1000).selectExpr(*columns))


def make_snapshot_pair(spark, feed: str, *columns: str):
    """Build ten rows each for polls 1 and 2 of scope 0, with ``columns`` derived from ``id``."""
    poll_columns = ["id div 10 + 1 AS poll_id", "'0' AS scope", f"'{feed}' AS feed"]
    return checkpoint(spark.range(20).selectExpr(*poll_columns, *columns))


def test_monitors_avoid_python_udfs_and_scan_each_table_once(
    unbroadcast, sample_dir, final_plan
):
    plan = final_plan(build_historical_alerts(Tables(unbroadcast, sample_dir)))
    for forbidden_node in (
        "Python",
        "Pandas",
        "CartesianProduct",
        "NestedLoop",
        "BroadcastExchange",
    ):
        assert forbidden_node not in plan
    for table in (
        "login_rows",
        "fork_rows",
        "issue_rows",
        "release_rows",
        "formula_rows",
    ):
        (scan,) = [line for line in plan.splitlines() if f"{table}.parquet" in line]
        assert "(feed," in scan.split("PushedFilters")[1]
        assert not {"user_id", "full_name", "title", "tag_name"} & set(
            scan.replace(":", ",").split(",")
        )


def test_key_filter_over_broadcast_limit_prefilters_rows_before_shuffle(
    unbroadcast, final_plan
):
    unbroadcast.conf.set("spark.feedtide.maxBroadcastRows", 100)
    keys = unbroadcast.range(0, 100_000, 100)
    filtered_df = build_key_filter(keys)(unbroadcast.range(100_000))
    plan = final_plan(filtered_df)
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range")
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(keys)
    formatted_plan = filtered_df._sc._jvm.PythonSQLUtils.explainString(
        filtered_df._jdf.queryExecution(), "formatted"
    )
    assert (
        1000
        <= max(map(float, re.findall(r"rowCount=([\d.E+]+)", formatted_plan)))
        < 3000
    )


def test_count_reports_prune_user_json_column(unbroadcast, sample_dir, final_plan):
    assert "user_json" not in final_plan(JOBS["owner_rollup"](unbroadcast, sample_dir))


def test_top_n_limit_is_applied_before_shuffle(unbroadcast, sample_dir, final_plan):
    plan = final_plan(JOBS["trending_repos"](unbroadcast, sample_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_skew_join_splits_hot_key_joined_to_its_own_aggregate(unbroadcast, final_plan):
    unbroadcast.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    unbroadcast.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = unbroadcast.range(200_000, numPartitions=8).selectExpr(
        "if(id % 50 > 0, 0, id) AS key", "id"
    )
    totals = skewed_df.groupBy("key").agg(F.sum("id"))
    assert "skew=true" not in final_plan(skewed_df.join(totals, "key"))
    assert "skew=true" in final_plan(skew_join(skewed_df, totals, ["key"]))


def test_materialize_for_join_broadcasts_only_within_row_limit(strained, final_plan):
    df = strained.range(100)
    assert "BroadcastHashJoin" in final_plan(
        df.join(materialize_for_join(strained.range(3)), "id")
    )
    assert "BroadcastHashJoin" not in final_plan(
        df.join(materialize_for_join(strained.range(4)), "id")
    )


def test_union_of_copartitioned_joins_can_be_joined(unbroadcast, sample_dir):
    unbroadcast.conf.set("spark.feedtide.maxBroadcastRows", 0)
    unbroadcast.conf.unset("spark.sql.unionOutputPartitioning")
    result = JOBS["missed_by_restart"](unbroadcast, sample_dir)
    assert_matches_definition(result, "missed_by_restart", sample_dir)


def test_batch_over_broadcast_limit_does_not_shuffle_members(
    unbroadcast, tmp_path, out_dir, final_plan
):
    unbroadcast.conf.set("spark.feedtide.maxBroadcastRows", 3)
    history = PollHistoryBuilder()
    history.series("followers", "a", *[["ann"]] * 8)
    tables = Tables(unbroadcast, history.write(tmp_path))
    batches = []
    processor = PollProcessor(
        tables, Workspace(unbroadcast, out_dir), batches.append, ["followers"]
    )
    for batch_id, id_range in enumerate([(1, 4), (5, 8)]):
        processor.handle_batch(
            tables["polls"].where(F.col("poll_id").between(*id_range)), batch_id
        )
    items = batches[1].items["login_rows"]
    members = batches[1].readings.members
    assert "Exchange hashpartitioning" not in final_plan(items) + final_plan(members)
    assert collect_sorted_rows(items, "poll_id") == [(5,), (6,), (7,), (8,)]
    assert collect_sorted_rows(members, "poll_id") == [(4,), (5,), (6,), (7,), (8,)]


def test_bloom_filter_false_positives_are_dropped(unbroadcast, final_plan):
    unbroadcast.conf.set("spark.feedtide.maxBroadcastRows", 500)
    keys = unbroadcast.range(0, 10_000, 10).withColumn("scope", F.lit("a"))
    df = unbroadcast.range(30_000).selectExpr(
        "id div 3 AS id", "if(id > 1, 'a', if(id = 1, 'b', NULL)) AS scope"
    )
    filtered_df = build_distinct_key_filter(keys, df, 1000)(df)
    assert "Exchange hashpartitioning" not in final_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.where("id % 10 = 0 AND scope = 'a'")
    )


def test_live_reports_do_not_broadcast_batch_polls(
    unbroadcast, tmp_path, out_dir, final_plan
):
    history = PollHistoryBuilder()
    history.poll("followers", "a", ["ann"])
    history.poll("followers", "quiet", ["bob"])
    history.page("followers", "a", 11, [{"login": "cy"}])
    tables = Tables(unbroadcast, history.write(tmp_path))
    workspace = Workspace(unbroadcast, out_dir)
    with mock.patch.object(AlertReporter, "__call__") as mock_report:
        replay(
            [tables["raw_pages"]],
            workspace,
            LiveMonitor(tables, workspace, watch_list=False).start,
        )
    initial_members, batch_members = (
        call.args[0].readings.members for call in mock_report.call_args_list
    )
    assert "BroadcastExchange" not in final_plan(initial_members)
    assert not re.search("BroadcastExchange.*string", final_plan(batch_members))
    assert collect_sorted_rows(batch_members, "poll_id", "member_key") == [
        (1, "ann"),
        (11, "cy"),
    ]


def test_counter_growth_does_not_shuffle_membership_polls(unbroadcast):
    counters = make_snapshot_pair(
        unbroadcast, "releases", "string(id % 10) AS metric", "id AS value"
    )
    growth = detect_counter_growth(counters, make_poll_pairs(unbroadcast, "releases"))
    assert get_max_exchange_rows(growth) <= 20
    assert collect_sorted_rows(growth, "new_count") == [(10,)] * 10


def test_summarize_new_members_does_not_shuffle_by_poll_pair(unbroadcast, final_plan):
    summaries = summarize_new_members(
        make_snapshot_pair(unbroadcast, "issues", *MEMBER_COLUMNS),
        make_poll_pairs(unbroadcast, "issues"),
    )
    assert not re.search(SHUFFLE_BY_PAIR, final_plan(summaries))
    assert collect_sorted_rows(summaries, "poll_id", "new_count", "total") == [
        (2, 10, 10)
    ]


def test_oversized_series_is_joined_only_with_its_own_polls(unbroadcast):
    unbroadcast.conf.set("spark.feedtide.maxPackRows", 9)
    members = make_snapshot_pair(unbroadcast, "issues", *MEMBER_COLUMNS)
    _, oversized = packs.compare_snapshots(
        members, make_poll_pairs(unbroadcast, "issues")
    )
    assert get_max_exchange_rows(oversized) <= 20
    assert oversized.select(F.explode("new_keys")).count() == 10


def test_count_new_members_does_not_shuffle_by_poll_pair(unbroadcast, final_plan):
    counts = count_new_members(
        make_snapshot_pair(unbroadcast, "issues", *MEMBER_COLUMNS),
        make_poll_pairs(unbroadcast, "issues"),
    )
    assert not re.search(SHUFFLE_BY_PAIR, final_plan(counts))
    assert collect_sorted_rows(counts, "poll_id", "new_count") == [(2, 10)]


def test_oversized_snapshot_does_not_trigger_recount_of_other_snapshots(unbroadcast):
    unbroadcast.conf.set("spark.feedtide.maxPackRows", 10)
    members = make_snapshot_pair(unbroadcast, "issues").unionByName(
        make_poll_pairs(unbroadcast, "issues").drop("prev_poll_id")
    )
    with mock.patch.object(
        packs, "groups_over", wraps=packs.groups_over
    ) as size_check_spy:
        assert collect_sorted_rows(packs.find_oversized_polls(members)) == [
            (2, "0", "issues", 11)
        ]
    assert [call.args[0].count() for call in size_check_spy.call_args_list] == [
        1020,
        11,
    ]


def test_logins_and_accounts_share_one_size_check(spark, messy_dir):
    with mock.patch.object(
        packs, "groups_over", wraps=packs.groups_over
    ) as size_check_spy:
        assert_matches_definition(
            JOBS["new_login_causes"](spark, messy_dir), "new_login_causes", messy_dir
        )
    assert size_check_spy.call_count == 1
