"""Tests for output tables, snapshot state and the shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from feedtide.session import get_shared_dir
from feedtide.sinks.scratch import ScratchTables
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import Readings
from tests.comparison import collect_sorted_rows


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, out_dir):
    workspace = Workspace(spark, out_dir)
    assert workspace.table("t", "id bigint").read().dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        workspace.table("t").read()


def test_appending_same_version_overwrites_previous_attempt(spark, out_dir):
    table = Workspace(spark, out_dir).table("t")
    table.write(spark.range(1))
    table.append(spark.range(10, 12), version=1)
    table.append(spark.range(20, 21), version=1)
    assert collect_sorted_rows(table.read()) == [(0,), (20,)]
    assert collect_sorted_rows(table.read(since=1)) == [(20,)]
    assert collect_sorted_rows(table.read(upto=0)) == [(0,)]


def test_overwrites_and_appends_are_tracked_across_table_instances(spark, out_dir):
    workspace = Workspace(spark, out_dir)
    for value, method_name in enumerate(["append", "append", "write", "append"]):
        getattr(workspace.table("t"), method_name)(
            spark.range(value, value + 1), partition_by=["id"]
        )
    assert collect_sorted_rows(workspace.table("t").read()) == [(2,), (3,)]


def test_uncommitted_write_is_ignored(spark, out_dir):
    table = Workspace(spark, out_dir).table("t")
    table.write(spark.range(1))
    table.write(spark.range(5))
    Path(table.versions()[1], "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0,)]
    table.append(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]


def test_accumulated_batches_are_compacted(spark, out_dir):
    table = Workspace(spark, out_dir).table("t")
    with mock.patch("feedtide.sinks.tables.MERGE_EVERY", 2):
        for batch_id in [*range(8), *range(7, 13)]:
            table.accumulate(spark.range(batch_id, batch_id + 1), batch_id)
    assert list(table.live()) == [7, 11, 12]
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(13)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchTables(spark) as scratch:
        path = Path(urlparse(scratch.store(spark.range(1)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()


def test_table_instance_discards_only_versions_it_wrote(spark, out_dir):
    workspace = Workspace(spark, out_dir)
    workspace.write("t", spark.range(1))
    table = workspace.table("t")
    table.write(spark.range(1))
    table.write(spark.range(1))
    table.discard_own(keep={2})
    assert list(table.versions()) == [0, 2]


def test_snapshot_state_size_stays_bounded(spark, out_dir):
    workspace = Workspace(spark, out_dir)
    state = SnapshotState(workspace)
    for poll_id, scope in enumerate(["quiet", *["busy"] * 19]):
        poll = spark.sql(
            f"SELECT {poll_id}L AS poll_id, '{scope}' AS scope, 'followers' AS feed"
        )
        state.stage(
            Readings(poll.selectExpr("*", "'ann' AS member_key", "'ann' AS actor"))
        )
        state.commit(poll)
    assert collect_sorted_rows(state.snapshots().members, "scope", "poll_id") == [
        ("busy", 19),
        ("quiet", 0),
    ]
    for table in (workspace.table("state/members"), workspace.table("state/cursor")):
        assert list(table.versions()) == [15, 16, 17, 18, 19]
        assert collect_sorted_rows(table.read(since=19), "scope") == [("busy",)]
        assert table.read(upto=15).count() <= 3


def test_cluster_requires_configured_shared_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert Workspace(cluster_session).folder.startswith("hdfs:///shared/feedtide-")
