"""Persistent monitor state: the last accepted snapshot of every series.

The ``cursor`` table records each series' last accepted poll, even if its snapshot is empty, and the
``members`` and ``counters`` tables hold the snapshots. An update first *stages* the new snapshots and then
*commits* the cursors of the updated series; neither step writes rows for other series. Changes only take
effect on commit, so a job can be interrupted at any point and rerun. The tables are periodically compacted
to drop superseded rows, so the state does not grow over time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import ALL_FEEDS, POLL_KEYS, SERIES_KEYS
from feedtide.operators.frames import empty_frame
from feedtide.operators.polls import with_cursor_position, get_latest_polls
from feedtide.operators.skew import build_bloom_filter
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import (
    Readings,
    drop_null_keys,
    build_selective_poll_filter,
    build_poll_filter,
    read_readings,
)
from feedtide.sources.tables import Tables

_POLL_KEY_SCHEMA = "poll_id bigint, scope string, feed string"
CURSOR_SCHEMA = f"{_POLL_KEY_SCHEMA}, run_id bigint"
SNAPSHOT_SCHEMAS = {
    "members": f"{_POLL_KEY_SCHEMA}, member_key string, actor string",
    "counters": f"{_POLL_KEY_SCHEMA}, metric string, value bigint",
}


class SnapshotState:
    """Snapshot state stored in the ``name`` subdirectory of a workspace."""

    def __init__(self, workspace: Workspace, name: str = "state") -> None:
        self._folder = workspace.child(name)
        self._spark = workspace.spark
        self._cursor = self._folder.table("cursor", CURSOR_SCHEMA)
        self._shapes = {
            table_name: self._folder.table(table_name, ddl)
            for table_name, ddl in SNAPSHOT_SCHEMAS.items()
        }

    def next_version(self) -> int:
        """Return the next version to commit, or 0 for a new state."""
        return self._cursor.next_version()

    def is_due(self, version: int) -> bool:
        """Return whether this batch still needs processing. A stream may replay its last batch."""
        expected = self.next_version()
        if version not in (expected - 1, expected):
            raise RuntimeError(
                f"batch {version} arrived, but the state in {self._folder.folder} expects batch "
                f"{expected}; a stream's checkpoint and state must be kept together"
            )
        return version == expected

    def cursor(self, new_polls: DataFrame | None = None) -> DataFrame:
        """Return the last accepted poll per series, or its latest poll in ``new_polls`` if that is newer."""
        if new_polls is not None:
            return _build_cursor(
                self._cursor.read().unionByName(self._as_cursor(new_polls))
            )
        return (
            _build_cursor(self._cursor.read())
            if len(self._cursor.live()) > 1
            else self._cursor.read()
        )

    def behind(self, polls: DataFrame) -> DataFrame:
        """Return the latest successful poll per series, where it is newer than the cursor."""
        latest = with_cursor_position(get_latest_polls(polls, "run_id"), self.cursor())
        return checkpoint(latest.filter("is_newer").select(*POLL_KEYS, "run_id"))

    def snapshots(self) -> Readings:
        """Return the snapshot of each series' last accepted poll."""
        committed_version = self.next_version() - 1
        stored = Readings(
            **{
                name: table.read(committed_version)
                for name, table in self._shapes.items()
            }
        )
        return stored.filtered(build_poll_filter(self.cursor()))

    def replace(
        self, tables: Tables, polls: DataFrame, feeds: Sequence[str] = ALL_FEEDS
    ) -> None:
        """Replace the entire state with the stored snapshots of ``polls``, one per series of ``feeds``."""
        version = self.next_version()
        polls = checkpoint(polls)
        dfs = _to_state_tables(
            read_readings(tables, feeds, keep=build_selective_poll_filter(polls))
        )
        writes = (
            partial(self._shapes[name].write, df, version) for name, df in dfs.items()
        )
        run_concurrently(self._spark, *writes)
        self._cursor.write(self._as_cursor(polls), version)

    def stage(self, snapshots: Readings, pairs: DataFrame | None = None) -> Readings:
        """Stage the snapshots of polls newer than the cursor for the next commit.

        Returns them read back from storage, along with the current and some superseded snapshots, so one
        source scan serves both the comparison and the state. If the ``pairs`` to compare are given, a Bloom
        filter drops most of the earlier snapshots they do not need, without a shuffle.
        """
        version = self.next_version()
        dfs = _to_state_tables(snapshots)
        cursor_filter = build_poll_filter(self.cursor())
        writes = (
            partial(self._shapes[name].accumulate, df, version, cursor_filter)
            for name, df in dfs.items()
        )
        run_concurrently(self._spark, *writes)
        tables = {name: self._shapes[name] for name in dfs}
        # A compacted version already contains the rows from earlier versions that are still current.
        previous_dfs = {
            name: table.read(version - 1)
            for name, table in tables.items()
            if len(table.live(version)) > 1
        }
        previous = Readings(**previous_dfs)
        if previous_dfs and pairs is not None:
            # Only the first pair of a series can reference a snapshot from an earlier version.
            baseline_polls = pairs.groupBy(*SERIES_KEYS).agg(
                F.min("prev_poll_id").alias("poll_id")
            )
            previous = previous.filtered(
                build_bloom_filter(checkpoint(baseline_polls.select("poll_id")))
            )
        return Readings(
            **{
                name: table.read(version, since=version)
                for name, table in tables.items()
            }
        ).union(previous)

    def commit(self, polls: DataFrame) -> None:
        """Advance the cursor of each series in the staged ``polls`` to its latest poll."""
        updates = _build_cursor(self._as_cursor(polls))

        def get_unchanged_cursors(previous_df: DataFrame) -> DataFrame:
            return (
                _build_cursor(previous_df)
                .join(updates, SERIES_KEYS, "left_anti")
                .select(*updates.columns)
            )

        self._cursor.accumulate(updates, self.next_version(), get_unchanged_cursors)

    def _as_cursor(self, polls: DataFrame) -> DataFrame:
        empty_df = empty_frame(self._spark, CURSOR_SCHEMA)
        return empty_df.unionByName(polls, allowMissingColumns=True).select(
            *empty_df.columns
        )


def _build_cursor(polls: DataFrame) -> DataFrame:
    latest = polls.groupBy(*SERIES_KEYS).agg(
        F.max("poll_id"), F.max_by("run_id", "poll_id")
    )
    return latest.toDF(*SERIES_KEYS, "poll_id", "run_id").select(*POLL_KEYS, "run_id")


def _to_state_tables(snapshots: Readings) -> dict[str, DataFrame]:
    return {
        name: drop_null_keys(df) if name == "members" else df
        for name, df in snapshots.parts().items()
    }
