"""Micro-batch processing of the poll manifest, shared by all streaming monitors.

The stream carries manifest entries rather than snapshot rows. A poll is added to the manifest after
its last row is written, so partial snapshots are never compared and empty ones are still detected.
Snapshots can be arbitrarily large, so state is stored in tables that support regular joins, rather
than in one state store entry per series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.feeds import ALL_FEEDS, POLL_KEYS, group_feeds_by_table
from feedtide.operators.frames import union_all
from feedtide.operators.polls import BASELINE, COMPARED, classify_polls
from feedtide.operators.skew import build_distinct_key_filter
from feedtide.sinks.reports import PollBatch
from feedtide.sinks.state import SnapshotState
from feedtide.sinks.tables import Table, Workspace
from feedtide.sources.readings import RowFilter, read_items, to_readings
from feedtide.sources.tables import SCHEMAS, Tables, read_stream
from feedtide.streaming.batches import start_stream

LEDGER_SCHEMA = f"{SCHEMAS['polls']}, verdict string, prev_poll_id bigint"

# Limits on the buckets that a batch's poll IDs are grouped into, and on the ranges those are merged into.
_ID_CELLS, _ID_RANGES = 1024, 8


@dataclass(frozen=True)
class PollProcessor:
    """Diffs each incoming poll, optionally limited to ``feeds``, against its series' last accepted poll.

    Each batch first records every poll in the ``ledger`` as failed, late, baseline or compared. It
    then calls ``report`` to write output under the batch ID, and commits state last. An interrupted
    batch is retried and overwrites its partial output.

    Only series that pass the ``watched`` filter are processed. With ``rebaseline``, each collector run
    takes a new baseline, so changes made while the collector was down are not reported.
    """

    tables: Tables
    workspace: Workspace
    report: Callable[[PollBatch], object]
    feeds: Sequence[str] | None = None
    rebaseline: bool = False
    watched: RowFilter | None = None

    @property
    def ledger(self) -> Table:
        """The log of all received polls, with each one's status in ``verdict``."""
        return self.workspace.table("ledger", LEDGER_SCHEMA)

    @cached_property
    def state(self) -> SnapshotState:
        """The last accepted snapshot of each series."""
        return SnapshotState(self.workspace)

    def start(self, inbox: str, interval: float | None = None) -> StreamingQuery:
        """Start streaming manifest files from ``inbox``."""
        polls = read_stream(self.tables.spark, "polls", inbox)
        return start_stream(polls, self.workspace, self.handle_batch, interval)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of manifest rows, skipping it if it is already committed."""
        if not self.state.is_due(batch_id):
            return
        if self.feeds is not None:
            batch = batch.filter(F.col("feed").isin(*self.feeds))
        if self.watched is not None:
            batch = self.watched(batch)
        polls = self.ledger.append(
            classify_polls(batch, self.state.cursor(), self.rebaseline), batch_id
        )
        accepted = polls.filter(F.col("verdict").isin(BASELINE, COMPARED))
        accepted_count, id_ranges = compute_id_ranges(accepted)

        # Predicate pushdown skips Parquet row groups outside the ranges. Full rows are read once, into state.
        in_range = reduce(
            or_,
            (F.col("poll_id").between(*bounds) for bounds in id_ranges),
            F.lit(False),
        )
        tables = self.tables.refreshed()
        feeds = self.feeds or ALL_FEEDS
        stored_keys = union_all(
            tables[name].filter(in_range).select(*POLL_KEYS)
            for name in group_feeds_by_table(feeds)
        )
        filter_accepted = build_distinct_key_filter(
            accepted.select(*POLL_KEYS), stored_keys, accepted_count
        )
        items = read_items(
            tables, feeds, lambda df: filter_accepted(df.filter(in_range))
        )
        baselines, pairs = (
            polls.filter(F.col("verdict") == status) for status in (BASELINE, COMPARED)
        )
        readings = self.state.stage(to_readings(items), pairs)
        self.report(PollBatch(batch_id, baselines, pairs, items, readings))
        self.state.commit(accepted)


def compute_id_ranges(polls: DataFrame) -> tuple[int, list[tuple[int, int]]]:
    """Return the row count of ``polls`` and a few ranges covering their IDs, split at the widest gaps."""
    count, min_id, max_id = polls.agg(
        F.count("*"), F.min("poll_id"), F.max("poll_id")
    ).first()
    if not count:
        return 0, []
    bucket = F.shiftright("poll_id", ((max_id - min_id) // _ID_CELLS).bit_length())
    buckets = sorted(
        row[1:]
        for row in polls.groupBy(bucket)
        .agg(F.min("poll_id"), F.max("poll_id"))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _ID_RANGES - 1]), len(buckets)]
    return count, [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    ]
