"""Helpers to start a stream, maintain running totals across micro-batches, and replay stored rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import epoch_micros, from_epoch_micros
from feedtide.sinks.tables import Table, Workspace

REPLAY_BATCHES = 3


def start_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    handle_batch: Callable[[DataFrame, int], None],
    interval: float | None = None,
) -> StreamingQuery:
    """Start a query that passes a micro-batch to ``handle_batch`` every ``interval`` seconds.

    Without an interval, the query processes all available data and stops. In both cases it resumes from
    the workspace's ``checkpoint`` and may replay its last batch with the same batch ID.
    """
    trigger = {"availableNow": True}
    if interval is not None:
        trigger = {"processingTime": f"{int(interval * 1000)} milliseconds"}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.path("checkpoint"))
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally updated aggregate table. Columns not in ``merges`` form the grouping key.

    Each batch writes only its own keys, versioned by batch ID, so replaying a batch is idempotent.
    """

    table: Table
    merges: Mapping[str, Callable[[str], Column]]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate one batch and add it to the totals."""
        self.table.accumulate(self._merged(batch_df), batch_id, shrink=self._merged)

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._merged(self.table.read())

    def _merged(self, df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in self.merges]
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merges.items())
        )


def split_by_time(
    df: DataFrame, column: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal ranges of the timestamp ``column``, earliest first."""
    timestamp = F.col(column)
    min_ts, max_ts = df.agg(
        epoch_micros(F.min(timestamp)), epoch_micros(F.max(timestamp))
    ).first()
    if min_ts is None:
        return []
    bounds = [
        from_epoch_micros(min_ts + (max_ts + 1 - min_ts) * i // num_batches)
        for i in range(num_batches + 1)
    ]
    return [
        df.filter((timestamp >= start) & (timestamp < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    batches: Sequence[DataFrame],
    workspace: Workspace,
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Write the batches to the workspace's ``inbox`` one at a time, running the stream after each.

    ``start_query`` receives the inbox path and must start the stream without an interval. Batches
    already written by an earlier replay into this workspace are not written again.
    """
    inbox = workspace.table("inbox")
    next_batch_id = inbox.next_version()
    for batch_id, batch_df in enumerate(batches):
        if batch_id >= next_batch_id:
            inbox.append(batch_df, batch_id)
        if batch_id >= next_batch_id - 1:
            start_query(f"{inbox.path}/*").awaitTermination()
