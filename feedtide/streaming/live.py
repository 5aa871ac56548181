"""End-to-end streaming monitor, from page ingestion to notification delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.feeds import ALERT_KEYS, POLL_KEYS, SERIES_KEYS
from feedtide.operators.alerts import DEFAULT_RULES, AlertRules
from feedtide.operators.frames import (
    empty_frame,
    top_n_per_group,
    union_all,
    fill_nulls_with_zero,
)
from feedtide.operators.polls import (
    BASELINE,
    COMPARED,
    LATE,
    classify_polls,
    with_cursor_position,
)
from feedtide.operators.rejects import NULL_DIFFERENCE
from feedtide.operators.watch_list import invalid_projects, of_watched_series
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.reports import METRIC_SCHEMA, PollBatch, AlertReporter
from feedtide.sinks.state import CURSOR_SCHEMA, SnapshotState
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import (
    DELIVERED,
    Transport,
    make_dry_run_transport,
    read_single_attempt_receipts,
)
from feedtide.sources.pages import (
    LANDED_RUN_ID,
    is_valid_page,
    parse_page_items,
    to_row_tables,
)
from feedtide.sources.readings import (
    build_selective_poll_filter,
    read_readings,
    to_readings,
)
from feedtide.sources.tables import SCHEMAS, Tables, get_table_columns, read_stream
from feedtide.streaming.batches import (
    REPLAY_BATCHES,
    replay,
    start_stream,
    split_by_time,
)

_PAGE_GROUP_KEY = [*POLL_KEYS, "page_count"]


class LiveMonitor:
    """Assembles pages into polls, diffs each against the previous one, and reports and posts the changes.

    A poll is ready once a valid copy of every page has landed, and is accepted only if it is newer than
    its series' cursor. The watch list and the stored polls are read at startup: a series' baseline is
    its latest stored poll, or its first accepted poll if none is stored.

    Each batch appends to ``opening_figures``, ``alerts``, ``alert_log``, ``outbox``, ``rejects`` and
    ``skipped_polls``, and writes its accepted polls to ``history``, a directory that the batch jobs can
    use as input. State is committed last, so an interrupted batch is retried and overwrites its partial
    output. Without a ``transport``, delivery is a dry run.
    """

    def __init__(
        self,
        tables: Tables,
        workspace: Workspace,
        rules: AlertRules = DEFAULT_RULES,
        watch_list: bool = True,
        transport: Transport | None = None,
    ) -> None:
        self.tables, self.workspace = tables, workspace
        self.state = SnapshotState(workspace)
        self._waiting = workspace.table("waiting_pages", SCHEMAS["raw_pages"])
        self._receipts_in = workspace if transport else workspace.child("rehearsal")
        transport = transport or make_dry_run_transport()
        self._report = AlertReporter(
            tables,
            workspace,
            rules,
            audit=True,
            transport=transport,
            receipts_in=self._receipts_in,
        )
        self._watched = (
            of_watched_series(tables["projects"]) if watch_list else lambda df: df
        )
        self._is_caught_up = False
        if watch_list:
            workspace.write("invalid_projects", invalid_projects(tables["projects"]))

    def start(self, inbox: str, interval: float | None = None) -> StreamingQuery:
        """Report the stored baselines if the workspace is new, then stream page files from ``inbox``."""
        spark = self.tables.spark
        if self.state.next_version() == 0:
            self._advance(empty_frame(spark, SCHEMAS["raw_pages"]), 0)
        return start_stream(
            read_stream(spark, "raw_pages", inbox),
            self.workspace,
            self.handle_batch,
            interval,
        )

    def handle_batch(self, pages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of pages, skipping it if it is already committed."""
        if self.state.is_due(batch_id + 1):
            self._advance(pages, batch_id + 1)

    def events(self) -> DataFrame:
        """Return all events so far: ``opening`` metrics, ``alert`` rows and ``malformed`` comparisons."""
        table = self.workspace.table
        is_delivered = F.col("outcome") == DELIVERED
        deliveries = (
            read_single_attempt_receipts(self._receipts_in)
            .groupBy(*ALERT_KEYS)
            .agg(
                F.count_if(is_delivered).alias("delivered"),
                F.count_if(~is_delivered).alias("failed"),
            )
        )
        counts = (
            table("alerts")
            .read()
            .select(*ALERT_KEYS, F.col("new_count").alias("value"))
        )
        malformed = table("rejects").read().filter(F.col("reason") == NULL_DIFFERENCE)
        events_by_type = {
            "opening": table("opening_figures", METRIC_SCHEMA)
            .read()
            .withColumnRenamed("metric", "subject"),
            "alert": table("alert_log")
            .read()
            .join(counts, ALERT_KEYS)
            .join(deliveries, ALERT_KEYS, "left"),
            "malformed": malformed.select(*POLL_KEYS, F.lit("").alias("subject")),
        }
        events = union_all(
            (
                df.withColumn("event", F.lit(name))
                for name, df in events_by_type.items()
            ),
            True,
        )
        return fill_nulls_with_zero(events, "delivered", "failed").select(
            "feed",
            "scope",
            "poll_id",
            "event",
            "subject",
            "value",
            "line",
            "delivered",
            "failed",
        )

    def _advance(self, new_pages: DataFrame, version: int) -> None:
        spark = self.tables.spark
        all_pages = self._waiting.read(version - 1).unionByName(
            self._watched(new_pages).filter(is_valid_page())
        )
        deduplicated = top_n_per_group(
            all_pages, [*_PAGE_GROUP_KEY, "page"], ["landed_at"], 1
        ).drop("place")
        pages, stored_polls = run_concurrently(
            spark, lambda: checkpoint(deduplicated), self._unseen_stored_polls
        )
        ready_polls = classify_polls(
            checkpoint(_find_ready_polls(pages)), self.state.cursor(stored_polls)
        )
        ready_polls = self.workspace.table("ledger").append(ready_polls, version)
        accepted = ready_polls.filter(F.col("verdict") != LATE)
        cursor_updates = union_all(
            [accepted, stored_polls.withColumn("verdict", F.lit(BASELINE))],
            fill_missing=True,
        )
        accepted_pages = checkpoint(pages.join(accepted, _PAGE_GROUP_KEY, "left_semi"))

        def report() -> None:
            items = parse_page_items(accepted_pages)
            incoming = to_readings(items)
            if not self._is_caught_up:
                incoming = incoming.union(
                    read_readings(
                        self.tables, keep=build_selective_poll_filter(stored_polls)
                    )
                )
            baselines, pairs = (
                cursor_updates.filter(F.col("verdict") == status)
                for status in (BASELINE, COMPARED)
            )
            readings = self.state.stage(incoming, pairs)
            self._report(
                PollBatch(
                    version,
                    baselines,
                    pairs,
                    parse_page_items(accepted_pages, with_json=True),
                    readings,
                )
            )

        def append_history() -> None:
            history = self.workspace.child("history")
            history.append_all(to_row_tables(accepted_pages), version)
            history.table("polls").append(
                accepted.select(*get_table_columns("polls")), version
            )

        run_concurrently(
            spark,
            report,
            append_history,
            lambda: self._set_aside(pages, ready_polls, cursor_updates, version),
        )
        self.state.commit(cursor_updates)
        self._is_caught_up = True
        self._waiting.discard_own(keep={version - 1, version})

    def _unseen_stored_polls(self) -> DataFrame:
        if self._is_caught_up:
            return empty_frame(self.tables.spark, CURSOR_SCHEMA)
        return self.state.behind(self._watched(self.tables["polls"]))

    def _set_aside(
        self,
        pages: DataFrame,
        ready_polls: DataFrame,
        cursor_updates: DataFrame,
        version: int,
    ) -> None:
        """Buffer the pages that are newer than the cursor, and record late or superseded polls as skipped."""
        pages = with_cursor_position(pages, self.state.cursor(cursor_updates))
        closed_polls = (
            pages.filter(~F.col("is_newer"))
            .select(*POLL_KEYS)
            .distinct()
            .join(ready_polls, POLL_KEYS, "left")
        )
        reason = F.coalesce("verdict", F.lit("overtaken")).alias("reason")
        skipped = closed_polls.filter(
            F.isnull("verdict") | (F.col("verdict") == LATE)
        ).select(*POLL_KEYS, reason)
        self.workspace.table("skipped_polls").append(skipped, version)
        self._waiting.write(
            pages.filter("is_newer").select(*get_table_columns("raw_pages")), version
        )


def live_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    transport: Transport | None = None,
) -> DataFrame:
    """Replay the raw pages through a :class:`LiveMonitor` and return the watched projects' events."""
    tables = Tables(spark, data_dir)
    monitor = LiveMonitor(tables, Workspace(spark, out_dir), transport=transport)
    pages = tables["raw_pages"]
    replay(
        split_by_time(pages, "landed_at", batches) or [pages],
        monitor.workspace,
        monitor.start,
    )
    return monitor.events()


def _find_ready_polls(pages: DataFrame) -> DataFrame:
    """Return a manifest row per complete poll. If page counts conflict, use the group that completed first."""
    page_groups = pages.groupBy(*_PAGE_GROUP_KEY).agg(
        F.count("*").alias("pages"),
        F.max("landed_at").alias("landed_at"),
        F.min("polled_at").alias("polled_at"),
    )
    first_completed = F.min(F.struct("landed_at", "page_count", "polled_at")).alias(
        "first"
    )
    ready_polls = (
        page_groups.filter(F.col("pages") == F.col("page_count"))
        .groupBy(*POLL_KEYS)
        .agg(first_completed)
    )
    run_id = F.lit(LANDED_RUN_ID).cast("bigint").alias("run_id")
    return ready_polls.select(
        "poll_id", *SERIES_KEYS, "first.*", run_id, F.lit(True).alias("ok")
    )
