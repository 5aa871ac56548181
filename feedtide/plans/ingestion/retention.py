"""Expire old polls from the stored history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import ROW_TABLES, SERIES_KEYS
from feedtide.functions.times import timestamp_ntz_literal
from feedtide.operators.frames import union_all, fill_nulls_with_zero
from feedtide.operators.polls import filter_successful_polls
from feedtide.operators.skew import materialize_for_join, skew_join
from feedtide.sinks.tables import Workspace
from feedtide.sources.tables import Tables

DEFAULT_EXPIRY_CUT = datetime(2025, 3, 10)


def history_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = DEFAULT_EXPIRY_CUT,
) -> DataFrame:
    """Copy the history needed for alerts from ``cut`` onward; return kept and dropped counts per series.

    Each series is retained from its *anchor* poll onward: the successful poll preceding the first one
    at or after the cutoff, or the latest if there is none. This preserves recent alerts and current
    snapshots. The input is not modified, and any batch job can use ``out_dir`` as its input directory.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    history = {name: tables[name] for name in ("polls", *ROW_TABLES)}
    anchors = materialize_for_join(find_anchor_polls(history["polls"], cut))

    def apply_retention(name: str) -> DataFrame:
        is_retained = F.isnull("anchor_poll_id") | (
            F.col("poll_id") >= F.col("anchor_poll_id")
        )
        return (
            history[name]
            .join(anchors, SERIES_KEYS, "left")
            .filter(is_retained)
            .select(*history[name].columns)
        )

    retained = workspace.write_all({name: apply_retention(name) for name in ROW_TABLES})
    retained["polls"] = workspace.write("polls", apply_retention("polls"))
    counts = _count_polls_and_rows(history, "polls", "rows").join(
        _count_polls_and_rows(retained, "polls_kept", "rows_kept"), SERIES_KEYS, "left"
    )
    return (
        fill_nulls_with_zero(counts, "polls_kept", "rows_kept")
        .join(anchors, SERIES_KEYS, "left")
        .select(
            "feed",
            "scope",
            "anchor_poll_id",
            "polls_kept",
            (F.col("polls") - F.col("polls_kept")).alias("polls_dropped"),
            "rows_kept",
            (F.col("rows") - F.col("rows_kept")).alias("rows_dropped"),
        )
    )


def find_anchor_polls(polls: DataFrame, cut: datetime) -> DataFrame:
    """Return each series' anchor, if any: the highest successful poll ID below all those from ``cut`` onward."""
    polls = filter_successful_polls(polls)
    first_recent = (
        polls.filter(F.col("polled_at") >= timestamp_ntz_literal(cut))
        .groupBy(*SERIES_KEYS)
        .agg(F.min("poll_id").alias("first"))
    )
    older_polls = skew_join(polls, first_recent, SERIES_KEYS, "left").filter(
        F.isnull("first") | (F.col("poll_id") < F.col("first"))
    )
    return older_polls.groupBy(*SERIES_KEYS).agg(
        F.max("poll_id").alias("anchor_poll_id")
    )


def _count_polls_and_rows(
    history: Mapping[str, DataFrame], poll_count_col: str, row_count_col: str
) -> DataFrame:
    records = union_all(
        df.select(*SERIES_KEYS, F.lit(name == "polls").alias("is_poll"))
        for name, df in history.items()
    )
    return records.groupBy(*SERIES_KEYS).agg(
        F.count_if("is_poll").alias(poll_count_col),
        F.count_if(~F.col("is_poll")).alias(row_count_col),
    )
