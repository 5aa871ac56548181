"""Streaming drift detection on resource listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.audit import DRIFTED, OK, check_listings
from feedtide.sinks.scratch import materialize
from feedtide.sinks.tables import Workspace
from feedtide.sources.resources import (
    RESOURCE_KEY,
    read_desired,
    with_storage_account_names,
)
from feedtide.sources.tables import Tables, read_stream
from feedtide.streaming.batches import (
    REPLAY_BATCHES,
    RunningTotals,
    replay,
    start_stream,
    split_by_time,
)

_STATUS_SCHEMA = (
    "resource_type string, subscription_id string, resource_group string, parent string, "
    "name string, listings bigint, latest struct<listed_at:timestamp_ntz,passes:boolean>, "
    "last_ok_at timestamp_ntz"
)


def start_drift_watch(
    tables: Tables, workspace: Workspace, inbox: str, interval: float | None = None
) -> StreamingQuery:
    """Check the listings in ``inbox`` against the desired resources and upsert into ``verdicts``.

    The status is aggregated with a sum and two maxima, so listings may arrive out of order. The
    desired resources are read once, at startup.
    """
    status_table = _get_status_table(workspace)
    desired = materialize(read_desired(tables))

    def handle_batch(listings: DataFrame, batch_id: int) -> None:
        status_updates = check_listings(
            desired, with_storage_account_names(listings)
        ).select(
            *RESOURCE_KEY,
            F.lit(1).alias("listings"),
            F.struct("listed_at", "passes").alias("latest"),
            F.when(F.col("passes"), F.col("listed_at")).alias("last_ok_at"),
        )
        status_table.add(status_updates, batch_id)

    listings = read_stream(tables.spark, "observed_resources", inbox)
    return start_stream(listings, workspace, handle_batch, interval)


def read_drift_status(workspace: Workspace) -> DataFrame:
    """Return each listed resource's ``status`` as of its latest listing, and when it last passed."""
    return (
        _get_status_table(workspace)
        .read()
        .select(
            *RESOURCE_KEY,
            "listings",
            F.when(F.col("latest.passes"), OK).otherwise(DRIFTED).alias("status"),
            F.col("latest.listed_at").alias("last_listed_at"),
            "last_ok_at",
        )
    )


def stream_resource_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored listings as a stream and return :func:`read_drift_status`."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    micro_batches = split_by_time(tables["observed_resources"], "listed_at", batches)
    replay(micro_batches, workspace, partial(start_drift_watch, tables, workspace))
    return read_drift_status(workspace)


def _get_status_table(workspace: Workspace) -> RunningTotals:
    aggregations = {"listings": F.sum, "latest": F.max, "last_ok_at": F.max}
    return RunningTotals(workspace.table("verdicts", _STATUS_SCHEMA), aggregations)
