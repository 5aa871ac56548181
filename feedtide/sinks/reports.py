"""Per-batch table writes and webhook notifications for incremental monitors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedtide.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    detect_alerts,
    snapshot_metrics,
)
from feedtide.operators.frames import union_all
from feedtide.operators.notify import build_log, build_outbox
from feedtide.operators.rejects import find_invalid_items, find_null_differences
from feedtide.session import run_concurrently
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import Transport, deliver_batch
from feedtide.sources.readings import Readings
from feedtide.sources.tables import Tables

METRIC_SCHEMA = "feed string, scope string, poll_id bigint, metric string, value bigint"


@dataclass(frozen=True)
class PollBatch:
    """A batch's accepted polls and their item rows. ``readings`` also includes the previous polls' snapshots."""

    number: int
    baselines: DataFrame
    pairs: DataFrame
    items: Mapping[str, DataFrame]
    readings: Readings


@dataclass(frozen=True)
class AlertReporter:
    """Appends a batch's ``alerts`` to the workspace, keyed by batch number, and returns them.

    With ``notify``, also appends to ``alert_log`` and ``outbox``; if a ``transport`` is set, delivers that
    outbox and stores the receipts in ``receipts_in`` (default: the workspace). With ``audit``, appends to
    ``opening_figures`` and ``rejects``. Reprocessing a batch overwrites its previous output.
    """

    tables: Tables
    workspace: Workspace
    rules: AlertRules = DEFAULT_RULES
    notify: bool = True
    audit: bool = False
    transport: Transport | None = None
    receipts_in: Workspace | None = None

    def __call__(self, batch: PollBatch) -> DataFrame:
        alerts, _ = run_concurrently(
            self.tables.spark, lambda: self._alert(batch), lambda: self._audit(batch)
        )
        return alerts

    def _alert(self, batch: PollBatch) -> DataFrame:
        alerts = detect_alerts(batch.readings, batch.pairs, self.rules)
        alerts = self.workspace.table("alerts").append(alerts, batch.number)
        if self.notify:
            routes = self.tables.refreshed()["routes"]
            outputs = {
                "alert_log": build_log(alerts, routes),
                "outbox": build_outbox(alerts, routes),
            }
            outbox = self.workspace.append_all(outputs, batch.number)["outbox"]
            if self.transport is not None:
                deliver_batch(
                    outbox,
                    routes,
                    self.receipts_in or self.workspace,
                    batch.number,
                    self.transport,
                )
        return alerts

    def _audit(self, batch: PollBatch) -> None:
        if self.audit:
            rejects = [
                *find_invalid_items(batch.items),
                find_null_differences(batch.readings.counters, batch.pairs),
            ]
            outputs = {
                "opening_figures": snapshot_metrics(batch.readings, batch.baselines),
                "rejects": union_all(rejects, fill_missing=True),
            }
            self.workspace.append_all(outputs, batch.number)
