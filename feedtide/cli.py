"""Command-line interface. Logs only counts and paths, because rows may contain secret keys."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.catalog import JOBS
from feedtide.operators.alerts import ALERT_SCHEMA, AlertRules
from feedtide.operators.notify import build_outbox
from feedtide.operators.watch_list import DEFAULT_LOG_LEVEL, LOG_LEVELS
from feedtide.plans.alerting.monitors import monitor_watch_list
from feedtide.plans.ingestion.pages import ingest_raw_pages
from feedtide.plans.ingestion.retention import history_expiry
from feedtide.plans.ingestion.snapshots import monitor_cycle
from feedtide.plans.inventory.audits import stack_test
from feedtide.plans.inventory.changes import changes_delete, stack_build
from feedtide.plans.inventory.provision import stack_provision
from feedtide.session import build_session
from feedtide.sinks.retries import RetryPolicy, deliver_in_order
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import (
    TIMEOUT_SECONDS,
    deliver,
    make_http_transport,
    make_dry_run_transport,
)
from feedtide.sources.tables import Tables
from feedtide.streaming.live import LiveMonitor
from feedtide.streaming.monitors import build_alert_monitor

log = logging.getLogger("feedtide")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(args.log_level)
    spark = SparkSession.getActiveSession() or build_session(f"feedtide {args.command}")
    return args.handler(spark, args) or 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_options.add_argument(
        "--out", required=True, help="folder for output tables and state"
    )
    common_options.add_argument(
        "--log-level", type=str.upper, choices=LOG_LEVELS, default=DEFAULT_LOG_LEVEL
    )
    rule_options = argparse.ArgumentParser(add_help=False)
    rule_options.add_argument(
        "--max-names", type=int, help="name at most this many members per alert"
    )
    rule_options.add_argument(
        "--no-net-gate",
        action="store_true",
        help="report a file's growth even if others shrank",
    )
    scope_options = argparse.ArgumentParser(add_help=False)
    scope_options.add_argument(
        "--watch-list", action="store_true", help="only the validly configured projects"
    )
    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--inbox", required=True, help="folder in which the Parquet files arrive"
    )
    stream_options.add_argument(
        "--interval",
        type=float,
        help="seconds between batches; without it, catch up and stop",
    )
    stream_options.add_argument(
        "--post", action="store_true", help="post each batch to the webhooks"
    )

    parser = argparse.ArgumentParser(
        prog="feedtide", description="Monitor polled project feeds."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, parents=[common_options, *parents]
        )
        command.set_defaults(handler=handler)
        return command

    add_command("monitor", _run_monitor, rule_options)
    add_command("cycle", _run_cycle, rule_options, scope_options)
    add_command(
        "stream", _run_stream, rule_options, scope_options, stream_options
    ).add_argument(
        "--rebaseline",
        action="store_true",
        help="take a silent baseline at each collector start",
    )
    add_command("live", _run_live, rule_options, scope_options, stream_options)
    deliver_parser = add_command("deliver", _run_deliver)
    deliver_parser.add_argument(
        "--post", action="store_true", help="really post; the default rehearses"
    )
    deliver_parser.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds per post"
    )
    deliver_parser.add_argument(
        "--retry",
        action="store_true",
        help="post in order and try passing failures again",
    )
    deliver_parser.add_argument(
        "--pause",
        type=float,
        default=RetryPolicy.pause_seconds,
        help="seconds between a post's attempts",
    )
    add_command("ingest", _run_ingest)
    add_command("expire", _run_expire).add_argument(
        "--cut",
        type=datetime.fromisoformat,
        required=True,
        help="keep the alerts from this UTC time on",
    )
    provision_parser = add_command("provision", _run_provision)
    provision_parser.add_argument(
        "--dry-run", action="store_true", help="count the outcomes but write nothing"
    )
    provision_parser.add_argument(
        "--inventory", help="folder of the resource tables, if not that of --data"
    )
    add_command("build", _run_build).add_argument(
        "--dry-run",
        action="store_true",
        help="write the change set but not the inventory",
    )
    add_command("test", _run_test)
    add_command("teardown", _run_teardown)
    add_command("run", _run).add_argument("job", choices=sorted(JOBS), metavar="JOB")
    return parser


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Monitor the watch list over the stored history."""
    summary = monitor_watch_list(spark, args.data, args.out, _build_alert_rules(args))
    written = Workspace(spark, args.out).write("run_summary", summary)
    log.info("monitored %d feeds into %s", written.count(), args.out)


def _run_cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare newly landed pages with the stored state and update it."""
    alerts = monitor_cycle(
        spark,
        args.data,
        args.out,
        _build_alert_rules(args),
        args.watch_list,
        full_report=True,
    )
    _log_counts("alerts", alerts, "feed")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the monitors on incoming polls."""
    monitor = build_alert_monitor(
        Tables(spark, args.data),
        Workspace(spark, args.out),
        _build_alert_rules(args),
        rebaseline=args.rebaseline,
        transport=make_http_transport() if args.post else None,
        watch_list=args.watch_list,
        audit=True,
    )
    _await_query(monitor.start(args.inbox, args.interval), args)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the streaming pipeline from page ingestion to alert delivery."""
    transport = make_http_transport() if args.post else None
    tables = Tables(spark, args.data)
    workspace = Workspace(spark, args.out)
    monitor = LiveMonitor(
        tables, workspace, _build_alert_rules(args), args.watch_list, transport
    )
    _await_query(monitor.start(args.inbox, args.interval), args)


def _await_query(query: StreamingQuery, args: argparse.Namespace) -> None:
    log.info("following %s", args.inbox)
    _run_until_signalled(query)
    log.info("stopped; the next start resumes from %s", args.out)


def _run_until_signalled(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, or stop it on SIGINT or SIGTERM.

    PySpark's default signal handler would call into the JVM during ``awaitTermination`` and break that call.
    """
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda signum, _: received_signals.append(signum))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not (received_signals or query.awaitTermination(1)):
            pass
    finally:
        query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post the alerts in the output directory that have no delivery receipt yet."""
    workspace = Workspace(spark, args.out)
    routes = Tables(spark, args.data)["routes"]
    outbox = build_outbox(workspace.table("alerts", ALERT_SCHEMA).read(), routes)
    transport = make_http_transport() if args.post else make_dry_run_transport()
    receipt_workspace = workspace if args.post else workspace.child("rehearsal")
    if args.retry:
        policy = RetryPolicy(
            pause_seconds=args.pause if args.post else 0, timeout=args.timeout
        )
        receipts = deliver_in_order(
            outbox, routes, receipt_workspace, transport, policy
        )
    else:
        receipts = deliver(outbox, routes, receipt_workspace, transport, args.timeout)
    _log_counts("receipts", receipts, "outcome")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the complete landed polls into row tables."""
    _log_counts("landed polls", ingest_raw_pages(spark, args.data, args.out), "status")


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the history, excluding expired polls."""
    summary = Workspace(spark, args.out).write(
        "expiry", history_expiry(spark, args.data, args.out, args.cut)
    )
    dropped_counts = summary.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("polls_dropped", "rows_dropped"))
    )
    log.info("dropped %d polls and %d rows", *dropped_counts.first())


def _run_provision(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge, build and validate the requested stacks."""
    resources = stack_provision(
        spark, args.data, args.out, args.dry_run, args.inventory
    )
    _log_counts(
        "resources",
        resources.withColumn("end", F.concat_ws(" and ", "action", "status")),
        "end",
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the desired resources into the inventory."""
    _log_counts(
        "resources", stack_build(spark, args.data, args.out, args.dry_run), "action"
    )


def _run_test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate every stack and exit with status 1 if any fails."""
    results = stack_test(spark, args.data, args.out)
    failed = (
        Workspace(spark, args.out)
        .write("stack_verdicts", results)
        .filter(~F.col("passed"))
    )
    failed_count = failed.count()
    log.info("%d stacks failed", failed_count)
    return int(failed_count > 0)


def _run_teardown(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the delete operations needed to tear down the desired stacks."""
    _log_counts("deletes", changes_delete(spark, args.data, args.out), "resource_type")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job by name and write its output to OUT/JOB/result."""
    job = JOBS[args.job]
    workspace = Workspace(spark, args.out).child(args.job)
    options = (
        {"out_dir": workspace.folder}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = workspace.write("result", job(spark, args.data, **options))
    log.info("wrote %d rows to %s", result.count(), workspace.path("result"))


def _build_alert_rules(args: argparse.Namespace) -> AlertRules:
    return AlertRules(net_gate=not args.no_net_gate, max_names=args.max_names)


def _log_counts(label: str, df: DataFrame, group_column: str) -> None:
    counts = sorted(df.groupBy(group_column).count().collect())
    log.info(
        "%s: %s",
        label,
        ", ".join(f"{count} {name}" for name, count in counts) or "none",
    )
