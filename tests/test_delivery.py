"""Tests for webhook delivery. No test accesses the network, and all URLs are fake."""

from __future__ import annotations

import hashlib
import json
import urllib.error
import uuid
from collections import Counter, defaultdict
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedtide.operators.notify import build_outbox
from feedtide.plans.alerting.monitors import build_historical_alerts
from feedtide.plans.alerting.notifications import deliver_alerts, delivery_retries
from feedtide.session import checkpoint
from feedtide.sinks.retries import RetryPolicy
from feedtide.sinks.tables import Workspace
from feedtide.sinks.webhooks import deliver, make_http_transport
from feedtide.sources.tables import Tables
from tests.comparison import run_sql_definition, sort_rows, collect_sorted_rows
from tests.tables import PollHistoryBuilder


class RecordingTransport:
    """Fake transport that records each request on disk, since it runs in worker processes."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        folder.mkdir()

        def transport(url: str, payload: str, timeout: float) -> int:
            (folder / uuid.uuid4().hex).write_text(json.dumps([url, payload, timeout]))
            if "broken" in url:
                raise TimeoutError(f"no answer from {url}")
            return 404 if "unknown" in url else 204

        self.transport = transport

    def posts(self) -> list[list]:
        return sorted(json.loads(path.read_text()) for path in self.folder.iterdir())


@pytest.fixture
def history():
    history = PollHistoryBuilder()
    history.series("installs", "tool", (1, 1, 1), (2, 2, 2))
    history.series("installs", "unrouted", (1, 1, 1), (2, 2, 2))
    for url in (
        "https://broken/secret",
        "https://unknown/secret",
        "https://good/secret",
        "",
        None,
    ):
        history.add("routes", scope="tool", channel="slack", url=url)
    for _ in range(2):
        history.add(
            "routes", scope="tool", channel="discord", url="https://also/secret"
        )
    return history


def test_failures_are_isolated_and_urls_are_not_persisted(
    spark, history, tmp_path, out_dir
):
    recorder = RecordingTransport(tmp_path / "posts")
    outcomes_df = deliver_alerts(
        spark, history.write(tmp_path), out_dir, recorder.transport, timeout=3
    )
    assert collect_sorted_rows(
        outcomes_df, "channel", "delivered", "refused", "errored"
    ) == [
        ("discord", 1, 0, 0),
        ("slack", 1, 1, 1),
    ]
    payload = '{"content":"🍺 1 new homebrew download for tool"}'
    assert recorder.posts()[0] == ["https://also/secret", payload, 3]
    output_rows = [
        pq.read_table(path).to_pylist() for path in Path(out_dir).rglob("*.parquet")
    ]
    assert "TimeoutError" in str(output_rows) and "secret" not in str(output_rows)


def test_rerun_sends_only_posts_without_receipts(spark, history, tmp_path, out_dir):
    recorder = RecordingTransport(tmp_path / "posts")
    data_dir = history.write(tmp_path / "before")
    deliver_alerts(spark, data_dir, out_dir)
    deliver_alerts(spark, data_dir, out_dir, recorder.transport)
    assert len(recorder.posts()) == 4
    history.poll("installs", "tool", (9, 9, 9))
    deliver_alerts(
        spark, history.write(tmp_path / "after"), out_dir, recorder.transport
    )
    assert len(recorder.posts()) == len(set(map(tuple, recorder.posts()))) == 8


def test_batched_delivery_sends_each_post_once(spark, history, tmp_path, out_dir):
    history.series("installs", "tool", (4, 4, 4), (7, 7, 7))
    tables = Tables(spark, history.write(tmp_path))
    workspace = Workspace(spark, out_dir)
    outbox_df = checkpoint(
        build_outbox(build_historical_alerts(tables), tables["routes"])
    )
    recorder = RecordingTransport(tmp_path / "posts")
    receipts_df = deliver(
        outbox_df, tables["routes"], workspace, recorder.transport, posts_per_wave=2
    )
    assert len(workspace.table("receipts").versions()) == 3
    assert (
        receipts_df.count()
        == len(recorder.posts())
        == len(set(map(tuple, recorder.posts())))
        == 12
    )


def test_retries_only_transient_failures_and_persists_abandoned_webhooks(
    spark, history, tmp_path, out_dir
):
    def rate_limited_transport(url: str, payload: str, timeout: float) -> int:
        return 200 if "also" in url else 429

    recorder = RecordingTransport(tmp_path / "posts")
    policy = RetryPolicy(max_attempts=2, max_exhausted=2, pause_seconds=0)
    deliver_alerts(
        spark, history.write(tmp_path / "in"), out_dir, rate_limited_transport
    )
    for installs in (3, 4, 5):
        posts_df = delivery_retries(
            spark,
            history.write(tmp_path / str(installs)),
            out_dir,
            recorder.transport,
            policy,
        )
        history.poll("installs", "tool", (installs,) * 3)
    calls_by_host = Counter(url.split("/")[2] for url, _, _ in recorder.posts())
    assert calls_by_host == {"also": 2, "good": 3, "unknown": 1, "broken": 4}
    assert Counter(row.outcome for row in posts_df.collect()) == dict(
        delivered=5, refused=1, exhausted=2, abandoned=3
    )

    workspace = Workspace(spark, out_dir)
    assert collect_sorted_rows(
        workspace.table("given_up_webhooks").read(), "reason"
    ) == [("gone",), ("stays_down",)]
    assert workspace.table("attempt_receipts").read().count() == calls_by_host.total()
    assert (
        workspace.table("undelivered_posts")
        .read()
        .filter("payload is not null")
        .count()
        == 6
    )
    assert "secret" not in str(
        [pq.read_table(path).to_pylist() for path in Path(out_dir).rglob("*.parquet")]
    )


def test_simulated_retries_match_reference_implementation(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    queues = defaultdict(list)
    responses = {
        (url, request_number): status
        for url, request_number, status in tables["webhook_replies"].collect()
    }
    alerts_by_scope = defaultdict(list)
    for feed, scope, poll_id, subject, *_ in run_sql_definition(
        "all_alerts", sample_dir
    ):
        alerts_by_scope[scope].append((feed, scope, poll_id, subject))
    for scope, channel, url in run_sql_definition("live_routes", sample_dir):
        queues[url] += [(*alert, channel) for alert in alerts_by_scope[scope]]

    expected = []
    for url, queue in queues.items():
        default_status = (
            200
            if url.startswith("https://hooks.")
            else 410 if url.startswith("https://gone.") else None
        )
        statuses = (
            responses.get((url, request_number), default_status)
            for request_number in count(1)
        )
        outcomes = []
        is_active = True
        for post in sorted(queue, key=lambda post: post[2:]):
            attempts, status, outcome = (
                0,
                None,
                "exhausted" if is_active else "abandoned",
            )
            while outcome == "exhausted" and attempts < 5:
                attempts, status = attempts + 1, next(statuses)
                if status and status != 429 and status // 100 != 5:
                    outcome = "delivered" if status // 100 == 2 else "refused"
            outcomes.append(outcome)
            should_abandon = status in (404, 410) or outcomes[-3:] == ["exhausted"] * 3
            is_active = is_active and not should_abandon
            expected.append(
                (
                    *post,
                    hashlib.sha256(url.encode()).hexdigest(),
                    outcome,
                    attempts,
                    status,
                    should_abandon,
                )
            )
    assert collect_sorted_rows(delivery_retries(spark, sample_dir)) == sort_rows(
        expected
    )


def test_http_transport_posts_json_and_returns_error_statuses():
    transport = make_http_transport()
    with mock.patch("urllib.request.urlopen") as urlopen:
        urlopen.return_value.__enter__.return_value.status = 204
        assert transport("https://hooks.test/1", '{"content":"⭐"}', 2.5) == 204
        (request,) = urlopen.call_args.args
        assert (request.method, request.data.decode()) == ("POST", '{"content":"⭐"}')
        assert urlopen.call_args.kwargs == {"timeout": 2.5}
        urlopen.side_effect = urllib.error.HTTPError(
            "https://hooks.test/1", 410, "Gone", {}, None
        )
        assert transport("https://hooks.test/1", "{}", 1) == 410
        with pytest.raises(ValueError):
            transport("file:///notes.txt", "{}", 1)
