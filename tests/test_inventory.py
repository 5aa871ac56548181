"""Tests for the outputs and idempotency of the stack jobs."""

from __future__ import annotations

import json
from feedtide.plans.inventory import audits, changes, exports
from feedtide.sinks.tables import Workspace
from feedtide.sources.resources import RESOURCE_KEY
from tests.comparison import run_sql_definition, collect_sorted_rows
from tests.tables import START, PollHistoryBuilder


def test_change_set_orders_resource_groups_first_and_containers_last(
    spark, messy_dir, out_dir
):
    changes.stack_build(spark, messy_dir, out_dir)
    change_set = Workspace(spark, out_dir).table("change_set").read()
    steps = collect_sorted_rows(change_set.select("step", "resource_type").distinct())
    assert steps[0][1] == "resource_group" and steps[0][0] < steps[1][0]
    assert steps[-1][1] == "container_instance" and steps[-2][0] < steps[-1][0]


def test_writes_all_resource_checks(spark, messy_dir, out_dir):
    audits.stack_test(spark, messy_dir, out_dir)
    checks = Workspace(spark, out_dir).table("resource_checks").read()
    assert collect_sorted_rows(checks) == run_sql_definition(
        "resource_conforms", messy_dir
    )


def test_attributes_are_compared_as_exact_strings(spark, tmp_path):
    history = PollHistoryBuilder()
    for quota in ("5120", '"5120"', "5120.0"):
        share = dict(
            zip(RESOURCE_KEY, ["file_share", "sub", "group", "account", quota])
        )
        properties = f'{{"accessTier":"TransactionOptimized","shareQuota":{quota}}}'
        history.add("desired_resources", **share)
        history.add(
            "observed_resources", **share, properties=properties, listed_at=START
        )
    drift = audits.resource_drift_details(spark, history.write(tmp_path))
    assert collect_sorted_rows(drift, "expected", "actual") == [("5120", "5120.0")]


def test_secret_keys_do_not_leak_to_console_or_query_plans(spark, messy_dir, capfd):
    for job in (
        changes.changes_upsert,
        exports.workspace_exports,
        exports.storage_key_exports,
    ):
        result = job(spark, messy_dir)
        assert "made-up" in str(result.collect())
        result.explain(extended=True)
    assert "made-up" not in "".join(capfd.readouterr())


def make_resource(kind: str, name: str, parent: str = "", **properties) -> dict:
    resource_key = dict(zip(RESOURCE_KEY, [kind, "sub", "group", parent, name]))
    return resource_key | {"properties": json.dumps(properties), "listed_at": START}


def test_typed_inventory_preserves_string_values(spark, tmp_path):
    history = PollHistoryBuilder()
    history.add(
        "observed_resources", **make_resource("", "odd", accessTier=4.0, shareQuota=4.0)
    )
    inventory = audits.scan_resources(spark, history.write(tmp_path))
    assert collect_sorted_rows(
        inventory, "resource_type", "access_tier", "share_quota"
    ) == [("", "4.0", None)]


def test_container_is_not_ready_when_stack_exports_are_missing(spark, tmp_path):
    history = PollHistoryBuilder()
    workspace = make_resource("log_analytics_workspace", "logs", customerId="ws-1")
    history.add("desired_resources", **workspace)
    history.add("observed_resources", **workspace)
    history.add("resource_keys", **workspace, primary_shared_key="made-up")
    history.add(
        "desired_resources",
        **make_resource("container_instance", "a", id="{{workspace_id}}"),
    )
    history.add(
        "desired_resources",
        **make_resource("container_instance", "b", key="{{storage_key}}"),
    )
    assert collect_sorted_rows(
        changes.changes_upsert(spark, history.write(tmp_path)),
        "name",
        "action",
        "body",
        "ready",
    ) == [
        ("a", "create", '{"id": "ws-1"}', True),
        ("b", "create", '{"key": "{{storage_key}}"}', False),
        ("logs", "update", None, True),
    ]


def test_container_references_resolve_only_within_same_stack(spark, tmp_path):
    history = PollHistoryBuilder()
    container_properties = {
        "diagnostics": {"logAnalytics": {"workspaceId": "ws-1"}},
        "volumes": [{"file": {"shareName": "state", "storageAccountName": "acct"}}],
    }
    for resource in (
        make_resource("container_instance", "poller", **container_properties),
        make_resource("log_analytics_workspace", "logs", customerId="ws-1")
        | {"resource_group": "other"},
        make_resource("file_share", "state", "another-account"),
        make_resource(
            "storage_account",
            None,
            primaryEndpoints={"blob": "https://acct.blob.test/"},
        ),
    ):
        history.add("observed_resources", **resource)
    flags = audits.container_wiring_audit(spark, history.write(tmp_path))
    assert collect_sorted_rows(flags, "logs_ok", "share_ok", "account_ok") == [
        (False, False, True)
    ]
