"""End-to-end provisioning, from stack requests to audited resources. No cloud service is called."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.json_values import json_text_field
from feedtide.functions.times import timestamp_ntz_literal
from feedtide.operators.audit import SUCCEEDED, audit_resources
from feedtide.plans.inventory.changes import (
    is_changed,
    merge_inventory,
    write_change_set,
)
from feedtide.plans.inventory.requests import merge_requests, requested_resources
from feedtide.session import checkpoint
from feedtide.sinks.tables import Workspace
from feedtide.sources.resources import (
    RESOURCE_KEY,
    STORAGE_ACCOUNT,
    is_type,
    read_desired,
    read_observed,
    with_storage_account_names,
    with_typed_attributes,
)
from feedtide.sources.tables import Tables, get_table_columns

# Placeholder for the cloud-assigned endpoint, which is used to identify a storage account.
_PLANNED_ENDPOINT = "https://%s.blob.invalid/"


def stack_provision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dry_run: bool = False,
    inventory_dir: str | None = None,
) -> DataFrame:
    """Merge, provision and audit every requested resource, and return its ``action`` and ``status``.

    Writes the merged ``desired_resources``, the ``change_set`` ordered by ``step``, the
    post-provisioning ``observed_resources``, and the ``resource_checks``. A dry run writes
    nothing. The two resource tables are read from ``inventory_dir`` if given, e.g. the output
    directory of a previous run.
    """
    inventory = Tables(spark, inventory_dir or data_dir)
    requests = checkpoint(requested_resources(Tables(spark, data_dir)["projects"]))
    desired = checkpoint(merge_requests(read_desired(inventory), requests))
    targets = desired.join(requests, RESOURCE_KEY, "left_semi")
    merged = checkpoint(
        merge_inventory(
            targets, read_observed(inventory).join(requests, RESOURCE_KEY, "left_semi")
        )
    )
    listings = _to_listings(merged)
    checks = audit_resources(targets, listings)

    if not dry_run:
        workspace = Workspace(spark, out_dir)
        changed = listings.filter(is_changed()).select(
            *get_table_columns("observed_resources")
        )
        existing = with_storage_account_names(
            inventory["observed_resources"].withColumn("listing", F.struct("*"))
        )
        unchanged = existing.join(changed, RESOURCE_KEY, "left_anti").select(
            "listing.*"
        )
        workspace.write("desired_resources", desired)
        write_change_set(workspace, merged)
        outputs = {
            "observed_resources": unchanged.unionByName(changed),
            "resource_checks": checks,
        }
        checks = workspace.write_all(outputs)["resource_checks"]

    enriched = with_typed_attributes(merged).join(
        requests.select(*RESOURCE_KEY, "project_id"), RESOURCE_KEY
    )
    return enriched.join(checks, RESOURCE_KEY).select(
        *RESOURCE_KEY,
        "project_id",
        "action",
        "location",
        "kind",
        "sku_name",
        "sku_tier",
        "access_tier",
        "share_quota",
        "properties",
        "status",
    )


def _to_listings(resources: DataFrame) -> DataFrame:
    """Simulate the cloud's resource listings after successful provisioning."""
    endpoints = F.struct(F.format_string(_PLANNED_ENDPOINT, "name").alias("blob"))
    assigned_properties = F.struct(
        F.lit(SUCCEEDED).alias("provisioningState"),
        F.when(is_type(STORAGE_ACCOUNT), endpoints).alias("primaryEndpoints"),
    )
    properties = F.when(
        is_changed(),
        _merge_json_objects(F.col("properties"), F.to_json(assigned_properties)),
    )
    now = timestamp_ntz_literal(datetime.now(timezone.utc).replace(tzinfo=None))
    return resources.withColumns(
        {"properties": F.coalesce(properties, "properties"), "listed_at": now}
    )


def _merge_json_objects(base: Column, overrides: Column) -> Column:
    """Shallow-merge ``overrides`` into the JSON object ``base``. A non-object base is treated as empty."""
    base, overrides = (
        json_text_field(text, data_type="map<string,variant>")
        for text in (base, overrides)
    )
    base_only = F.map_filter(base, lambda key, _: ~F.map_contains_key(overrides, key))
    return F.to_json(F.coalesce(F.map_concat(base_only, overrides), overrides))
