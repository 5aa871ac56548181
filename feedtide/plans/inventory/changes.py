"""Plan the changes that build or tear down the desired stacks, as tables. No cloud service is called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.audit import count_listings
from feedtide.operators.frames import union_all
from feedtide.operators.skew import skew_join
from feedtide.plans.inventory.exports import storage_key_exports, workspace_exports
from feedtide.session import checkpoint
from feedtide.sinks.tables import Workspace
from feedtide.sources.resources import (
    ATTRIBUTES,
    CONTAINER_INSTANCE,
    RESOURCE_GROUP,
    RESOURCE_KEY,
    CONTAINER_REGISTRY,
    FILE_SHARE,
    STACK_KEY,
    STORAGE_ACCOUNT,
    LOG_ANALYTICS_WORKSPACE,
    is_type,
    get_latest_listings,
    read_desired,
    read_observed,
)
from feedtide.sources.tables import Tables

# Create-only resource types, mapped to the attributes included in their create request.
CREATE_ATTRIBUTES = {
    RESOURCE_GROUP: ("location",),
    STORAGE_ACCOUNT: ("location", "kind", "sku"),
    FILE_SHARE: ("properties",),
    CONTAINER_REGISTRY: ("location", "sku", "properties"),
}
# Resource types that are upserted on every build.
UPSERT_TYPES = (LOG_ANALYTICS_WORKSPACE, CONTAINER_INSTANCE)
# Exports that a container's request body references as {{name}}, in substitution order.
PLACEHOLDERS = ("workspace_id", "workspace_key", "storage_key")
# Containers depend on all of these. Unknown types are built after them, and containers last.
BUILD_ORDER = (
    RESOURCE_GROUP,
    STORAGE_ACCOUNT,
    LOG_ANALYTICS_WORKSPACE,
    FILE_SHARE,
    CONTAINER_REGISTRY,
)


def changes_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``create_requests`` for missing resource groups, storage accounts, file shares and registries."""
    missing = _count_resource_listings(Tables(spark, data_dir)).filter(
        is_type(*CREATE_ATTRIBUTES) & (F.col("found") == 0)
    )
    request_cols = []
    for attribute in ATTRIBUTES:
        resource_types = [
            resource_type
            for resource_type, attributes in CREATE_ATTRIBUTES.items()
            if attribute in attributes
        ]
        request_cols.append(
            F.when(is_type(*resource_types), F.col(attribute)).alias(attribute)
        )
    return Workspace(spark, out_dir).write(
        "create_requests", missing.select(*RESOURCE_KEY, *request_cols)
    )


def changes_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``upsert_requests`` for workspaces and containers, replacing placeholders with stack exports.

    A container is not ``ready`` while its body references an export that does not exist yet. Request
    bodies contain access keys: they are never logged, and the table should be secured like the key listing.
    """
    tables = Tables(spark, data_dir)
    exports = union_all(
        [
            workspace_exports(spark, data_dir).withColumn(
                "resource_type", F.lit(LOG_ANALYTICS_WORKSPACE)
            ),
            storage_key_exports(spark, data_dir).withColumn(
                "resource_type", F.lit(STORAGE_ACCOUNT)
            ),
        ],
        fill_missing=True,
    )
    desired_keys = (
        tables["desired_resources"]
        .select("resource_type", *STACK_KEY, "name")
        .distinct()
    )
    stack_exports = (
        skew_join(exports, desired_keys, desired_keys.columns, "left_semi")
        .groupBy(*STACK_KEY)
        .agg(*(F.min(name).alias(name) for name in PLACEHOLDERS))
    )
    body = F.when(is_type(CONTAINER_INSTANCE), F.col("properties"))
    has_missing_export = F.lit(False)
    for name in PLACEHOLDERS:
        placeholder = F.lit("{{" + name + "}}")
        has_missing_export |= F.isnull(name) & body.contains(placeholder)
        body = F.replace(body, placeholder, F.coalesce(name, placeholder))
    resources = skew_join(
        _count_resource_listings(tables).filter(is_type(*UPSERT_TYPES)),
        stack_exports,
        STACK_KEY,
        "left",
    )
    requests = resources.select(
        *RESOURCE_KEY,
        F.when(F.col("found") > 0, "update").otherwise("create").alias("action"),
        "location",
        body.alias("body"),
        (~has_missing_export.eqNullSafe(True)).alias("ready"),
    )
    return Workspace(spark, out_dir).write("upsert_requests", requests)


def changes_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan a teardown by writing ``delete_requests`` for the desired resources that exist.

    Observed resources without a delete request are written to ``remaining_resources``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    existing = _count_resource_listings(tables).filter(F.col("found") > 0)
    deletes = workspace.write(
        "delete_requests",
        existing.select(
            *RESOURCE_KEY,
            F.lit("delete").alias("action"),
            F.col("found").alias("listed"),
        ),
    )
    workspace.write(
        "remaining_resources",
        read_observed(tables).join(deletes, RESOURCE_KEY, "left_anti"),
    )
    return deletes


def stack_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Merge the desired resources into the observed ones and return each resource with its action.

    Writes the ``change_set``, whose ``step`` column gives the execution order, and then the merged
    ``inventory``. A dry run writes only the change set.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    merged = checkpoint(merge_inventory(read_desired(tables), read_observed(tables)))
    write_change_set(workspace, merged)
    return merged if dry_run else workspace.write("inventory", merged)


def is_changed() -> Column:
    """Return a predicate matching the resources that a build creates or updates."""
    return F.col("action").isin("created", "updated")


def write_change_set(workspace: Workspace, merged: DataFrame) -> None:
    """Write a build's requests to ``change_set``, partitioned by execution ``step``."""
    build_order = F.array(*map(F.lit, BUILD_ORDER), "resource_type")
    step = F.array_position(build_order, F.col("resource_type")) + is_type(
        CONTAINER_INSTANCE
    ).cast("int")
    workspace.write(
        "change_set",
        merged.filter(is_changed()).withColumn("step", step),
        partition_by=["step"],
    )


def merge_inventory(desired: DataFrame, observed: DataFrame) -> DataFrame:
    """Return one row per desired or observed resource, with its build ``action`` and resulting attributes."""
    desired_attributes = desired.select(
        *RESOURCE_KEY, F.struct(*ATTRIBUTES).alias("wanted")
    )
    action = (
        F.when(F.isnull("wanted"), "unmanaged")
        .when(F.isnull("listed"), "created")
        .when(is_type(*UPSERT_TYPES), "updated")
        .otherwise("kept")
    )
    applied_attributes = F.when(F.col("action") != "kept", F.col("wanted"))
    return (
        desired_attributes.join(get_latest_listings(observed), RESOURCE_KEY, "full")
        .withColumn("action", action)
        .select(
            *RESOURCE_KEY,
            "action",
            *(
                F.coalesce(applied_attributes[name], F.col("listed")[name]).alias(name)
                for name in ATTRIBUTES
            ),
        )
    )


def _count_resource_listings(tables: Tables) -> DataFrame:
    return count_listings(read_desired(tables), read_observed(tables))
