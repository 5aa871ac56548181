"""Audit observed cloud resources against each stack's desired state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.json_values import json_field
from feedtide.operators.audit import (
    DRIFTED,
    MISSING,
    OK,
    audit_resources,
    check_listings,
    count_listings,
)
from feedtide.operators.skew import skew_join
from feedtide.sinks.tables import Workspace
from feedtide.sources.resources import (
    CONTAINER_INSTANCE,
    RESOURCE_GROUP,
    RESOURCE_KEY,
    CONTAINER_REGISTRY,
    FILE_SHARE,
    STACK_KEY,
    STORAGE_ACCOUNT,
    LOG_ANALYTICS_WORKSPACE,
    is_type,
    read_desired,
    read_observed,
    with_parsed_json,
    with_typed_attributes,
)
from feedtide.sources.tables import Tables

# A stack's resources are tested in this order; unknown types come last.
TEST_ORDER = [
    RESOURCE_GROUP,
    STORAGE_ACCOUNT,
    LOG_ANALYTICS_WORKSPACE,
    FILE_SHARE,
    CONTAINER_INSTANCE,
    CONTAINER_REGISTRY,
]


def scan_resources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every resource listing to ``typed_inventory``, with its audited attributes as typed columns."""
    inventory = with_typed_attributes(read_observed(Tables(spark, data_dir))).drop(
        "sku", "properties", "listed_at"
    )
    return Workspace(spark, out_dir).write(
        "typed_inventory", inventory, partition_by=["resource_type"]
    )


def resource_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed listings of each desired resource, as a pre-deployment check."""
    tables = Tables(spark, data_dir)
    return count_listings(
        read_desired(tables).select(*RESOURCE_KEY), read_observed(tables)
    )


def resource_conforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each desired resource as ok, drifted or missing, as a post-deployment check."""
    tables = Tables(spark, data_dir)
    return audit_resources(read_desired(tables), read_observed(tables))


def resource_drift_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed attribute check with its expected value and one of the actual values."""
    tables = Tables(spark, data_dir)
    failures = check_listings(read_desired(tables), read_observed(tables)).select(
        *RESOURCE_KEY, "actual", F.explode("failures").alias("attribute", "expected")
    )
    return failures.groupBy(*RESOURCE_KEY, "attribute", "expected").agg(
        F.min(F.col("actual")[F.col("attribute")]).alias("actual"),
        F.count("*").alias("failing"),
    )


def stack_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``resource_checks`` and return each stack's pass/fail result with its first failure."""
    checks = Workspace(spark, out_dir).write(
        "resource_checks", resource_conforms(spark, data_dir)
    )
    status = F.col("status")
    type_rank = F.array_position(
        F.array(*map(F.lit, TEST_ORDER), "resource_type"), F.col("resource_type")
    )
    first_failure = F.min(
        F.when(status != OK, F.struct(type_rank, "resource_type", "name"))
    )
    return checks.groupBy(*STACK_KEY).agg(
        F.count("*").alias("resources"),
        *(
            F.count_if(status == name).alias(f"n_{name}")
            for name in (OK, DRIFTED, MISSING)
        ),
        first_failure.isNull().alias("passed"),
        first_failure["resource_type"].alias("failed_type"),
        first_failure["name"].alias("failed_name"),
    )


def container_wiring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each running container's workspace, file share and storage account exist in its stack.

    Container references and the resources they can refer to are normalized to the same join key
    schema, so that a single join covers all three checks.
    """
    observed = with_parsed_json(read_observed(Tables(spark, data_dir)))
    workspace_id = json_field("properties", "$.diagnostics.logAnalytics.workspaceId")
    account_name = json_field("properties", "$.volumes[0].file.storageAccountName")
    share_name = json_field("properties", "$.volumes[0].file.shareName")
    references = F.array(
        _target_struct(F.lit(LOG_ANALYTICS_WORKSPACE), F.lit(""), workspace_id),
        _target_struct(F.lit(FILE_SHARE), account_name, share_name),
        _target_struct(F.lit(STORAGE_ACCOUNT), F.lit(""), account_name),
    )
    target = _target_struct(
        F.col("resource_type"),
        F.when(is_type(FILE_SHARE), F.col("parent")).otherwise(""),
        F.when(
            is_type(LOG_ANALYTICS_WORKSPACE), json_field("properties", "$.customerId")
        ).otherwise(F.col("name")),
    )
    containers = observed.filter(is_type(CONTAINER_INSTANCE) & F.isnotnull("name"))
    candidates = observed.filter(
        is_type(LOG_ANALYTICS_WORKSPACE, FILE_SHARE, STORAGE_ACCOUNT)
    ).select(*STACK_KEY, target.alias("offer"))
    targets = candidates.select(*STACK_KEY, "offer.*").distinct()
    joined_references = skew_join(
        containers.select(*STACK_KEY, "name", F.inline(references)),
        targets.withColumn("found_type", F.col("target_type")),
        targets.columns,
        "left",
    )
    flags = {
        "logs_ok": LOG_ANALYTICS_WORKSPACE,
        "share_ok": FILE_SHARE,
        "account_ok": STORAGE_ACCOUNT,
    }
    return joined_references.groupBy(*STACK_KEY, "name").agg(
        *(
            F.bool_or(F.col("found_type").eqNullSafe(resource_type)).alias(flag)
            for flag, resource_type in flags.items()
        )
    )


def _target_struct(resource_type: Column, parent: Column, key: Column) -> Column:
    return F.struct(
        resource_type.alias("target_type"),
        parent.alias("target_parent"),
        key.alias("target_key"),
    )
