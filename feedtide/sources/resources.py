"""Desired and observed cloud resources, and the join key used to match them.

A *stack* is one resource group in one subscription: all the infrastructure for one collector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.json_values import (
    json_counter,
    json_field,
    json_flag,
    json_text_field,
    json_to_string_map,
    parse_json_document,
)
from feedtide.functions.text import url_account_name
from feedtide.sources.tables import Tables

RESOURCE_GROUP = "resource_group"
STORAGE_ACCOUNT = "storage_account"
LOG_ANALYTICS_WORKSPACE = "log_analytics_workspace"
FILE_SHARE = "file_share"
CONTAINER_INSTANCE = "container_instance"
CONTAINER_REGISTRY = "container_registry"

STACK_KEY = ["subscription_id", "resource_group"]
RESOURCE_KEY = ["resource_type", *STACK_KEY, "parent", "name"]
ATTRIBUTES = ["location", "kind", "sku", "properties"]


def is_type(*resource_types: str) -> Column:
    """Check whether a row's ``resource_type`` is one of the given types."""
    return F.col("resource_type").isin(*resource_types)


def with_storage_account_names(listings: DataFrame) -> DataFrame:
    """Derive each storage account's ``name`` from its blob endpoint, the only place it is available."""
    account = url_account_name(json_text_field("properties", "$.primaryEndpoints.blob"))
    return listings.withColumn(
        "name", F.when(is_type(STORAGE_ACCOUNT), account).otherwise(F.col("name"))
    )


def with_parsed_json(resources: DataFrame) -> DataFrame:
    """Parse ``sku`` and ``properties`` into variants. Invalid JSON becomes null."""
    return resources.withColumns(
        {name: parse_json_document(name) for name in ("sku", "properties")}
    )


def with_typed_attributes(resources: DataFrame) -> DataFrame:
    """Add a typed column for each checked attribute. String values are preserved as received."""
    parsed = {
        "_sku": json_to_string_map("sku"),
        "_texts": json_to_string_map("properties"),
        "_values": parse_json_document("properties"),
    }
    attributes = {
        "sku_name": F.col("_sku")["name"],
        "sku_tier": F.col("_sku")["tier"],
        "provisioning_state": F.col("_texts")["provisioningState"],
        "access_tier": F.col("_texts")["accessTier"],
        "share_quota": json_counter(json_field("_values", "$.shareQuota", "variant")),
        "admin_enabled": json_flag(
            json_field("_values", "$.adminUserEnabled", "variant")
        ),
    }
    return resources.withColumns(parsed).withColumns(attributes).drop(*parsed)


def get_latest_listings(observed: DataFrame) -> DataFrame:
    """Return each named resource's latest listing time and attributes in the struct ``listed``."""
    named = observed.filter(F.isnotnull("name"))
    return named.groupBy(*RESOURCE_KEY).agg(
        F.max(F.struct("listed_at", *ATTRIBUTES)).alias("listed")
    )


def read_observed(tables: Tables) -> DataFrame:
    """Read the observed resources, including duplicates, and fill in names where possible."""
    return with_storage_account_names(tables["observed_resources"])


def read_desired(tables: Tables) -> DataFrame:
    """Read the desired resources, deduplicated by resource key."""
    return tables["desired_resources"].dropDuplicates(RESOURCE_KEY)
