"""Ids and keys that a stack's resources export to dependent resources.

Keys are secrets. They exist only as column values on the executors and are never collected, printed or
embedded in an expression, so they cannot leak into logs or query plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.json_values import json_text_field
from feedtide.sources.resources import (
    STACK_KEY,
    STORAGE_ACCOUNT,
    LOG_ANALYTICS_WORKSPACE,
    is_type,
)
from feedtide.sources.tables import Tables


def workspace_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Log Analytics workspace's customer id and shared key (one row per key after a rotation)."""
    tables = Tables(spark, data_dir)
    join_keys = [*STACK_KEY, "name"]
    customer_ids = (
        tables["observed_resources"]
        .filter(is_type(LOG_ANALYTICS_WORKSPACE))
        .select(
            *join_keys,
            json_text_field("properties", "$.customerId").alias("workspace_id"),
        )
    )
    shared_keys = (
        tables["resource_keys"]
        .filter(is_type(LOG_ANALYTICS_WORKSPACE))
        .select(*join_keys, F.col("primary_shared_key").alias("workspace_key"))
    )
    return customer_ids.distinct().join(shared_keys.distinct(), join_keys)


def storage_key_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first access key in each storage account's key listing, or null if there is none."""
    listings = Tables(spark, data_dir)["resource_keys"].filter(is_type(STORAGE_ACCOUNT))
    first_key = json_text_field("keys_json", "$[0].value")
    return listings.select(
        *STACK_KEY, "name", first_key.alias("storage_key")
    ).distinct()
