"""Read the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.session import prepare_session


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table from Parquet."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
