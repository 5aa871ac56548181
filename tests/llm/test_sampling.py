"""Tests that a sample pool yields the same sample as the full table, regardless of the duplicate rate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedtide.llm.sampling import hash_sample, build_sample_pool
from feedtide.sinks.scratch import ScratchTables


@pytest.mark.parametrize(
    ("row_count", "distinct"), [(5000, 5000), (5000, 400), (5000, 3), (30, 30), (0, 1)]
)
def test_pool_is_bounded_and_yields_same_sample(spark, row_count, distinct):
    df = spark.range(row_count).select(
        (F.col("id") % distinct).cast("string").alias("text")
    )
    with ScratchTables(spark) as scratch:
        pool_df = build_sample_pool(df, 50, scratch)
        assert pool_df.count() <= 200
        assert sorted(hash_sample(pool_df, 50).collect()) == sorted(
            set(hash_sample(df, 50).collect())
        )
