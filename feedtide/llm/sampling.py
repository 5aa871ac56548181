"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.sinks.scratch import ScratchTables

# Target pool size as a multiple of the sample size, allowing for half of the rows to be duplicates.
_OVERSAMPLING_FACTOR = 2


def hash_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest hashes, along with their duplicates.

    The threshold is computed from the hashes alone. Sorting and limiting the rows directly would
    transfer ``limit`` full rows from every task, a cost that grows with the table.
    """
    row_hash = F.xxhash64(*df.columns)
    smallest_hashes = (
        df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    return df.filter(row_hash <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0]))


def build_sample_pool(df: DataFrame, limit: int, scratch: ScratchTables) -> DataFrame:
    """Materialize about ``2 * limit`` distinct rows, including every row in the :func:`hash_sample` of ``df``.

    The hash threshold is estimated from the row count, which requires no text to be read. The text is
    therefore scanned once instead of twice, and rescanned only if deduplication leaves too few rows.
    """
    fraction, row_count = 1.0, df.count()
    while True:
        fraction *= _OVERSAMPLING_FACTOR * limit / max(row_count, 1)
        threshold = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        pool = scratch.store(df.filter(F.xxhash64(*df.columns) <= threshold).distinct())
        if fraction >= 1 or (row_count := pool.count()) >= limit:
            return pool
