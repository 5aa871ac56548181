"""Utilities for handling skewed groups and join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.session import checkpoint, get_size_limit


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is within the limit.

    Spark cannot predict how small an aggregate will be and would otherwise shuffle the large side.
    """
    if row_count is None:
        row_count = rows.count()
    return (
        F.broadcast(rows)
        if row_count <= get_size_limit(rows.sparkSession, "maxBroadcastRows")
        else rows
    )


def materialize_for_join(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for use in joins only; see :func:`broadcast_if_small`."""
    return broadcast_if_small(checkpoint(keys))


def build_key_filter(
    keys: DataFrame, key_count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the materialized ``keys`` that shuffles few non-matching rows.

    Small key sets are broadcast. For larger ones, rows are prefiltered with
    :func:`build_bloom_filter` before the exact join.
    """
    key_count = keys.count() if key_count is None else key_count
    max_rows = get_size_limit(keys.sparkSession, "maxBroadcastRows")
    if key_count <= max_rows or max_rows == 0:
        return lambda rows: rows.join(
            broadcast_if_small(keys, key_count), keys.columns, "left_semi"
        )
    bloom_filter = build_bloom_filter(keys, key_count)
    return lambda rows: bloom_filter(rows).join(keys, keys.columns, "left_semi")


def build_distinct_key_filter(
    keys: DataFrame, source_keys: DataFrame, key_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter like :func:`build_key_filter` that shuffles only distinct keys.

    Intended for tables with many rows per key. ``source_keys`` must contain the key of every row to
    be filtered. Rows are prefiltered with a Bloom filter on the first key column. Its few false
    positives are computed up front and removed with an anti join.
    """
    if key_count <= get_size_limit(keys.sparkSession, "maxBroadcastRows"):
        return build_key_filter(keys, key_count)
    key_cols = keys.columns
    bloom_filter = build_bloom_filter(keys.select(key_cols[0]), key_count)
    # Use a left join: Spark may push an anti join below the distinct, where it would process every row.
    candidate_keys = (
        bloom_filter(source_keys.select(*key_cols))
        .distinct()
        .join(keys.withColumn("_wanted", F.lit(True)), key_cols, "left")
    )
    false_positives = materialize_for_join(
        candidate_keys.filter(F.isnull("_wanted")).select(*key_cols)
    )
    return lambda rows: bloom_filter(rows.dropna(subset=key_cols)).join(
        false_positives, key_cols, "left_anti"
    )


def build_bloom_filter(
    keys: DataFrame, key_count: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps all rows matching ``keys``, plus a few false positives.

    The keys are aggregated into a Bloom filter, stored as a table of 512-bit blocks. It is small
    enough to broadcast, so the filtered rows are never shuffled.
    """
    max_rows = get_size_limit(keys.sparkSession, "maxBroadcastRows")
    if max_rows == 0:
        return lambda rows: rows
    key_count = keys.count() if key_count is None else key_count
    key_hash = F.xxhash64(*keys.columns)
    block_index = F.pmod(
        F.shiftright(key_hash, 32), F.lit(min(max_rows, key_count // 32 + 1))
    )
    word_index = F.shiftright(key_hash, 18).bitwiseAND(7).cast("int")
    mask = F.lit(0)
    for bit_index in (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ):
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    words = F.array(*(F.bit_or(F.when(word_index == i, mask)) for i in range(8)))
    blocks = F.broadcast(
        checkpoint(keys.groupBy(block_index.alias("_block")).agg(words.alias("_words")))
    )
    may_match = (block_index == F.col("_block")) & (
        F.col("_words")[word_index].bitwiseAND(mask) == mask
    )
    return lambda rows: rows.join(blocks, may_match, "left_semi")


def groups_over(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``keys`` and ``count`` of groups with more than ``max_rows`` rows."""
    return rows.groupBy(*keys).count().filter(F.col("count") > max_rows)


def split_by_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(unmatched, matched)``, adding the columns of ``groups`` to the matches."""
    groups = materialize_for_join(groups)
    keys = list(keys)
    # Spark pushes semi and anti joins down to the scans, so each branch parses only its own rows.
    matched = rows.join(groups, keys, "left_semi")
    if len(groups.columns) > len(keys):
        matched = matched.join(groups, keys)
    return rows.join(groups, keys, "left_anti"), matched


def skew_join(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame aggregated by ``keys``, allowing Spark to split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. An aggregate on the join keys does not, because its partitioning is reused.
    Adding a derived join key forces Spark to shuffle the aggregate too. It also prevents a
    downstream aggregation by ``keys`` from pinning the hot key to a single task.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        aggregated.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")
