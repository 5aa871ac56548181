"""Detect new members in membership snapshots and report them as rows, counts or digests.

The functions take members and *pairs* (polls with the ``prev_poll_id`` to compare against) and
preserve the pairs' columns. The comparison is implemented in :mod:`feedtide.operators.packs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import PAIR_KEYS, POLL_KEYS
from feedtide.functions.messages import NAME_SEPARATOR
from feedtide.operators.frames import top_n_per_group, union_all, fill_nulls_with_zero
from feedtide.operators.packs import (
    compare_snapshots,
    count_copies,
    with_key_as_actor,
    pack_snapshots,
)
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint

# Block size for expanding a duplicate count back into individual rows.
_COPIES_PER_BLOCK = 100_000


def snapshot_sizes(members: DataFrame, polls: DataFrame) -> DataFrame:
    """Add each poll's ``total`` of rows with a non-null key, including duplicates (0 if empty)."""
    sizes = members.groupBy(*POLL_KEYS).agg(F.count("member_key").alias("total"))
    return fill_nulls_with_zero(polls.join(sizes, POLL_KEYS, "left"), "total")


def find_new_keys(
    members: DataFrame, pairs: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return each distinct new ``member_key`` per pair. Keys may be strings or numbers."""
    diff = _compare_members(with_key_as_actor(members), pairs, sizes)
    return diff.select(*pairs.columns, F.explode("new_keys").alias("member_key"))


def find_new_members(
    members: DataFrame, pairs: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return new rows as ``member_key``, ``actor`` and a ``copies`` count, suitable for aggregation."""
    return _explode_new_members(_compare_members(members, pairs, sizes), pairs)


def find_new_rows(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``member_key`` and ``actor`` of each new row, preserving duplicates."""
    regular, *oversized = (
        _explode_new_members(diff, pairs) for diff in compare_snapshots(members, pairs)
    )
    return union_all([regular.drop("copies"), *map(_expand_copies, oversized)])


def count_members(members: DataFrame) -> DataFrame:
    """Count the ``total`` rows and ``distinct_keys`` of each non-empty poll."""
    packs = pack_snapshots(members)
    return packs.groupBy(*POLL_KEYS).agg(
        F.sum("total").alias("total"), _count_distinct_keys()
    )


def count_changes(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count ``distinct_keys``, ``new_keys`` and new rows (``new_count``) for each non-empty pair."""
    return _count_per_pair(compare_snapshots(with_key_as_actor(members), pairs), pairs)


def count_new_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the pairs that have new rows, with the number of those rows as ``new_count``."""
    counts = _count_per_pair(
        _compare_and_drop_unchanged(with_key_as_actor(members), pairs), pairs
    ).select(*pairs.columns, "new_count")
    return counts.filter(F.col("new_count") > 0)


def summarize_new_members(
    members: DataFrame,
    pairs: DataFrame,
    max_names: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs that have new rows, with ``new_count``, ``total``, ``names`` and ``unnamed``.

    ``names`` lists the new rows' actors in sorted order, including duplicates. Without ``max_names`` it
    grows with the number of new rows; with it, the row size is bounded and the counts remain
    exact. For ``sizes``, see :func:`pack_by_size`.
    """
    with_actor = F.filter("arrivals", lambda entry: entry["actor"].isNotNull())
    columns = [
        *pairs.columns,
        "total",
        count_copies("arrivals").alias("new_count"),
        F.transform(with_actor, lambda entry: entry.dropFields("member_key")).alias(
            "named"
        ),
    ]
    diffs = [
        diff.select(*columns)
        for diff in _compare_and_drop_unchanged(members, pairs, sizes)
    ]
    sums = [F.sum(name).alias(name) for name in ("new_count", "total")]
    if max_names is None:
        all_actors = F.flatten(F.collect_list("named")).alias("named")
        digests = union_all(
            buckets.groupBy(*pairs.columns).agg(*sums, all_actors) for buckets in diffs
        )
    else:
        first_actors = F.slice(F.sort_array("named"), 1, max_names)
        buckets = checkpoint(union_all(diffs).withColumn("named", first_actors))
        counts = buckets.groupBy(*pairs.columns).agg(*sums)
        digests = skew_join(
            counts, _collect_first_actors(buckets, max_names), PAIR_KEYS, "left"
        )
        digests = digests.withColumn("named", F.coalesce("named", F.array()))
    return digests.filter(F.col("new_count") > 0).select(
        *pairs.columns,
        "new_count",
        "total",
        F.array_join(
            F.transform(F.sort_array("named"), _format_repeated_actor), NAME_SEPARATOR
        ).alias("names"),
        (F.col("new_count") - count_copies("named")).alias("unnamed"),
    )


def _compare_members(
    members: DataFrame, pairs: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    return union_all(compare_snapshots(members, pairs, sizes))


def _compare_and_drop_unchanged(
    members: DataFrame, pairs: DataFrame, sizes: DataFrame | None = None
) -> list[DataFrame]:
    """Compare snapshots, dropping unbucketed ones with no new rows. All buckets are kept for the totals."""
    regular, *oversized = compare_snapshots(members, pairs, sizes)
    return [regular.filter("has_arrivals"), *oversized]


def _count_per_pair(diffs: list[DataFrame], pairs: DataFrame) -> DataFrame:
    counts = [
        _count_distinct_keys(),
        F.sum(F.size("new_keys")).alias("new_keys"),
        F.sum(count_copies("arrivals")).alias("new_count"),
    ]
    return union_all(buckets.groupBy(*pairs.columns).agg(*counts) for buckets in diffs)


def _count_distinct_keys() -> Column:
    return F.sum(F.size(F.array_distinct("keys"))).alias("distinct_keys")


def _explode_new_members(diff: DataFrame, pairs: DataFrame) -> DataFrame:
    changed = diff.filter("has_arrivals")
    # The arrays are never empty here; plain inline would make Spark recompute each one to check that.
    return changed.select(*pairs.columns, F.inline_outer("arrivals"))


def _expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across tasks in blocks."""
    copies, start = F.col("copies"), F.col("_start")
    blocks = rows.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_BLOCK)))
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    copy_indices = F.sequence(
        F.lit(1), F.least(copies - start, F.lit(_COPIES_PER_BLOCK))
    )
    return (
        blocks.repartition(num_partitions, "poll_id", "member_key", start)
        .withColumn("_copy", F.explode(copy_indices))
        .drop("copies", "_start", "_copy")
    )


def _collect_first_actors(buckets: DataFrame, max_names: int) -> DataFrame:
    """Collect each pair's first ``max_names`` actors into the ``named`` array, one copy per entry."""
    ones = F.array_repeat(
        F.lit(1).cast("bigint"), F.least("copies", F.lit(max_names)).cast("int")
    )
    actors = buckets.select(*PAIR_KEYS, F.inline("named")).withColumn(
        "copies", F.explode(ones)
    )
    first_actors = top_n_per_group(actors, PAIR_KEYS, ["actor"], max_names)
    return first_actors.groupBy(*PAIR_KEYS).agg(
        F.collect_list(F.struct("actor", "copies")).alias("named")
    )


def _format_repeated_actor(entry: Column) -> Column:
    repeats = F.repeat(
        F.concat(F.lit(NAME_SEPARATOR), entry["actor"]), entry["copies"] - 1
    )
    return F.concat(entry["actor"], repeats)
