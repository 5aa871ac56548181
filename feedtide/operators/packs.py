"""Pack snapshots into size-bounded arrays and compare the resulting packs.

Joining two snapshots row by row would shuffle and sort every member at least twice. Instead, each
map task packs a snapshot's rows into arrays, so shuffles and joins handle one row per snapshot
and the comparison reduces to ``array_except``.

No pack exceeds ``maxPackRows``. Snapshots are counted first, and any series with an oversized snapshot
is hash-bucketed by member key. If hot keys still overflow a bucket, duplicate rows are collapsed into a
count and each key's additional actors are distributed across extra *parts* of the bucket. A key hashes
to the same bucket in every poll of its series, so buckets can be compared independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import POLL_KEYS, SERIES_KEYS
from feedtide.functions.arrays import filter_entries_by_keys
from feedtide.operators.frames import union_all, with_column_once
from feedtide.operators.skew import (
    groups_over,
    materialize_for_join,
    skew_join,
    build_key_filter,
    split_by_groups,
)
from feedtide.session import checkpoint, get_size_limit

# Target bucket size as a fraction of the limit, leaving headroom for uneven hash distribution.
_BUCKET_FILL_RATIO = 0.1


def pack_snapshots(members: DataFrame) -> DataFrame:
    """Return one row per poll and ``bucket``, with its member ``keys`` and ``total`` row count."""
    packs = pack_by_size(with_key_as_actor(members))
    return union_all(packs).select(
        *POLL_KEYS, "bucket", _packed_keys(), _packed_row_count()
    )


def with_key_as_actor(members: DataFrame) -> DataFrame:
    """Set ``actor`` to the member key, so key-only comparisons avoid parsing or shuffling reporters."""
    return members.withColumn("actor", F.col("member_key"))


def find_oversized_polls(members: DataFrame) -> DataFrame:
    """Return the polls too large for one pack, with their ``count``. The result can be used as ``sizes``."""
    max_rows = get_size_limit(members.sparkSession, "maxPackRows")
    # Counting by poll_id first scans one narrow column and leaves few rows, if any, to count by the full key.
    candidates = checkpoint(
        groups_over(members, ["poll_id"], max_rows).select("poll_id")
    )
    if candidates.isEmpty():
        return members.groupBy(*POLL_KEYS).count().limit(0)
    return checkpoint(
        groups_over(
            build_key_filter(candidates)(members.select(*POLL_KEYS)),
            POLL_KEYS,
            max_rows,
        )
    )


def pack_by_size(members: DataFrame, sizes: DataFrame | None = None) -> list[DataFrame]:
    """Return the packs of regular series (all in bucket 0), followed by those of any oversized series.

    They are returned separately because the regular packs are already partitioned for a join with their
    polls. If the row ``count`` per poll is already available, pass it as ``sizes`` to avoid a scan.
    """
    return _pack_oversized_separately(members, _find_oversized_series(members, sizes))


def compare_snapshots(
    members: DataFrame, pairs: DataFrame, sizes: DataFrame | None = None
) -> list[DataFrame]:
    """Apply :func:`compare_packs` to each DataFrame from :func:`pack_by_size`. The results share no pairs."""
    oversized = _find_oversized_series(members, sizes)
    regular, *bucketed = _pack_oversized_separately(members, oversized)
    return [
        compare_packs(regular, pairs, whole=True),
        *(
            compare_packs(
                packs,
                pairs.join(oversized, SERIES_KEYS, "left_semi").select(pairs.columns),
            )
            for packs in bucketed
        ),
    ]


def compare_packs(packs: DataFrame, pairs: DataFrame, whole: bool = False) -> DataFrame:
    """Compare the packs of each poll in ``pairs`` with those of its ``prev_poll_id``.

    Returns one row per pair and pack: the pair's columns, the pack's ``total`` row count, a
    ``has_arrivals`` flag and ``arrivals``, an array of ``member_key, actor, copies`` entries for rows
    with a new key. The first part of each bucket also holds all the bucket's ``keys`` and its distinct
    ``new_keys``. A null ``prev_poll_id`` is treated as an empty snapshot.

    Set ``whole`` if each pack is a complete snapshot. Only the previous keys are then shuffled, and the
    result remains partitioned by poll.
    """
    # Force a sort-merge join: Spark cannot estimate array sizes and might otherwise broadcast large packs.
    packs = packs.hint("merge")
    is_first_part = F.col("part") == _zero_index()
    prev_bucket_keys = ["prev_poll_id", *SERIES_KEYS, "bucket"]
    previous = (
        packs.filter(is_first_part)
        .select(*POLL_KEYS, "bucket", _packed_keys())
        .toDF(*prev_bucket_keys, "known")
    )
    if whole:
        paired = packs.join(
            pairs.join(previous.drop("bucket"), ["prev_poll_id", *SERIES_KEYS], "left"),
            POLL_KEYS,
        )
    else:
        paired = packs.join(pairs, POLL_KEYS).join(previous, prev_bucket_keys, "left")
    new_keys = F.when(F.col("keys") == F.col("known"), F.array()).otherwise(
        F.array_except("keys", F.coalesce("known", F.array()))
    )
    all_new = F.isnull("known") | (F.size("new_keys") == F.size("keys"))

    def filter_new_entries(entries_col: str, key_expr: str) -> Column:
        return F.when(all_new, F.col(entries_col)).otherwise(
            filter_entries_by_keys(entries_col, "new_keys", key_expr)
        )

    def to_entry(key: Column) -> Column:
        return F.struct(
            key.alias("member_key"), key.alias("actor"), _one_copy().alias("copies")
        )

    is_plain_set = (F.size("detailed") == 0) & (
        F.size(F.array_distinct("plain")) == F.size("plain")
    )
    new_plain = F.when(is_plain_set, F.col("new_keys")).otherwise(
        filter_new_entries("plain", "entry")
    )
    new_entries = F.concat(
        F.transform(new_plain, to_entry),
        filter_new_entries("detailed", "entry.member_key"),
    )
    has_new_keys = F.size("new_keys") > 0
    return with_column_once(
        paired.select("*", _packed_keys()), "new_keys", new_keys
    ).select(
        *pairs.columns,
        _packed_row_count(),
        has_new_keys.alias("has_arrivals"),
        F.when(has_new_keys, new_entries).otherwise(F.array()).alias("arrivals"),
        *(
            F.when(is_first_part, F.col(name)).otherwise(F.array()).alias(name)
            for name in ("keys", "new_keys")
        ),
    )


def count_copies(entries_col: str) -> Column:
    """Sum ``copies`` over an array of entries to get the number of rows it represents."""
    return F.aggregate(
        f"{entries_col}.copies", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )


def _find_oversized_series(
    members: DataFrame, sizes: DataFrame | None
) -> DataFrame | None:
    """Return each series with an oversized snapshot and its number of ``buckets``, or None if there are none."""
    max_rows = get_size_limit(members.sparkSession, "maxPackRows")
    oversized = (
        find_oversized_polls(members)
        if sizes is None
        else sizes.filter(F.col("count") > max_rows)
    )
    if oversized.isEmpty():
        return None
    return materialize_for_join(
        oversized.groupBy(*SERIES_KEYS).agg(
            _num_splits(F.max("count"), max_rows).alias("buckets")
        )
    )


def _pack_oversized_separately(
    members: DataFrame, oversized: DataFrame | None
) -> list[DataFrame]:
    max_rows = get_size_limit(members.sparkSession, "maxPackRows")
    df = members.withColumn("copies", _one_copy())
    bucketed = []
    if oversized is not None:
        df, large_df = split_by_groups(df, oversized, SERIES_KEYS)
        # Make it non-nullable so Spark adds no null filter to either side of a self-join and computes the input once.
        bucket = F.zeroifnull(F.pmod(F.xxhash64("member_key"), F.col("buckets")))
        large_df = large_df.withColumns({"bucket": bucket, "part": _zero_index()}).drop(
            "buckets"
        )
        bucketed.append(
            _pack_rows(_split_skewed_buckets(large_df, max_rows), "bucket", "part")
        )
    return [
        _pack_rows(df).withColumns({"bucket": _zero_index(), "part": _zero_index()}),
        *bucketed,
    ]


def _split_skewed_buckets(df: DataFrame, max_rows: int) -> DataFrame:
    """Split buckets that overflow because of hot keys, whose rows cannot be separated by hashing the key.

    Duplicate rows are collapsed into a ``copies`` count. One entry per key stays in the first ``part``,
    and the key's other actors are hashed across the remaining parts.
    """
    bucket_keys = [*POLL_KEYS, "bucket"]
    skewed_buckets = checkpoint(groups_over(df, bucket_keys, max_rows))
    if skewed_buckets.isEmpty():
        return df
    regular_df, skewed_df = split_by_groups(df, skewed_buckets, bucket_keys)
    key_cols = [*bucket_keys, "member_key"]
    entry_hash = F.xxhash64("member_key", "actor")
    deduped = checkpoint(
        skewed_df.groupBy(*key_cols, "actor", "count").agg(F.count("*").alias("copies"))
    )
    with_min_hash = skew_join(
        deduped,
        deduped.groupBy(*key_cols).agg(F.min(entry_hash).alias("least")),
        key_cols,
    )
    part = F.when(
        entry_hash > F.col("least"),
        1 + F.pmod(entry_hash, _num_splits(F.col("count"), max_rows)),
    )
    return regular_df.unionByName(
        with_min_hash.withColumn("part", F.zeroifnull(part)).drop("count", "least")
    )


def _num_splits(row_count: Column, max_rows: int) -> Column:
    return F.ceil(row_count / (max_rows * _BUCKET_FILL_RATIO))


def _zero_index() -> Column:
    return F.lit(0).cast("bigint")


def _pack_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect rows with a non-null key into two arrays, grouped by poll and ``extra_keys``.

    Most rows have a single copy and an actor equal to their key; ``plain`` stores only their keys,
    which halves the work. ``detailed`` stores full entries for the remaining rows.
    """
    key = F.col("member_key")
    is_plain = key.isNull() | (F.col("actor").eqNullSafe(key) & (F.col("copies") == 1))
    entry = F.struct("member_key", "actor", "copies")
    # The generator keeps these expressions in codegen; inside collect_list they would be interpreted.
    split_cols = F.stack(F.lit(1), F.when(is_plain, key), F.when(~is_plain, entry))
    return (
        df.select(*POLL_KEYS, *extra_keys, split_cols.alias("plain", "detailed"))
        .groupBy(*POLL_KEYS, *extra_keys)
        .agg(
            F.collect_list("plain").alias("plain"),
            F.collect_list("detailed").alias("detailed"),
        )
    )


def _packed_keys() -> Column:
    return F.concat("plain", "detailed.member_key").alias("keys")


def _packed_row_count() -> Column:
    return (F.size("plain") + count_copies("detailed")).alias("total")


def _one_copy() -> Column:
    return F.lit(1).cast("bigint")
