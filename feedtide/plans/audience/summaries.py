"""Approximate queries on sketches and fingerprints, which can be retained when raw logins cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import LOGIN_FEEDS, POLL_KEYS, SERIES_KEYS
from feedtide.functions.arrays import filter_entries_by_keys
from feedtide.functions.text import scope_owner
from feedtide.functions.times import day_of
from feedtide.operators.frames import with_column_once
from feedtide.operators.packs import pack_snapshots
from feedtide.operators.polls import pair_polls, filter_successful_polls
from feedtide.sinks.tables import Workspace
from feedtide.sources.readings import read_members, read_polls
from feedtide.sources.tables import Tables

# Each HyperLogLog sketch has at most 2**14 registers (8 KB), for a standard error below 1%.
SKETCH_LOG_REGISTERS = 14


def approx_audience_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct accounts reached per owner and week by merging ``daily_reach`` sketches.

    Snapshots are aggregated map-side, so only sketches are joined to the manifest.
    """
    tables = Tables(spark, data_dir)
    polls = filter_successful_polls(read_polls(tables, LOGIN_FEEDS))
    logins = read_members(tables, LOGIN_FEEDS).filter(F.isnotnull("member_key"))
    # Hash first so that an empty login is counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("member_key"), SKETCH_LOG_REGISTERS)
    snapshot_sketches = logins.groupBy(*POLL_KEYS).agg(
        F.count("*").alias("sightings"), sketch.alias("sketch")
    )
    merge_exprs = [
        F.sum("sightings").alias("sightings"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    daily = (
        snapshot_sketches.join(polls, POLL_KEYS)
        .groupBy(scope_owner("scope").alias("owner"), day_of("polled_at").alias("day"))
        .agg(*merge_exprs)
    )
    stored_daily = Workspace(spark, out_dir).write("daily_reach", daily)
    weekly = stored_daily.groupBy(
        "owner", F.trunc("day", "week").alias("week_start")
    ).agg(*merge_exprs)
    return weekly.withColumn("reach", F.hll_sketch_estimate("sketch")).drop("sketch")


def approx_new_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect each poll's new logins using only the ``fingerprints`` of the previous snapshot.

    Fingerprints take four bytes per member. An existing login always matches its fingerprint, so
    there are no false positives. A new login is missed only on a hash collision within its bucket.
    """
    tables = Tables(spark, data_dir)
    polls = read_polls(tables, LOGIN_FEEDS)
    packed_snapshots = pack_snapshots(read_members(tables, LOGIN_FEEDS))
    packed_snapshots = packed_snapshots.select(
        *POLL_KEYS, "bucket", F.array_distinct("keys").alias("logins")
    )
    fingerprints = F.transform("logins", lambda login: F.hash(login))
    stored_fingerprints = Workspace(spark, out_dir).write(
        "fingerprints",
        packed_snapshots.join(filter_successful_polls(polls), POLL_KEYS).select(
            *POLL_KEYS, "bucket", fingerprints.alias("known")
        ),
    )
    prev_fingerprints = stored_fingerprints.withColumnRenamed("poll_id", "prev_poll_id")
    paired_buckets = packed_snapshots.join(pair_polls(polls), POLL_KEYS).join(
        prev_fingerprints, ["prev_poll_id", *SERIES_KEYS, "bucket"], "left"
    )
    new_fingerprints = F.array_except(fingerprints, F.coalesce("known", F.array()))
    new_logins = filter_entries_by_keys("logins", "unknown", "hash(entry)")
    return (
        with_column_once(paired_buckets, "unknown", new_fingerprints)
        .filter(F.size("unknown") > 0)
        .select("feed", "scope", "poll_id", F.explode(new_logins).alias("login"))
    )
