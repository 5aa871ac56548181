"""Download and install counters, their deltas, and the changes that alerts do not report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    COUNTER_FEEDS,
    INSTALLS,
    INSTALL_PERIODS,
    PAIR_KEYS,
    POLL_KEYS,
    RELEASES,
)
from feedtide.functions.json_values import json_truncated_number, parse_json_document
from feedtide.operators.alerts import counter_metrics
from feedtide.operators.counters import (
    compare_counters,
    compare_installs,
    detect_counter_growth,
    passes_net_gate,
    with_net_delta,
)
from feedtide.operators.polls import pair_polls, filter_successful_polls
from feedtide.operators.skew import skew_join
from feedtide.session import checkpoint
from feedtide.sources.readings import (
    explode_assets,
    build_poll_filter,
    read_feed,
    read_polls,
    read_readings,
    sum_asset_downloads,
)
from feedtide.sources.tables import Tables


def release_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release asset in each snapshot."""
    tables = Tables(spark, data_dir)
    releases = read_feed(
        tables,
        RELEASES,
        keep=build_poll_filter(filter_successful_polls(read_polls(tables, [RELEASES]))),
    )
    return explode_assets(releases).select(
        "scope", "poll_id", "release_id", "url", "asset_name", "download_count"
    )


def asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downloads per poll and asset name across all of a repository's releases."""
    tables = Tables(spark, data_dir)
    polls = filter_successful_polls(read_polls(tables, [RELEASES]))
    totals = sum_asset_downloads(explode_assets(read_feed(tables, RELEASES)))
    return build_poll_filter(polls)(totals).select(
        "scope",
        "poll_id",
        F.col("metric").alias("asset_name"),
        "files",
        F.col("value").alias("download_count"),
    )


def asset_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's signed download delta, with the poll's net delta that gates alerts."""
    deltas = with_net_delta(
        compute_download_deltas(Tables(spark, data_dir)).filter("in_both")
    )
    return deltas.select(
        "scope",
        "poll_id",
        F.col("metric").alias("asset_name"),
        "delta",
        "net_delta",
        passes_net_gate().alias("alerted"),
    )


def net_download_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net delta of each poll with comparable assets, and whether it passes the net gate."""
    deltas = compute_download_deltas(Tables(spark, data_dir)).filter(
        F.isnotnull("delta")
    )
    return deltas.groupBy("scope", "poll_id").agg(
        F.count("*").alias("files"),
        F.try_sum("delta").alias("net_delta"),
        (F.try_sum("delta") > 0).alias("is_open"),
    )


def ungated_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all download and install growth, including growth that the net gate suppresses."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, COUNTER_FEEDS)).select(*PAIR_KEYS)
    growth = detect_counter_growth(
        read_readings(tables, COUNTER_FEEDS).counters, pairs, net_gate=False
    )
    return growth.select("feed", "scope", "poll_id", "subject", "new_count")


def install_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rolling install counts per successful poll; unparseable counts are null."""
    tables = Tables(spark, data_dir)
    polls = filter_successful_polls(read_polls(tables, [INSTALLS]))
    return counter_metrics(read_readings(tables, [INSTALLS]).counters, polls)


def install_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's three rolling install deltas and classify it as growth, quiet or malformed."""
    tables = Tables(spark, data_dir)
    pairs = pair_polls(read_polls(tables, [INSTALLS]))
    outcome = (
        F.when(F.isnull("largest"), "malformed")
        .when(F.col("largest") > 0, "growth")
        .otherwise("quiet")
    )
    return compare_installs(read_readings(tables, [INSTALLS]).counters, pairs).select(
        "scope",
        "poll_id",
        *(f"delta_{period}" for period in INSTALL_PERIODS),
        "largest",
        outcome.alias("outcome"),
    )


def unreported_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each repository's reported downloads and those that the alert rules suppressed.

    Growth is ``gated`` if decreases in other assets offset it in the same poll, and ``unmatched`` if
    the asset had no reading in the previous poll. ``decreased`` is the sum of all counter decreases.
    """
    tables = Tables(spark, data_dir)
    delta = F.col("delta")
    poll_totals = (
        compute_download_deltas(tables)
        .groupBy(*POLL_KEYS)
        .agg(
            _sum_where(delta > 0, delta).alias("gained"),
            _sum_where(delta < 0, F.try_subtract("previous", "current")).alias("lost"),
            _sum_where(F.isnull("previous"), F.col("current")).alias("unmatched"),
        )
    )
    gained, lost = F.col("gained"), F.col("lost")
    polls = filter_successful_polls(read_polls(tables, [RELEASES])).select(*POLL_KEYS)
    return (
        poll_totals.unionByName(polls, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            _sum_where(gained > lost, gained).alias("reported"),
            _sum_where(gained <= lost, gained).alias("gated"),
            F.zeroifnull(F.try_sum("lost")).alias("decreased"),
            F.zeroifnull(F.try_sum("unmatched")).alias("unmatched"),
        )
    )


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile download counts per repository, defaulting invalid values to 0 and counting the fallbacks.

    This measures the data quality of the raw rows, regardless of poll status. The monitors
    themselves parse invalid values as null.
    """
    releases = Tables(spark, data_dir)["release_rows"]
    assets = explode_assets(
        releases.withColumn("document", parse_json_document("assets_json"))
    )
    parsed_counts = assets.select(
        "scope", json_truncated_number("raw_count").alias("number")
    )
    return parsed_counts.groupBy("scope").agg(
        F.count("*").alias("counters"),
        F.count_if(F.isnull("number")).alias("fallbacks"),
        F.try_sum(F.zeroifnull("number")).alias("value_sum"),
        F.max(F.zeroifnull("number")).alias("value_max"),
    )


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's share of its repository's download growth, which totals by asset name omit."""
    tables = Tables(spark, data_dir)
    polls = read_polls(tables, [RELEASES])
    releases = read_feed(tables, RELEASES).filter(F.isnotnull("release_id"))
    asset_counters = (
        explode_assets(releases)
        .filter(F.isnotnull("url"))
        .groupBy(*POLL_KEYS, F.struct("release_id", "url").alias("metric"))
        .agg(F.max("download_count").alias("value"))
    )
    gains = checkpoint(
        compare_counters(asset_counters, pair_polls(polls).select(*PAIR_KEYS))
        .filter(F.col("delta") > 0)
        .groupBy("metric.release_id", "scope")
        .agg(F.try_sum("delta").alias("gained"))
    )
    tags = (
        build_poll_filter(filter_successful_polls(polls))(releases)
        .groupBy("release_id", "scope")
        .agg(F.max("tag_name").alias("tag_name"))
    )
    totals = gains.groupBy("scope").agg(F.try_sum("gained").alias("total"))
    return skew_join(
        gains.join(tags, ["release_id", "scope"]), totals, ["scope"]
    ).select(
        "scope",
        "release_id",
        "tag_name",
        "gained",
        (F.col("gained") / F.col("total")).alias("share"),
    )


def compute_download_deltas(tables: Tables) -> DataFrame:
    """Compare each poll's stored download counters with those of the previous poll."""
    pairs = pair_polls(read_polls(tables, [RELEASES])).select(*PAIR_KEYS)
    return compare_counters(read_readings(tables, [RELEASES]).counters, pairs)


def _sum_where(condition: Column, value: Column) -> Column:
    return F.zeroifnull(F.try_sum(F.when(condition, value)))
