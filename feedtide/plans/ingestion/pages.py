"""Validate and parse landed responses, and record quarantined pages and rejected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.feeds import (
    ALL_FEEDS,
    FOLLOWERS,
    FORKS,
    INSTALLS,
    ISSUES,
    MEMBER_FEEDS,
    POLL_KEYS,
    RELEASES,
    ROW_TABLES,
    STARGAZERS,
    WATCHERS,
)
from feedtide.operators.frames import union_all
from feedtide.operators.polls import pair_polls, filter_successful_polls
from feedtide.operators.rejects import validate_items, find_orphan_rows
from feedtide.session import checkpoint, run_concurrently
from feedtide.sinks.tables import Workspace
from feedtide.sources.pages import (
    LANDED_RUN_ID,
    MANIFEST_SCHEMA,
    get_complete_pages,
    deduplicate_pages,
    build_poll_manifest,
    parse_page_items,
    to_row_tables,
)
from feedtide.sources.readings import (
    INSTALL_METRICS,
    explode_assets,
    extract_install_counts,
    project_members,
    read_items,
    read_polls,
)
from feedtide.sources.tables import SCHEMAS, Tables, get_table_columns


def ingest_raw_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the complete landed polls to ``polls`` and the five row tables, and return the ``manifest``.

    Each run appends to ``out_dir``, which any batch job can use as its input directory. Polls already
    marked complete in the manifest are skipped. Pages of incomplete polls stay in ``quarantine`` with a
    reason until the poll is redelivered. The manifest is written last, so a poll marked complete has
    all its rows stored, and retrying an interrupted run overwrites its partial output.
    """
    workspace = Workspace(spark, out_dir)
    manifest = workspace.table("manifest", MANIFEST_SCHEMA)
    quarantine = workspace.table("quarantine", f"{SCHEMAS['raw_pages']}, reason string")
    version = manifest.next_version()
    existing_polls = manifest.read()
    raw_pages = Tables(spark, data_dir)["raw_pages"]
    polls = checkpoint(
        build_poll_manifest(raw_pages).join(
            filter_successful_polls(existing_polls), POLL_KEYS, "left_anti"
        )
    )

    reasons = polls.filter(~F.col("ok")).select(
        *POLL_KEYS, F.col("status").alias("reason")
    )
    quarantined_pages = (
        quarantine.read(version - 1)
        .join(polls, POLL_KEYS, "left_anti")
        .unionByName(raw_pages.join(reasons, POLL_KEYS))
    )
    append_tasks = [
        partial(workspace.table(table).append, df, version, partition_by=["feed"])
        for table, df in to_row_tables(
            checkpoint(deduplicate_pages(raw_pages, polls))
        ).items()
    ]
    run_concurrently(
        spark, *append_tasks, partial(quarantine.write, quarantined_pages, version)
    )
    loaded_polls = filter_successful_polls(polls).withColumn(
        "run_id", F.lit(LANDED_RUN_ID).cast("bigint")
    )
    workspace.table("polls").append(
        loaded_polls.select(*get_table_columns("polls")), version
    )
    return manifest.write(
        existing_polls.join(polls, POLL_KEYS, "left_anti").unionByName(polls), version
    ).select(
        "feed", "scope", "poll_id", "status", "pages", "copies", "items", "landed_at"
    )


def scan_member_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the members of complete landed polls. Null-key rows go to ``keyless_items``."""
    pages = checkpoint(
        get_complete_pages(Tables(spark, data_dir)["raw_pages"], MEMBER_FEEDS)
    )
    members = union_all(
        project_members(table, items, "page", "item_no")
        for table, items in parse_page_items(pages, MEMBER_FEEDS).items()
    ).select("feed", "scope", "poll_id", "page", "item_no", "member_key", "actor")
    has_key = F.isnotnull("member_key")
    output_tables = Workspace(spark, out_dir).write_all(
        {
            "landed_members": members.filter(has_key),
            "keyless_items": members.filter(~has_key),
        }
    )
    return output_tables["landed_members"]


def scan_release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release asset in each complete landed poll."""
    return explode_assets(_read_landed_items(spark, data_dir, RELEASES)).select(
        "scope",
        "poll_id",
        "page",
        F.col("item_no").alias("release_no"),
        "asset_no",
        "tag_name",
        "asset_name",
        "download_count",
    )


def scan_formula_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rolling install counts per complete landed poll; unparseable counts are null."""
    counts = extract_install_counts(_read_landed_items(spark, data_dir, INSTALLS))
    return counts.select("scope", "poll_id", *INSTALL_METRICS)


def scan_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stargazers from complete landed polls into the ``login_rows`` schema."""
    return scan_feed(spark, data_dir, STARGAZERS)


def scan_watchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse watchers from complete landed polls into the ``login_rows`` schema."""
    return scan_feed(spark, data_dir, WATCHERS)


def scan_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse followers from complete landed polls into the ``login_rows`` schema."""
    return scan_feed(spark, data_dir, FOLLOWERS)


def scan_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse forks from complete landed polls into the ``fork_rows`` schema."""
    return scan_feed(spark, data_dir, FORKS)


def scan_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse open issues from complete landed polls into the ``issue_rows`` schema."""
    return scan_feed(spark, data_dir, ISSUES)


def scan_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse releases from complete landed polls into the ``release_rows`` schema."""
    return scan_feed(spark, data_dir, RELEASES)


def scan_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse install analytics from complete landed polls into the ``formula_rows`` schema."""
    return scan_feed(spark, data_dir, INSTALLS)


def scan_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Parse a feed's landed items into its row table's schema, for querying before ingestion."""
    (df,) = to_row_tables(
        get_complete_pages(Tables(spark, data_dir)["raw_pages"], [feed]), [feed]
    ).values()
    return df


def malformed_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy stored rows that are unusable for alerting to ``rejects`` and count them per poll and reason."""
    tables = Tables(spark, data_dir)
    polls = tables["polls"]
    all_rows = union_all((tables[name] for name in ROW_TABLES), fill_missing=True)
    orphan_rows = find_orphan_rows(all_rows, polls).withColumn(
        "n", F.lit(1).cast("bigint")
    )
    install_pairs = pair_polls(read_polls(tables, [INSTALLS]))
    _, invalid_rows = validate_items(
        read_items(tables, ALL_FEEDS), polls, install_pairs
    )
    rejects = Workspace(spark, out_dir).write(
        "rejects", orphan_rows.unionByName(invalid_rows, True)
    )
    return rejects.groupBy("feed", "scope", "poll_id", "reason").agg(
        F.sum("n").alias("n")
    )


def _read_landed_items(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    pages = get_complete_pages(Tables(spark, data_dir)["raw_pages"], [feed])
    (items,) = parse_page_items(pages, [feed]).values()
    return items
