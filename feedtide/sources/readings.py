"""Normalise the seven feeds into two schemas, so only two kinds of comparison are needed.

*Members* have ``member_key`` (the comparison key) and ``actor`` (the account to report), one row per
item. Rows whose key cannot be parsed have a null key and are ignored downstream.

*Counters* have ``metric`` and ``value``, one row per poll and metric. The metric is a release
file's name or one of the rolling install periods.

Both are derived from *item rows*: the rows of a row table with their JSON column parsed into the
variant ``document``. Stored tables and landed pages yield the same item rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import (
    ALL_FEEDS,
    INSTALL_PERIODS,
    MEMBER_FEEDS,
    POLL_KEYS,
    group_feeds_by_table,
)
from feedtide.functions.json_values import (
    json_counter,
    json_dynamic_key,
    json_field,
    parse_json_document,
)
from feedtide.functions.text import url_file_name
from feedtide.operators.frames import union_all, with_column_once
from feedtide.operators.polls import get_latest_polls
from feedtide.operators.skew import build_key_filter
from feedtide.session import checkpoint
from feedtide.sources.tables import JSON_COLUMNS, Tables

INSTALL_METRICS = [f"installs_{period}" for period in INSTALL_PERIODS]
ASSET_LIST = "array<struct<browser_download_url:string,download_count:variant>>"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Readings:
    """The members and counters of a set of polls. A field is None if none of their feeds uses it."""

    members: DataFrame | None = None
    counters: DataFrame | None = None

    def parts(self) -> dict[str, DataFrame]:
        """Return the DataFrames that are not None, keyed by field name."""
        return {name: df for name, df in vars(self).items() if df is not None}

    def filtered(self, keep: RowFilter) -> Readings:
        """Apply the row filter ``keep`` to each DataFrame."""
        return Readings(**{name: keep(df) for name, df in self.parts().items()})

    def union(self, other: Readings) -> Readings:
        """Union these readings with those of other polls."""
        merged = self.parts()
        for name, df in other.parts().items():
            merged[name] = merged[name].unionByName(df) if name in merged else df
        return Readings(**merged)


def build_poll_filter(polls: DataFrame) -> RowFilter:
    """Build a semi-join filter that keeps the rows belonging to ``polls``."""
    return lambda df: df.join(polls.select(*POLL_KEYS), POLL_KEYS, "left_semi")


def build_selective_poll_filter(
    polls: DataFrame, count: int | None = None
) -> RowFilter:
    """Like :func:`build_poll_filter`, for a small, materialized subset of polls; avoids shuffling other rows."""
    return build_key_filter(polls.select(*POLL_KEYS), count)


def read_polls(tables: Tables, feeds: Sequence[str] = ALL_FEEDS) -> DataFrame:
    """Read the poll manifest of ``feeds``, including failed polls."""
    return tables["polls"].filter(F.col("feed").isin(*feeds))


def read_items(
    tables: Tables, feeds: Sequence[str], keep: RowFilter | None = None
) -> dict[str, DataFrame]:
    """Read the item rows of ``feeds``, keyed by table. ``keep`` is applied before any JSON is parsed."""
    items = {}
    for name, table_feeds in group_feeds_by_table(feeds).items():
        df = tables[name].filter(F.col("feed").isin(*table_feeds))
        if keep is not None:
            df = keep(df)
        if name in JSON_COLUMNS:
            df = df.withColumn("document", parse_json_document(JSON_COLUMNS[name]))
        items[name] = df
    return items


def read_feed(tables: Tables, feed: str, keep: RowFilter | None = None) -> DataFrame:
    """Read one feed's item rows."""
    (df,) = read_items(tables, [feed], keep).values()
    return df


def read_latest_snapshot(tables: Tables, feed: str) -> DataFrame:
    """Read one feed's item rows from the latest snapshot of each scope."""
    latest = checkpoint(get_latest_polls(read_polls(tables, [feed])))
    return read_feed(tables, feed, keep=build_selective_poll_filter(latest))


def read_readings(
    tables: Tables, feeds: Sequence[str] = ALL_FEEDS, keep: RowFilter | None = None
) -> Readings:
    """Load the readings of ``feeds``. Partial data from failed polls is included unless ``keep`` drops it."""
    return to_readings(read_items(tables, feeds, keep))


def read_members(
    tables: Tables, feeds: Sequence[str] = MEMBER_FEEDS, keep: RowFilter | None = None
) -> DataFrame:
    """Return only the members from :func:`read_readings`."""
    return read_readings(tables, feeds, keep).members


def to_readings(items: Mapping[str, DataFrame]) -> Readings:
    """Convert item rows, keyed by table, to members and counters."""
    members, counters = [], []
    for table, df in items.items():
        if table == "release_rows":
            counters.append(sum_asset_downloads(explode_assets(df)).drop("files"))
        elif table == "formula_rows":
            metrics = F.map_from_arrays(
                F.lit(INSTALL_METRICS), F.array(*INSTALL_METRICS)
            )
            counts = extract_install_counts(df).distinct()
            counters.append(
                counts.select(*POLL_KEYS, F.explode(metrics).alias("metric", "value"))
            )
        else:
            members.append(project_members(table, df))
    return Readings(
        members=union_all(members) if members else None,
        counters=union_all(counters) if counters else None,
    )


def member_columns(table: str) -> tuple[Column, Column]:
    """Return the key and actor expressions for a membership table.

    Forks are keyed by owner, so an account's second fork is not reported as a change. Issues are
    keyed by ID, so a renamed reporter is not reported as a change either.
    """
    login = (
        F.col("login") if table == "login_rows" else json_field("document", "$.login")
    )
    return (F.col("issue_id").cast("string") if table == "issue_rows" else login), login


def project_members(table: str, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project a membership table's item rows to the member schema, passing through ``extra_cols``."""
    key, actor = member_columns(table)
    return df.select(
        *POLL_KEYS, *extra_cols, key.alias("member_key"), actor.alias("actor")
    )


def drop_null_keys(members: DataFrame) -> DataFrame:
    """Drop rows with a null ``member_key``."""
    parsed = with_column_once(members, "member_key", F.col("member_key"))
    return parsed.filter(F.isnotnull("member_key"))


def explode_assets(releases: DataFrame) -> DataFrame:
    """Explode each release's asset array into one row per asset, keeping the release columns.

    Adds ``asset_no`` (1-based), ``url``, ``asset_name``, ``download_count`` and ``raw_count``,
    the count as originally received.
    """
    elements = F.posexplode(json_field("document", data_type=ASSET_LIST)).alias(
        "place", "asset"
    )
    return releases.select("*", elements).select(
        *releases.drop("document").columns,
        (F.col("place") + 1).alias("asset_no"),
        F.col("asset.browser_download_url").alias("url"),
        url_file_name("asset.browser_download_url").alias("asset_name"),
        json_counter("asset.download_count").alias("download_count"),
        F.col("asset.download_count").alias("raw_count"),
    )


def sum_asset_downloads(assets: DataFrame) -> DataFrame:
    """Sum downloads (``value``) and count ``files`` per poll and file name (``metric``), across releases."""
    return (
        assets.filter(F.isnotnull("asset_name"))
        .groupBy(*POLL_KEYS, F.col("asset_name").alias("metric"))
        .agg(F.try_sum("download_count").alias("value"), F.count("*").alias("files"))
    )


def extract_install_counts(formulas: DataFrame) -> DataFrame:
    """Extract each formula document's rolling install counts, one column per period.

    A document may contain several formulas, so ``scope`` is used as the lookup key.
    """
    counts = [
        json_counter(
            json_dynamic_key("document", f"$.install.{period}", "scope")
        ).alias(metric)
        for period, metric in zip(INSTALL_PERIODS, INSTALL_METRICS)
    ]
    return formulas.select(*POLL_KEYS, *counts)
