"""Check landed API responses for poll completeness and parse the items in their pages.

A page may land several times, in which case the latest copy is used. Bodies are validated
map-side, so the completeness check does not shuffle them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import ALL_FEEDS, INSTALLS, POLL_KEYS, group_feeds_by_table
from feedtide.functions.json_values import (
    is_too_large,
    json_counter,
    json_field,
    json_text_field,
)
from feedtide.operators.frames import top_n_per_group
from feedtide.sources.tables import JSON_COLUMNS, get_table_columns

HTTP_OK = 200
COMPLETE = "complete"
# Pages do not record which collector run fetched them, so all polls built from pages use this run ID.
LANDED_RUN_ID = 0
MANIFEST_SCHEMA = (
    "poll_id bigint, scope string, feed string, status string, ok boolean, pages bigint, copies bigint, "
    "items bigint, polled_at timestamp_ntz, landed_at timestamp_ntz"
)

# Per row table, maps each column to its source JSON key and data type.
ITEM_FIELDS = {
    "login_rows": {"login": ("login", "string"), "user_id": ("id", "bigint")},
    "fork_rows": {
        "fork_id": ("id", "bigint"),
        "full_name": ("full_name", "string"),
        "document": ("owner", "variant"),
    },
    "issue_rows": {
        "issue_id": ("id", "bigint"),
        "title": ("title", "string"),
        "created_at": ("created_at", "timestamp_ntz"),
        "document": ("user", "variant"),
    },
    "release_rows": {
        "release_id": ("id", "bigint"),
        "tag_name": ("tag_name", "string"),
        "published_at": ("published_at", "timestamp_ntz"),
        "document": ("assets", "variant"),
    },
}


def count_body_items() -> Column:
    """Count the items in a page body, or return null if it is not valid JSON of the expected type.

    The install feed returns a single object; all other feeds return an array.
    """
    is_object = json_text_field("body", data_type="map<string,variant>").isNotNull()
    item_count = F.array_size(json_text_field("body", data_type="array<variant>"))
    return F.when(F.col("feed") != INSTALLS, item_count).when(is_object, 1)


def is_valid_page() -> Column:
    """Check that a page has HTTP status 200, a number within ``page_count`` and a valid body for its feed."""
    is_in_range = F.col("page").between(1, F.col("page_count"))
    return (
        (F.col("http_status") == HTTP_OK) & is_in_range & count_body_items().isNotNull()
    )


def build_poll_manifest(raw_pages: DataFrame) -> DataFrame:
    """Return one row per landed poll, with its ``status`` and an ``ok`` flag that is true if complete.

    ``pages`` counts distinct page numbers, ``copies`` raw rows and ``items`` the items of a complete poll.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK).alias("answered")
    too_large = is_too_large("body").alias("too_large")
    page_summary = F.struct(
        "landed_at",
        "page_count",
        is_http_ok,
        count_body_items().alias("items"),
        too_large,
    )
    pages = (
        raw_pages.select(*POLL_KEYS, "page", "polled_at", page_summary.alias("copy"))
        .groupBy(*POLL_KEYS, "page")
        .agg(
            F.max("copy").alias("kept"),
            F.count("*").alias("copies"),
            F.min("polled_at").alias("at"),
        )
    )
    num_pages = F.count("*")
    has_all_pages = (
        (F.min("page") == 1)
        & (F.max("page") == num_pages)
        & (F.max("kept.page_count") == num_pages)
    )
    status = (
        F.when(~has_all_pages, "missing_pages")
        .when(~F.bool_and("kept.answered"), "http_error")
        .when(F.bool_or("kept.too_large"), "too_large")
        .when(F.count("kept.items") < num_pages, "bad_body")
        .otherwise(COMPLETE)
    )
    return pages.groupBy(*POLL_KEYS).agg(
        status.alias("status"),
        (status == COMPLETE).alias("ok"),
        num_pages.alias("pages"),
        F.sum("copies").alias("copies"),
        F.when(status == COMPLETE, F.sum("kept.items")).alias("items"),
        F.min("at").alias("polled_at"),
        F.max("kept.landed_at").alias("landed_at"),
    )


def deduplicate_pages(raw_pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the ``page`` and ``body`` of the latest copy of each page of the complete ``polls``.

    The join uses the same page-level keys as the deduplication shuffle. Bodies are therefore
    shuffled only once, and a poll with many pages does not cause skew.
    """
    expected_pages = polls.filter("ok").select(
        *POLL_KEYS,
        F.explode(F.sequence(F.lit(1), F.col("pages").cast("int"))).alias("page"),
    )
    latest = top_n_per_group(raw_pages, [*POLL_KEYS, "page"], [F.desc("landed_at")], 1)
    return latest.join(expected_pages, [*POLL_KEYS, "page"], "left_semi").select(
        *POLL_KEYS, "page", "body"
    )


def get_complete_pages(raw_pages: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Apply :func:`deduplicate_pages` to all complete polls of ``feeds``."""
    raw_pages = raw_pages.filter(F.col("feed").isin(*feeds))
    return deduplicate_pages(raw_pages, build_poll_manifest(raw_pages))


def parse_page_items(
    pages: DataFrame, feeds: Sequence[str] = ALL_FEEDS, with_json: bool = False
) -> dict[str, DataFrame]:
    """Parse deduplicated pages into item rows by row table, with 1-based ``page`` and ``item_no``.

    ``with_json`` also adds the nested field as a compact JSON string, as stored in the row table. It is
    extracted from the raw body, because a variant would serialize the invalid counter ``4.0`` as ``4``.
    """
    items = {}
    for table, table_feeds in group_feeds_by_table(feeds).items():
        table_pages = pages.filter(F.col("feed").isin(*table_feeds))
        needs_json = with_json and table in JSON_COLUMNS
        if table == "formula_rows":
            analytics = json_text_field("body", "$.analytics", "variant").alias(
                "document"
            )
            df = table_pages.filter(F.col("page") == 1)
            df = df.select(
                *POLL_KEYS,
                "page",
                F.lit(1).alias("item_no"),
                analytics,
                F.col("body").alias("text"),
            )
        else:
            df = _explode_array_items(table_pages, ITEM_FIELDS[table], needs_json)
        if needs_json:
            df = df.withColumn(JSON_COLUMNS[table], _extract_nested_json(table))
        items[table] = df.drop("text")
    return items


def to_row_tables(
    pages: DataFrame, feeds: Sequence[str] = ALL_FEEDS
) -> dict[str, DataFrame]:
    """Parse deduplicated pages into DataFrames matching the row table schemas."""
    items = parse_page_items(pages, feeds, with_json=True)
    return {table: df.select(*get_table_columns(table)) for table, df in items.items()}


def _explode_array_items(
    pages: DataFrame, fields: dict[str, tuple[str, str]], with_json: bool
) -> DataFrame:
    item_schema = ",".join(f"{key}:variant" for key, _ in fields.values())
    parsed = json_text_field("body", data_type=f"array<struct<{item_schema}>>")
    raw_items = (
        F.from_json("body", "array<string>")
        if with_json
        else F.array().cast("array<string>")
    )
    elements = F.posexplode(F.arrays_zip(parsed.alias("item"), raw_items.alias("text")))
    return pages.select(*POLL_KEYS, "page", elements.alias("place", "element")).select(
        *POLL_KEYS,
        "page",
        (F.col("place") + 1).alias("item_no"),
        *(
            _cast_json_value(f"element.item.{key}", data_type).alias(name)
            for name, (key, data_type) in fields.items()
        ),
        "element.text",
    )


def _extract_nested_json(table: str) -> Column:
    key = JSON_COLUMNS[table].removesuffix("_json")
    json_str = F.to_json("document")
    # Keep string values quoted, or a string containing JSON would later be parsed as that JSON.
    return F.when(json_str.startswith('"'), json_str).when(
        json_str != "null", F.get_json_object("text", f"$.{key}")
    )


def _cast_json_value(value: str, data_type: str) -> Column:
    return (
        json_counter(value)
        if data_type == "bigint"
        else json_field(value, data_type=data_type)
    )
