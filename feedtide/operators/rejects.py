"""Reject readings that cannot be used for alerting, with a ``reason`` and an error count ``n``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.feeds import INSTALLS, POLL_KEYS
from feedtide.functions.json_values import is_too_large, json_counter, json_field
from feedtide.functions.text import url_file_name
from feedtide.operators.counters import compare_installs
from feedtide.operators.frames import union_all, with_column_once
from feedtide.operators.polls import filter_successful_polls
from feedtide.session import checkpoint, run_concurrently
from feedtide.sources.readings import (
    ASSET_LIST,
    Readings,
    member_columns,
    build_poll_filter,
    sum_asset_downloads,
    to_readings,
)
from feedtide.sources.tables import JSON_COLUMNS

NULL_DIFFERENCE = "null_difference"

# Tables that can only be validated by parsing their JSON.
_JSON_VALIDATED_TABLES = ("fork_rows", "release_rows")


def find_orphan_rows(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """Return rows that belong to no snapshot because their poll failed or is missing from the manifest."""
    joined = rows.join(polls.select(*POLL_KEYS, "ok"), POLL_KEYS, "left")
    reason = F.when(F.isnull("ok"), "no_manifest").otherwise("failed_poll")
    return (
        joined.filter(~F.col("ok").eqNullSafe(True))
        .withColumn("reason", reason)
        .drop("ok")
    )


def find_invalid_items(items: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the items in each row table that cannot be compared, with their original columns.

    The reasons are ``null_key`` for a member without a key, ``bad_release`` for a release without an asset
    array, ``bad_asset`` for a release whose assets lack a URL or count, and ``too_large`` for JSON that is
    complete but exceeds Spark's parser limits.
    """
    return [
        _find_invalid_rows(table, rows)
        for table, rows in items.items()
        if table != "formula_rows"
    ]


def find_null_differences(counters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the install polls in ``pairs`` that cannot be compared with their previous poll."""
    is_install = F.col("feed") == INSTALLS
    malformed = compare_installs(
        counters.filter(is_install), pairs.filter(is_install)
    ).filter(F.isnull("largest"))
    return malformed.select(*POLL_KEYS, *_reject_columns(F.lit(NULL_DIFFERENCE)))


def validate_items(
    items: Mapping[str, DataFrame], polls: DataFrame, pairs: DataFrame
) -> tuple[Readings, DataFrame]:
    """Return the readings from ``items`` and the rejects that belong to successful ``polls``.

    JSON needed by both is parsed once into a narrow checkpoint that retains full rows only for invalid items.
    """
    results = run_concurrently(
        polls.sparkSession,
        *(partial(_validate_table, *item, pairs) for item in items.items()),
    )
    readings, rejects = zip(*results)
    return reduce(Readings.union, readings), build_poll_filter(
        filter_successful_polls(polls)
    )(union_all(rejects, fill_missing=True))


def _validate_table(
    table: str, rows: DataFrame, pairs: DataFrame
) -> tuple[Readings, DataFrame]:
    if table == "formula_rows":
        counters = checkpoint(to_readings({table: rows}).counters)
        return Readings(counters=counters), find_null_differences(counters, pairs)
    if table not in _JSON_VALIDATED_TABLES:
        return to_readings({table: rows}), _find_invalid_rows(table, rows)
    parsed = checkpoint(_parse_items(table, rows))
    if table == "fork_rows":
        readings = Readings(
            members=parsed.select(*POLL_KEYS, "read", "read").toDF(
                *POLL_KEYS, "member_key", "actor"
            )
        )
    else:
        readings = Readings(
            counters=sum_asset_downloads(
                parsed.select(*POLL_KEYS, F.inline("read"))
            ).drop("files")
        )
    return readings, _extract_rejects(parsed)


def _find_invalid_rows(table: str, rows: DataFrame) -> DataFrame:
    if table in _JSON_VALIDATED_TABLES:
        return _extract_rejects(_parse_items(table, rows))
    key, _ = member_columns(table)
    return (
        rows.filter(key.isNull())
        .drop("document")
        .select("*", *_reject_columns(F.lit("null_key")))
    )


def _parse_items(table: str, rows: DataFrame) -> DataFrame:
    """Parse each fork's key or release's assets into ``read``, capturing invalid items in ``fault``."""
    if table == "fork_rows":
        parsed_value, _ = member_columns(table)
        error_count = F.isnull("read").cast("int")
        reason = F.lit("null_key")
    else:
        parsed_value = F.transform(
            json_field("document", data_type=ASSET_LIST), _parse_asset
        )
        invalid_assets = F.filter(
            "read",
            lambda asset: asset["asset_name"].isNull()
            | asset["download_count"].isNull(),
        )
        error_count = F.coalesce(F.array_size(invalid_assets), F.lit(1))
        reason = F.when(F.isnull("read"), "bad_release").otherwise("bad_asset")
    reason = F.when(is_too_large(JSON_COLUMNS[table]), "too_large").otherwise(reason)
    reject = F.when(
        error_count > 0,
        F.struct(*rows.drop("document").columns, *_reject_columns(reason, error_count)),
    )
    return with_column_once(rows, "read", parsed_value).select(
        *POLL_KEYS, "read", reject.alias("fault")
    )


def _parse_asset(asset: Column) -> Column:
    name = url_file_name(asset["browser_download_url"])
    count = json_counter(asset["download_count"])
    return F.struct(name.alias("asset_name"), count.alias("download_count"))


def _extract_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("fault")).select("fault.*")


def _reject_columns(
    reason: Column, error_count: Column | int = 1
) -> tuple[Column, Column]:
    return reason.alias("reason"), F.lit(error_count).cast("bigint").alias("n")
