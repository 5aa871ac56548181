"""Helpers for building small input tables in tests."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.feeds import INSTALL_PERIODS
from feedtide.sources.tables import SCHEMAS

START = datetime(2025, 3, 3)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from row tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class PollHistoryBuilder:
    """Build input tables one poll at a time. By default, polls are hourly and land with no delay."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)

    def add(self, table: str, **row) -> None:
        """Add a row to the given table."""
        self.rows[table].append(row)

    def series(self, feed: str, scope: str, *snapshots) -> list[int]:
        """Add one poll per snapshot and return the poll IDs. A None snapshot adds a failed poll."""
        return [self.poll(feed, scope, snapshot) for snapshot in snapshots]

    def poll(
        self, feed: str, scope: str, snapshot, delay_hours: float = 0, **overrides
    ) -> int:
        """Add a poll with its snapshot rows and return the poll ID.

        ``snapshot`` holds (ID, reporter) pairs for issues, one URL-to-count mapping per release
        for releases, the three period counts for installs, and logins for all other feeds.
        """
        poll_id = len(self.rows["polls"]) + 1
        key = {"poll_id": poll_id, "feed": feed, "scope": scope}
        polled_at = overrides.pop("polled_at", START + timedelta(hours=poll_id))
        timestamps = {
            "polled_at": polled_at,
            "landed_at": polled_at + timedelta(hours=delay_hours),
        }
        self.add(
            "polls",
            **{
                **key,
                **timestamps,
                "run_id": 1,
                "ok": snapshot is not None,
                **overrides,
            },
        )
        if feed == "installs" and snapshot:
            counts = {
                period: {scope: count}
                for period, count in zip(INSTALL_PERIODS, snapshot)
            }
            self.add(
                "formula_rows", **key, analytics_json=json.dumps({"install": counts})
            )
            return poll_id
        for item in snapshot or []:
            if feed == "forks":
                self.add("fork_rows", **key, owner_json=json.dumps({"login": item}))
            elif feed == "issues":
                self.add(
                    "issue_rows",
                    **key,
                    issue_id=item[0],
                    user_json=json.dumps({"login": item[1]}),
                )
            elif feed == "releases":
                assets = [
                    {"browser_download_url": url, "download_count": n}
                    for url, n in item.items()
                ]
                self.add("release_rows", **key, assets_json=json.dumps(assets))
            else:
                self.add("login_rows", **key, login=item)
        return poll_id

    def page(self, feed: str, scope: str, poll_id: int, body, **overrides) -> None:
        """Add a raw page one minute after the previous one. Defaults to a single-page poll."""
        timestamp = START + timedelta(days=14, minutes=len(self.rows["raw_pages"]))
        defaults = {
            "page": 1,
            "page_count": 1,
            "http_status": 200,
            "polled_at": timestamp,
            "landed_at": timestamp,
        }
        body_text = body if isinstance(body, str) else json.dumps(body)
        self.add(
            "raw_pages",
            feed=feed,
            scope=scope,
            poll_id=poll_id,
            body=body_text,
            **defaults | overrides,
        )

    def write(self, folder: Path) -> str:
        """Write the tables and return the directory path."""
        return write_tables(folder, self.rows)
