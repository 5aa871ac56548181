"""Input tables and their declared schemas. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtide.session import prepare_session
from feedtide.sinks.tables import Table

_POLL_KEY_SCHEMA = "poll_id bigint, feed string, scope string"
_RESOURCE_SCHEMA = (
    "resource_type string, subscription_id string, resource_group string, parent string, "
    "name string, location string, kind string, sku string, properties string"
)

SCHEMAS = {
    "projects": (
        "project_id bigint, owner string, repo string, formula_name string, "
        "sleep_interval string, log_level string, subscription_id string, stack_prefix string, "
        "new_envs array<string>"
    ),
    "routes": "scope string, channel string, url string",
    "polls": (
        f"{_POLL_KEY_SCHEMA}, run_id bigint, polled_at timestamp_ntz, landed_at timestamp_ntz, ok boolean"
    ),
    "login_rows": f"{_POLL_KEY_SCHEMA}, login string, user_id bigint",
    "fork_rows": f"{_POLL_KEY_SCHEMA}, fork_id bigint, full_name string, owner_json string",
    "issue_rows": (
        f"{_POLL_KEY_SCHEMA}, issue_id bigint, user_json string, title string, created_at timestamp_ntz"
    ),
    "release_rows": (
        f"{_POLL_KEY_SCHEMA}, release_id bigint, tag_name string, published_at timestamp_ntz, "
        "assets_json string"
    ),
    "formula_rows": f"{_POLL_KEY_SCHEMA}, analytics_json string",
    "raw_pages": (
        f"{_POLL_KEY_SCHEMA}, page int, page_count int, http_status int, polled_at timestamp_ntz, "
        "landed_at timestamp_ntz, body string"
    ),
    "desired_resources": _RESOURCE_SCHEMA,
    "observed_resources": f"{_RESOURCE_SCHEMA}, listed_at timestamp_ntz",
    "resource_keys": (
        "resource_type string, subscription_id string, resource_group string, name string, "
        "keys_json string, primary_shared_key string"
    ),
    "webhook_replies": "url string, call_no bigint, http_status int",
}

# The column in each row table that stores an item's nested field as a JSON string.
JSON_COLUMNS = {
    "fork_rows": "owner_json",
    "issue_rows": "user_json",
    "release_rows": "assets_json",
    "formula_rows": "analytics_json",
}


def get_table_columns(name: str) -> list[str]:
    """Return the column names of an input table."""
    return StructType.fromDDL(SCHEMAS[name]).names


class Tables:
    """Lazily loaded input tables, each stored as a ``NAME.parquet`` file or directory under ``folder``.

    If a job has written an output table with the same name there, that table is read instead.

    A table's files are listed once, on first access, so all steps of a job see the same rows while
    collectors keep writing. Access ``polls`` before the row tables: a poll that finishes between the
    two listings is then deferred to the next run, whereas the reverse order would show it as empty.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        prepare_session(spark)
        self.spark = spark
        self.folder = folder
        self._listed: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._listed:
            table = Table(self.spark, f"{self.folder}/{name}", SCHEMAS[name])
            reader = self.spark.read.schema(SCHEMAS[name])
            df = (
                table.read()
                if table.versions()
                else reader.parquet(f"{table.path}.parquet")
            )
            self._listed.setdefault(name, df)
        return self._listed[name]

    def refreshed(self) -> Tables:
        """Return a new instance for the same directory, to pick up newly arrived files."""
        return Tables(self.spark, self.folder)


def read_stream(spark: SparkSession, name: str, input_dir: str) -> DataFrame:
    """Stream the rows of table ``name`` from Parquet files arriving in ``input_dir``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(input_dir)
