"""Intermediate tables, stored in the shared directory so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.session import prepare_session, temporary_settings
from feedtide.sinks.tables import Table, Workspace

_STORE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame, table: Table | None = None) -> DataFrame:
    """Materialize ``df`` to ``table``, which defaults to a new table in the shared directory.

    Unlike a checkpoint, the result is compressed, supports column pruning and has an accurate size estimate.
    """
    with temporary_settings(df.sparkSession, _STORE_SETTINGS):
        return (table or Workspace(df.sparkSession).table("rows")).write(df)


class ScratchTables:
    """Context manager for temporary materialized tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        prepare_session(spark)
        self._table = Workspace(spark).table("scratch")

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error: object) -> None:
        self._table.discard_own(keep=())

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table. See :func:`materialize`."""
        return materialize(df, self._table)
