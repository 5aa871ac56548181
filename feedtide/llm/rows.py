"""Pass input columns through an operator without name collisions with its temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a struct named ``row`` and add ``temp_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns packed by :func:`wrap_rows` and add ``new_columns``, replacing any of the same name."""
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
