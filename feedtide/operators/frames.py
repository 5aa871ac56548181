"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Catalyst pushes a predicate below a projection by inlining the projected expression, which would
    parse every JSON string twice. Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in ``columns`` with 0."""
    return df.fillna(0, list(columns))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in each map task before the shuffle, so a hot key
    contributes at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
