"""Running totals, minima and maxima over ordered groups of any size.

A window function sorts an entire group in one task, so it is applied directly only to groups within a
size limit. Larger groups are range-partitioned into slices by the order column; each slice runs its own
window and merges in the aggregates of the other slices. ``lag``, ``lead`` and ``row_number`` are special
cases: the maximum of preceding rows, the minimum of following rows and the sum over preceding rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.skew import groups_over, skew_join, split_by_groups
from feedtide.session import checkpoint, get_size_limit
from feedtide.sinks.scratch import materialize

MAX_SLICES = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before or strictly after the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(self, value: Column, keys: Sequence[str], order_col: str) -> Column:
        # An unbounded-following frame is quadratic in Spark, so reverse the sort order instead.
        sort_order = F.desc(order_col) if self.looks_ahead else F.asc(order_col)
        window = Window.partitionBy(*keys).orderBy(sort_order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows, which is null if they have no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by ``order_col`` (numeric, unique per group).

    Each pass maps new column names to aggregates and may reference columns from earlier passes.
    ``df`` is counted first, so it should be a plain scan or a checkpoint.
    """
    max_rows = get_size_limit(df.sparkSession, "maxWindowRows")
    small_df, large_df = df, None
    if df.count() > max_rows:
        oversized = groups_over(df, keys, max_rows).drop("count")
        if not oversized.isEmpty():
            small_df, large_df = split_by_groups(df, oversized, keys)
    for aggregates in passes:
        small_df = small_df.withColumns(
            {
                name: agg.over(agg.value, keys, order_col)
                for name, agg in aggregates.items()
            }
        )
    if large_df is None:
        return small_df
    large_df = _with_slices(large_df, order_col, max_rows)
    for aggregates in passes:
        large_df = checkpoint(
            _aggregate_by_slice(large_df, keys, order_col, aggregates)
        )
    return small_df.unionByName(large_df.drop("_slice"))


def _with_slices(df: DataFrame, order_col: str, max_rows: int) -> DataFrame:
    """Add ``_slice``, the quantile bucket of ``order_col``, with about ``max_rows`` rows per bucket."""
    num_slices = min(math.ceil(df.count() / max_rows), MAX_SLICES)
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.1 / num_slices,
        inputCol=order_col,
        outputCol="_range",
    )
    bucketed = discretizer.fit(df).transform(df)
    return bucketed.withColumn("_slice", F.col("_range").cast("int")).drop("_range")


def _aggregate_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    per_slice = df.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_in = F.struct(
        *(
            agg.over(F.col(name), keys, "_slice").alias(name)
            for name, agg in aggregates.items()
        )
    )
    merged = {
        name: agg.merge(
            agg.over(agg.value, slice_keys, order_col), F.col("_carried")[name]
        )
        for name, agg in aggregates.items()
    }
    carry_in_df = per_slice.select(*slice_keys, carry_in.alias("_carried"))
    return df.join(carry_in_df, slice_keys).withColumns(merged).drop("_carried")


def with_sum_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows, optionally partitioned by ``group_col``.

    Rows are range-partitioned, so a group of any size can be distributed across tasks. Each partition
    computes its own running sum and adds the totals of the preceding partitions. The partitions are
    materialized because Spark would sample different range boundaries if it recomputed them.
    """
    # Wrap the group key in a struct to make the join null-safe.
    df = df.withColumn("_group", F.struct(F.col(group_col) if group_col else F.lit(0)))
    partitioned = materialize(
        df.repartitionByRange("_group", *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = ["_group", "_range"]

    def sum_preceding(column: Column, window) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = partitioned.groupBy(*keys).agg(F.sum(value).alias("total"))
    offset = sum_preceding(
        F.col("total"), Window.partitionBy("_group").orderBy("_range")
    )
    return (
        partitioned.join(totals.select(*keys, offset.alias("_carried")), keys)
        .withColumn(
            output_col,
            F.col("_carried")
            + sum_preceding(value, Window.partitionBy(*keys).orderBy(*order_by)),
        )
        .drop(*keys, "_carried")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values without collecting them in one task."""
    counts = df.filter(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranked = with_running_aggregates(
        counts, keys, value_col, {"below": sum_before(F.col("count"))}
    )
    sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    count_below = F.zeroifnull("below")
    spans_midpoint = F.col("size").between(
        2 * count_below, 2 * (count_below + F.col("count"))
    )
    middle_values = skew_join(ranked, sizes, keys).filter(spans_midpoint)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
