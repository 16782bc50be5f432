"""Row numbers, running totals and previous values in groups of any size.

A window function processes each group in a single task. This module instead range-partitions the
table by group and sort order into evenly sized partitions, identified by `_slice`, so a large
group spans many of them. Each partition is processed independently, and a group's state is carried
from one partition to the next as a single summary row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    last,
    lit,
    max_by,
    row_number,
    when,
)

from bistrolake.sources.scratch import materialize


def range_partition_sorted(
    df: DataFrame, order: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows for the `with_` functions of this module.

    Their `by` columns must be a non-null prefix of `order`. Range bounds come from a sample, so
    the result is checkpointed to keep the partitions stable across readers and retries.
    If `n_partitions` is omitted, adaptive query execution chooses the partition count.
    """
    partitioned = (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions
        else df.repartitionByRange(*order)
    )
    sorted_df = partitioned.sortWithinPartitions(*order)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, or across the whole table."""
    sorted_df = range_partition_sorted(df, [*by, *order])
    rows_before = coalesce(
        F.sum("n_rows").over(_preceding_rows_window(by, "_slice")), lit(0)
    )
    offsets = (
        sorted_df.groupBy(*by, "_slice")
        .agg(expr("count(*) AS n_rows"), expr("min(_position) AS first"))
        .select(*by, "_slice", (rows_before - F.col("first")).alias("_shift"))
    )
    # Without groups there is only one offset per partition, so they are safe to broadcast.
    with_offsets = sorted_df.join(
        offsets if by else broadcast(offsets), [*by, "_slice"]
    )
    return with_offsets.select(expr(f"_position + _shift AS {name}"), *df.columns)


def number_selected_rows(
    selected: DataFrame, name: str, by: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers per group to rows from one `range_partition_sorted` result.

    Numbering follows that result's sort order. `selected` is read twice, once just for row counts.
    """
    rows_before = coalesce(
        F.sum("count").over(_preceding_rows_window(by, "_slice")), lit(0)
    )
    partition_keys = [*by, "_slice"]
    offsets = (
        selected.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, rows_before.alias("_shift"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(*partition_keys).orderBy("_position")
    )
    numbered = selected.withColumn("_in_slice", local_row_number).join(
        offsets, partition_keys
    )
    return numbered.select(expr(f"_shift + _in_slice - 1 AS {name}"), *selected.columns)


def with_exclusive_prefix_sum(
    sorted_df: DataFrame, name: str, amount: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows of the group, or 0 for its first row."""
    carry_df = _with_carry(sorted_df, by, F.sum(amount), F.sum)
    local_sum = F.sum(amount).over(_preceding_rows_window([*by, "_slice"], "_position"))
    total = coalesce(local_sum, lit(0)) + coalesce("_carry", lit(0))
    return carry_df.withColumn(name, total).drop("_carry")


def with_previous_value(
    sorted_df: DataFrame, name: str, value: Column, by: Sequence[str]
) -> DataFrame:
    """Add the last non-null `value` among the preceding rows of the group."""
    last_in_partition = max_by(value, when(value.isNotNull(), F.col("_position")))
    carry_df = _with_carry(
        sorted_df, by, last_in_partition, lambda col: last(col, ignorenulls=True)
    )
    local_previous = last(value, ignorenulls=True).over(
        _preceding_rows_window([*by, "_slice"], "_position")
    )
    return carry_df.withColumn(name, coalesce(local_previous, "_carry")).drop("_carry")


def _with_carry(
    sorted_df: DataFrame,
    by: Sequence[str],
    summary: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add `_carry`, the group's combined summaries from all preceding partitions."""
    carries = (
        sorted_df.groupBy(*by, "_slice")
        .agg(summary.alias("_summary"))
        .select(
            *by,
            "_slice",
            combine("_summary")
            .over(_preceding_rows_window(by, "_slice"))
            .alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # row per partition to broadcast.
    return sorted_df.join(broadcast(carries), [*by, "_slice"], "left")


def _preceding_rows_window(by: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
