"""Window calculations that scale to groups of any size.

A plain window sorts each group in a single task. Here the table is split into range partitions of
similar size, regardless of grouping, and each is processed independently. Only one group can span
a boundary, so the carryover is at most one row per partition and is safe to broadcast.

Group columns must be non-null, and the sort key must be unique within a group. Range partitioning
samples the input to choose boundaries, so the stage after the input's last shuffle runs twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.workspace import materialize


def with_running_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    partitioned = _range_partition(df, group_by, order_by)
    partition_keys = [*group_by, "_slice"]
    carryover_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = partitioned.groupBy(partition_keys).agg(F.sum(value).alias("_total"))
    carryover = totals.select(
        *partition_keys, F.sum("_total").over(carryover_window).alias("_carried")
    )
    running_sum = F.sum(value).over(running_window) + F.coalesce("_carried", F.lit(0))
    return _join_carryover(partitioned, carryover, partition_keys).select(
        *df.columns, running_sum.alias(output_column)
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sum(df, output_column, F.lit(1), group_by, order_by)


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row in the group as the struct ``previous`` (null for the first row)."""
    partitioned = _range_partition(df, group_by, order_by)
    partition_keys = [*group_by, "_slice"]
    values = F.struct(*(name for name in df.columns if name not in group_by))
    last_rows = partitioned.groupBy(partition_keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    carryover_window = Window.partitionBy(*group_by).orderBy("_slice")
    carryover = last_rows.select(
        *partition_keys, F.lag("_last").over(carryover_window).alias("_carried")
    )
    previous = F.coalesce(
        F.lag(values).over(Window.partitionBy(partition_keys).orderBy(*order_by)),
        "_carried",
    )
    return _join_carryover(partitioned, carryover, partition_keys).select(
        *df.columns, previous.alias("previous")
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize ``df``, as recomputing would sample different boundaries."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _join_carryover(
    partitioned: DataFrame, carryover: DataFrame, partition_keys: list[str]
) -> DataFrame:
    return partitioned.join(
        F.broadcast(carryover.filter(F.isnotnull("_carried"))), partition_keys, "left"
    )
