"""Split conversations into bounded segments so that no task has to hold a very long one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.ordering import with_row_number
from pagelake.workspace import materialize_with_metric


def split_by_length(
    turns: DataFrame, order_by: Sequence[str], turns_per_segment: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations that fit in one ``segment``, and of longer ones (or None).

    Only long conversations are sorted. The sort runs in slices, which also distribute turns that
    tie on every ``order_by`` column. Their turns get a zero-based ``position``, the conversation's
    ``n_turns``, and ``conversation``, a struct wrapping the id for use as a null-safe join key.
    """
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("n_turns")
    )
    oversized = turn_counts.filter(F.col("n_turns") > turns_per_segment)
    # Materialize so Spark knows the size and can choose between a broadcast and a shuffle join.
    long_ids, long_count = materialize_with_metric(oversized, F.count("*"))
    short_df = turns.withColumn("segment", F.lit(0).cast("bigint"))
    if not long_count:
        return short_df, None

    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    keyed = turns.join(long_ids, join_condition).withColumns(
        {"conversation": F.struct("conv_id"), "origin": F.spark_partition_id()}
    )
    long_df = (
        with_row_number(keyed, "position", ["conversation"], [*order_by, "origin"])
        .withColumn("position", F.col("position") - 1)
        .withColumn("segment", F.expr(f"position DIV {turns_per_segment}"))
    )
    return short_df.join(long_ids, join_condition, "left_anti"), long_df.drop(
        "long_id", "origin"
    )
