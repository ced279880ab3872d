"""Shuffle a corpus into shards using a keyed permutation of its row numbers.

A row's position is an invertible function of its row number, given the corpus size and a seed. A
shuffle can therefore be reproduced or resumed without persisting the order, and a new seed gives a
new epoch without re-sorting. Only native Spark expressions are used.

The permutation is a Feistel network with cycle walking: Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (CT-RSA 2002).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.documents import column_named, row_sort_keys
from pagelake.workspace import materialize_with_metric

# Low bits of monotonically_increasing_id() that hold the row index. The rest hold the partition ID.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    Each index is a cell in the smallest near-square grid that covers the domain. Each round shifts
    one coordinate by a hash of the other and swaps the two, which is invertible for any hash.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        height, width = self._grid

        def apply_round(cell: Column, round_key: Column) -> Column:
            row = _integer_divide(cell, width)
            column = cell % width
            return column * height + (row + self._shift(round_key, column)) % height

        return self._walked(
            index, F.sequence(F.lit(1), F.lit(self.rounds)), apply_round
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        height, width = self._grid

        def invert_round(cell: Column, round_key: Column) -> Column:
            column = _integer_divide(cell, height)
            shifted_row = cell % height
            return (
                F.pmod(shifted_row - self._shift(round_key, column), height) * width
                + column
            )

        return self._walked(
            position, F.sequence(F.lit(self.rounds), F.lit(1)), invert_round
        )

    @property
    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _shift(self, round_key: Column, column: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_key, column),
            self._grid[0],
        )

    def _walked(
        self,
        start: Column,
        round_keys: Column,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Apply the Feistel network until the result is below ``size`` (cycle walking).

        A walk never revisits a padding cell, so the number of padding cells bounds its length. Two
        nested loops allow that many steps, while a walk that ends early costs only the square root.
        """
        n_padding_cells = math.prod(self._grid) - self.size
        iterations = F.sequence(F.lit(0), F.lit(math.isqrt(n_padding_cells)))

        def step_if_padding(
            step_fn: Callable[[Column], Column], cell: Column
        ) -> Column:
            return F.when(cell < self.size, cell).otherwise(step_fn(cell))

        def make_loop(
            step_fn: Callable[[Column], Column],
        ) -> Callable[[Column], Column]:
            return lambda initial: F.aggregate(
                iterations, initial, lambda cell, _: step_if_padding(step_fn, cell)
            )

        cycle_walk = make_loop(
            make_loop(lambda cell: F.aggregate(round_keys, cell, round_fn))
        )
        return F.aggregate(
            round_keys,
            start.cast("bigint"),
            round_fn,
            lambda cell: step_if_padding(cycle_walk, cell),
        )


@dataclass(frozen=True)
class Sharding:
    """Settings for round-robin assignment of shuffled rows to shards."""

    shards: int = 8
    seed: int = 0
    # Consecutive slots per output file within a shard. Each file is written by a separate task.
    rows_per_file: int = 100_000

    def __post_init__(self) -> None:
        if min(self.shards, self.rows_per_file) < 1:
            raise ValueError(f"Invalid sharding: {self}")

    def place_of(self, row_number: Column, row_count: int) -> dict[str, Column]:
        """Return the ``shard`` and ``slot`` of a row in a corpus of ``row_count`` rows."""
        position = FeistelPermutation(row_count, self.seed).forward(row_number)
        shard = (position % self.shards).cast("int")
        return {"shard": shard, "slot": _integer_divide(position, self.shards)}

    def row_at(self, shard: Column, slot: Column, row_count: int) -> Column:
        """Return the row number at a shard and slot, or null if the slot is past the shard's end."""
        position = slot.cast("bigint") * self.shards + shard
        return F.when(
            position < row_count,
            FeistelPermutation(row_count, self.seed).backward(position),
        )


def number_rows(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized rows with a zero-based ``row_number``, and the total row count.

    Rows are ordered by ``doc_id``, nulls last, with ties broken by a hash of the other columns.
    Each task sorts and counts one range partition. Duplicate rows get consecutive numbers, and very
    large groups of duplicates are split across partitions.
    """
    documents = documents.drop("row_number")
    passthrough_cols = {
        f"carried_{i}": name for i, name in enumerate(documents.columns)
    }
    sort_keys = {f"order_{i}": expr for i, expr in enumerate(row_sort_keys(documents))}
    keyed_df = documents.select(
        *(column_named(name).alias(alias) for alias, name in passthrough_cols.items()),
        *(expr.alias(alias) for alias, expr in sort_keys.items()),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    # Materialize, because recomputing would sample different range partition boundaries.
    materialized_df, row_count = materialize_with_metric(
        sorted_df.select(
            *passthrough_cols, F.monotonically_increasing_id().alias("id")
        ),
        F.count("*"),
    )
    partitioned_df = materialized_df.withColumn("range", F.shiftright("id", _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    # Safe to broadcast: one row per shuffle partition, regardless of corpus size.
    offsets = F.broadcast(
        partitioned_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("offset"))
    )
    row_number = F.col("offset") + F.col("id").bitwiseAND(2**_ROW_BITS - 1)
    numbered_df = partitioned_df.join(offsets, "range").select(
        *passthrough_cols, row_number
    )
    return numbered_df.toDF(*passthrough_cols.values(), "row_number"), row_count


def assign_shards(documents: DataFrame, sharding: Sharding = Sharding()) -> DataFrame:
    """Add ``row_number`` (see :func:`number_rows`) and the ``shard`` and ``slot`` derived from it.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The assignment does not
    depend on the input partitioning. Null, empty, long and identical texts get no special handling,
    and every duplicate row is assigned its own position.
    """
    numbered_df, row_count = number_rows(documents.drop("shard", "slot"))
    return numbered_df.withColumns(sharding.place_of(F.col("row_number"), row_count))


def write_shards(
    documents: DataFrame, path: str, sharding: Sharding = Sharding()
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory as Parquet and read it back.

    Each shard is a ``shard=<n>`` partition. Reading its files by part number gives slot order.
    """
    sharded_df = assign_shards(documents, sharding)
    files_per_shard = max(
        math.ceil(sharded_df.count() / (sharding.shards * sharding.rows_per_file)), 1
    )
    file_index = F.col("shard") * files_per_shard + _integer_divide(
        F.col("slot"), sharding.rows_per_file
    )
    repartitioned_df = sharded_df.repartitionById(
        sharding.shards * files_per_shard, file_index.cast("int")
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    written_df = documents.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.select(*map(column_named, sharded_df.columns))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
