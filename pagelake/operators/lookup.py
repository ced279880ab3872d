"""Join many small batches to one large table without a full scan per batch.

The table is written once, partitioned into one directory per hash bucket of its key. The bucket
count grows with the table, so the data read per batch depends on its keys, not on the table size.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.workspace import materialized, materialized_by

ROWS_PER_BUCKET = 20_000
# Caps the directory count and the bucket IDs collected per batch. Past it, buckets grow instead.
MAX_BUCKETS = 50_000


@contextmanager
def bucketed_lookup(
    table: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Materialize ``table`` for a ``with`` block and yield a function that reads a batch's buckets.

    The function returns every row whose ``key`` is in the batch, plus the other rows in the same
    buckets, so its result can replace the table in a join that keeps only the batch's keys. Keys
    may be null or duplicated, and a hot key's bucket is written by several tasks. The batch is
    read one extra time, so it should be materialized.
    """
    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be at least 1")
    with materialized(table) as materialized_table:
        num_buckets = min(
            math.ceil(materialized_table.count() / rows_per_bucket), MAX_BUCKETS
        )
        if num_buckets <= 1:
            yield lambda batch: materialized_table
            return
        # Cast to the table's key type, because equal numbers of different types hash differently.
        bucket_id = F.pmod(
            F.xxhash64(F.col(key).try_cast(table.schema[key].dataType)), num_buckets
        )
        with materialized_by(materialized_table, bucket_id) as read_buckets:
            yield lambda batch: read_buckets(
                batch.agg(F.collect_set(bucket_id)).first()[0]
            )
