"""Assign stable surrogate IDs to the rows of a growing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.merge import upsert
from pagelake.operators.ordering import with_row_number


def upsert_with_ids(
    target: DataFrame, source: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Upsert ``source`` into ``target``, assigning a surrogate ID to each new ``key``.

    ``target`` has the columns of ``source`` plus ``id_column``. Updated rows keep their IDs, and no
    rows are deleted. New keys get sequential IDs in key order, starting after the current maximum.
    Only the keys are sorted for this, using range partitions.
    """
    max_id = F.coalesce(target.agg(F.max(id_column)).scalar(), F.lit(0))
    new_keys = source.select(key).join(target, key, "left_anti")
    numbered_keys = with_row_number(new_keys, id_column, [], [key])
    ids = target.select(key, id_column).union(
        numbered_keys.select(key, F.col(id_column) + max_id)
    )
    return (
        upsert(target.drop(id_column), source, key)
        .join(ids, key)
        .select(target.columns)
    )
