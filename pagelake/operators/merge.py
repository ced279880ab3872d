"""Merge source rows into a target table to produce its next version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_old_and_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, packing the other columns into the structs ``old`` and ``new``.

    Both tables must be unique by ``key``. A struct is null if the key is missing from its table.
    """
    values = F.struct(*(name for name in source.columns if name != key))
    old = target.select(key, values.alias("old"))
    new = source.select(key, values.alias("new"))
    return old.join(new, key, "full")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target``, recording each row's change type in ``action``."""
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        join_old_and_new(target, source, key)
        .select(key, F.coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
        .select(*source.columns, "action")
    )
