"""Memoize expensive per-key values in a streaming query and retrieve them with point lookups.

Values live in the query's state store, so a micro-batch accesses only its own keys regardless of
state size. Side effects belong in the sink, which cannot write to that state. Instead, the sink
writes new values to a staging folder that the same query reads as a second source. Spark plans a
batch only after the previous one finishes, so each batch sees all previously staged values.

The query requires update output mode and a trigger that lists its sources for every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.files import Folder
from pagelake.sinks.folders import append_once
from pagelake.sinks.tables import Table

# Sentinel batch ID for seeding the state before a stream's first start.
BEFORE_START = -1


class KeyedStateStore:
    """A cache of ``table`` rows in one streaming query's state, indexed by the ``key`` column."""

    def __init__(self, spark: SparkSession, path: str, table: Table, key: str):
        self._spark = spark
        self._path = path
        self._table = table
        self._key = key
        self._written: list[int] = []

    def recall(self, stream: DataFrame) -> DataFrame:
        """Return a stream of each micro-batch's distinct keys with their cached ``value`` or null.

        Keys added by the previous batch are emitted again with their values. Partial aggregation
        means that each task sends only one row per key to the state store, even for a hot key.
        """
        Folder(self._spark, self._path).create()
        reader = self._spark.readStream.schema(self._table.schema)
        staged_rows = reader.parquet(self._path, recursiveFileLookup=True)
        value = F.struct(*staged_rows.drop(self._key).columns).alias("value")
        return (
            staged_rows.select(self._key, value)
            .unionByName(stream.select(self._key), allowMissingColumns=True)
            .groupBy(self._key)
            .agg(F.max("value").alias("value"))
        )

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stage a batch's new rows for the state store and return them as written.

        Idempotent: a retried batch gets the rows from its first attempt without recomputing them.
        """
        if append_once(
            self._spark, self._path, _name(batch_id), lambda: self._table.conform(rows)
        ):
            self._written.append(batch_id)
        return self._spark.read.schema(self._table.schema).parquet(
            self._folder(batch_id)
        )

    def release(self, current_batch_id: int | None = None) -> None:
        """Delete this instance's staging folders that a completed batch has loaded into state.

        This keeps the source's file listing small. If ``current_batch_id`` is omitted, all folders
        written by this instance are deleted, so the query must have processed everything.
        """
        while self._written and (
            current_batch_id is None or self._written[0] < current_batch_id - 1
        ):
            Folder(self._spark, self._folder(self._written.pop(0))).delete()

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/load={_name(batch_id)}"


def _name(batch_id: int) -> str:
    return f"for-batch-{batch_id + 1}"
