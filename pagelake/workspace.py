"""Intermediate tables and default outputs, kept in the cluster's shared checkpoint folder.

Intermediate results are written as Parquet instead of being cached. They survive executor loss,
downstream steps benefit from column pruning, and the planner has accurate size statistics when it
chooses a join strategy.
"""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from pagelake.files import Folder, absolute_uri

logger = logging.getLogger(__name__)

_PROCESS_FOLDER = f"pagelake-{uuid4().hex}"
_PARTITION_COLUMN = "stored_part"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagelake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir``, defaulting to a new path under the shared folder."""
    if not out_dir:
        out_dir = f"{shared_folder(spark)}/{_PROCESS_FOLDER}/output/{uuid4().hex}"
        logger.info("No output location was given; writing to %s", out_dir)
    return out_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and return a scan of the result, truncating the lineage."""
    return _stored(rows, _new_table_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not leak files."""
    path = _new_table_path(rows.sparkSession)
    try:
        yield _stored(rows, path)
    finally:
        Folder(rows.sparkSession, path).delete()


@contextmanager
def materialized_parts(rows: DataFrame, number: Column) -> Iterator[list[DataFrame]]:
    """Like :func:`materialized`, but partitioned by the integer expression ``number``.

    Yields a list with one DataFrame per partition, ordered by partition value.
    """
    spark = rows.sparkSession
    path = _new_table_path(spark)
    try:
        partition_dirs = _store_partitions(rows, number, path)
        yield [
            spark.read.schema(rows.schema).parquet(f"{path}/{name}")
            for name in partition_dirs
        ]
    finally:
        Folder(spark, path).delete()


@contextmanager
def materialized_by(
    rows: DataFrame, number: Column
) -> Iterator[Callable[[list[int]], DataFrame]]:
    """Like :func:`materialized`, but yield a function that reads selected ``number`` partitions.

    Files are listed once, and partition pruning skips the files of all other partitions.
    """
    spark = rows.sparkSession
    path = _new_table_path(spark)

    def read_partitions(partition_ids: list[int]) -> DataFrame:
        predicate = (
            f"{_PARTITION_COLUMN} IN ({', '.join(map(str, partition_ids))})"
            if partition_ids
            else "false"
        )
        return partitioned_rows.filter(predicate).drop(_PARTITION_COLUMN)

    try:
        _write_partitioned(rows, number, path)
        schema = StructType([*rows.schema, StructField(_PARTITION_COLUMN, LongType())])
        partitioned_rows = spark.read.schema(schema).parquet(path)
        yield read_partitions
    finally:
        Folder(spark, path).delete()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also evaluate the aggregate ``metric`` in the same pass."""
    return IterationCheckpointer().store_measuring(rows, metric)


@dataclass(frozen=True)
class TaskTable:
    """A stored table that Python code in a task can open without Spark's file system clients."""

    location: str
    is_shipped: bool

    def path(self) -> str:
        """Return the table's local path on the current node."""
        return SparkFiles.get(self.location) if self.is_shipped else self.location


def store_for_tasks(rows: DataFrame, number: Column) -> list[TaskTable]:
    """Write one table per value of the integer expression ``number``, for every task to read.

    A mounted shared folder is read in place. For other storage, Spark copies the files to each
    node's disk once. Those files are excluded from intermediate cleanup because executors that
    start later still need them.
    """
    spark = rows.sparkSession
    path = absolute_uri(spark, _new_table_path(spark))
    if path.startswith("file:"):
        local_path = re.sub(r"^file:(//[^/]*)?", "", path)
        return [
            TaskTable(f"{local_path}/{partition_dir}", False)
            for partition_dir in _store_partitions(rows, number, path)
        ]
    table_id = uuid4().hex
    path = f"{shared_folder(spark)}/{_PROCESS_FOLDER}/shipped/{table_id}"
    partition_dirs = _store_partitions(rows, number, path)
    spark.sparkContext.addFile(Folder(spark, path).uri(), recursive=True)
    return [
        TaskTable(f"{table_id}/{partition_dir}", True)
        for partition_dir in partition_dirs
    ]


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, deleting the previous iteration's checkpoint."""

    def __init__(self) -> None:
        self._last: Folder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`. The result of the previous call must not be used afterwards."""
        path = _new_table_path(rows.sparkSession)
        materialized_rows = _stored(rows, path)
        if self._last:
            self._last.delete()
        self._last = Folder(rows.sparkSession, path)
        return materialized_rows

    def store_measuring(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also evaluate the aggregate ``metric`` in the same pass."""
        observation = Observation()
        materialized_rows = self.store(rows.observe(observation, metric.alias("value")))
        return materialized_rows, observation.get["value"]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each action's shuffle files as soon as it finishes.

    They otherwise fill executor disks until the next garbage collection. Use this for a series of
    steps that each materialize their result. The setting is session-wide, so it also affects other
    threads that use the session concurrently.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def drop_intermediates(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Call only after its results are consumed."""
    Folder(spark, _intermediate_folder(spark)).delete()


def _intermediate_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_PROCESS_FOLDER}/intermediate"


def _new_table_path(spark: SparkSession) -> str:
    return f"{_intermediate_folder(spark)}/{uuid4().hex}"


def _write_partitioned(rows: DataFrame, number: Column, path: str) -> None:
    rows.withColumn(_PARTITION_COLUMN, number).hint(
        "rebalance", _PARTITION_COLUMN
    ).write.partitionBy(_PARTITION_COLUMN).parquet(path)


def _store_partitions(rows: DataFrame, number: Column, path: str) -> list[str]:
    _write_partitioned(rows, number, path)
    names = Folder(rows.sparkSession, path).names()
    partition_dirs = (
        name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
    )
    return sorted(partition_dirs, key=lambda name: int(name.partition("=")[2]))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
