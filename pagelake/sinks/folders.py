"""Restart-safe append, replace and upsert operations on Parquet directories.

Every write goes to a new directory and is committed by a rename or a marker file, so partial
writes are never visible. Each table assumes a single writer at a time. Cleanup of failed attempts
and superseded versions is left to the storage retention policy.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pagelake.files import Folder
from pagelake.operators.latest import last_by

_COMMIT_MARKER = "_COMMITTED"


class CommitStore:
    """Named writes under one directory, laid out as ``<name>/<attempt>/``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def names(self) -> list[str]:
        """Return the sorted names of all writes, committed or not."""
        return Folder(self._spark, self._path).names()

    def find(self, name: str) -> str | None:
        """Return the path of a write's committed attempt, or None."""
        folder = self._folder(name)
        attempts = (
            f"{folder}/{attempt}" for attempt in Folder(self._spark, folder).names()
        )
        return next(
            (
                path
                for path in attempts
                if Folder(self._spark, path).has(_COMMIT_MARKER)
            ),
            None,
        )

    def write(self, name: str, rows: DataFrame) -> str:
        """Write and commit ``rows``, and return the output path."""
        path = f"{self._folder(name)}/{uuid4().hex}"
        rows.write.parquet(path)
        Folder(self._spark, path).touch(_COMMIT_MARKER)
        return path

    def _folder(self, name: str) -> str:
        return f"{self._path}/{_validate_name(name)}"


def append_once(
    spark: SparkSession,
    path: str,
    load_name: str,
    build_df: Callable[[], DataFrame],
    audit: Callable[[DataFrame], None] | None = None,
) -> bool:
    """Idempotently append the partition ``load=<load_name>`` to a Parquet directory.

    Rows are written to a hidden staging directory and committed with a single rename. If directory
    renames are atomic, readers never see a partial load. Returns whether this call wrote the rows.
    ``audit`` receives the staged rows and can raise to abort the commit.
    """
    partition = f"load={_validate_name(load_name)}"
    if Folder(spark, path).has(partition):
        return False
    staging_path = f"{path}/_staged-{uuid4().hex}"
    df = build_df()
    df.write.parquet(staging_path)
    if audit:
        audit(spark.read.schema(df.schema).parquet(staging_path))
    Folder(spark, staging_path).rename(Folder(spark, f"{path}/{partition}"))
    return True


def read_loads(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all loads written by :func:`append_once`, including the ``load`` partition column."""
    Folder(spark, path).create()
    return spark.read.schema(f"{schema}, load string").parquet(path)


class Version(NamedTuple):
    """A committed snapshot of a table."""

    number: int
    folder: str


class VersionedTable:
    """A table written as full snapshots. Readers get the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = CommitStore(spark, path)

    def current(self) -> Version | None:
        """Return the latest committed version, or None."""
        for name in reversed(self._versions.names()):
            if name.isdecimal() and (version_path := self._versions.find(name)):
                return Version(int(name), version_path)
        return None

    def read(self) -> DataFrame:
        """Read the current version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"No version has been committed in {self._path}")
        return self._spark.read.parquet(current.folder)

    def read_or_start(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version, initializing the table from ``build_df`` if there is none."""
        return self.read() if self.current() else self.replace(build_df())

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``rows`` as the next version and read them back from storage."""
        if version is None:
            current = self.current()
            version = current.number + 1 if current else 1
        version_path = self._versions.write(_zero_pad(version), rows)
        return self._spark.read.schema(rows.schema).parquet(version_path)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a versioned table if it is one, otherwise as plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.current() else spark.read.parquet(path)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered upsert batches.

    Each upsert writes a delta that is merged with the base snapshot on read. Deltas are compacted
    into a new snapshot every ``compact_every`` batches. Deduplication keeps the row with the
    highest ``newest_by`` values for each key, breaking ties by the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_every: int = 50,
    ):
        self._spark = spark
        self._schema = StructType([*schema.fields, StructField("_batch", LongType())])
        self._keys = keys
        self._order = [*newest_by, "_batch"]
        self._compact_every = compact_every
        self._base = VersionedTable(spark, f"{path}/base")
        self._upserts = CommitStore(spark, f"{path}/upserts")

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Idempotently upsert a batch, and return whether this call wrote it."""
        if self._upserts.find(_zero_pad(batch_id)):
            return False
        batch_df = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        self._upserts.write(_zero_pad(batch_id), batch_df)
        if (batch_id + 1) % self._compact_every == 0:
            self._base.replace(self._merged(), version=batch_id)
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged().drop("_batch")

    def _merged(self) -> DataFrame:
        last_compacted_id, base_path = self._base.current() or (-1, None)
        batch_names = filter(str.isdecimal, self._upserts.names())
        delta_names = [name for name in batch_names if int(name) > last_compacted_id]
        paths = [
            path for path in (base_path, *map(self._upserts.find, delta_names)) if path
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return last_by(df, self._keys, self._order)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, joined by '_', '.' or '-'"
        )
    return name


def _zero_pad(number: int) -> str:
    return f"{number:012d}"
