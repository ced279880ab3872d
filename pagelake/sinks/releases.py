"""Atomically replace multiple tables in a namespace using only single-table commits.

A release appends its rows to ``<table>_history`` under a new ``release_id``. The view ``<table>``
filters on the latest release in the release log, so appending one log entry switches all tables
together. Failed releases are never logged, and earlier releases stay readable until the storage
retention policy removes them.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.sinks.tables import Table, TableColumn
from pagelake.sinks.warehouse import Warehouse

_RELEASE_ID = TableColumn(
    "release_id", comment="The attempt at a release that wrote the row"
)
_LOG_COLUMNS = (
    TableColumn("release_no", "bigint", "Counts the committed releases from 1"),
    _RELEASE_ID,
    TableColumn("released_at", "timestamp"),
)


@dataclass(frozen=True)
class Release:
    """A snapshot of all tables, unaffected by later releases. Release 0 is empty."""

    warehouse: Warehouse
    number: int
    release_id: str
    written: set[Table] = field(default_factory=set, compare=False, repr=False)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of this release."""
        history_df = self.warehouse.read(_history_table(table))
        return history_df.filter(F.col("release_id") == self.release_id).drop(
            "release_id"
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a table to this pending release and read it back from storage."""
        release_df = df.withColumn("release_id", F.lit(self.release_id))
        report = self.warehouse.append_once(
            _history_table(table), self.release_id, lambda: release_df
        )
        if not report.written:
            raise ValueError(f"Release {self.number} already has {table.name}")
        self.written.add(table)
        return self.read(table)

    def write_all(self, tables: Mapping[Table, Callable[[], DataFrame]]) -> None:
        """Compute and write independent tables concurrently, in the caller's Spark job group."""

        def write_table(table: Table) -> None:
            self.write(table, tables[table]())

        spark = self.warehouse.spark
        with ThreadPoolExecutor(len(tables)) as pool:
            # Wrap the target per thread so each gets its own copy of Spark's local properties.
            for future in [
                pool.submit(inheritable_thread_target(spark)(write_table), t)
                for t in tables
            ]:
                future.result()


class ReleaseLog:
    """Tracks the releases of ``tables`` in the log table ``<name>_releases``."""

    def __init__(self, warehouse: Warehouse, name: str, tables: Sequence[Table]):
        self._warehouse = warehouse
        self._log = Table(f"{name}_releases", _LOG_COLUMNS)
        self._tables = tables

    def get(self, release_no: int | None = None) -> Release:
        """Return the committed release with the given number, or the latest by default."""
        self._warehouse.refresh(self._log, *map(_history_table, self._tables))
        log_df = self._warehouse.read(self._log).select("release_no", "release_id")
        if release_no is not None:
            log_df = log_df.filter(F.col("release_no") == release_no)
        latest_entry = log_df.orderBy(F.desc("release_no")).first()
        if release_no and not latest_entry:
            raise LookupError(f"{self._log.name} has no release {release_no}")
        return Release(self._warehouse, *(latest_entry or (0, "")))

    @contextmanager
    def publishing(self) -> Iterator[tuple[Release, Release]]:
        """Yield the current and pending releases, and commit on exit if every table was written.

        Uses optimistic concurrency: if two jobs start from the same release, the later commit fails.
        """
        self._ensure()
        current = self.get()
        pending = Release(self._warehouse, current.number + 1, uuid4().hex)
        yield current, pending

        if missing := [
            table.name for table in self._tables if table not in pending.written
        ]:
            raise ValueError(f"Release {pending.number} lacks {', '.join(missing)}")
        entry_df = self._warehouse.spark.range(1, numPartitions=1).select(
            F.lit(pending.number).alias("release_no"),
            F.lit(pending.release_id).alias("release_id"),
            F.current_timestamp().alias("released_at"),
        )
        if not self._warehouse.append_once(
            self._log, str(pending.number), lambda: entry_df
        ).written:
            raise RuntimeError(
                f"Another job has committed release {pending.number} meanwhile"
            )

    def _ensure(self) -> None:
        warehouse = self._warehouse
        warehouse.ensure(self._log, *map(_history_table, self._tables))
        latest_id_sql = f"SELECT max_by(release_id, release_no) FROM {warehouse.identifier(self._log)}"
        for table in self._tables:
            warehouse.ensure_view(
                table, _history_table(table), f"release_id = ({latest_id_sql})"
            )


def _history_table(table: Table) -> Table:
    return table.named(f"{table.name}_history").with_columns(_RELEASE_ID)
