"""Shared streaming utilities: configuration, deduplication and micro-batch execution."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pagelake.sources.tables import read_table_stream


@dataclass(frozen=True)
class FileStreamConfig:
    """File source and trigger settings for a streaming job.

    ``inbox`` is the input folder and defaults to the data folder. ``every`` is the trigger
    interval, such as ``"30 seconds"``. If it is unset, the job processes available files and stops.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table's incoming files as a stream."""
        return read_table_stream(
            spark, self.inbox or data_dir, table_name, self.files_per_batch
        )

    def run(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], bool],
        checkpoint_path: str,
        output_mode: str = "append",
        *,
        feeds_itself: bool = False,
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID. A failure redelivers the batch.

        Consuming a batch commits the stream's state, so it must happen exactly once.
        ``write_batch`` returns True if it consumed the batch, or False if it skipped one that was
        already written. Set ``feeds_itself`` if the stream reads files that ``write_batch``
        produces, so that the query keeps running until it finds no new files.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not write_batch(batch, batch_id):
                batch.count()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self._follow(
            writer, checkpoint_path, until_idle=feeds_itself and not self.every
        )

    def append(self, stream: DataFrame, path: str, checkpoint_path: str) -> DataFrame:
        """Append every row exactly once through Spark's file sink and return the output table."""
        self._follow(
            stream.writeStream.format("parquet").option("path", path), checkpoint_path
        )
        return stream.sparkSession.read.schema(stream.schema).parquet(path)

    def _follow(
        self, writer: DataStreamWriter, checkpoint_path: str, until_idle: bool = False
    ) -> None:
        interval = "0 seconds" if until_idle else self.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
        try:
            if until_idle:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()


DEFAULT_STREAM_CONFIG = FileStreamConfig()


def deduplicate_stream(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains it. Tolerates skewed keys."""
    return deduplicate_within_partitions(stream, key_columns).dropDuplicates(
        key_columns
    )


def deduplicate_within_partitions(
    stream: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Deduplicate by key within each Arrow batch of a partition, without state or a shuffle.

    Streaming deduplication and joins send all rows of a key to one task, with no map-side combine
    and no adaptive skew handling. After this step, even a hot key sends that task only a few rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
