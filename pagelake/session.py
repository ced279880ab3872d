"""Build a SparkSession with the configuration the jobs are tuned for."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # URLs and HTML compress very well, so file sizes underestimate the size of a broadcast.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Avoid recompiling generated code: a load exceeds the default codegen cache of 100 classes,
    # and artifact isolation would give each stream its own class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state is never evicted, so keep it on disk rather than on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark defaults to 10,000 rows and 64 MB, and a Python worker holds several batches at once.
PAGE_BATCH_BYTES = 2 * 2**20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def limit_page_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark has no per-function limit, and reads the session config only when an action runs.
    The limit therefore stays set and also applies to the session's other Arrow functions.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, PAGE_BATCH_BYTES)


@contextmanager
def small_page_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_page_batches`, and temporarily lower the session's limit if it is larger.

    Intended for steps that trigger their own actions. Other threads sharing the session also get
    small batches while the context is active.
    """
    limit_page_batches(spark)
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    if _parse_byte_size(previous_limit) <= PAGE_BATCH_BYTES:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES, PAGE_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark-validated size, such as ``64m``, ``512KB`` or ``1000``, to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
