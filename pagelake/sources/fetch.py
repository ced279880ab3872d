"""Fetch a table of URLs inside Spark tasks, with a timeout and fixed-delay retries."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagelake.session import limit_page_batches

TIMEOUT = "timeout"
CLIENT_ERROR = "client_error"
DECODE_ERROR = "decode_error"
RETRYABLE_ERRORS = (TIMEOUT, CLIENT_ERROR)
_TOO_MANY_REQUESTS = 429

# Caps the number of response bodies a task holds in memory at once.
_PAGES_PER_BATCH = 512

_FETCH_RESULT_TYPE = pa.struct(
    [
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("html", pa.string()),
        ("error_kind", pa.string()),
        ("attempts", pa.int32()),
    ]
)


class FetchResponse(NamedTuple):
    """The result of one attempt: an HTTP status with an optional body, or an error kind."""

    status: int | None = None
    html: str | None = None
    error_kind: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Timeout and retry settings.

    ``attempts`` includes the initial attempt. HTTP statuses are never retried, even server errors.
    """

    timeout_seconds: float = 10.0
    attempts: int = 3
    delay_seconds: float = 2.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.timeout_seconds <= 0 or self.delay_seconds < 0:
            raise ValueError(f"Invalid retry settings: {self}")


DEFAULT_POLICY = RetryPolicy()


class Transport(ABC):
    """Base class for executing requests. Each task gets its own copy and opens one session."""

    # Number of concurrent requests per task.
    connections: int = 1

    def session(self) -> AbstractContextManager:
        """Manage resources shared across a task's :meth:`get` calls, such as connections."""
        return nullcontext()

    def for_batches(
        self, policy: RetryPolicy, urls_per_bucket: int
    ) -> AbstractContextManager["Transport"]:
        """Return a context manager yielding an equivalent transport optimized for small batches."""
        return nullcontext(self)

    def prepare(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Add the columns that :meth:`get` needs to the distinct ``url`` rows of a crawl frontier."""
        return requests

    def distribute(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Partition prepared requests across tasks. The input may be one slice of a frontier."""
        return requests

    @abstractmethod
    def get(
        self, request: Mapping[str, Any], attempt_no: int, timeout_seconds: float
    ) -> FetchResponse:
        """Attempt a request once. Failures are returned, not raised."""


def fetch(
    urls: DataFrame,
    transport: Transport,
    policy: RetryPolicy = DEFAULT_POLICY,
    url_column: str = "url",
) -> DataFrame:
    """Fetch each distinct URL and return a fetch history with ``attempts`` and ``error_kind``.

    A failed URL produces a row with a null status and does not fail the job. Every action on the
    result resends the requests, so write it to a table and read from there.
    """
    distinct_urls = (
        urls.select(F.col(url_column).alias("url")).where(F.isnotnull("url")).distinct()
    )
    return send(transport.prepare(distinct_urls, policy), transport, policy)


def send(requests: DataFrame, transport: Transport, policy: RetryPolicy) -> DataFrame:
    """Send requests that are already deduplicated and prepared by the transport. See :func:`fetch`."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch_one = partial(_fetch_one, transport, policy)
        with transport.session(), ThreadPoolExecutor(transport.connections) as pool:
            map_fn = pool.map if transport.connections > 1 else map
            for batch in batches:
                for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                    requests = batch.slice(offset, _PAGES_PER_BATCH).to_pylist()
                    results = pa.array(
                        list(map_fn(fetch_one, requests)), _FETCH_RESULT_TYPE
                    )
                    yield pa.RecordBatch.from_struct_array(results)

    # Limit the Arrow batch size, since replay requests include the recorded page bodies.
    limit_page_batches(requests.sparkSession)
    schema = from_arrow_schema(pa.schema(_FETCH_RESULT_TYPE))
    fetched_df = transport.distribute(requests, policy).mapInArrow(
        fetch_partition, schema
    )
    # Use a hash rather than a counter so that multiple crawls can share one fetch history.
    return fetched_df.select(F.xxhash64("url", "fetched_at").alias("fetch_id"), "*")


def is_unavailable() -> Column:
    """Return a predicate for site unavailability: no response, throttling or a server error."""
    status = F.col("status")
    has_unavailable_status = (status == _TOO_MANY_REQUESTS) | status.between(500, 599)
    return F.coalesce(
        has_unavailable_status,
        F.col("error_kind").isin(*RETRYABLE_ERRORS),
        F.lit(False),
    )


def _fetch_one(
    transport: Transport, policy: RetryPolicy, request: Mapping[str, Any]
) -> tuple:
    attempts = 1
    response = transport.get(request, attempts, policy.timeout_seconds)
    while response.error_kind in RETRYABLE_ERRORS and attempts < policy.attempts:
        time.sleep(policy.delay_seconds)
        attempts += 1
        response = transport.get(request, attempts, policy.timeout_seconds)
    return request["url"], datetime.now(UTC), *response, attempts
