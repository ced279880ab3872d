"""Transport for live HTTP requests. Requires ``urllib3`` on the executors."""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from email.message import Message
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.sources.fetch import (
    CLIENT_ERROR,
    DECODE_ERROR,
    TIMEOUT,
    FetchResponse,
    RetryPolicy,
    Transport,
)
from pagelake.sources.pacing import NO_RATE_LIMIT, HostRateLimit, RateLimiter
from pagelake.workspace import materialize_with_metric

try:
    import urllib3
except ImportError:
    urllib3 = None

# Reserved URL characters and "%", which are exempt from percent-encoding.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 64 * 1024
_MAX_REDIRECTS = 10


@dataclass
class HttpTransport(Transport):
    """Sends HTTP GET requests with a connection pool per task and a total timeout per attempt.

    Each task runs ``connections`` concurrent requests. Tasks are sized to about ``urls_per_task``,
    since a lost task resends its requests; alternatively, set ``tasks`` to cap the load on the site.
    ``make_pool`` replaces ``urllib3.PoolManager``, for example to use a proxy.

    ``limit`` throttles attempts per host, including retries. Time spent throttled does not count
    towards the timeout. Redirects within an attempt are not rate limited.
    """

    tasks: int | None = None
    connections: int = 8
    urls_per_task: int = 500
    user_agent: str = "pagelake"
    make_pool: Callable[..., Any] | None = None
    limit: HostRateLimit = NO_RATE_LIMIT

    def __post_init__(self) -> None:
        if urllib3 is None:
            raise ImportError(
                "Fetching over HTTP needs urllib3: install pagelake[http]"
            )

    def distribute(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Size partitions by URL count, since sizing by bytes would put all URLs in one task."""
        if self.tasks:
            return self.limit.distribute(requests, self.tasks)
        materialized_df, n_urls = materialize_with_metric(requests, F.count("*"))
        cores = requests.sparkSession.sparkContext.defaultParallelism
        return self.limit.distribute(
            materialized_df, max(cores, math.ceil(n_urls / self.urls_per_task))
        )

    @contextmanager
    def session(self) -> Iterator[None]:
        """Open a connection pool that follows redirects and leaves retries to the retry policy."""
        retries = urllib3.Retry(
            total=None,
            connect=False,
            read=False,
            other=0,
            redirect=_MAX_REDIRECTS,
            respect_retry_after_header=False,
        )
        make_pool = self.make_pool or urllib3.PoolManager
        headers = {"User-Agent": self.user_agent}
        self._pacer = RateLimiter(self.limit)
        with make_pool(
            maxsize=self.connections, retries=retries, headers=headers
        ) as self._pool:
            yield
        self._pacer.finish()

    def get(
        self, request: Mapping[str, Any], attempt_no: int, timeout_seconds: float
    ) -> FetchResponse:
        """Request the URL and decode the response body using its declared charset."""
        url = quote(request["url"], _URL_SAFE_CHARS)
        if not url.lower().startswith(("http://", "https://")):
            return FetchResponse(error_kind=CLIENT_ERROR)
        self._pacer.wait_for(request.get("host"))
        deadline = time.monotonic() + timeout_seconds
        try:
            response = self._pool.request(
                "GET",
                url,
                timeout=urllib3.Timeout(total=timeout_seconds),
                preload_content=False,
            )
            with response:
                body = _read_body_with_deadline(response, deadline)
        except urllib3.exceptions.NewConnectionError:
            # A refused connection is not a timeout, although it subclasses urllib3's TimeoutError.
            return FetchResponse(error_kind=CLIENT_ERROR)
        except (TimeoutError, urllib3.exceptions.TimeoutError):
            return FetchResponse(error_kind=TIMEOUT)
        except (OSError, ValueError, urllib3.exceptions.HTTPError):
            return FetchResponse(error_kind=CLIENT_ERROR)
        try:
            return FetchResponse(
                response.status, body.decode(_parse_charset(response.headers))
            )
        except (UnicodeError, LookupError):
            return FetchResponse(error_kind=DECODE_ERROR)


def _read_body_with_deadline(
    response: "urllib3.HTTPResponse", deadline: float
) -> bytes:
    """Read the response body, raising ``TimeoutError`` if the deadline passes.

    The socket timeout applies per read, so a slow server could otherwise exceed the total timeout.
    """
    chunks = []
    while chunk := response.read1(_CHUNK_BYTES):
        if time.monotonic() > deadline:
            raise TimeoutError
        chunks.append(chunk)
    return b"".join(chunks)


def _parse_charset(headers: Mapping[str, str]) -> str:
    message = Message()
    message["Content-Type"] = headers.get("Content-Type", "")
    return message.get_content_charset("utf-8")
