"""Transports that replay an earlier crawl, for testing settings without hitting the live site.

Recorded responses are joined to the requests on URL, so there is no limit on their size.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.operators.lookup import bucketed_lookup
from pagelake.operators.pages import HTTP_OK, lookup_current_pages
from pagelake.sources.fetch import (
    CLIENT_ERROR,
    TIMEOUT,
    FetchResponse,
    RetryPolicy,
    Transport,
)

# A replay puts no load on a server, so it needs no retry delay.
REPLAY_POLICY = RetryPolicy(delay_seconds=0.0)


class PageReplay(Transport):
    """Replays each URL's latest stored fetch. If its status is null, every attempt times out."""

    def __init__(self, fetches: DataFrame):
        self._fetches = fetches
        self._buckets_of: Callable[[DataFrame], DataFrame] | None = None

    def __getstate__(self) -> dict:
        """Exclude driver-only state from pickling. Tasks get the recordings as request columns."""
        driver_only_attrs = "_fetches", "_fetch_log", "_buckets_of"
        return {
            name: value
            for name, value in vars(self).items()
            if name not in driver_only_attrs
        }

    @contextmanager
    def for_batches(
        self, policy: RetryPolicy, urls_per_bucket: int
    ) -> Iterator[Transport]:
        """Precompute a bucketed lookup with one row per URL, so a batch scans only its buckets."""
        recordings = self._with_recordings(self._recorded_urls(), policy)
        replay = copy(self)
        with bucketed_lookup(recordings, "url", urls_per_bucket) as replay._buckets_of:
            yield replay

    def prepare(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Left join the requests to their recorded responses on ``url``."""
        if self._buckets_of is None:
            return self._with_recordings(requests, policy)
        # For small batches, the semi-join filters out a bucket's unrequested pages during the scan.
        matched_df = self._buckets_of(requests).join(requests, "url", "left_semi")
        return requests.join(matched_df.hint("merge"), "url", "left")

    def get(
        self, request: Mapping[str, Any], attempt_no: int, timeout_seconds: float
    ) -> FetchResponse:
        """Return the recorded response."""
        if request["status"] is None:
            return FetchResponse(error_kind=TIMEOUT)
        return FetchResponse(request["status"], request["html"])

    def _recorded_urls(self) -> DataFrame:
        return self._fetches.select("url")

    def _with_recordings(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return each distinct URL with the ``status`` and ``html`` of its latest fetch."""
        return lookup_current_pages(requests, "url", self._fetches)


class LogReplay(PageReplay):
    """Replays each URL's logged attempts in order, using the body of its latest fetch."""

    def __init__(self, fetch_log: DataFrame, fetches: DataFrame):
        super().__init__(fetches)
        self._fetch_log = fetch_log

    def _recorded_urls(self) -> DataFrame:
        """Return the URLs in the fetch log. Pages without a logged attempt are never replayed."""
        return self._fetch_log.select("url")

    def _with_recordings(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Add the latest fetch and a ``logged`` array of the first ``policy.attempts`` attempts."""
        attempt_cols = [
            "started_at",
            "attempt_id",
            "elapsed_ms",
            "status",
            "error_kind",
        ]
        # Spark applies the row_number limit map-side, which reduces the shuffle for hot URLs.
        attempt_window = Window.partitionBy("url").orderBy("started_at", "attempt_id")
        attempts_df = (
            self._fetch_log.select("url", *attempt_cols)
            .distinct()
            .withColumn("position", F.row_number().over(attempt_window))
            .filter(F.col("position") <= policy.attempts)
            .groupBy("url")
            .agg(F.sort_array(F.collect_list(F.struct(*attempt_cols))).alias("logged"))
        )
        return (
            super()._with_recordings(requests, policy).join(attempts_df, "url", "left")
        )

    def get(
        self, request: Mapping[str, Any], attempt_no: int, timeout_seconds: float
    ) -> FetchResponse:
        """Return the logged outcome, or a timeout if the attempt exceeded ``timeout_seconds``."""
        logged_attempts = request["logged"] or []
        if attempt_no > len(logged_attempts):
            return FetchResponse(error_kind=CLIENT_ERROR)
        attempt = logged_attempts[attempt_no - 1]
        if (attempt["elapsed_ms"] or 0) > timeout_seconds * 1000:
            return FetchResponse(error_kind=TIMEOUT)
        if attempt["error_kind"] is not None:
            return FetchResponse(error_kind=attempt["error_kind"])
        if attempt["status"] is None:
            return FetchResponse(error_kind=CLIENT_ERROR)
        return FetchResponse(
            attempt["status"], request["html"] if attempt["status"] == HTTP_OK else None
        )
