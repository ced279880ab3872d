"""Cluster-wide per-host rate limiting without coordination between tasks.

Each host's URLs are hashed into a fixed number of shards, each handled by one task. A task is
limited to one shard's share of the rate, so the overall limit holds for any number of executors.
"""

import threading
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Captures the host of a URL, excluding any userinfo and port.
_HOST_PATTERN = r"\A[^:/?#]+://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"


@dataclass(frozen=True)
class HostRateLimit:
    """A per-host limit on attempts started per second across all tasks. Unlimited by default."""

    requests_per_second: float | None = None
    # Also the maximum burst size, because these tasks may all send a request at the same time.
    tasks_per_host: int = 4

    def __post_init__(self) -> None:
        rate = self.requests_per_second
        if self.tasks_per_host < 1 or not (rate is None or rate > 0):
            raise ValueError(f"Invalid host limit: {self}")

    def distribute(self, requests: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition ``url`` rows, adding a ``host`` column to throttle by if a rate is set.

        Hosts are interleaved within a partition, so others can proceed while one is throttled.
        """
        if self.requests_per_second is None:
            return requests.repartition(num_partitions, "url")
        url_hash = F.xxhash64("url")
        host_offset = F.pmod(F.xxhash64("host"), F.lit(num_partitions))
        # Use consecutive partitions: two shards hashed to the same task would share one shard's rate.
        partition_id = (
            host_offset + F.pmod(url_hash, F.lit(self.tasks_per_host))
        ) % num_partitions
        return (
            requests.withColumn("host", extract_host("url"))
            .repartitionById(num_partitions, partition_id.cast("int"))
            .sortWithinPartitions(url_hash)
        )


NO_RATE_LIMIT = HostRateLimit()


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without scheme, userinfo or port, or an empty string if absent."""
    return F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))


class RateLimiter:
    """Throttles one task's attempts per host. Shared by all threads in the task."""

    def __init__(self, limit: HostRateLimit):
        rate = limit.requests_per_second
        self._gap_seconds = limit.tasks_per_host / rate if rate else 0.0
        self._free_at: dict[str | None, float] = {}
        self._lock = threading.Lock()

    def wait_for(self, host: str | None) -> None:
        """Reserve the host's next time slot and sleep until then. Idle time adds no burst capacity."""
        if not self._gap_seconds:
            return
        with self._lock:
            now = time.monotonic()
            slot_start = max(now, self._free_at.get(host, now))
            self._free_at[host] = slot_start + self._gap_seconds
        time.sleep(slot_start - now)

    def finish(self) -> None:
        """Sleep until the last interval ends, since the next task for a shard starts immediately."""
        if self._free_at:
            time.sleep(max(0.0, max(self._free_at.values()) - time.monotonic()))
