"""A page table that is loaded incrementally by fetching only missing URLs.

The crawl frontier is fetched in slices, each committed before the next one starts. An interrupted
run therefore loses at most one slice of requests, even if the Spark driver fails.

Stored failures are never retried, so an outage would leave permanent failures in all later slices.
Each slice is a uniform sample of the frontier, so failure rates are similar unless the site is
down. A fetch can be configured to abort on a high failure rate without committing that slice.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagelake.files import Folder
from pagelake.session import small_page_batches
from pagelake.sinks.folders import append_once, read_loads
from pagelake.sources.fetch import RetryPolicy, Transport, is_unavailable, send
from pagelake.sources.pacing import HostRateLimit
from pagelake.sources.replay import LogReplay
from pagelake.sources.tables import SCHEMAS, read_table
from pagelake.sources.web import HttpTransport
from pagelake.workspace import materialized, materialized_parts

logger = logging.getLogger(__name__)

_STORE_SCHEMA = f"{SCHEMAS['course_pages']}, error_kind string, attempts int"


class OutageError(RuntimeError):
    """Raised when the site appears to be down. A restart resumes from the same slice."""


@dataclass(frozen=True)
class SlicingPolicy:
    """Settings for splitting a frontier into slices that are committed separately.

    A slice should keep all tasks busy for a few minutes. If ``outage_percent`` is set, the fetch
    aborts instead of committing a slice in which the site was unavailable for more than that
    percentage of the URLs, and for at least ``outage_urls`` of them.
    """

    urls_per_commit: int = 100_000
    # Each commit costs a Spark job and a directory, so very large frontiers use larger slices.
    max_commits: int = 1_000
    outage_percent: float | None = None
    # Keeps a few dead links from counting as an outage, even if they make up a whole micro-batch.
    outage_urls: int = 20

    def __post_init__(self) -> None:
        counts = self.urls_per_commit, self.max_commits, self.outage_urls
        if min(counts) < 1 or not 0 <= (self.outage_percent or 0) < 100:
            raise ValueError(f"Invalid slicing: {self}")

    def slices(self, urls: int) -> int:
        """Return the number of slices for a frontier of ``urls`` distinct URLs."""
        return min(math.ceil(urls / self.urls_per_commit), self.max_commits)

    def refuse_outage(self, pages: DataFrame) -> None:
        """Raise :class:`OutageError` if a slice's staged responses indicate an outage."""
        n_urls, n_failed = pages.agg(F.count("*"), F.count_if(is_unavailable())).first()
        if (
            n_failed >= self.outage_urls
            and 100 * n_failed > self.outage_percent * n_urls
        ):
            raise OutageError(
                f"The site was unavailable for {n_failed} of a slice's {n_urls} URLs, so that slice is "
                "not committed. Start again when the site is back, or raise outage_percent."
            )


DEFAULT_SLICING = SlicingPolicy()


def assign_slice(url: Column | str, slices: int) -> Column:
    """Return a URL's zero-based slice index: the first 32 bits of its MD5 digest, modulo ``slices``.

    The index is independent of the frontier's partitioning and of the stored data, so it is stable
    across restarts. The URLs of each host and directory are spread evenly across slices.
    """
    return F.conv(F.substring(F.md5(url), 1, 8), 16, 10).cast("bigint") % slices


@dataclass(frozen=True)
class FetchReport:
    """Counts of distinct input URLs, requested URLs and commits for one fetch."""

    urls: int
    requested: int
    commits: int


class PageStore:
    """A fetch history with one row per URL, holding either the page or the failure.

    Stored URLs are never requested again, so each recrawl needs a new store. Commits are numbered
    consecutively per ``label``, so they can be found without listing the whole directory.
    """

    def __init__(
        self, spark: SparkSession, path: str, slicing: SlicingPolicy = DEFAULT_SLICING
    ):
        self._spark = spark
        self._path = path
        self._slicing = slicing

    def exists(self) -> bool:
        """Return whether any slice has been committed."""
        return any(
            name.startswith("load=") for name in Folder(self._spark, self._path).names()
        )

    def read(self, label: str | None = None) -> DataFrame:
        """Read the stored fetches with their ``label`` column, optionally for a single label."""
        if label is None:
            pages = read_loads(self._spark, self._path, _STORE_SCHEMA)
            return pages.withColumn(
                "label", F.regexp_replace("load", r"\.\w+$", "")
            ).drop("load")
        paths = (f"{self._path}/{name}" for name in self._commits(label))
        return (
            self._spark.read.schema(_STORE_SCHEMA)
            .parquet(*paths)
            .withColumn("label", F.lit(label))
        )

    def fetch_new(
        self,
        urls: DataFrame,
        transport: Transport,
        policy: RetryPolicy,
        label: str = "fetch",
    ) -> FetchReport:
        """Fetch and store each distinct ``url`` that is not already stored."""
        return self._fetch(
            urls, self.read() if self.exists() else None, transport, policy, label
        )

    def fetch_unseen(
        self, urls: DataFrame, transport: Transport, policy: RetryPolicy, label: str
    ) -> FetchReport:
        """Like :meth:`fetch_new`, but assume none of the URLs is stored under another label.

        Only previous commits under this label are read, regardless of the store's size.
        """
        stored = self.read(label) if self._commits(label) else None
        return self._fetch(urls, stored, transport, policy, label)

    def _fetch(
        self,
        urls: DataFrame,
        stored: DataFrame | None,
        transport: Transport,
        policy: RetryPolicy,
        label: str,
    ) -> FetchReport:
        # Finding missing URLs also needs the Arrow batch limit, as a crawl parses them from pages.
        with (
            small_page_batches(urls.sparkSession),
            _find_missing_urls(urls, stored) as (missing_urls, n_urls, n_missing),
        ):
            if not n_missing:
                return FetchReport(n_urls, 0, 0)
            requests = transport.prepare(missing_urls, policy)
            n_prior_commits = len(self._commits(label))
            audit = (
                None
                if self._slicing.outage_percent is None
                else self._slicing.refuse_outage
            )
            with _split_into_slices(requests, self._slicing.slices(n_urls)) as slices:
                for index, slice_df in enumerate(slices):
                    load_name = f"{label}.{n_prior_commits + index}"
                    fetch_slice = partial(send, slice_df, transport, policy)
                    if not append_once(
                        self._spark, self._path, load_name, fetch_slice, audit
                    ):
                        raise RuntimeError(
                            f"Another job is fetching {label!r} into {self._path}"
                        )
                    logger.info(
                        "Committed slice %d of %d in %s", index + 1, len(slices), label
                    )
                return FetchReport(n_urls, n_missing, len(slices))

    def _commits(self, label: str) -> list[str]:
        partitions = (f"load={label}.{index}" for index in count())
        return list(takewhile(Folder(self._spark, self._path).has, partitions))


@contextmanager
def _find_missing_urls(
    urls: DataFrame, stored: DataFrame | None
) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield the distinct URLs missing from ``stored``, the total distinct count and the missing count."""
    distinct_urls = urls.select("url").dropna().distinct()
    if stored is None:
        flagged_df = distinct_urls.withColumn("is_stored", F.lit(False))
    else:
        stored_urls = stored.select("url", F.lit(True).alias("is_stored"))
        flagged_df = distinct_urls.join(stored_urls, "url", "left").fillna(False)
    counts = Observation()
    is_missing = ~F.col("is_stored")
    observed_df = flagged_df.observe(
        counts, F.count("*").alias("all"), F.count_if(is_missing).alias("new")
    )
    with materialized(observed_df.filter(is_missing).select("url")) as missing_urls:
        yield missing_urls, counts.get["all"], counts.get["new"]


@contextmanager
def _split_into_slices(requests: DataFrame, slices: int) -> Iterator[list[DataFrame]]:
    """Yield an ordered list of the non-empty slices. Each slice scans only its own files."""
    if slices == 1:
        yield [requests]
        return
    with materialized_parts(requests, assign_slice("url", slices)) as slice_dfs:
        yield slice_dfs


@dataclass(frozen=True)
class PageSource:
    """Settings for replaying from the data directory or, if ``live``, fetching over HTTP."""

    live: bool = False
    tasks: int | None = None
    connections: int = HttpTransport.connections
    requests_per_second: float | None = None
    tasks_per_host: int = HostRateLimit.tasks_per_host

    def transport(self, spark: SparkSession, data_dir: str) -> Transport:
        """Build a transport from these settings."""
        if self.live:
            limit = HostRateLimit(self.requests_per_second, self.tasks_per_host)
            return HttpTransport(self.tasks, self.connections, limit=limit)
        fetch_log = read_table(spark, data_dir, "fetch_log")
        return LogReplay(fetch_log, read_table(spark, data_dir, "course_pages"))


REPLAY_SOURCE = PageSource()
