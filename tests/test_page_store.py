"""Test that a crawl frontier is committed in slices, so an interrupted fetch can resume."""

from contextlib import nullcontext
from hashlib import md5
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from pagelake.files import Folder
from pagelake.plans.crawl import crawl_site, fetch_pages
from pagelake.sources.fetch import FetchResponse
from pagelake.sources.replay import REPLAY_POLICY
from pagelake.sources.store import FetchReport, OutageError, PageStore, SlicingPolicy
from tests.support.metrics import measured
from tests.support.tables import assert_same_rows
from tests.support.transports import (
    broken_transport,
    fixed_transport,
    logging_transport,
    read_request_log,
)

URLS = [f"/страна/{number}" for number in range(40)]
SITE = {url: f"page {url}" for url in URLS[::2]}
EXPECTED_ROWS = [(url, 200 if url in SITE else 404, SITE.get(url)) for url in URLS]
FOUR_SLICES = SlicingPolicy(urls_per_commit=10)


def get_urls_in_slices(*slice_ids):
    return sorted(
        url
        for url in URLS
        if int(md5(url.encode()).hexdigest()[:8], 16) % 4 in slice_ids
    )


def fail_before_commit(commit_index):
    """Return a patch that fails the given commit, after all of its slice's requests are made."""
    original_rename = Folder.rename
    call_counter = count()

    def rename_or_fail(*folders):
        if next(call_counter) == commit_index:
            raise OSError("power cut")
        original_rename(*folders)

    return patch.object(Folder, "rename", rename_or_fail)


@pytest.fixture
def store(spark, tmp_path):
    return PageStore(spark, f"{tmp_path}/pages", FOUR_SLICES)


@pytest.fixture
def fetch(spark, store, tmp_path):
    """Provide a function that fetches URLs and returns the report and the URLs requested."""
    log_paths = (tmp_path / f"{number}.log" for number in count())

    def run_fetch(urls, method="fetch_new", label="fetch"):
        frontier_df = spark.createDataFrame([(url,) for url in urls], "url string")
        log_path = next(log_paths)
        transport = logging_transport(log_path, SITE)
        report = getattr(store, method)(frontier_df, transport, REPLAY_POLICY, label)
        return report, sorted(url for _, url in read_request_log(log_path))

    return run_fetch


@pytest.mark.parametrize("committed", [0, 3])
def test_restart_requests_only_the_uncommitted_slices(store, fetch, committed):
    with fail_before_commit(committed), pytest.raises(OSError, match="power cut"):
        fetch(URLS)
    assert sorted(row.url for row in store.read().collect()) == get_urls_in_slices(
        *range(committed)
    )

    pending = get_urls_in_slices(*range(committed, 4))
    assert fetch([None, *URLS[::-1], *URLS]) == (
        FetchReport(40, len(pending), 4 - committed),
        pending,
    )
    assert_same_rows(store.read().select("url", "status", "html"), EXPECTED_ROWS)
    assert fetch(URLS) == (FetchReport(40, 0, 0), [])


def test_restart_accepts_a_different_frontier(store, fetch):
    with fail_before_commit(1), pytest.raises(OSError):
        fetch(URLS[:25])
    stored_urls = {row.url for row in store.read().collect()}
    assert stored_urls and fetch(URLS)[1] == sorted(set(URLS) - stored_urls)
    assert_same_rows(store.read().select("url", "status", "html"), EXPECTED_ROWS)


def test_slice_with_failed_task_commits_no_rows(spark, store):
    frontier_df = spark.createDataFrame([(url,) for url in URLS], "url string")
    with pytest.raises(PySparkException, match="unplugged"):
        store.fetch_new(frontier_df, broken_transport(), REPLAY_POLICY)
    assert not store.exists() and store.read().isEmpty()


def test_label_is_read_and_resumed_without_a_full_store_scan(
    spark, store, fetch, tmp_path
):
    fetch(URLS[2:], label="1")
    fetch(URLS[:1], "fetch_unseen", "1.0")
    with measured(spark, tmp_path) as metrics:
        assert fetch(URLS[:2], "fetch_unseen", "1.0") == (
            FetchReport(2, 1, 1),
            URLS[1:2],
        )
    assert metrics.total["rows_read"] < 5
    assert_same_rows(store.read("1.0"), store.read().filter("label = '1.0'"))
    assert (store.read("1").count(), store.read("1.0").count()) == (38, 2)
    assert store.read("unused").isEmpty()


def test_outage_aborts_fetch_and_restart_stores_no_outage_failures(
    spark, tmp_path, fetch
):
    store = PageStore(
        spark, f"{tmp_path}/pages", SlicingPolicy(10, outage_percent=50, outage_urls=2)
    )
    frontier_df = spark.createDataFrame([(url,) for url in URLS], "url string")
    responses = {
        url: FetchResponse(status, html) for url, status, html in EXPECTED_ROWS
    }
    responses |= dict.fromkeys(
        get_urls_in_slices(2, 3), FetchResponse(error_kind="timeout")
    )
    with pytest.raises(OutageError, match=f"for {len(get_urls_in_slices(2))} of"):
        store.fetch_new(frontier_df, fixed_transport(responses), REPLAY_POLICY)
    assert fetch(URLS)[1] == get_urls_in_slices(2, 3)
    assert_same_rows(store.read().select("url", "status", "html"), EXPECTED_ROWS)


@pytest.mark.parametrize(
    ("percent", "least", "is_outage"),
    [(49, 4, True), (50, 4, False), (0, 5, False), (0, 1, True)],
)
def test_outage_thresholds_count_only_site_level_failures(
    spark, percent, least, is_outage
):
    site_failures = [
        (429, None),
        (503, None),
        (None, "timeout"),
        (None, "client_error"),
    ]
    page_results = [(200, None), (404, None), (None, "decode_error"), (None, None)]
    pages_df = spark.createDataFrame(
        site_failures + page_results, "status int, error_kind string"
    )
    with pytest.raises(OutageError) if is_outage else nullcontext():
        SlicingPolicy(outage_percent=percent, outage_urls=least).refuse_outage(pages_df)


def test_empty_frontier_commits_nothing(store, fetch):
    assert fetch([None]) == (FetchReport(0, 0, 0), [])
    fetch(URLS[:1])
    assert fetch([]) == (FetchReport(0, 0, 0), [])


def test_recordings_are_read_once_for_all_slices(spark, sample_dir, tmp_path):
    with measured(spark, tmp_path) as baseline_metrics:
        expected = fetch_pages(spark, sample_dir).collect()
    with measured(spark, tmp_path) as sliced_metrics:
        assert_same_rows(
            fetch_pages(spark, sample_dir, slicing=SlicingPolicy(1, 6)), expected
        )
    assert sliced_metrics.total["rows_read"] == baseline_metrics.total[
        "rows_read"
    ] + len(expected)


def test_sliced_crawl_matches_unsliced_crawl(spark, awkward_dir):
    sliced_df = crawl_site(spark, awkward_dir, slicing=SlicingPolicy(2, max_commits=3))
    assert_same_rows(sliced_df, crawl_site(spark, awkward_dir))


def test_slice_count_is_capped_and_invalid_policy_is_rejected():
    sizes = [0, 1, 100_000, 100_001, 10**10]
    assert [SlicingPolicy().slices(url_count) for url_count in sizes] == [
        0,
        1,
        1,
        2,
        1_000,
    ]
    with pytest.raises(ValueError, match="Invalid slicing"):
        SlicingPolicy(urls_per_commit=0)
