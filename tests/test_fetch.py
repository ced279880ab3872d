"""Test fetching with fake transports instead of network calls."""

import time

import pytest
from pyspark.errors import PySparkException

from pagelake.monitoring.links import recrawl_frontier
from pagelake.plans.crawl import crawl, crawl_site, fetch_pages
from pagelake.sources.fetch import FetchResponse, RetryPolicy, Transport, fetch
from pagelake.sources.replay import PageReplay
from pagelake.sources.tables import PAGE_TABLES, read_table
from tests.support.mini_site import write_mini_site
from tests.support.pages import BASE
from tests.support.tables import assert_same_rows, timestamp_at, write_tables
from tests.support.transports import (
    broken_transport,
    logging_transport,
    read_request_log,
)


def scripted_transport(log_file):
    """Return a picklable logging transport whose nth response is set by the URL's nth token."""

    class ScriptedTransport(Transport):
        connections = 3

        def distribute(self, requests, policy):
            return requests

        def get(self, request, attempt_no, timeout_seconds):
            with log_file.open("a") as log:
                log.write(f"{request['url']},{time.time()},{timeout_seconds}\n")
            token = request["url"].split()[attempt_no - 1]
            return (
                FetchResponse(int(token), "body")
                if token.isdigit()
                else FetchResponse(error_kind=token)
            )

    return ScriptedTransport()


def test_only_timeouts_and_client_errors_are_retried(spark, tmp_path):
    expected = [
        ("200", 1, 200, None),
        ("503 200", 1, 503, None),
        ("timeout client_error 200", 3, 200, None),
        ("timeout timeout timeout 200", 3, None, "timeout"),
        ("decode_error 200", 1, None, "decode_error"),
    ]
    urls_df = spark.createDataFrame(
        [row[:1] for row in expected * 2] + [(None,)], ["url"]
    )
    policy = RetryPolicy(timeout_seconds=7.5, attempts=3, delay_seconds=0.2)
    actual = fetch(urls_df, scripted_transport(tmp_path / "log"), policy).collect()

    assert_same_rows(
        [(r.url, r.attempts, r.status, r.error_kind) for r in actual], expected
    )
    assert len({row.fetch_id for row in actual}) == len(expected)
    log = [line.split(",") for line in (tmp_path / "log").read_text().splitlines()]
    assert [timeout for _, _, timeout in log] == ["7.5"] * sum(
        row[1] for row in expected
    )
    timestamps = [float(ts) for url, ts, _ in log if url == "timeout client_error 200"]
    assert timestamps[2] - timestamps[0] >= 2 * policy.delay_seconds


@pytest.mark.parametrize(
    "setting", [{"attempts": 0}, {"timeout_seconds": 0}, {"delay_seconds": -1}]
)
def test_rejects_invalid_retry_settings(setting):
    with pytest.raises(ValueError, match="Invalid retry settings"):
        RetryPolicy(**setting)


@pytest.mark.parametrize(
    ("timeout_seconds", "attempts", "status"), [(10, 1, 404), (2, 2, 200)]
)
def test_log_replay_simulates_configured_timeout(
    spark, tmp_path, timeout_seconds, attempts, status
):
    url = f"{BASE}/s"
    data_dir = write_tables(
        tmp_path,
        scraped_rows=[{"item_id": 1, "href": "/s"}],
        fetch_log=[
            (1, 1, 1, url, 1, timestamp_at(seconds=0), 5000, 404, None, 0),
            (2, 2, 1, url, 1, timestamp_at(seconds=9), 2000, 200, None, 0),
        ],
    )
    fetched_df = fetch_pages(spark, data_dir, policy=RetryPolicy(timeout_seconds, 3, 0))
    assert_same_rows(fetched_df, [(url, attempts, status, None, None)])


def test_restarted_crawl_requests_only_the_missing_hop(spark, tmp_path):
    site_dir = write_mini_site(tmp_path / "site")
    out_dir = str(tmp_path / "crawl")
    start_urls_df = read_table(spark, site_dir, "start_urls")
    index, programs, courses = (
        PageReplay(read_table(spark, site_dir, t)) for t in PAGE_TABLES
    )
    with pytest.raises(PySparkException, match="unplugged"):
        crawl(start_urls_df, out_dir, [index, programs, broken_transport()])
    requests_df = crawl(
        start_urls_df, out_dir, [broken_transport(), broken_transport(), courses]
    )
    assert_same_rows(requests_df.groupBy("hop").count(), [(1, 1), (2, 2), (3, 3)])


def test_incremental_fetch_requests_only_new_urls(spark, tmp_path):
    def run_fetch(name, *hrefs):
        data_dir = write_tables(
            tmp_path / name, scraped_rows=[{"href": href} for href in hrefs]
        )
        transport = logging_transport(
            tmp_path / f"{name}.log", {f"{BASE}/a": "A", f"{BASE}/c": ""}
        )
        stored_df = fetch_pages(
            spark, data_dir, out_dir=f"{tmp_path}/out", transport=transport
        )
        return stored_df, [url for _, url in read_request_log(tmp_path / f"{name}.log")]

    run_fetch("first", "/a", "/dead")
    stored_df, requested_urls = run_fetch("second", "/a", "/dead", "/c", "/c", None)
    assert requested_urls == [f"{BASE}/c"]
    expected = [(f"{BASE}/a", 200), (f"{BASE}/dead", 404), (f"{BASE}/c", 200)]
    assert_same_rows(stored_df.select("url", "status"), expected)
    assert run_fetch("third", "/c")[1] == []


def test_recrawl_frontier_can_be_fetched(spark, tmp_path, sample_dir):
    frontier_df = recrawl_frontier(spark, sample_dir, out_dir=str(tmp_path))
    fetched_df = fetch_pages(spark, sample_dir, url_table=f"{tmp_path}/frontier")
    assert not frontier_df.isEmpty()
    assert_same_rows(fetched_df.select("url"), frontier_df.select("course_url"))


def test_incremental_crawl_includes_new_start_urls(spark, tmp_path):
    site_dir = write_mini_site(tmp_path / "site")
    out_dir = str(tmp_path / "crawl")
    start_urls_df = read_table(spark, site_dir, "start_urls")
    replays = [PageReplay(read_table(spark, site_dir, table)) for table in PAGE_TABLES]
    assert crawl(start_urls_df.limit(0), out_dir, replays).isEmpty()
    assert crawl(start_urls_df, out_dir, replays).count() == 6


def test_requests_in_same_task_share_session(spark, tmp_path):
    urls_df = spark.createDataFrame([(str(i),) for i in range(5)], ["url"])
    fetch(urls_df, logging_transport(tmp_path / "log", {})).collect()
    sessions = [session for session, _ in read_request_log(tmp_path / "log")]
    assert (len(sessions), len(set(sessions))) == (5, 1)
