"""Test the failure reports on synthetic logs against hand-written expected rows."""

from itertools import count

import pytest

from pagelake.monitoring.failures import (
    broken_link_repairs,
    crawl_outages,
    unstored_fetches,
)
from tests.support.pages import BASE
from tests.support.tables import assert_same_rows, timestamp_at, write_tables

_IDS = count()


def attempt(url, status, minute=0, run_id=1):
    started_at = timestamp_at(minutes=minute)
    return next(_IDS), 1, run_id, url, 1, started_at, 10, status, None, None


def make_steady_traffic(urls_per_minute, down=()):
    """Generate an hour of traffic with a 5% failure rate, or 100% during the ``down`` minutes."""
    return [
        attempt(
            f"/{url_id}", None if url_id % 20 == 0 or minute in down else 200, minute
        )
        for minute in range(60)
        for url_id in range(minute * urls_per_minute, (minute + 1) * urls_per_minute)
    ]


def test_dead_url_retries_are_not_reported_as_outage(spark, tmp_path):
    retries = [
        attempt("/dead", None, minute) for minute in range(100, 130) for _ in range(3)
    ]
    data_dir = write_tables(tmp_path, fetch_log=make_steady_traffic(20) + retries)
    assert crawl_outages(spark, data_dir).isEmpty()


@pytest.mark.parametrize("per_minute", [1, 400])
def test_detects_outage_at_low_and_high_traffic(spark, tmp_path, per_minute):
    log = make_steady_traffic(per_minute, down=range(28, 33))
    outages_df = crawl_outages(spark, write_tables(tmp_path, fetch_log=log + log[::7]))
    counts = [5 * per_minute] * 4
    assert_same_rows(
        outages_df.drop("normal_rate"),
        [(1, timestamp_at(minutes=28), timestamp_at(minutes=32), *counts)],
    )


@pytest.mark.parametrize(
    ("per_minute", "periods"), [(3, [(15, 12)]), (400, [(800, 800)] * 2)]
)
def test_healthy_minute_splits_outage_only_with_sufficient_traffic(
    spark, tmp_path, per_minute, periods
):
    data_dir = write_tables(
        tmp_path, fetch_log=make_steady_traffic(per_minute, down=(30, 31, 33, 34))
    )
    assert_same_rows(
        crawl_outages(spark, data_dir).select("urls", "failed_urls"), periods
    )


def test_large_sample_has_one_outage_per_run(spark, large_sample_dir):
    runs_df = spark.read.parquet(f"{large_sample_dir}/crawl_runs.parquet").select(
        "run_id"
    )
    assert_same_rows(crawl_outages(spark, large_sample_dir).select("run_id"), runs_df)


def test_unstored_fetches_reports_only_urls_not_stored_in_latest_run(spark, tmp_path):
    attempts = [
        attempt(url, 200, 5, run_id=2) for url in ("/kept", "/404", "/lost", "/old")
    ]
    data_dir = write_tables(
        tmp_path,
        crawl_runs=[
            (1, timestamp_at(days=-9), 10.0, 3, 0.0),
            (2, timestamp_at(), 10.0, 3, 0.0),
        ],
        fetch_log=[
            *attempts,
            attempt("/failed", 503, 5, run_id=2),
            attempt("/earlier", 200),
        ],
        program_pages=[(1, "/kept", timestamp_at(minutes=6), 200, "")],
        course_pages=[
            (2, "/404", timestamp_at(minutes=6), 404, None),
            (3, "/old", timestamp_at(days=-1), 200, ""),
        ],
    )
    expected = [
        ("/lost", timestamp_at(minutes=5), None),
        ("/old", timestamp_at(minutes=5), timestamp_at(days=-1)),
    ]
    assert_same_rows(unstored_fetches(spark, data_dir), expected)


def test_repairs_link_only_if_original_fails_and_repaired_url_succeeds(spark, tmp_path):
    hrefs = [
        "/a",
        "/a/",
        "/a?page=2",
        f"{BASE}/a",
        "/works/",
        "/dead/",
        "/unknown/",
        None,
    ]
    links = [{"study_program_url": "first", "href": href} for href in hrefs * 2]
    statuses = [
        ("/a", 200),
        ("/works/", 200),
        ("/works", 200),
        ("/dead", 200),
        ("/dead", 404),
    ]
    data_dir = write_tables(
        tmp_path,
        scraped_rows=[*links, {"study_program_url": "second", "href": "/a/"}],
        course_pages=[
            (n, BASE + href, timestamp_at(days=n), s, "")
            for n, (href, s) in enumerate(statuses)
        ],
    )
    assert_same_rows(
        broken_link_repairs(spark, data_dir),
        [
            (f"{BASE}/a/", f"{BASE}/a", 2),
            (f"{BASE}/a?page=2", f"{BASE}/a", 1),
            (f"{BASE}{BASE}/a", f"{BASE}/a", 1),
        ],
    )
