"""Streaming results must match batch results despite out-of-order data, duplicates and failures."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pagelake.files import Folder
from pagelake.jobs import JOBS
from pagelake.session import STREAMING_SETTINGS
from pagelake.sinks.folders import CommitStore
from pagelake.sources.tables import table_path
from pagelake.streaming import ingest
from pagelake.streaming.runner import FileStreamConfig
from tests.support.pages import BASE
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    read_rows,
    write_parquet_file,
)
from tests.support.transports import logging_transport, read_request_log


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows to a new Parquet file in a table's input directory."""

    def write_input_file(table, rows):
        table_dir = table_path(tmp_path / "inbox", table)
        write_parquet_file(
            f"{table_dir}/{len(list(tmp_path.glob('inbox/*/*')))}.parquet", table, rows
        )

    return write_input_file


@pytest.fixture
def run(spark, settings, tmp_path, awkward_dir):
    """Return a function that runs a streaming job on all available input, one file per batch."""
    settings(STREAMING_SETTINGS)
    stream_config = FileStreamConfig(str(tmp_path / "inbox"), files_per_batch=1)

    def run_job(job_name, **options):
        out_dir = f"{tmp_path}/out"
        return JOBS[job_name](
            spark, awkward_dir, out_dir=out_dir, arrivals=stream_config, **options
        )

    return run_job


def crash_after_first_write(run_job, job_name):
    """Fail the stream after the sink commits a batch but before the checkpoint records it."""

    def patch_to_fail_after(target, method_name):
        original_method = getattr(target, method_name)

        def commit_then_fail(*args):
            original_method(*args)
            raise OSError("power cut")

        return patch.object(target, method_name, commit_then_fail)

    with patch_to_fail_after(CommitStore, "write"), patch_to_fail_after(
        Folder, "rename"
    ):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job(job_name)


def test_course_batches_do_not_scan_course_pages(awkward_dir, arrive, run, monkeypatch):
    files_read = []
    original_completed = ingest.completed

    def completed_spy(headers_df, details_df):
        courses_df = original_completed(headers_df, details_df)
        files_read.append(courses_df.inputFiles())
        return courses_df

    monkeypatch.setattr(ingest, "completed", completed_spy)
    for offset in (0, 1):
        arrive("program_pages", read_rows(awkward_dir, "program_pages")[offset::2])
    run("stream_courses")
    assert len(files_read) == 2 and "course_pages.parquet" not in str(files_read)


def test_url_is_requested_once_across_batches_and_a_crash(tmp_path, arrive, run):
    def make_scraped_row(name, href):
        return {"item_id": 1, "code_text": "A", "name_text": name, "href": href}

    def run_with_transport(job_name):
        return run(
            job_name,
            transport=logging_transport(tmp_path / "log", {f"{BASE}/a": "<p>"}),
        )

    arrive(
        "scraped_rows",
        [make_scraped_row("first", "/a"), make_scraped_row("first", "/dead")],
    )
    crash_after_first_write(run_with_transport, "stream_fetch_courses")
    arrive(
        "scraped_rows",
        [make_scraped_row("second", href) for href in ("/a", "/dead", "/new")],
    )
    outcome_counts_df = (
        run_with_transport("stream_fetch_courses")
        .groupBy("course_url", "outcome")
        .count()
    )
    expected = [
        ("/a", "no_match", 2),
        ("/dead", "http_status", 2),
        ("/new", "http_status", 1),
    ]
    assert_same_rows(
        outcome_counts_df, [(BASE + href, *rest) for href, *rest in expected]
    )
    requested_urls = sorted(url for _, url in read_request_log(tmp_path / "log"))
    assert requested_urls == [BASE + href for href, *_ in expected]


def test_late_attempts_update_their_window(arrive, run):
    def make_attempt(attempt_id, minutes, attempt_no, elapsed_ms, status, error_kind):
        started_at = timestamp_at(minutes=minutes)
        return (
            attempt_id,
            1,
            1,
            BASE,
            attempt_no,
            started_at,
            elapsed_ms,
            status,
            error_kind,
            None,
        )

    first_attempt = make_attempt(1, 0, 1, 30, 200, None)
    arrive("fetch_log", [first_attempt, make_attempt(2, 10, 1, None, 404, "timeout")])
    crash_after_first_write(run, "stream_fetch_health")
    arrive("fetch_log", [make_attempt(3, 60 * 24 * 30, 1, 5, None, None)])
    run("stream_fetch_health")
    arrive("fetch_log", [first_attempt, make_attempt(4, 9, 2, 900, None, "timeout")])
    assert_same_rows(
        run("stream_fetch_health"),
        [
            (1, timestamp_at(minutes=0), 2, 1, 0, 1, 0, 1, 900),
            (1, timestamp_at(minutes=10), 1, 0, 1, 0, 0, 0, None),
            (1, timestamp_at(days=30), 1, 0, 0, 0, 1, 0, 5),
        ],
    )


def test_links_and_pages_match_in_either_order(arrive, run):
    def make_link(href, day):
        return {"item_id": day, "queued_at": timestamp_at(days=day), "href": href}

    def make_page(href, day, status):
        return day, BASE + href, timestamp_at(days=day), status, None

    arrive(
        "scraped_rows",
        [make_link("/waits", 5), make_link("/link-first", 5), make_link(None, 5)],
    )
    arrive(
        "course_pages",
        [make_page("/page-first", 1, None), make_page("/never-queued", 1, 200)],
    )
    assert {row.state for row in run("stream_pending_courses").collect()} == {"pending"}

    arrive("scraped_rows", [make_link("/page-first", 6), make_link("/waits", 2)])
    arrive(
        "course_pages",
        [make_page("/link-first", 7, 503), make_page("/link-first", 8, 200)],
    )
    crash_after_first_write(run, "stream_pending_courses")
    assert_same_rows(
        run("stream_pending_courses"),
        [
            (
                f"{BASE}/waits",
                timestamp_at(days=2),
                timestamp_at(days=5),
                None,
                "pending",
            ),
            (
                f"{BASE}/link-first",
                timestamp_at(days=5),
                timestamp_at(days=5),
                timestamp_at(days=8),
                "fetched",
            ),
            (
                f"{BASE}/page-first",
                timestamp_at(days=6),
                timestamp_at(days=6),
                None,
                "failed",
            ),
        ],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_course_headers", "scraped_rows"), ("stream_fetch_health", "fetch_log")],
)
def test_empty_input_returns_empty_table(tmp_path, run, name, table):
    (tmp_path / "inbox" / f"{table}.parquet").mkdir(parents=True)
    assert run(name).isEmpty()
