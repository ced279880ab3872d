"""Test that the streaming course fetch reuses responses from state without scanning the store."""

import os
from collections import Counter
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pagelake.files import Folder
from pagelake.plans.crawl import fetch_pages
from pagelake.session import STREAMING_SETTINGS
from pagelake.sources.fetch import FetchResponse
from pagelake.sources.store import SlicingPolicy
from pagelake.streaming.ingest import stream_fetch_courses
from pagelake.streaming.runner import FileStreamConfig
from tests.support.metrics import measured
from tests.support.pages import BASE, course_page
from tests.support.tables import assert_same_rows, write_parquet_file, write_tables
from tests.support.transports import (
    fixed_transport,
    logging_transport,
    read_request_log,
)

SITE = {
    f"{BASE}/{number}": course_page(content=f"topic {number}")
    for number in range(0, 12, 2)
}


def make_queue_rows(name, page_ids):
    return [
        {"item_id": 1, "code_text": "A", "name_text": name, "href": f"/{n}"}
        for n in page_ids
    ]


def get_expected_rows(*files):
    return [
        (row["name_text"], url, f"topic {row['href'][1:]}" if url in SITE else None)
        for rows in files
        for row in rows
        for url in [BASE + row["href"]]
    ]


@pytest.fixture
def run(spark, settings, tmp_path):
    """Return a function that writes input files and runs the stream, one micro-batch per file."""
    settings({**STREAMING_SETTINGS, "spark.sql.shuffle.partitions": "2"})
    file_ids = count()
    transport = logging_transport(tmp_path / "log", SITE)

    def run_stream(*files, every=None, transport=transport, **options):
        for rows, file_id in zip(files, file_ids):
            path = tmp_path / f"inbox/scraped_rows.parquet/{file_id}.parquet"
            write_parquet_file(path, "scraped_rows", rows)
            os.utime(path, (path.stat().st_mtime + file_id,) * 2)
        stream_config = FileStreamConfig(files_per_batch=1, every=every)
        options |= {
            "out_dir": f"{tmp_path}/out",
            "arrivals": stream_config,
            "transport": transport,
        }
        courses_df = stream_fetch_courses(spark, f"{tmp_path}/inbox", **options)
        return courses_df.select("course_name_mk", "course_url", "course_content")

    return run_stream


def count_requests_by_url(tmp_path):
    return Counter(url for _, url in read_request_log(tmp_path / "log"))


def fail_after_commit(path_suffix):
    """Return a patch that raises right after committing a folder ending in `path_suffix`."""
    original_rename = Folder.rename

    def rename_then_fail(source, destination):
        original_rename(source, destination)
        if str(destination._path).endswith(path_suffix):
            raise OSError("power cut")

    return patch.object(Folder, "rename", rename_then_fail)


def test_batch_io_is_stable_after_store_grows_tenfold(spark, tmp_path, run):
    def make_small_batch(index):
        return make_queue_rows(
            f"name {index}", [*range(5), *range(-5 * index - 5, -5 * index)]
        )

    seed_rows = make_queue_rows("first", range(1_000))
    bulk_rows = make_queue_rows("first", range(1_000, 10_100))
    files = [
        seed_rows,
        make_small_batch(1),
        make_small_batch(2),
        bulk_rows,
        make_small_batch(4),
        make_small_batch(5),
    ]
    with measured(spark, tmp_path) as metrics:
        courses_df = run(*files)
    before = metrics.batches[2]
    after = metrics.batches[5]
    assert 0 < after["rows_read"] < 1.2 * before["rows_read"] < 300
    assert 0 < after["bytes_shuffled"] < 1.2 * before["bytes_shuffled"]
    assert_same_rows(courses_df, get_expected_rows(*files))
    assert set(count_requests_by_url(tmp_path).values()) == {1}
    assert not list(tmp_path.glob("out/page_answers/*"))


@pytest.mark.parametrize(
    "last_commit",
    [
        "course_pages.parquet/load=batch-1.0",
        "page_answers/load=for-batch-2",
        "fetched_courses/load=batch-1",
    ],
)
def test_crash_after_any_commit_does_not_duplicate_requests_or_rows(
    tmp_path, run, last_commit
):
    files = [
        make_queue_rows("first", range(3)),
        make_queue_rows("second", range(10)),
        make_queue_rows("third", range(12)),
    ]
    with fail_after_commit(last_commit), pytest.raises(
        StreamingQueryException, match="power"
    ):
        run(*files[:2], slicing=SlicingPolicy(urls_per_commit=4))
    assert_same_rows(
        run(files[2] + files[0], slicing=SlicingPolicy(4)), get_expected_rows(*files)
    )
    assert count_requests_by_url(tmp_path) == {
        f"{BASE}/{number}": 1 for number in range(12)
    }


def test_outage_stops_stream_before_failures_are_saved_to_state(run):
    rows = make_queue_rows("first", range(6))
    slicing = SlicingPolicy(outage_percent=50, outage_urls=5)
    outage_transport = fixed_transport(
        {BASE + row["href"]: FetchResponse(503) for row in rows}
    )
    with pytest.raises(StreamingQueryException, match="unavailable for 6 of"):
        run(rows, transport=outage_transport, slicing=slicing)
    assert_same_rows(run(slicing=slicing), get_expected_rows(rows))


def test_previously_fetched_pages_are_reused_across_restarts(spark, tmp_path, run):
    previous_dir = write_tables(
        tmp_path / "earlier", scraped_rows=make_queue_rows("any", range(4))
    )
    transport = logging_transport(tmp_path / "log", SITE)
    fetch_pages(spark, previous_dir, out_dir=f"{tmp_path}/out", transport=transport)
    files = [make_queue_rows("first", [0, 1, 4]), make_queue_rows("second", range(7))]
    run(files[0])
    assert_same_rows(run(files[1]), get_expected_rows(*files))
    assert count_requests_by_url(tmp_path) == {
        f"{BASE}/{number}": 1 for number in range(7)
    }


def test_long_running_stream_retains_only_responses_that_may_be_missing_from_state(
    tmp_path, run
):
    files = [
        make_queue_rows(f"name {number}", range(number + 1)) for number in range(4)
    ]
    with fail_after_commit("failed_headers/load=batch-3"):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run(*files, every="10 milliseconds")
    retained_loads = sorted(
        folder.name for folder in tmp_path.glob("out/page_answers/*")
    )
    assert retained_loads == ["load=for-batch-3", "load=for-batch-4"]
    assert set(count_requests_by_url(tmp_path).values()) == {1}
