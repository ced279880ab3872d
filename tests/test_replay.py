"""Test that streaming replay matches full replay and reads only each micro-batch's recordings."""

from pagelake.sources.fetch import fetch
from pagelake.sources.replay import REPLAY_POLICY, PageReplay
from pagelake.sources.store import REPLAY_SOURCE
from pagelake.sources.tables import read_table
from pagelake.streaming.ingest import stream_fetch_courses
from tests.support.metrics import measured
from tests.support.pages import BASE, course_page
from tests.support.tables import assert_same_rows, timestamp_at, write_tables


def test_bucketed_replay_matches_full_replay(spark, awkward_dir):
    pages_df, log_df = (
        read_table(spark, awkward_dir, name) for name in ("course_pages", "fetch_log")
    )
    urls_df = (
        pages_df.select("url")
        .union(log_df.select("url"))
        .union(spark.sql("SELECT 'unrecorded'"))
    )

    def fetch_responses(transport):
        return (
            fetch(urls_df, transport, REPLAY_POLICY)
            .drop("fetch_id", "fetched_at")
            .collect()
        )

    for replay in (PageReplay(pages_df), REPLAY_SOURCE.transport(spark, awkward_dir)):
        with replay.for_batches(REPLAY_POLICY, urls_per_bucket=2) as bucketed_replay:
            bucketed_responses = fetch_responses(bucketed_replay)
        assert_same_rows(bucketed_responses, fetch_responses(replay))


def test_batch_reads_stay_bounded_when_recordings_grow_tenfold(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "2"})
    queue = [
        {"item_id": n, "code_text": "A", "name_text": "a", "href": f"/{n}"}
        for n in range(3)
    ]
    for size in (100, 1_000):
        urls = list(enumerate(f"{BASE}/{number}" for number in range(size)))
        data_dir = write_tables(
            tmp_path / str(size),
            scraped_rows=queue,
            course_pages=[
                (n, url, timestamp_at(), 200, course_page(content=url))
                for n, url in urls
            ],
            fetch_log=[
                (n, n, 1, url, 1, timestamp_at(), 5, 200, None, 0) for n, url in urls
            ],
        )
        with measured(spark, tmp_path) as metrics:
            courses_df = stream_fetch_courses(spark, data_dir, recordings_per_bucket=34)
        assert 0 < metrics.batches[0]["rows_read"] < 200
        expected = [(url, url) for _, url in urls[:3]]
        assert_same_rows(courses_df.select("course_url", "course_content"), expected)
