from unittest.mock import patch

import pytest

from pagelake.maintenance.recrawl import recrawl, initialize_details
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.store import PageStore
from pagelake.sources.tables import read_table
from tests.support.pages import BASE, course_page
from tests.support.tables import assert_same_rows, stored_course, write_tables
from tests.support.transports import (
    broken_transport,
    logging_transport,
    read_request_log,
)


def url(code):
    return f"{BASE}/f/subject/{code}"


def test_interrupted_recrawl_resumes_without_refetching_and_is_idempotent(
    spark, tmp_path
):
    courses = [
        stored_course(code, content="old") for code in ("changed", "gone", "other")
    ]
    data_dir = write_tables(tmp_path / "data", stored_courses=courses)
    details, urls = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("details", "urls")
    )
    details.replace(initialize_details(read_table(spark, data_dir, "stored_courses")))
    due_urls = [url(code) for code in ("changed", "gone", "new")]
    urls.replace(
        spark.createDataFrame([(due_url,) for due_url in due_urls * 2], ["course_url"])
    )
    store = PageStore(spark, f"{tmp_path}/pages")
    site = {url(code): course_page(content="fresh") for code in ("changed", "new")}

    with patch.object(details, "replace", side_effect=OSError), pytest.raises(OSError):
        recrawl(urls, store, details, logging_transport(tmp_path / "log", site))
    assert (
        sorted(requested for _, requested in read_request_log(tmp_path / "log"))
        == due_urls
    )

    recrawl(urls, store, details, broken_transport())
    assert_same_rows(
        details.read().select("course_url", "course_content", "action"),
        [
            (url("changed"), "fresh", "updated"),
            (url("gone"), "old", None),
            (url("other"), "old", None),
            (url("new"), "fresh", "inserted"),
        ],
    )

    files_before = set(tmp_path.rglob("*"))
    recrawl(urls, store, details, broken_transport())
    assert set(tmp_path.rglob("*")) == files_before
