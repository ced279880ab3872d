"""Test per-host rate limiting across tasks. The URLs are synthetic and no sockets are opened."""

import time
from collections import defaultdict
from contextlib import nullcontext
from io import BytesIO
from types import SimpleNamespace
from unittest.mock import patch

import pytest
import urllib3
from pyspark.sql import functions as F

from pagelake.cli import build_parser, build_job_kwargs
from pagelake.jobs import JOBS
from pagelake.sources.fetch import RetryPolicy, fetch
from pagelake.sources.pacing import (
    NO_RATE_LIMIT,
    HostRateLimit,
    RateLimiter,
    extract_host,
)
from pagelake.sources.web import HttpTransport
from tests.support.tables import assert_same_rows


def test_extract_host_normalizes_url_variants(spark):
    expected = [
        ("https://A.example/x", "a.example"),
        ("http://user@a.example:8080?next=b@c", "a.example"),
        ("https://[::1]:443/", "[::1]"),
        ("/go?to=https://a.example", ""),
    ]
    urls_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_same_rows(urls_df.select("url", extract_host("url")), expected)


def test_hot_host_uses_exactly_its_task_limit_and_other_hosts_use_remaining_partitions(
    spark,
):
    urls_df = spark.range(6_000).selectExpr(
        "concat('https://h', if(id % 3 = 0, 0, id), '/', id) url"
    )
    partitioned_df = (
        HostRateLimit(10, 4)
        .distribute(urls_df, 16)
        .withColumn("task", F.spark_partition_id())
    )
    counts = (
        partitioned_df.groupBy((F.col("host") == "h0").alias("is_hot"), "task")
        .count()
        .collect()
    )
    hot_counts = [row["count"] for row in counts if row.is_hot]
    assert len(hot_counts) == 4 and sum(hot_counts) == 2_000 and max(hot_counts) < 600
    assert len(counts) == 4 + 16 and sum(row["count"] for row in counts) == 6_000


def test_hosts_are_throttled_independently_with_no_burst_after_idle():
    limiter = RateLimiter(HostRateLimit(requests_per_second=2, tasks_per_host=4))
    with patch("pagelake.sources.pacing.time") as mock_time:
        mock_time.monotonic.side_effect = [0, 0, 1, 1, 50, 50, 53]
        for host in "aabaaa":
            limiter.wait_for(host)
        limiter.finish()
        RateLimiter(NO_RATE_LIMIT).wait_for("a")
    assert [call.args[0] for call in mock_time.sleep.call_args_list] == [
        0,
        2,
        0,
        3,
        0,
        2,
        1,
    ]


def test_rate_limit_applies_across_tasks_and_retries(spark, tmp_path):
    log_file = tmp_path / "log"

    def request(method, url, **_):
        with log_file.open("a") as log:
            log.write(f"{url.split('/')[2]} {time.time()}\n")
        if url.endswith("/0"):
            raise ConnectionResetError
        return urllib3.HTTPResponse(BytesIO(b"page"), status=200, preload_content=False)

    def make_pool(**_):
        return nullcontext(SimpleNamespace(request=request))

    urls = [f"https://{host}.example/{number}" for host in "ab" for number in range(40)]
    transport = HttpTransport(tasks=8, make_pool=make_pool, limit=HostRateLimit(10, 2))
    frontier_df = spark.createDataFrame([(url,) for url in urls], "url string")
    # The rate-limit wait exceeds this response timeout, so it must not count towards it.
    fetched_df = fetch(
        frontier_df, transport, RetryPolicy(1.0, attempts=3, delay_seconds=0)
    )
    expected = [
        (url, None, 3) if url.endswith("/0") else (url, "page", 1) for url in urls
    ]
    assert_same_rows(fetched_df.select("url", "html", "attempts"), expected)

    times_by_host = defaultdict(list)
    for host, timestamp in map(str.split, log_file.read_text().splitlines()):
        times_by_host[host].append(float(timestamp))
    assert [len(times) for times in times_by_host.values()] == [42, 42]
    assert all(
        max(times) - min(times) > 0.9 * (42 - 2) / 10
        for times in times_by_host.values()
    )


def test_rate_limit_is_set_from_cli_options():
    def parse_job_kwargs(job, *options):
        argv = [
            job,
            "data",
            "--requests-per-second",
            "2.5",
            "--tasks-per-host",
            "1",
            *options,
        ]
        return build_job_kwargs(JOBS[job], vars(build_parser().parse_args(argv)))

    assert parse_job_kwargs("crawl_web")["limit"] == HostRateLimit(2.5, 1)
    for job in ("fetch_pages", "recrawl_courses", "stream_fetch_courses"):
        assert parse_job_kwargs(job, "--live")["source"].transport(
            None, "data"
        ).limit == HostRateLimit(2.5, 1)


@pytest.mark.parametrize("setting", [(0,), (-1,), (float("nan"),), (1, 0)])
def test_invalid_rate_limits_are_rejected(setting):
    with pytest.raises(ValueError, match="Invalid host limit"):
        HostRateLimit(*setting)
