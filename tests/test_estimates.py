"""Check that sketches stay within their error bounds, even when too small to be exact."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pagelake.monitoring.loads import approx_distinct_courses, approx_hot_links
from pagelake.monitoring.traffic import approx_fetch_latency
from pagelake.sources.tables import table_path
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def many_values_dir(spark, tmp_path_factory):
    """Write a dataset with a long tail of unique URLs and a few hot URLs near 1% frequency."""
    out_dir = tmp_path_factory.mktemp("many_values")
    df = spark.range(200_000).withColumn("run_id", F.expr("id div 100000"))
    url = "if(id % 100000 < 20000, 'hot' || floor(pow(id % 100000, 0.8) / 130), 'cold' || id)"
    df.selectExpr(
        "run_id",
        "'' AS course_code",
        "string(id % 2) AS course_name_mk",
        f"{url} AS course_url",
    ).write.parquet(table_path(out_dir, "stored_curricula"))
    df.selectExpr(
        "id AS attempt_id",
        "run_id",
        "'/' AS url",
        "200 AS status",
        "abs(hash(id)) AS elapsed_ms",
    ).write.parquet(table_path(out_dir, "fetch_log"))
    return str(out_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "many_values"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts_within_error_bounds(spark, data_dir):
    rows = read_rows(data_dir, "stored_curricula")
    estimates = approx_distinct_courses(spark, data_dir).collect()
    assert sorted(row.run_id for row in estimates) == sorted(
        {row["run_id"] for row in rows}
    )
    for run_id, *counts in estimates:
        expected = []
        for run_ids in ({run_id}, range(run_id + 1)):
            headers = {
                (row["course_code"], row["course_name_mk"], row["course_url"])
                for row in rows
                if row["run_id"] in run_ids
            }
            expected += [len(headers), len({url for _, _, url in headers})]
        assert counts == pytest.approx(expected, rel=0.05, abs=2)


def test_hot_links_within_error_bounds(spark, data_dir):
    rows = read_rows(data_dir, "stored_curricula")
    totals = Counter(row["run_id"] for row in rows)
    counts = Counter((row["run_id"], row["course_url"]) for row in rows)
    actual = approx_hot_links(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        k for k, n in counts.items() if n * 100 >= totals[k[0]]
    }
    for run_id, url, listings, run_rows in actual:
        assert run_rows == totals[run_id]
        assert counts[run_id, url] >= 0.008 * run_rows
        assert abs(listings - counts[run_id, url]) <= 0.002 * run_rows


def test_latency_percentiles_within_error_bounds(spark, data_dir):
    latencies = defaultdict(dict)
    for row in read_rows(data_dir, "fetch_log"):
        url = row["url"]
        page_type = (
            "course"
            if "/subject/" in url
            else "program" if "/program/" in url else "index"
        )
        if None not in (row["status"], row["elapsed_ms"]):
            latencies[row["run_id"], page_type][row["attempt_id"]] = row["elapsed_ms"]

    actual = approx_fetch_latency(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in latencies.items()
    )
    for run_id, page_type, n, *estimates in actual:
        sorted_latencies = sorted(latencies[run_id, page_type].values())
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            assert (
                estimate in sorted_latencies[min_rank - 1 : math.ceil((q + 0.005) * n)]
            )
