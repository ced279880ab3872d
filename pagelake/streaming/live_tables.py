"""Tables with one row per key, kept up to date by streaming upserts during a crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.urls import prepend_base_url
from pagelake.operators.pages import (
    FETCH_ORDER,
    HTTP_OK,
    get_latest_fetches,
    status_is_ok,
)
from pagelake.plans.courses import read_details
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sinks.folders import KeyedTable
from pagelake.sources.fetch import TIMEOUT
from pagelake.streaming.runner import DEFAULT_STREAM_CONFIG, FileStreamConfig
from pagelake.workspace import resolve_output_folder

HEALTH_WINDOW = "10 minutes"


def extract_valid_details(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the course details of every fetch that parses successfully."""
    pages = course_pages.select("url", "fetch_id", "fetched_at", "status", "html")
    return read_details(pages, site).filter(outcomes.is_ok()).drop("outcome")


def aggregate_link_states(
    scraped_rows: DataFrame, course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Classify each queued course URL as fetched, failed (all fetches failed) or pending.

    The inputs are unioned and aggregated rather than joined. This limits state to one small row per
    URL and makes the result independent of arrival order and duplicates.
    """
    links = scraped_rows.dropna(subset="href").select(
        prepend_base_url(site.base_url, "href").alias("course_url"), "queued_at"
    )
    fetches = course_pages.select(
        F.col("url").alias("course_url"), "fetched_at", "status"
    )
    first_ok_at = F.min(F.when(status_is_ok(), F.col("fetched_at")))
    state = (
        F.when(first_ok_at.isNotNull(), "fetched")
        .when(F.min("fetched_at").isNotNull(), "failed")
        .otherwise("pending")
    )
    return (
        links.unionByName(fetches, allowMissingColumns=True)
        .groupBy("course_url")
        .agg(
            F.min("queued_at").alias("first_queued_at"),
            F.max("queued_at").alias("last_queued_at"),
            first_ok_at.alias("first_ok_at"),
            state.alias("state"),
        )
        .dropna(subset="first_queued_at")
    )


def aggregate_health_by_window(fetch_log: DataFrame) -> DataFrame:
    """Count fetch attempts by outcome per run and time window, deduplicating redelivered rows."""
    status = F.col("status")
    timed_out = F.col("error_kind").eqNullSafe(TIMEOUT)
    window_start = F.window("started_at", HEALTH_WINDOW)["start"]
    return (
        fetch_log.drop("request_id", "url", "body_bytes")
        .dropDuplicates(["attempt_id"])
        .groupBy("run_id", window_start.alias("window_start"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == HTTP_OK).alias("ok"),
            F.count_if(status != HTTP_OK).alias("http_errors"),
            F.count_if(status.isNull() & timed_out).alias("timeouts"),
            F.count_if(status.isNull() & ~timed_out).alias("other_errors"),
            F.count_if(F.col("attempt_no") > 1).alias("retries"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def stream_upsert_course_details(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Upsert the latest valid details for each course page, handling out-of-order fetches.

    The target table resolves conflicts by keeping the newer fetch, so the stream is stateless.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    details = extract_valid_details(
        arrivals.read(spark, data_dir, "course_pages"), site
    )
    table = KeyedTable(
        spark, f"{out_dir}/course_details", details.schema, ["url"], FETCH_ORDER
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        return table.upsert(get_latest_fetches(batch), batch_id)

    arrivals.run(details, upsert_batch, f"{out_dir}/checkpoints/course_details")
    return table.read()


def stream_pending_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Match queued course links with fetched pages to track which links are still pending."""
    scraped_rows = arrivals.read(spark, data_dir, "scraped_rows")
    link_states = aggregate_link_states(
        scraped_rows, arrivals.read(spark, data_dir, "course_pages"), site
    )
    return _upsert_streaming_aggregate(
        link_states, "link_states", ["course_url"], out_dir, arrivals
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Monitor a running crawl's successes, HTTP errors and transport errors per 10-minute window."""
    health_metrics = aggregate_health_by_window(
        arrivals.read(spark, data_dir, "fetch_log")
    )
    return _upsert_streaming_aggregate(
        health_metrics, "fetch_health", ["run_id", "window_start"], out_dir, arrivals
    )


def _upsert_streaming_aggregate(
    aggregate: DataFrame,
    table_name: str,
    key_columns: Sequence[str],
    out_dir: str | None,
    arrivals: FileStreamConfig,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate and return the target table."""
    spark = aggregate.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/{table_name}", aggregate.schema, key_columns)
    arrivals.run(
        aggregate, table.upsert, f"{out_dir}/checkpoints/{table_name}", "update"
    )
    return table.read()
