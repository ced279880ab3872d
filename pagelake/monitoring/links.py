"""Find URLs that are dead, due for a refetch or unreachable from the start URLs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.urls import faculty_of, prepend_base_url
from pagelake.operators.extract import with_fields
from pagelake.operators.fields import Attribute, AllMatches
from pagelake.operators.graph import breadth_first_search
from pagelake.operators.latest import last_by
from pagelake.operators.ordering import with_row_number
from pagelake.operators.pages import (
    FETCH_ORDER,
    get_latest_fetches,
    union_fetch_histories,
    repartition_for_parsing,
    status_is_ok,
    nullify_error_bodies,
)
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.plans.stored import get_current_listings
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import PAGE_TABLES, read_table
from pagelake.workspace import materialize, resolve_output_folder

HTTP_NOT_FOUND = 404
MIN_DEAD_RUNS = 2
MAX_AGE_HOURS = 168.0
_MICROSECONDS_PER_HOUR = 3600 * 10**6


def find_dead_urls(fetch_log: DataFrame, stored_curricula: DataFrame) -> DataFrame:
    """Find URLs whose latest runs all ended in 404, and count the programs still listing them."""
    final_statuses = (
        fetch_log.dropna(subset="status")
        .groupBy("url", "run_id")
        .agg(
            F.max_by("status", F.struct("started_at", "attempt_id")).alias("verdict"),
            F.max(F.when(status_is_ok(), F.col("started_at"))).alias("ok_at"),
        )
    )
    # Each URL now has one row per run, regardless of its request count.
    url_window = Window.partitionBy("url")
    last_live_run = F.max(
        F.when(F.col("verdict") != HTTP_NOT_FOUND, F.col("run_id"))
    ).over(url_window)
    dead_run = F.when(
        last_live_run.isNull() | (F.col("run_id") > last_live_run), F.col("run_id")
    )
    dead_urls = (
        final_statuses.withColumn("dead_run", dead_run)
        .groupBy("url")
        .agg(
            F.count("dead_run").alias("dead_runs"),
            F.min("dead_run").alias("dead_since_run_id"),
            F.max("ok_at").alias("last_ok_at"),
        )
        .filter(F.col("dead_runs") >= MIN_DEAD_RUNS)
    )
    return dead_urls.join(
        _count_programs_by_url(stored_curricula), "url", "left"
    ).fillna({"programs": 0})


def find_pages_to_refetch(
    stored_curricula: DataFrame,
    course_pages: DataFrame,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Rank listed course pages that are missing, failed or stale by priority within each faculty.

    Age is relative to the latest fetch overall, so the result does not depend on wall-clock time.
    """
    latest_fetches = get_latest_fetches(course_pages.drop("html"))
    fetched_at = F.col("fetched_at")
    max_fetched_at = course_pages.agg(F.max(fetched_at)).scalar()
    age_micros = F.unix_micros(max_fetched_at) - F.unix_micros(fetched_at)
    reason = (
        F.when(fetched_at.isNull(), "never_fetched")
        .when(~status_is_ok(), "failed")
        .when(age_micros > max_age_hours * _MICROSECONDS_PER_HOUR, "stale")
    )
    frontier = (
        _count_programs_by_url(stored_curricula)
        .join(latest_fetches, "url", "left")
        .select(
            F.col("url").alias("course_url"),
            faculty_of("url").alias("faculty"),
            reason.alias("reason"),
            "programs",
            fetched_at.alias("last_fetched_at"),
        )
        .dropna(subset="reason")
    )
    return with_row_number(
        frontier, "queue_position", ["faculty"], [F.desc("programs"), "course_url"]
    )


def compute_link_depths(
    start_urls: DataFrame, fetches: DataFrame, base_url: str
) -> DataFrame:
    """Compute each known URL's minimum internal link depth from a start URL; null if unreachable.

    ``fetches`` is the union of the fetch histories. Ties on a URL are broken by the later hop.
    """
    fields = {"anchors": AllMatches("a[href]", {"href": Attribute("href")})}
    parsed_pages = with_fields(
        repartition_for_parsing(nullify_error_bodies(fetches)), fields
    )
    latest_pages = last_by(parsed_pages, ["url"], [*FETCH_ORDER, "hop"])
    edges = materialize(
        latest_pages.select(
            "url", F.explode(F.array_distinct("anchors.href")).alias("href")
        )
        .filter(F.col("href").startswith("/"))
        .select(
            F.col("url").alias("source"),
            prepend_base_url(base_url, "href").alias("target"),
        )
    )
    reachable_urls = breadth_first_search(
        edges, start_urls.select(F.col("url").alias("node"))
    )
    stored_urls = fetches.select("url").distinct().withColumn("has_page", F.lit(True))
    return (
        reachable_urls.toDF("url", "depth", "parent_url")
        .join(stored_urls, "url", "full")
        .fillna({"has_page": False})
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that returned 404 in at least their last two runs."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    return find_dead_urls(fetch_log, read_table(spark, data_dir, "stored_curricula"))


def recrawl_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Write the course URLs due for a refetch to the frontier table for the next crawl."""
    frontier = find_pages_to_refetch(
        read_table(spark, data_dir, "stored_curricula"),
        read_table(spark, data_dir, "course_pages"),
        max_age_hours,
    )
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/frontier"
    ).replace(frontier)


def crawl_link_depth(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Traverse internal links from the start URLs to find page depths and unreachable pages."""
    fetches = union_fetch_histories(
        [read_table(spark, data_dir, table) for table in PAGE_TABLES]
    )
    return compute_link_depths(
        read_table(spark, data_dir, "start_urls"), fetches, site.base_url
    )


def _count_programs_by_url(stored_curricula: DataFrame) -> DataFrame:
    listings = get_current_listings(stored_curricula)
    return listings.groupBy(F.col("course_url").alias("url")).agg(
        F.count("*").alias("programs")
    )
