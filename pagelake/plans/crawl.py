"""Jobs that fetch pages and write the input tables for a catalog load."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.urls import prepend_base_url
from pagelake.operators.extract import with_sections
from pagelake.operators.pages import (
    union_fetch_histories,
    repartition_for_parsing,
    status_is_ok,
)
from pagelake.plans.curricula import parse_course_rows
from pagelake.plans.programs import read_programs
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sinks.folders import append_once, read_folder, read_loads
from pagelake.sources.fetch import DEFAULT_POLICY, RetryPolicy, Transport
from pagelake.sources.pacing import NO_RATE_LIMIT, HostRateLimit
from pagelake.sources.replay import REPLAY_POLICY, PageReplay
from pagelake.sources.store import (
    DEFAULT_SLICING,
    REPLAY_SOURCE,
    PageSource,
    PageStore,
    SlicingPolicy,
)
from pagelake.sources.tables import PAGE_TABLES, SCHEMAS, read_table, table_path
from pagelake.sources.web import HttpTransport
from pagelake.workspace import resolve_output_folder


def crawl(
    start_urls: DataFrame,
    out_dir: str,
    transport: Transport | Sequence[Transport],
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = DEFAULT_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
) -> DataFrame:
    """Fetch index, program and course pages into ``out_dir``; return one row per request.

    ``transport`` is either shared by all hops or a sequence with one transport per hop. Each hop
    is persisted before the next hop's URLs are extracted, and a restart with the same ``out_dir``
    skips URLs that are already stored. The output folder can be passed to ``build_catalog``.
    """
    spark = start_urls.sparkSession
    transports = (
        [transport] * len(PAGE_TABLES)
        if isinstance(transport, Transport)
        else transport
    )

    def fetch_hop(hop: int, urls: DataFrame) -> DataFrame:
        store = PageStore(spark, table_path(out_dir, PAGE_TABLES[hop - 1]), slicing)
        store.fetch_new(urls, transports[hop - 1], policy)
        return store.read()

    all_start_urls = _merge_start_urls(start_urls, out_dir)
    index_pages = fetch_hop(1, all_start_urls)
    program_pages = fetch_hop(
        2, _extract_program_urls(all_start_urls, index_pages, site)
    )
    course_pages = fetch_hop(3, _extract_course_urls(program_pages, site))

    return union_fetch_histories([index_pages, program_pages, course_pages]).select(
        "hop", "url", "attempts", "status", F.length("html").alias("html_length")
    )


def crawl_web(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = DEFAULT_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
    tasks: int | None = None,
    connections: int = HttpTransport.connections,
    limit: HostRateLimit = NO_RATE_LIMIT,
) -> DataFrame:
    """Crawl the live site over HTTP in three hops, using the start URLs in ``data_dir``."""
    start_urls = read_table(spark, data_dir, "start_urls")
    transport = HttpTransport(tasks, connections, limit=limit)
    return crawl(
        start_urls,
        resolve_output_folder(spark, out_dir),
        transport,
        site,
        policy,
        slicing,
    )


def crawl_site(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = REPLAY_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
) -> DataFrame:
    """Run the three-hop crawl offline by replaying the pages stored in ``data_dir``."""
    start_urls = read_table(spark, data_dir, "start_urls")
    transports = [
        PageReplay(read_table(spark, data_dir, table)) for table in PAGE_TABLES
    ]
    return crawl(
        start_urls,
        resolve_output_folder(spark, out_dir),
        transports,
        site,
        policy,
        slicing,
    )


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = REPLAY_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
    source: PageSource = REPLAY_SOURCE,
    transport: Transport | None = None,
    url_table: str | None = None,
    url_column: str = "course_url",
    label: str = "fetch",
) -> DataFrame:
    """Fetch the queued course links, or the URLs in ``url_table``, into a page table.

    ``url_table`` is a Parquet folder or a versioned table, e.g. the ``recrawl_frontier`` output.
    Pages are committed in slices under ``label``. Rerunning with the same ``out_dir``, e.g. after
    a failure, skips URLs that are already stored.
    """
    if url_table:
        urls = read_folder(spark, url_table).select(F.col(url_column).alias("url"))
    else:
        scraped_rows = read_table(spark, data_dir, "scraped_rows")
        urls = scraped_rows.select(prepend_base_url(site.base_url, "href").alias("url"))
    store = PageStore(
        spark,
        table_path(resolve_output_folder(spark, out_dir), "course_pages"),
        slicing,
    )
    store.fetch_new(urls, transport or source.transport(spark, data_dir), policy, label)
    return store.read().select(
        "url", "attempts", "status", "error_kind", F.length("html").alias("html_length")
    )


def _merge_start_urls(start_urls: DataFrame, out_dir: str) -> DataFrame:
    """Append start URLs not yet stored in ``out_dir`` and return the full table."""
    spark = start_urls.sparkSession
    path = table_path(out_dir, "start_urls")
    new_urls = start_urls.join(
        read_loads(spark, path, SCHEMAS["start_urls"]), "url", "left_anti"
    )
    append_once(spark, path, f"crawl.{uuid4().hex}", lambda: new_urls)
    return read_table(spark, out_dir, "start_urls")


def _extract_program_urls(
    start_urls: DataFrame, index_pages: DataFrame, site: Site
) -> DataFrame:
    programs = read_programs(start_urls, index_pages, site)
    return programs.filter(outcomes.is_ok()).select(
        F.col("study_program_url").alias("url")
    )


def _extract_course_urls(program_pages: DataFrame, site: Site) -> DataFrame:
    """Extract course URLs. No lookup is needed, as the crawl stores only one fetch per program."""
    pages = repartition_for_parsing(
        program_pages.filter(status_is_ok()).select("status", "html")
    )
    course_rows = parse_course_rows(with_sections(pages, site.sections()), site)
    return course_rows.filter(outcomes.is_ok()).select(F.col("course_url").alias("url"))
