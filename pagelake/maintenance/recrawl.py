"""Refetch the pages that are due and upsert the parsed results into the stored course details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.maintenance.quarantine import (
    summarize_fetch_outcomes,
    find_initial_rejects,
)
from pagelake.monitoring.links import MAX_AGE_HOURS, find_pages_to_refetch
from pagelake.operators.merge import upsert
from pagelake.plans.courses import read_fetch_details
from pagelake.plans.schemas import DETAIL_COLUMNS, HEADER_COLUMNS
from pagelake.plans.scraped import extract_course_headers
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.plans.stored import get_current_courses
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.fetch import DEFAULT_POLICY, RetryPolicy, Transport
from pagelake.sources.replay import REPLAY_POLICY
from pagelake.sources.store import (
    DEFAULT_SLICING,
    REPLAY_SOURCE,
    PageSource,
    PageStore,
    SlicingPolicy,
)
from pagelake.sources.tables import read_table, table_path
from pagelake.workspace import materialized, resolve_output_folder

FAILED = "failed"


def initialize_details(stored_courses: DataFrame) -> DataFrame:
    """Build the initial details table, with null ``fetch_id`` and ``action`` columns."""
    audit_columns = {
        "fetch_id": F.lit(None).cast("bigint"),
        "action": F.lit(None).cast("string"),
    }
    return get_current_courses(stored_courses, *DETAIL_COLUMNS).withColumns(
        audit_columns
    )


def recrawl(
    urls: VersionedTable,
    store: PageStore,
    details: VersionedTable,
    transport: Transport,
    policy: RetryPolicy = DEFAULT_POLICY,
    *,
    pass_no: int = 1,
    site: Site = DEFAULT_SITE,
) -> None:
    """Fetch each ``course_url`` in ``urls`` not yet in the store and upsert the parsed details.

    A pass is idempotent because each merged row records its ``fetch_id`` and ``action``. Rerunning
    a pass that stopped after fetching only performs the merge; rerunning a finished one is a no-op.
    """
    label = str(pass_no)
    store.fetch_new(
        urls.read().select(F.col("course_url").alias("url")), transport, policy, label
    )
    current = details.read()
    parsed = read_fetch_details(store.read(label), site).filter(outcomes.is_ok())
    with materialized(
        parsed.join(current, ["course_url", "fetch_id"], "left_anti")
    ) as updates:
        if not updates.isEmpty():
            details.replace(_merged(current, updates))


def recrawl_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    policy: RetryPolicy = REPLAY_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
    source: PageSource = REPLAY_SOURCE,
    transport: Transport | None = None,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Refetch the pages that are due, then those of rejected headers, and upsert their details.

    Returns the outcome of each requested URL with its currently stored details.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    frontier, rejected, details = (
        VersionedTable(spark, f"{out_dir}/{name}")
        for name in ("frontier", "rejected_headers", "course_details")
    )
    pages = read_table(spark, data_dir, "course_pages")
    curricula = read_table(spark, data_dir, "stored_curricula")
    headers = extract_course_headers(
        read_table(spark, data_dir, "scraped_rows"), site
    ).select(HEADER_COLUMNS)
    frontier.replace(find_pages_to_refetch(curricula, pages, max_age_hours))
    rejected.replace(
        find_initial_rejects(headers, summarize_fetch_outcomes(pages, site))
    )
    details.read_or_start(
        lambda: initialize_details(read_table(spark, data_dir, "stored_courses"))
    )

    store = PageStore(spark, table_path(out_dir, "course_pages"), slicing)
    transport = transport or source.transport(spark, data_dir)
    for pass_no, urls in enumerate((frontier, rejected), 1):
        recrawl(urls, store, details, transport, policy, pass_no=pass_no, site=site)

    fetch_results = read_fetch_details(store.read(), site).drop(*DETAIL_COLUMNS)
    return fetch_results.join(details.read(), "course_url", "left").select(
        "course_url",
        F.col("label").cast("int").alias("pass_no"),
        *("attempts", "status", "error_kind", "outcome"),
        F.when(outcomes.is_ok(), F.col("action")).otherwise(FAILED).alias("action"),
        *DETAIL_COLUMNS,
    )


def _merged(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by URL. Unmatched rows keep their existing ``fetch_id`` and ``action``."""
    matched = current.join(updates, "course_url", "left_semi")
    merged = upsert(
        matched, updates.select("course_url", *DETAIL_COLUMNS), "course_url"
    )
    with_fetch_id = merged.join(updates.select("course_url", "fetch_id"), "course_url")
    return current.join(updates, "course_url", "left_anti").unionByName(with_fetch_id)
