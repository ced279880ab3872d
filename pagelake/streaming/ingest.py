"""Streaming ingestion of curricula, course headers and courses with exactly-once appends."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.files import Folder
from pagelake.operators.extract import with_sections
from pagelake.operators.joins import salted_join
from pagelake.operators.lookup import ROWS_PER_BUCKET, bucketed_lookup
from pagelake.operators.pages import status_is_ok, nullify_error_bodies
from pagelake.plans.catalog import Catalog
from pagelake.plans.courses import completed, get_current_details, read_fetch_details
from pagelake.plans.curricula import parse_course_rows
from pagelake.plans.schemas import (
    COURSES,
    CURRICULA,
    DETAIL_COLUMNS,
    HEADER_COLUMNS,
    HEADERS,
    REASON,
)
from pagelake.plans.scraped import extract_course_headers
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.session import small_page_batches
from pagelake.sinks.folders import append_once, read_loads
from pagelake.sinks.tables import Table, TableColumn
from pagelake.sources.fetch import RetryPolicy, Transport
from pagelake.sources.replay import REPLAY_POLICY
from pagelake.sources.store import (
    DEFAULT_SLICING,
    REPLAY_SOURCE,
    PageSource,
    PageStore,
    SlicingPolicy,
)
from pagelake.sources.tables import read_table, table_path
from pagelake.streaming.memo import BEFORE_START, KeyedStateStore
from pagelake.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    FileStreamConfig,
    deduplicate_stream,
    deduplicate_within_partitions,
)
from pagelake.workspace import materialized, resolve_output_folder

_FETCH_COLUMNS = (
    TableColumn("fetch_id", "bigint"),
    TableColumn("fetched_at", "timestamp"),
)

CURRICULUM_VERSIONS = Table(
    "curriculum_versions", (*_FETCH_COLUMNS, *CURRICULA.columns)
)
CURRICULUM_REJECTS = Table(
    "curriculum_rejects", (*_FETCH_COLUMNS, TableColumn("study_program_url"), REASON)
)
REJECTED_HEADERS = HEADERS.named("rejected_headers").with_columns(REASON)

_REQUEST_COLUMNS = (
    TableColumn("attempts", "int"),
    TableColumn("status", "int", required=False),
    TableColumn("error_kind", required=False),
)
_NULLABLE_DETAIL_COLUMNS = tuple(
    TableColumn(name, required=False) for name in DETAIL_COLUMNS
)

PAGE_ANSWERS = Table(
    "page_answers", (TableColumn("course_url"), *_REQUEST_COLUMNS)
).with_columns(
    TableColumn("outcome"),
    TableColumn("detail_code", required=False),
    *_NULLABLE_DETAIL_COLUMNS,
)
FETCHED_COURSES = HEADERS.named("fetched_courses").with_columns(
    *_REQUEST_COLUMNS,
    TableColumn("outcome"),
    TableColumn("loaded_code"),
    *_NULLABLE_DETAIL_COLUMNS,
)
FAILED_HEADERS = HEADERS.named("failed_headers").with_columns(*_REQUEST_COLUMNS, REASON)


def parse_new_sections(fetches: DataFrame, site: Site) -> DataFrame:
    """Parse each fetch into sections and deduplicate by fetch ID. Parsing precedes the shuffle."""
    parsed = with_sections(nullify_error_bodies(fetches), site.sections())
    return parsed.dropDuplicates(["fetch_id"])


def build_curricula_from_sections(
    sections: DataFrame, programs: DataFrame, site: Site
) -> DataFrame:
    """Join parsed fetches to known programs and return each match's course rows with outcomes."""
    pages = sections.withColumnRenamed("url", "study_program_url")
    return parse_course_rows(salted_join(pages, programs, "study_program_url"), site)


def extract_new_headers(
    fetches: DataFrame, programs: DataFrame, site: Site
) -> DataFrame:
    """Return a deduplicated stream of headers from all versions of the known programs' pages."""
    pages = fetches.filter(status_is_ok())
    course_rows = parse_course_rows(with_sections(pages, site.sections()), site).filter(
        outcomes.is_ok()
    )
    listings = course_rows.select(
        F.col("url").alias("study_program_url"), *HEADER_COLUMNS
    )
    matched_listings = deduplicate_within_partitions(listings, listings.columns).join(
        programs, "study_program_url", "left_semi"
    )
    return deduplicate_stream(matched_listings.select(HEADER_COLUMNS), HEADER_COLUMNS)


def stream_curricula(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
    programs_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Parse each incoming program page version into curriculum rows, once per fetch.

    Programs are bucketed by URL on every start, so each micro-batch reads only the buckets it needs.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    programs = Catalog.from_folder(spark, data_dir, site, hops=1).study_programs()
    sections = parse_new_sections(arrivals.read(spark, data_dir, "program_pages"), site)
    with bucketed_lookup(
        programs, "study_program_url", programs_per_bucket
    ) as lookup_programs:

        def transform_batch(batch: DataFrame) -> DataFrame:
            urls = batch.select(F.col("url").alias("study_program_url"))
            return build_curricula_from_sections(batch, lookup_programs(urls), site)

        write_batch = partial(
            _process_batch,
            transform_batch,
            out_dir,
            CURRICULUM_VERSIONS,
            CURRICULUM_REJECTS,
        )
        arrivals.run(
            sections, write_batch, _checkpoint_path(out_dir, CURRICULUM_VERSIONS)
        )
    return _read_output_table(spark, out_dir, CURRICULUM_VERSIONS)


def stream_course_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Append the first occurrence of each course header in the stream of scraped rows."""
    out_dir = resolve_output_folder(spark, out_dir)
    headers = extract_course_headers(
        arrivals.read(spark, data_dir, "scraped_rows"), site
    ).select(HEADER_COLUMNS)
    path = f"{out_dir}/{HEADERS.name}"
    return arrivals.append(
        deduplicate_stream(headers, HEADER_COLUMNS),
        path,
        _checkpoint_path(out_dir, HEADERS),
    )


def stream_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
    courses_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Enrich new headers from incoming program pages with course details and append the courses.

    Course pages are parsed once per start and their details are bucketed by URL. Each micro-batch
    reads only the buckets for its new headers, regardless of the total course count. Rejected
    headers are written to a folder that can be passed to ``Quarantine.admit``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    programs = Catalog.from_folder(spark, data_dir, site, hops=1).study_programs()
    headers = extract_new_headers(
        arrivals.read(spark, data_dir, "program_pages"), programs, site
    )
    details = get_current_details(read_table(spark, data_dir, "course_pages"), site)
    with bucketed_lookup(details, "course_url", courses_per_bucket) as lookup_details:

        def transform_batch(batch: DataFrame) -> DataFrame:
            return completed(batch, lookup_details(batch))

        write_batch = partial(
            _process_batch, transform_batch, out_dir, COURSES, REJECTED_HEADERS
        )
        arrivals.run(headers, write_batch, _checkpoint_path(out_dir, COURSES))
    return _read_output_table(spark, out_dir, COURSES)


def stream_fetch_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    arrivals: FileStreamConfig = DEFAULT_STREAM_CONFIG,
    policy: RetryPolicy = REPLAY_POLICY,
    slicing: SlicingPolicy = DEFAULT_SLICING,
    source: PageSource = REPLAY_SOURCE,
    transport: Transport | None = None,
    recordings_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Fetch a course page when its URL is first queued, and append a course for each new header.

    Each page is stored and parsed once. Later headers with the same URL reuse the cached result,
    even a failure. Results come from the state store, so batch cost is independent of the number of
    stored pages. Pages crawled into ``out_dir`` before the first start seed the cache; after that,
    the stream must be their only writer. Returns the loaded courses and the failed headers.

    In replay mode, recordings are bucketed by URL on every start, so each micro-batch reads only
    the buckets it needs.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    page_store = PageStore(spark, table_path(out_dir, "course_pages"), slicing)
    result_cache = KeyedStateStore(
        spark, f"{out_dir}/{PAGE_ANSWERS.name}", PAGE_ANSWERS, "course_url"
    )
    transport = transport or source.transport(spark, data_dir)
    checkpoint_path = _checkpoint_path(out_dir, FETCHED_COURSES)
    if page_store.exists() and not Folder(spark, checkpoint_path).names():
        with small_page_batches(spark):
            result_cache.add(read_fetch_details(page_store.read(), site), BEFORE_START)

    def write_batch(transport: Transport, batch: DataFrame, batch_id: int) -> bool:
        result_cache.release(batch_id)
        with materialized(batch) as materialized_batch:
            headers = materialized_batch.filter("is_header").select(HEADER_COLUMNS)
            if headers.isEmpty():
                return True
            batch_lookups = materialized_batch.filter("NOT is_header")
            load_label = f"batch-{batch_id}"
            uncached_urls = batch_lookups.filter("value IS NULL").select(
                F.col("course_url").alias("url")
            )
            page_store.fetch_unseen(uncached_urls, transport, policy, load_label)
            new_results = result_cache.add(
                read_fetch_details(page_store.read(load_label), site), batch_id
            )
            cached_results = batch_lookups.filter("value IS NOT NULL").select(
                "course_url", "value.*"
            )
            courses = salted_join(
                headers, new_results.unionByName(cached_results), "course_url", "left"
            )
            courses = courses.withColumn(
                "loaded_code", F.coalesce("detail_code", "course_code")
            )
            _write_accepted_and_rejected(
                courses, out_dir, FETCHED_COURSES, FAILED_HEADERS, batch_id
            )
        return True

    queued_headers = extract_course_headers(
        arrivals.read(spark, data_dir, "scraped_rows"), site
    ).select(HEADER_COLUMNS)
    lookups = result_cache.recall(queued_headers).withColumn("is_header", F.lit(False))
    new_headers = deduplicate_stream(queued_headers, HEADER_COLUMNS).withColumn(
        "is_header", F.lit(True)
    )
    combined_stream = new_headers.unionByName(lookups, allowMissingColumns=True)
    # Pages are parsed in this session, and the query copies the session config when it starts.
    with small_page_batches(spark), transport.for_batches(
        policy, recordings_per_bucket
    ) as batch_transport:
        arrivals.run(
            combined_stream,
            partial(write_batch, batch_transport),
            checkpoint_path,
            "update",
            feeds_itself=True,
        )
    if not arrivals.every:
        result_cache.release()
    failed_headers = _read_output_table(
        spark, out_dir, FAILED_HEADERS
    ).withColumnRenamed("reason", "outcome")
    return _read_output_table(spark, out_dir, FETCHED_COURSES).unionByName(
        failed_headers, allowMissingColumns=True
    )


def _process_batch(
    read: Callable[[DataFrame], DataFrame],
    out_dir: str,
    accepted: Table,
    rejected: Table,
    batch: DataFrame,
    batch_id: int,
) -> bool:
    """Transform a micro-batch with ``read`` and write the accepted and rejected rows.

    The batch is materialized first because ``read`` may scan it twice.
    """
    with materialized(batch) as materialized_batch:
        _write_accepted_and_rejected(
            read(materialized_batch), out_dir, accepted, rejected, batch_id
        )
    return True


def _write_accepted_and_rejected(
    rows: DataFrame, out_dir: str, accepted: Table, rejected: Table, batch_id: int
) -> None:
    with materialized(rows) as materialized_rows:
        rejected_rows = materialized_rows.filter(~outcomes.is_ok()).withColumnRenamed(
            "outcome", "reason"
        )
        _append_batch(
            out_dir, accepted, materialized_rows.filter(outcomes.is_ok()), batch_id
        )
        _append_batch(out_dir, rejected, rejected_rows, batch_id)


def _append_batch(out_dir: str, table: Table, rows: DataFrame, batch_id: int) -> bool:
    path = f"{out_dir}/{table.name}"
    return append_once(
        rows.sparkSession, path, f"batch-{batch_id}", lambda: table.conform(rows)
    )


def _read_output_table(spark: SparkSession, out_dir: str, table: Table) -> DataFrame:
    return read_loads(spark, f"{out_dir}/{table.name}", table.schema).drop("load")


def _checkpoint_path(out_dir: str, table: Table) -> str:
    return f"{out_dir}/checkpoints/{table.name}"
