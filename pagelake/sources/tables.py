"""Input table schemas and readers.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

# Fetch history tables for the three crawl stages, in order.
PAGE_TABLES = ("index_pages", "program_pages", "course_pages")

_FETCH_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, status int, html string"
)
_STORED_PROGRAM_SCHEMA = (
    "row_id bigint, run_id bigint, "
    "study_program_name string, study_program_duration int, study_program_url string"
)

SCHEMAS = {
    # One row per crawl, with its retry settings.
    "crawl_runs": (
        "run_id bigint, started_at timestamp, timeout_seconds double, max_attempts int, "
        "retry_delay_seconds double"
    ),
    # Seed URLs: the index pages a crawl starts from.
    "start_urls": "start_id bigint, url string",
    # One row per stored fetch. Redelivered rows are exact duplicates.
    **dict.fromkeys(PAGE_TABLES, _FETCH_SCHEMA),
    # One row per HTTP attempt, plus any redelivered duplicates.
    "fetch_log": (
        "attempt_id bigint, request_id bigint, run_id bigint, url string, attempt_no int, "
        "started_at timestamp, elapsed_ms int, status int, error_kind string, body_bytes bigint"
    ),
    # Queue between the second and third crawl stages: raw text of table rows on program pages.
    "scraped_rows": (
        "item_id bigint, queued_at timestamp, study_program_url string, program_text string, "
        "duration_text string, is_elective boolean, heading_text string, code_text string, "
        "name_text string, href string, semester_text string"
    ),
    # Catalogue tables appended by previous runs.
    "stored_programs": _STORED_PROGRAM_SCHEMA,
    "stored_curricula": (
        f"{_STORED_PROGRAM_SCHEMA}, course_code string, course_name_mk string, course_url string, "
        "course_semester int, course_type string"
    ),
    "stored_courses": (
        "row_id bigint, run_id bigint, course_code string, course_name_mk string, "
        "course_name_en string, course_url string, course_professors string, "
        "course_prerequisites string, course_competence string, course_content string"
    ),
    # Generic web pages from any site.
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any ``load`` partition column."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .drop("load")
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive in an input table's directory, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern lets the path be a single file, or a directory that does not exist yet.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
