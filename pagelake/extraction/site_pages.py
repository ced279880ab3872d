"""Extraction jobs for the catalogue site's stored fetches, regardless of crawl reachability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import season_of
from pagelake.functions.text import any_null
from pagelake.operators.extract import explode_sections, with_sections
from pagelake.operators.fields import Attribute, FirstMatch, Text
from pagelake.operators.pages import (
    extract_current_fields,
    repartition_for_parsing,
    status_is_ok,
)
from pagelake.operators.sql_functions import register_sql_functions
from pagelake.plans.courses import read_details
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sources.tables import read_table

INDEX_ENTRIES_SQL = """
WITH parsed AS (
    SELECT
        url, fetched_at, fetch_id,
        html_records(
            if(status = 200, html, NULL),
            :entry,
            map('name', :name, 'duration', :duration, 'href', :href)
        ) AS records
    FROM {index_pages}
),
current_pages AS (
    SELECT url, max_by(records, struct(fetched_at, fetch_id)) AS records
    FROM parsed
    GROUP BY url
),
entries AS (
    SELECT url, position, entry
    FROM current_pages
    LATERAL VIEW posexplode(records) AS position, entry
)
SELECT
    url AS index_url,
    position + 1 AS entry_no,
    entry['name'] AS name_text,
    entry['duration'] AS duration_text,
    :base_url || entry['href'] AS program_url,
    endswith(program_url, :suffix) AS ends_in_mk
FROM entries
"""


def extract_fetch_details(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the outcome and course details of every fetch, including redelivered duplicates.

    Pages are parsed in the scan stage. Callers deduplicate after parsing to avoid shuffling the
    raw HTML.
    """
    return read_details(repartition_for_parsing(course_pages), site)


def extract_program_table_rows(
    program_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract raw table rows, including headers, from every successful program page fetch."""
    fetches = repartition_for_parsing(
        program_pages.filter(status_is_ok()).select("fetch_id", "html")
    )
    layout = site.sections()
    rows = explode_sections(with_sections(fetches, layout).distinct())
    return rows.filter(F.col("row_no") > 0).select(
        "fetch_id",
        F.col("section_kind").alias("course_type"),
        "section_no",
        "row_no",
        "heading",
        *layout.fields,
        (~any_null("code_text", "name_text")).alias("is_course_row"),
    )


def extract_course_metadata(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the name, code, link, academic year and season from each current course page."""
    table_fields = {
        "page_name_mk": Text(site.name_mk),
        "page_code": Text(site.code),
        "academic_year": Text(site.academic_year),
        "season_text": Text(site.season),
    }
    fields = {
        "table": FirstMatch(site.course_table, table_fields),
        "page_link": Attribute("href", site.page_link),
    }
    return (
        extract_current_fields(course_pages, fields)
        .filter(F.isnotnull("table"))
        .select(
            "url",
            "table.page_name_mk",
            "table.page_code",
            "page_link",
            "table.academic_year",
            "table.season_text",
            season_of(F.col("table.season_text")).alias("season"),
        )
    )


def course_details(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Re-extract course details from every stored fetch, without requiring a header."""
    fetches = read_table(spark, data_dir, "course_pages").drop("fetched_at")
    return extract_fetch_details(fetches, site).distinct()


def course_extra_fields(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the course fields that the catalogue does not load, such as year and season."""
    return extract_course_metadata(read_table(spark, data_dir, "course_pages"), site)


def extract_section_rows(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Unnest program pages into sections and rows, each with its section's type and heading."""
    return extract_program_table_rows(
        read_table(spark, data_dir, "program_pages"), site
    )


def extract_from_sql(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """List the entries of all current index pages, in every language, with one SQL statement."""
    register_sql_functions(spark)
    query_params = {
        "entry": site.entry,
        "name": site.entry_name,
        "duration": site.entry_duration,
        "href": f"{site.entry_link}@href",
        "base_url": site.base_url,
        "suffix": site.language_suffix,
    }
    index_pages = read_table(spark, data_dir, "index_pages")
    return spark.sql(INDEX_ENTRIES_SQL, query_params, index_pages=index_pages)
