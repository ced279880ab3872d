"""Hop 2: extract the courses listed by each study program."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.courses import MANDATORY
from pagelake.functions.text import any_null, to_integer
from pagelake.functions.urls import prepend_base_url
from pagelake.operators.extract import explode_sections, with_sections
from pagelake.operators.joins import salted_join
from pagelake.operators.pages import (
    classify_fetch_failure,
    lookup_current_pages,
    prepare_for_parsing,
)
from pagelake.operators.repair import repair_code_prefix
from pagelake.plans.schemas import HEADER_COLUMNS
from pagelake.plans.site import Site


def read_curricula(
    programs: DataFrame, program_pages: DataFrame, site: Site
) -> DataFrame:
    """Join each program to the course rows on its current page, with an outcome per row.

    Each page is parsed once, even if multiple program rows reference it.
    """
    parsed_pages = with_sections(prepare_for_parsing(program_pages), site.sections())
    current_pages = lookup_current_pages(programs, "study_program_url", parsed_pages)
    return parse_course_rows(
        salted_join(programs, current_pages, "study_program_url"), site
    )


def parse_course_rows(pages: DataFrame, site: Site) -> DataFrame:
    """Explode program pages into typed course rows with an outcome.

    Drops ``status`` and ``sections``. A page that failed or has no sections produces one row.
    Table header and placeholder rows are filtered out.
    """
    passthrough_columns = [
        name for name in pages.columns if name not in ("status", "sections")
    ]
    section_rows = explode_sections(pages).withColumnsRenamed(
        {"section_kind": "course_type", "heading": "heading_text"}
    )
    outcome = (
        classify_fetch_failure()
        .when(F.col("course_type").isNull(), outcomes.NO_MATCH)
        .when(any_null("code_text", "name_text"), outcomes.NOT_A_COURSE)
        .when(any_null("href", semester_text()), outcomes.MISSING_FIELD)
        .when(F.col("course_semester").isNull(), outcomes.BAD_INTEGER)
        .otherwise(outcomes.OK)
    )
    return (
        with_header(section_rows, site)
        .withColumn("course_semester", to_integer(semester_text()))
        .withColumn("outcome", outcome)
        .select(
            *passthrough_columns,
            *HEADER_COLUMNS,
            "course_semester",
            "course_type",
            "outcome"
        )
        .filter(F.col("outcome") != outcomes.NOT_A_COURSE)
    )


def semester_text() -> Column:
    """Return the semester cell, even if empty. If null, mandatory rows use the section heading."""
    heading = F.when(F.col("course_type") == MANDATORY, F.col("heading_text"))
    return F.coalesce("semester_text", heading)


def with_header(df: DataFrame, site: Site) -> DataFrame:
    """Add repaired course header columns derived from ``code_text``, ``name_text`` and ``href``."""
    raw_headers = df.withColumns(
        {
            "course_code": F.col("code_text"),
            "course_name_mk": F.col("name_text"),
            "course_url": prepend_base_url(site.base_url, "href"),
        }
    )
    return repair_code_prefix(
        raw_headers, "course_code", "course_name_mk", site.code_pattern
    )
