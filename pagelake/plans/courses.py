"""Hop 3: enrich course headers with details from their course pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.courses import extract_leading_code, remove_leading_code
from pagelake.functions.text import any_null
from pagelake.operators.extract import with_fields
from pagelake.operators.fields import FirstMatch
from pagelake.operators.joins import salted_join
from pagelake.operators.pages import (
    FETCH_ORDER,
    get_latest_fetches,
    classify_fetch_failure,
    prepare_for_parsing,
    nullify_error_bodies,
)
from pagelake.plans.schemas import COURSES, DETAIL_COLUMNS
from pagelake.plans.site import Site

_REQUIRED_DETAILS = [
    column.name
    for column in COURSES.columns
    if column.required and column.name in DETAIL_COLUMNS
]


def read_courses(listings: DataFrame, course_pages: DataFrame, site: Site) -> DataFrame:
    """Enrich each distinct header in ``listings`` with its latest page's details and outcome."""
    # The hint keeps Spark from broadcasting details, whose size it estimates from compressed files.
    return completed(listings, get_current_details(course_pages, site).hint("merge"))


def get_current_details(course_pages: DataFrame, site: Site) -> DataFrame:
    """Return the outcome and details of the latest fetch for each ``course_url``."""
    details = get_latest_fetches(read_details(prepare_for_parsing(course_pages), site))
    return details.drop(*FETCH_ORDER).withColumnRenamed("url", "course_url")


def completed(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the distinct headers in ``listings`` to :func:`get_current_details` output by URL.

    A code extracted from the English name overrides the header's code. The join is salted because
    a course listed by every program appears under many names, which skews the join key.
    """
    courses = salted_join(
        listings.distinct(), details, "course_url", "left", count_in=listings
    )
    return courses.withColumns(
        {
            "course_code": F.coalesce("detail_code", "course_code"),
            "outcome": F.coalesce("outcome", F.lit(outcomes.MISSING_PAGE)),
        }
    )


def read_details(pages: DataFrame, site: Site) -> DataFrame:
    """Parse course pages, replacing ``status`` and ``html`` with an outcome and detail columns.

    Details are null unless the outcome is ``OK``. A course code at the start of the English name
    is moved to ``detail_code``.
    """
    passthrough_columns = [
        name for name in pages.columns if name not in ("status", "html")
    ]
    parsed_pages = with_fields(
        nullify_error_bodies(pages),
        {"table": FirstMatch(site.course_table, site.detail_fields())},
    )
    name_en = F.col("table.course_name_en")
    details = {
        "detail_code": extract_leading_code(name_en, site.code_pattern),
        **{name: F.col("table")[name] for name in DETAIL_COLUMNS},
        "course_name_en": remove_leading_code(name_en, site.code_pattern),
    }
    return parsed_pages.withColumn("outcome", classify_details()).select(
        *passthrough_columns,
        "outcome",
        *(
            F.when(outcomes.is_ok(), value).alias(name)
            for name, value in details.items()
        ),
    )


def read_fetch_details(fetches: DataFrame, site: Site) -> DataFrame:
    """Apply :func:`read_details`, keeping ``status`` and renaming ``url`` to ``course_url``."""
    details = read_details(fetches.withColumn("answered", F.col("status")), site)
    return details.withColumnsRenamed({"url": "course_url", "answered": "status"})


def classify_details() -> Column:
    """Derive a course page's outcome from its ``status`` and the extracted ``table`` struct."""
    table = F.col("table")
    return (
        classify_fetch_failure()
        .when(table.isNull(), outcomes.NO_MATCH)
        .when(
            any_null(*(table[name] for name in _REQUIRED_DETAILS)),
            outcomes.MISSING_FIELD,
        )
        .otherwise(outcomes.OK)
    )
