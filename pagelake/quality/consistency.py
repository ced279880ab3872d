"""Consistency checks across separately committed tables and against their source pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.extraction.site_pages import extract_course_metadata
from pagelake.operators.joins import salted_join
from pagelake.plans.schemas import HEADER_COLUMNS
from pagelake.plans.scraped import extract_course_headers
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize


def find_orphan_urls(
    programs: DataFrame, curricula: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return URLs present in one table but missing from its related table in the same run."""
    return _find_unmatched_urls(
        "study_program_url",
        {
            "program_without_curriculum": programs,
            "curriculum_without_program": curricula,
        },
    ).unionByName(
        _find_unmatched_urls(
            "course_url", {"course_not_loaded": curricula, "course_not_listed": courses}
        )
    )


def find_code_conflicts(curricula: DataFrame, courses: DataFrame) -> DataFrame:
    """Return course URLs whose codes differ between courses and curricula within a run.

    ``unmatched_rows`` counts the curricula rows that an inner join on URL and code would drop,
    and ``programs`` counts the distinct programs affected.
    """
    course_key = ["run_id", "course_url"]
    code_key = [*course_key, "course_code"]

    def collect_codes(flag_column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(flag_column), F.col("course_code")))
        )

    conflicts = materialize(
        curricula.select(*code_key, F.lit(True).alias("listed"))
        .union(courses.select(*code_key, F.lit(False)))
        .groupBy(code_key)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(~F.col("listed")).alias("loaded"),
        )
        .groupBy(course_key)
        .agg(
            collect_codes("listed").alias("listed_codes"),
            collect_codes("loaded").alias("course_codes"),
        )
        .filter(
            "size(listed_codes) > 0 AND size(course_codes) > 0 AND listed_codes != course_codes"
        )
    )
    unmatched_codes = conflicts.select(
        *course_key,
        F.explode(F.array_except("listed_codes", "course_codes")).alias("course_code"),
    )
    unmatched_counts = (
        salted_join(
            curricula.select("row_id", "study_program_url", *code_key),
            unmatched_codes,
            code_key,
        )
        .groupBy(course_key)
        .agg(
            F.count("*").alias("unmatched_rows"),
            F.count_distinct("study_program_url").alias("programs"),
        )
    )
    return conflicts.join(unmatched_counts, course_key, "left").fillna(
        {"unmatched_rows": 0, "programs": 0}
    )


def find_mismatched_headers(
    scraped_rows: DataFrame, course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return headers whose code or name differs from the course page, ignoring missing cells."""
    page_metadata = extract_course_metadata(course_pages, site).select(
        F.col("url").alias("course_url"), "page_code", "page_name_mk"
    )
    listings = extract_course_headers(scraped_rows, site).select(HEADER_COLUMNS)
    return (
        salted_join(listings.distinct(), page_metadata, "course_url", count_in=listings)
        .select(
            *HEADER_COLUMNS,
            "page_code",
            "page_name_mk",
            (F.col("page_code") != F.col("course_code")).alias("code_differs"),
            (F.col("page_name_mk") != F.col("course_name_mk")).alias("name_differs"),
        )
        .fillna(False)
        .filter("code_differs OR name_differs")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows in the stored tables caused by separate commits or failed pages."""
    return find_orphan_urls(
        read_table(spark, data_dir, "stored_programs"),
        read_table(spark, data_dir, "stored_curricula"),
        read_table(spark, data_dir, "stored_courses"),
    )


def course_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses whose codes differ between the stored courses and curricula tables."""
    curricula = read_table(spark, data_dir, "stored_curricula")
    return find_code_conflicts(curricula, read_table(spark, data_dir, "stored_courses"))


def header_page_mismatches(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Find course links whose listed code or name does not match the linked page."""
    scraped_rows = read_table(spark, data_dir, "scraped_rows")
    return find_mismatched_headers(
        scraped_rows, read_table(spark, data_dir, "course_pages"), site
    )


def _find_unmatched_urls(
    url_column: str, tables_by_problem: dict[str, DataFrame]
) -> DataFrame:
    """Return (run, URL) pairs found in only one of two tables, labeled with that table's dict key."""
    (left_problem, left), (right_problem, right) = tables_by_problem.items()
    url = F.col(url_column).alias("url")
    return (
        left.select("run_id", url, F.lit(True).alias("is_first"))
        .union(right.select("run_id", url, F.lit(False)))
        .groupBy("run_id", "url")
        .agg(F.count("*").alias("row_count"), F.count_if("is_first").alias("in_first"))
        .filter("in_first IN (0, row_count)")
        .select(
            "run_id",
            F.when(F.col("in_first") > 0, left_problem)
            .otherwise(right_problem)
            .alias("problem"),
            "url",
            "row_count",
        )
    )
