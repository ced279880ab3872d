"""Merge a new crawl into current-state tables.

Each job bootstraps its table from the append-only history on its first run. Every run then commits
a new version, so a failed merge leaves the previous version readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.urls import faculty_of
from pagelake.operators.joins import salted_join
from pagelake.operators.latest import first_by
from pagelake.operators.merge import join_old_and_new, upsert
from pagelake.plans.catalog import Catalog
from pagelake.plans.schemas import COURSES, CURRICULA
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.plans.stored import (
    COURSE_FIELDS,
    get_current_courses,
    get_current_curricula,
    get_current_programs,
)
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import read_table
from pagelake.workspace import resolve_output_folder


def merged_courses(target: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert crawled courses by URL, using each URL's first row ordered by code and name."""
    source = first_by(crawled, ["course_url"], ["course_code", "course_name_mk"])
    return upsert(target, source, "course_url")


def overwrite_crawled_curricula(target: DataFrame, crawled: DataFrame) -> DataFrame:
    """Replace the rows of every program in ``crawled``, keeping the target's other programs."""
    programs = crawled.select("study_program_url").distinct()
    unchanged_rows = salted_join(
        target.select(crawled.columns), programs, "study_program_url", "left_anti"
    )
    new_rows = crawled.distinct().withColumn("origin", F.lit("fresh"))
    return new_rows.unionByName(unchanged_rows.withColumn("origin", F.lit("stored")))


def sync_program_register(target: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return one row per program with its previous values and ``state``. No row is deleted.

    A missing program is marked as withdrawn only if the crawl found other programs in its faculty,
    so a failed index page causes no withdrawals.
    """
    url = "study_program_url"
    name = "study_program_name"
    duration = "study_program_duration"
    faculty = faculty_of(url).alias("faculty")
    joined = join_old_and_new(target, first_by(crawled, [url], [name, duration]), url)
    crawled_faculties = crawled.select(
        faculty, F.lit(True).alias("faculty_crawled")
    ).distinct()
    old, new = F.col("old"), F.col("new")
    state = (
        F.when(old.isNull(), "new")
        .when(new.isNull() & F.col("faculty_crawled"), "withdrawn")
        .when(new.isNull(), "unseen")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    return salted_join(
        joined.select("*", faculty), crawled_faculties, "faculty", "left"
    ).select(
        F.coalesce(new, old)[name].alias(name),
        F.coalesce(new, old)[duration].alias(duration),
        url,
        old[name].alias("previous_name"),
        old[duration].alias("previous_duration"),
        state.alias("state"),
    )


def upsert_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Upsert a new crawl into a courses table with one row per URL."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_courses"
    )

    def bootstrap() -> DataFrame:
        stored = read_table(spark, data_dir, "stored_courses")
        return get_current_courses(stored, *COURSE_FIELDS).select(COURSES.column_names)

    crawled = Catalog.from_folder(spark, data_dir, site).courses()
    return table.replace(merged_courses(table.read_or_start(bootstrap), crawled))


def refresh_curricula(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Overwrite the full curriculum of every program that a new crawl parsed successfully."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_curricula"
    )

    def bootstrap() -> DataFrame:
        stored = read_table(spark, data_dir, "stored_curricula")
        return get_current_curricula(stored).select(CURRICULA.column_names).distinct()

    crawled = Catalog.from_folder(spark, data_dir, site, hops=2).curricula()
    return table.replace(
        overwrite_crawled_curricula(table.read_or_start(bootstrap), crawled)
    )


def sync_study_programs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Merge newly crawled programs into a register, marking new, changed and withdrawn ones."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/program_register"
    )

    def bootstrap() -> DataFrame:
        return get_current_programs(read_table(spark, data_dir, "stored_programs"))

    crawled = Catalog.from_folder(spark, data_dir, site, hops=1).study_programs()
    return table.replace(sync_program_register(table.read_or_start(bootstrap), crawled))
