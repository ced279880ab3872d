"""Publish a catalog that is consistent across tables, although a run commits each separately.

A *load* is the data one run stored for one faculty's programs. Each faculty is published from its
latest complete load, so an incomplete later load leaves it unchanged instead of dropping rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.urls import faculty_of
from pagelake.operators.joins import PAIRED_ROWS_PER_SALT, salted_join
from pagelake.plans.schemas import COURSES, CURRICULA, STUDY_PROGRAMS
from pagelake.plans.stored import StoredCatalog
from pagelake.sinks.releases import Release, ReleaseLog
from pagelake.sinks.tables import Table, TableColumn
from pagelake.sinks.warehouse import NEW_NAMESPACE, Target, Warehouse
from pagelake.workspace import materialized

MIN_COURSE_PERCENT = 75

_FACULTY_COLUMN = TableColumn(
    "faculty", comment="The folder of the program pages on the site"
)
_RUN_ID_COLUMN = TableColumn("run_id", "bigint", "The run that loaded the row")
_LOAD_KEY = ["faculty", "run_id"]

PUBLISHED_LOADS = Table(
    "published_loads",
    (
        _FACULTY_COLUMN,
        TableColumn(
            "latest_run_id",
            "bigint",
            "The last run that stored anything for the faculty",
        ),
        TableColumn(
            "published_run_id", "bigint", "Its last complete one", required=False
        ),
    ),
)
PUBLISHED_PROGRAMS = STUDY_PROGRAMS.named("published_programs").with_columns(
    _FACULTY_COLUMN, _RUN_ID_COLUMN
)
PUBLISHED_CURRICULA = CURRICULA.named("published_curricula").with_columns(
    _FACULTY_COLUMN, _RUN_ID_COLUMN
)
PUBLISHED_COURSES = COURSES.named("published_courses").with_columns(
    _FACULTY_COLUMN, _RUN_ID_COLUMN
)
QUARANTINED_CURRICULA = PUBLISHED_CURRICULA.named("quarantined_curricula")

_COUNTED = {
    "program_rows": PUBLISHED_PROGRAMS,
    "curriculum_rows": PUBLISHED_CURRICULA,
    "course_rows": PUBLISHED_COURSES,
    "quarantined_rows": QUARANTINED_CURRICULA,
}


def get_catalog_releases(warehouse: Warehouse) -> ReleaseLog:
    """Return the release log of the consistent catalogs published in a namespace."""
    return ReleaseLog(warehouse, "published", [PUBLISHED_LOADS, *_COUNTED.values()])


def publish_consistent(
    catalog: StoredCatalog,
    warehouse: Warehouse,
    min_course_percent: int = MIN_COURSE_PERCENT,
) -> Release:
    """Publish each faculty's latest complete load atomically across all tables.

    A load is complete if programs and curricula cover the same programs and its run stored at least
    ``min_course_percent`` of its distinct course URLs. Curriculum rows with no matching course are
    quarantined. Rows are deduplicated, and a shared course is written once per faculty.
    """
    if not 0 <= min_course_percent <= 100:
        raise ValueError("min_course_percent must be from 0 to 100")
    programs, curricula = (
        df.drop("row_id").withColumn("faculty", faculty_of("study_program_url"))
        for df in (catalog.programs, catalog.curricula)
    )
    with (
        get_catalog_releases(warehouse).publishing() as (_, release),
        materialized(_get_listed_courses(curricula, catalog.courses)) as listings,
    ):
        latest_loads = _select_latest_complete_loads(
            programs, curricula, listings, min_course_percent
        )
        loads = release.write(PUBLISHED_LOADS, latest_loads)
        selected_loads = loads.select(
            "faculty", F.col("published_run_id").alias("run_id")
        )
        release.write(
            PUBLISHED_PROGRAMS,
            salted_join(programs, selected_loads, _LOAD_KEY).distinct(),
        )

        selected_listings = salted_join(listings, selected_loads, _LOAD_KEY)
        rows = salted_join(
            curricula.distinct(),
            selected_listings,
            [*_LOAD_KEY, "course_url"],
            count_in=curricula,
        )
        with materialized(rows) as rows:
            release.write(PUBLISHED_CURRICULA, rows.filter("has_course"))
            release.write(QUARANTINED_CURRICULA, rows.filter("NOT has_course"))

        # A course shared by all faculties is a skewed key on both sides of the join.
        courses = salted_join(
            catalog.courses.drop("row_id").distinct(),
            selected_listings,
            ["run_id", "course_url"],
            count_in=catalog.courses,
            rows_per_salt=PAIRED_ROWS_PER_SALT,
        )
        release.write(PUBLISHED_COURSES, courses)
    return release


def summarize_release(release: Release) -> DataFrame:
    """Return each faculty's latest and published run IDs and its row count in each table."""
    tagged_dfs = (
        release.read(table).select("faculty", F.lit(name).alias("counted"))
        for name, table in _COUNTED.items()
    )
    rows = reduce(DataFrame.union, tagged_dfs)
    counts = rows.groupBy("faculty").pivot("counted", [*_COUNTED]).count()
    return (
        release.read(PUBLISHED_LOADS)
        .join(counts, "faculty", "left")
        .fillna(0, [*_COUNTED])
    )


def publish_consistent_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    target: Target = NEW_NAMESPACE,
    min_course_percent: int = MIN_COURSE_PERCENT,
) -> DataFrame:
    """Publish consistent programs, curricula and courses from each faculty's last complete load."""
    catalog = StoredCatalog.from_folder(spark, data_dir)
    return summarize_release(
        publish_consistent(catalog, target.open(spark), min_course_percent)
    )


def _get_listed_courses(curricula: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each load's distinct course URLs, flagging those its run stored as ``has_course``."""
    join_key = ["run_id", "course_url"]
    loaded_courses = courses.groupBy(join_key).agg(F.lit(True).alias("has_course"))
    listings = curricula.select("faculty", *join_key).distinct()
    return salted_join(
        listings, loaded_courses, join_key, "left", count_in=curricula
    ).fillna(False)


def _select_latest_complete_loads(
    programs: DataFrame,
    curricula: DataFrame,
    listings: DataFrame,
    min_course_percent: int,
) -> DataFrame:
    program_key = [*_LOAD_KEY, "study_program_url"]
    program_refs = programs.select(
        *program_key, F.lit(True).alias("in_programs")
    ).union(curricula.select(*program_key, F.lit(False)))
    in_both = F.min("in_programs") != F.max("in_programs")
    program_checks = program_refs.groupBy(program_key).agg(in_both.alias("in_both"))
    has_enough_courses = 100 * F.count_if("has_course") >= min_course_percent * F.count(
        "has_course"
    )
    return (
        program_checks.unionByName(listings, allowMissingColumns=True)
        .groupBy(_LOAD_KEY)
        .agg((F.every("in_both") & has_enough_courses).alias("is_complete"))
        .groupBy("faculty")
        .agg(
            F.max("run_id").alias("latest_run_id"),
            F.max(F.when(F.col("is_complete"), F.col("run_id"))).alias(
                "published_run_id"
            ),
        )
    )
