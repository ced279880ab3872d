"""Derive version history, diffs and point-in-time snapshots from appended loads and refetches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake import outcomes
from pagelake.functions.text import digest
from pagelake.operators.joins import salted_join
from pagelake.operators.ordering import with_previous_row
from pagelake.operators.pages import FETCH_ORDER, repartition_for_parsing, status_is_ok
from pagelake.plans.courses import read_details
from pagelake.plans.schemas import CURRICULA, DETAIL_COLUMNS
from pagelake.plans.site import DEFAULT_SITE, Site
from pagelake.plans.stored import (
    COURSE_FIELDS,
    get_current_curricula,
    get_run_start_times,
)
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import read_table
from pagelake.workspace import resolve_output_folder

DEFAULT_AS_OF = datetime(2025, 4, 15, tzinfo=UTC)


def build_course_versions(
    stored_courses: DataFrame, crawl_runs: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per course and version.

    A version is valid from the run that first observed it until the next version starts. Reverting
    to older values starts a new version. Absence from a run does not close the current version.
    """
    # Keep one observation per course and run, so window size is bounded by the number of runs.
    observations = (
        stored_courses.groupBy("course_url", "run_id")
        .agg(F.max_by(F.struct(*COURSE_FIELDS), "row_id").alias("fields"))
        .join(get_run_start_times(crawl_runs), "run_id")
    )
    course_window = Window.partitionBy("course_url")
    run_window = course_window.orderBy("run_id")
    version_starts = observations.withColumns(
        {
            "opens": ~F.col("fields").eqNullSafe(F.lag("fields").over(run_window)),
            "number": F.row_number().over(run_window),
            "observations": F.count("*").over(course_window),
        }
    ).filter("opens")
    next_number = F.coalesce(
        F.lead("number").over(run_window), F.col("observations") + 1
    )
    return version_starts.select(
        "course_url",
        F.row_number().over(run_window).alias("version_no"),
        "fields.*",
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(run_window).alias("valid_to"),
        (next_number - F.col("number")).alias("runs_seen"),
    )


def diff_consecutive_loads(stored_curricula: DataFrame) -> DataFrame:
    """Return courses whose placements differ between two consecutive loads of a program."""
    load_key = ["study_program_url", "run_id"]
    run_window = Window.partitionBy("study_program_url").orderBy("run_id")
    adjacent_runs = (
        stored_curricula.select(load_key)
        .distinct()
        .withColumn("earlier", F.lag("run_id").over(run_window))
        .withColumn("later", F.lead("run_id").over(run_window))
    )
    placement = F.concat_ws(":", "course_semester", "course_type").alias("placement")
    placements = stored_curricula.select("row_id", *load_key, "course_url", placement)

    # Emit each row twice: as the "after" side of one diff and the "before" side of the next.
    sides = F.stack(
        F.lit(2), "earlier", "run_id", F.lit(True), "run_id", "later", F.lit(False)
    )
    comparison_rows = (
        salted_join(placements, adjacent_runs, load_key)
        .select(
            "study_program_url",
            "course_url",
            "placement",
            sides.alias("previous_run_id", "run_id", "is_after"),
        )
        .dropna(subset=["previous_run_id", "run_id"])
    )
    is_after = F.col("is_after")
    before, after = (
        F.sort_array(F.collect_set(F.when(side, F.col("placement"))))
        for side in (~is_after, is_after)
    )
    change_kind = (
        F.when(F.size(before) == 0, "added")
        .when(F.size(after) == 0, "removed")
        .otherwise("moved")
    )
    return (
        comparison_rows.groupBy(*load_key, "course_url", "previous_run_id")
        .agg(
            change_kind.alias("change_kind"),
            before.alias("placements_before"),
            after.alias("placements_after"),
        )
        .filter(F.col("placements_before") != F.col("placements_after"))
    )


def get_curricula_as_of(
    stored_curricula: DataFrame, crawl_runs: DataFrame, moment: datetime
) -> DataFrame:
    """Return each program's distinct rows from its latest run started at or before ``moment``.

    A naive datetime is treated as UTC.
    """
    moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    runs = get_run_start_times(crawl_runs).filter(F.col("started_at") <= F.lit(moment))
    return (
        get_current_curricula(stored_curricula.join(runs, "run_id", "left_semi"))
        .groupBy(CURRICULA.column_names)
        .agg(F.max("run_id").alias("run_id"))
        .select("run_id", *CURRICULA.column_names)
    )


def detect_page_changes(
    course_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare each parseable refetch of a course page with the previous parseable fetch.

    The HTML and fields are hashed in the tasks that parse them, so only the digests are sorted.
    """
    fields = sorted(["detail_code", *DETAIL_COLUMNS])
    pages = repartition_for_parsing(course_pages.filter(status_is_ok())).withColumn(
        "markup", digest("html")
    )
    fetches = (
        read_details(pages, site)
        .filter(outcomes.is_ok())
        .select(
            "url",
            *FETCH_ORDER,
            "markup",
            *(digest(name).alias(name) for name in fields),
        )
        .distinct()
    )
    previous = F.col("previous")
    names_if_changed = (F.when(F.col(name) != previous[name], name) for name in fields)
    changed_fields = F.array_compact(F.array(*names_if_changed))
    change_kind = (
        F.when(F.size(changed_fields) > 0, "fields")
        .when(F.col("markup") == previous["markup"], "identical")
        .otherwise("markup_only")
    )
    refetches = with_previous_row(fetches, ["url"], FETCH_ORDER).filter(
        previous.isNotNull()
    )
    return refetches.select(
        "fetch_id",
        "url",
        "fetched_at",
        previous["fetch_id"].alias("previous_fetch_id"),
        change_kind.alias("change_kind"),
        changed_fields.alias("changed_fields"),
    )


def course_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 version history from the appended course loads."""
    versions = build_course_versions(
        read_table(spark, data_dir, "stored_courses"),
        read_table(spark, data_dir, "crawl_runs"),
    )
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/course_history"
    )
    return table.replace(versions)


def curriculum_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses that each program added, removed or moved between consecutive loads."""
    return diff_consecutive_loads(read_table(spark, data_dir, "stored_curricula"))


def curricula_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every program's curriculum as of a given point in time."""
    curricula = read_table(spark, data_dir, "stored_curricula")
    return get_curricula_as_of(
        curricula, read_table(spark, data_dir, "crawl_runs"), moment
    )


def changed_course_pages(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Report which refetches changed a course's details and which changed only the markup."""
    return detect_page_changes(read_table(spark, data_dir, "course_pages"), site)
