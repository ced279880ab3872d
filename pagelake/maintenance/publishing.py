"""Publish the current catalog in denormalized formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.joins import salted_join
from pagelake.plans.schemas import DETAIL_COLUMNS
from pagelake.plans.stored import get_current_courses, get_current_curricula
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import read_table
from pagelake.workspace import resolve_output_folder

# Course fields in a program document. Their order also defines how the courses are sorted.
_LISTING_COLUMNS = [
    "course_semester",
    "course_type",
    "course_url",
    "course_code",
    "course_name_mk",
]

DOCUMENT_SCHEMA = (
    "study_program_url string, study_program_name string, study_program_duration int, "
    "courses array<struct<course_semester int, course_type string, course_url string, "
    "course_code string, course_name_mk string, course_name_en string>>"
)


def build_wide_catalog(
    stored_curricula: DataFrame, stored_courses: DataFrame
) -> DataFrame:
    """Left join each current curriculum row to the latest details for its course URL."""
    listings = get_current_curricula(stored_curricula).drop("run_id")
    details = get_current_courses(
        stored_courses, "run_id", "course_code", *DETAIL_COLUMNS
    ).withColumnsRenamed({"run_id": "details_run_id", "course_code": "details_code"})
    return salted_join(
        listings, details, "course_url", "left", count_in=stored_curricula
    ).select(*listings.columns, "details_run_id", "details_code", *DETAIL_COLUMNS)


def build_program_documents(
    stored_curricula: DataFrame, stored_courses: DataFrame
) -> DataFrame:
    """Build one row per program, with its distinct current courses as a sorted array.

    Partial aggregation deduplicates a program's rows before the shuffle, so no task has to hold
    more than the document itself.
    """
    program = F.struct("row_id", "study_program_name", "study_program_duration")
    courses = F.sort_array(F.collect_set(F.struct(*_LISTING_COLUMNS, "course_name_en")))
    listings = get_current_curricula(stored_curricula)
    english_names = get_current_courses(stored_courses, "course_name_en")
    return (
        salted_join(
            listings, english_names, "course_url", "left", count_in=stored_curricula
        )
        .groupBy("study_program_url")
        .agg(F.max(program).alias("program"), courses.alias("courses"))
        .select("study_program_url", "program.*", "courses")
        .drop("row_id")
    )


def publish_wide_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish one wide table of current curricula with their course details."""
    wide_catalog = build_wide_catalog(
        read_table(spark, data_dir, "stored_curricula"),
        read_table(spark, data_dir, "stored_courses"),
    )
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/wide_catalog"
    ).replace(wide_catalog)


def export_program_documents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON Lines document per study program to a new folder and read them back."""
    documents = build_program_documents(
        read_table(spark, data_dir, "stored_curricula"),
        read_table(spark, data_dir, "stored_courses"),
    )
    path = f"{resolve_output_folder(spark, out_dir)}/program_documents"
    documents.write.json(path, encoding="UTF-8", ignoreNullFields=False)
    return spark.read.json(path, DOCUMENT_SCHEMA, mode="FAILFAST")
