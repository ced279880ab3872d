"""Derive the current catalog state from its append-only tables."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.operators.latest import last_by, filter_latest_version
from pagelake.plans.schemas import COURSES
from pagelake.sources.tables import read_table

APPEND_ORDER = ("run_id", "row_id")
COURSE_FIELDS = [name for name in COURSES.column_names if name != "course_url"]


class StoredCatalog(NamedTuple):
    """The three catalog tables, including the rows from every run."""

    programs: DataFrame
    curricula: DataFrame
    courses: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the stored tables from ``data_dir``."""
        return cls(
            *(read_table(spark, data_dir, f"stored_{name}") for name in cls._fields)
        )

    def before(self, run_id: int) -> Self:
        """Return a snapshot of the tables before the given run."""
        return self._make(df.filter(F.col("run_id") < run_id) for df in self)


def get_run_start_times(crawl_runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``started_at`` for a broadcast join with stored rows.

    There is one row per crawl regardless of site size, so it is safe to broadcast. Shuffling by
    run would cause skew by sending all of a run's rows to a single task.
    """
    return F.broadcast(crawl_runs.select("run_id", "started_at"))


def get_current_programs(stored_programs: DataFrame) -> DataFrame:
    """Return the most recently appended row for each program."""
    return last_by(stored_programs, ["study_program_url"], APPEND_ORDER).drop(
        *APPEND_ORDER
    )


def get_current_curricula(stored_curricula: DataFrame) -> DataFrame:
    """Return each program's rows from the latest run that contains it, including duplicates."""
    return filter_latest_version(stored_curricula, "study_program_url", "run_id")


def get_current_listings(stored_curricula: DataFrame) -> DataFrame:
    """Return the distinct (``study_program_url``, ``course_url``) pairs in current curricula."""
    return (
        get_current_curricula(stored_curricula)
        .select("study_program_url", "course_url")
        .distinct()
    )


def get_earliest_semesters(stored_curricula: DataFrame) -> DataFrame:
    """Return the earliest ``course_semester`` per program and course in current curricula."""
    return (
        get_current_curricula(stored_curricula)
        .groupBy("study_program_url", "course_url")
        .agg(F.min("course_semester").alias("course_semester"))
    )


def get_current_courses(stored_courses: DataFrame, *columns: str) -> DataFrame:
    """Return ``course_url`` and ``columns`` from each course's most recently appended row.

    Unused columns are pruned first to avoid reading and shuffling long descriptions.
    """
    required_columns = dict.fromkeys(("course_url", *columns, *APPEND_ORDER))
    latest_courses = last_by(
        stored_courses.select(*required_columns), ["course_url"], APPEND_ORDER
    )
    return latest_courses.select("course_url", *columns)
