"""Data quality rules for catalog columns. These are not enforced at load time."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import ELECTIVE, MANDATORY, starts_with_code
from pagelake.functions.text import digest
from pagelake.functions.urls import faculty_of
from pagelake.sources.tables import read_table

DURATION_YEARS_RANGE = (2, 4)
SEMESTER_RANGE = (1, 8)
SEMESTERS_PER_YEAR = 2


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Check row-level rules in one scan; return ``rule``, ``rows_checked`` and ``violations``."""
    violation_counts = (
        F.count_if(~condition.eqNullSafe(True)).alias(rule)
        for rule, condition in rules.items()
    )
    return (
        df.agg(F.count("*").alias("rows_checked"), *violation_counts)
        .unpivot("rows_checked", list(rules), "rule", "violations")
        .select("rule", "rows_checked", "violations")
    )


def check_unique(
    df: DataFrame, rule: str, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Check key uniqueness, counting every row with a duplicate key as a violation.

    Returns the same columns as ``check_rows``.
    """
    rows_per_key = F.col("count")
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            F.lit(rule).alias("rule"),
            F.sum(rows_per_key).alias("rows_checked"),
            F.sum(F.when(rows_per_key > 1, rows_per_key)).alias("violations"),
        )
        .fillna(0)
    )


def count_rule_violations(
    programs: DataFrame, curricula: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the violation count for each stored table and rule."""
    duration = F.col("study_program_duration")
    semester = F.col("course_semester")
    code_rule = {"code_pattern": starts_with_code("course_code")}
    curriculum_rules = {
        "duration_range": duration.between(*DURATION_YEARS_RANGE),
        "semester_range": semester.between(*SEMESTER_RANGE),
        "semester_fits_duration": semester
        <= duration.cast("bigint") * SEMESTERS_PER_YEAR,
        "type_allowed": F.col("course_type").isin(MANDATORY, ELECTIVE),
        **code_rule,
    }
    faculty_code_key = ["run_id", "course_code", faculty_of("course_url")]
    checks = (
        (
            "stored_programs",
            check_unique(programs, "url_unique", ["run_id", "study_program_url"]),
        ),
        ("stored_curricula", check_rows(curricula, curriculum_rules)),
        ("stored_courses", check_rows(courses, code_rule)),
        (
            "stored_courses",
            check_unique(courses, "url_unique", ["run_id", "course_url"]),
        ),
        ("stored_courses", check_unique(courses, "code_unique", faculty_code_key)),
    )
    reports = (
        report.select(F.lit(table).alias("table_name"), "*") for table, report in checks
    )
    return reduce(DataFrame.unionByName, reports)


def find_duplicate_keys(programs: DataFrame, courses: DataFrame) -> DataFrame:
    """Return duplicate keys per run and faculty. ``variants`` is 1 for exact duplicates."""
    return _find_table_duplicates(
        programs, "study_program_url", ["study_program_url"]
    ).unionByName(
        _find_table_duplicates(courses, "course_url", ["course_url", "course_code"])
    )


def check_catalog_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate range, code format, course type or uniqueness rules."""
    return count_rule_violations(
        read_table(spark, data_dir, "stored_programs"),
        read_table(spark, data_dir, "stored_curricula"),
        read_table(spark, data_dir, "stored_courses"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate URLs and codes per run, distinguishing exact duplicates from conflicts."""
    programs = read_table(spark, data_dir, "stored_programs")
    return find_duplicate_keys(programs, read_table(spark, data_dir, "stored_courses"))


def _find_table_duplicates(
    df: DataFrame, url_column: str, key_columns: list[str]
) -> DataFrame:
    content_hash = digest(*(name for name in df.columns if name != "row_id"))
    return (
        df.select(
            "row_id",
            "run_id",
            faculty_of(url_column).alias("faculty"),
            content_hash.alias("content"),
            *key_columns,
        )
        .unpivot(
            ["row_id", "run_id", "faculty", "content"],
            key_columns,
            "key_name",
            "key_value",
        )
        .groupBy("key_name", "run_id", "faculty", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("content").alias("variants"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )
