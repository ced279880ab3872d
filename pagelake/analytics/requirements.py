"""Parse free-text prerequisites into structured rules.

A course's rule is a list of requirements that must all be met (AND), and each requirement is a list
of alternative options (OR). For example, "A or B, 30 credits" has two requirements, the first with
two options. Text is split with native regex functions, and a join resolves course references.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import COURSE_CODE
from pagelake.functions.text import normalize_whitespace
from pagelake.functions.urls import faculty_of
from pagelake.operators.joins import salted_join
from pagelake.plans.stored import (
    APPEND_ORDER,
    get_current_courses,
    get_earliest_semesters,
)
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize

# The site's words for "and", "or", "credits" and "none".
_AND = "и"
_OR = "или"
_CREDITS = "кредит\\p{L}*|ектс"
_NONE = "нема"

# Case-insensitive match for a current code or a legacy one (two letters, three digits).
_CODE_PATTERN = rf"(?i:{COURSE_CODE}|[A-Z]{{2}}[0-9]{{3}})"
_CREDIT_THRESHOLD_PATTERN = rf"(?iu)([0-9]+) ?(?:{_CREDITS})"

# Applied in order to delimit requirements with ";" and options with "|".
_SEPARATOR_REPLACEMENTS = (
    (rf"(?iu)^(?:{_NONE}|[/-])$", ""),
    (rf",? {_OR} ", "|"),
    (",", ";"),
    # Don't split on "and" inside course names, where it is followed by a lowercase word.
    (rf" {_AND} (?=\p{{Lu}}|[0-9]|{_CODE_PATTERN})|(?<=[)0-9]) {_AND} ", ";"),
    # Split items from separate lines that were concatenated without a space.
    (r"(?<=\))(?=\p{L})|(?<=[\p{Ll}0-9])(?=\p{Lu}\p{Ll})", ";"),
    (rf"({_CODE_PATTERN}[^;|]*?)\(?(?={_CODE_PATTERN})", "$1;"),
)


def parse_requirement_options(stored_courses: DataFrame) -> DataFrame:
    """Return one row per course, ``requirement_no`` and ``option_no``, with the option ``text``."""
    delimited = normalize_whitespace("course_prerequisites")
    for pattern, replacement in _SEPARATOR_REPLACEMENTS:
        delimited = F.regexp_replace(delimited, pattern, replacement)
    return (
        get_current_courses(stored_courses, "course_prerequisites")
        .select(
            "course_url",
            F.posexplode(_split_distinct(delimited, ";")).alias("outer", "requirement"),
        )
        .select(
            "*",
            F.posexplode(_split_distinct(F.col("requirement"), r"\|")).alias(
                "inner", "text"
            ),
        )
        .select(
            "course_url",
            (F.col("outer") + 1).alias("requirement_no"),
            (F.col("inner") + 1).alias("option_no"),
            "text",
        )
    )


def classify_requirement_options(stored_courses: DataFrame) -> DataFrame:
    """Classify each option's ``kind`` as a course code, course name, credit threshold or text.

    ``prerequisite_url`` is the course in the same faculty that most recently used the code or name,
    and ``candidates`` counts all courses in that faculty that ever used it.
    """
    code = F.nullif(F.upper(F.regexp_extract("text", _CODE_PATTERN, 0)), F.lit(""))
    credits = F.regexp_extract("text", _CREDIT_THRESHOLD_PATTERN, 1).try_cast("int")
    options = materialize(
        parse_requirement_options(stored_courses).withColumns(
            {
                "prerequisite_code": code,
                "min_credits": F.when(code.isNull(), credits),
                "faculty": faculty_of("course_url"),
                "label": F.coalesce(code, _normalize_name("text")),
            }
        )
    )
    kind = (
        F.when(F.isnotnull("prerequisite_code"), "code")
        .when(F.isnotnull("prerequisite_url"), "name")
        .when(F.isnotnull("min_credits"), "credits")
        .otherwise("text")
    )
    return salted_join(
        options, _build_course_lookup(stored_courses), ["faculty", "label"], "left"
    ).select(
        "course_url",
        "requirement_no",
        "option_no",
        kind.alias("kind"),
        "text",
        "prerequisite_code",
        "prerequisite_url",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "min_credits",
    )


def find_unmet_requirements(
    stored_curricula: DataFrame, stored_courses: DataFrame
) -> DataFrame:
    """Find requirements for which a program offers no option in an earlier semester.

    Requirements that credits can satisfy are skipped. For the rest, ``reason`` is the first of the
    following that applies to any option:

    - ``not_earlier``: offered, but not before ``earliest_option_semester``;
    - ``not_offered``: a known course that the program does not list;
    - ``unresolved_text``: text that matches no course and needs manual review;
    - ``unknown_course``: a code that matches no course in the faculty.
    """
    schedule = materialize(get_earliest_semesters(stored_curricula))
    offerings = schedule.toDF(
        "study_program_url", "prerequisite_url", "option_semester"
    )
    options = classify_requirement_options(stored_courses).select(
        "course_url", "requirement_no", "kind", "prerequisite_url"
    )
    earliest_semester = F.col("earliest_option_semester")
    reason = (
        F.when(earliest_semester.isNotNull(), "not_earlier")
        .when(F.size("option_urls") > 0, "not_offered")
        .when(F.array_contains("kinds", "text"), "unresolved_text")
        .otherwise("unknown_course")
    )
    return (
        salted_join(schedule, options, "course_url")
        .join(offerings, ["study_program_url", "prerequisite_url"], "left")
        .groupBy("study_program_url", "course_url", "requirement_no", "course_semester")
        .agg(
            F.sort_array(F.collect_set("prerequisite_url")).alias("option_urls"),
            F.min("option_semester").alias("earliest_option_semester"),
            F.collect_set("kind").alias("kinds"),
        )
        .filter(~F.array_contains("kinds", "credits"))
        .filter(
            earliest_semester.isNull() | (earliest_semester >= F.col("course_semester"))
        )
        .withColumn("reason", reason)
        .drop("kinds")
    )


def prerequisite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prerequisites into requirements, alternatives, credit thresholds and named courses."""
    return classify_requirement_options(read_table(spark, data_dir, "stored_courses"))


def unmet_prerequisite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses that a program's students cannot qualify for, accounting for alternatives."""
    curricula = read_table(spark, data_dir, "stored_curricula")
    return find_unmet_requirements(
        curricula, read_table(spark, data_dir, "stored_courses")
    )


def _split_distinct(text: Column, separator: str) -> Column:
    return F.array_distinct(
        F.array_remove(F.split(F.trim(text), f" *{separator} *"), "")
    )


def _normalize_name(column: str) -> Column:
    return F.lower(normalize_whitespace(column))


def _build_course_lookup(stored_courses: DataFrame) -> DataFrame:
    """Map names and codes to courses. A code in the URL takes precedence over ``course_code``."""
    code_in_url = F.upper(F.substring_index("course_url", "/", -1))
    labels = F.array(
        _normalize_name("course_name_mk"), F.upper("course_code"), code_in_url
    )
    return (
        stored_courses.select("*", F.posexplode(labels).alias("rank", "label"))
        .groupBy(faculty_of("course_url").alias("faculty"), "label")
        .agg(
            F.max_by("course_url", F.struct("rank", *APPEND_ORDER)).alias(
                "prerequisite_url"
            ),
            F.count_distinct("course_url").alias("candidates"),
        )
    )
