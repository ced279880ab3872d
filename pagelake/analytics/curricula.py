"""Course offering summaries and program overlap for the current curricula."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.courses import ELECTIVE, MANDATORY
from pagelake.functions.urls import faculty_of
from pagelake.operators.similarity import find_similar_sets
from pagelake.plans.stored import get_current_curricula, get_current_listings
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize


def summarize_semesters(stored_curricula: DataFrame) -> DataFrame:
    """Count mandatory, elective and cumulative mandatory courses per program and semester."""
    program_col = "study_program_url"
    semester_col = "course_semester"
    semester_courses = (
        get_current_curricula(stored_curricula)
        .groupBy(program_col, "course_url", semester_col)
        .agg(
            F.bool_or(F.col("course_type") == MANDATORY).alias("mandatory"),
            F.bool_or(F.col("course_type") == ELECTIVE).alias("elective"),
        )
    )
    # A course counts toward the running total only in the first semester where it is mandatory.
    first_required = F.min(F.when(F.col("mandatory"), F.col(semester_col))).over(
        Window.partitionBy(program_col, "course_url")
    )
    running_total = F.sum("newly_mandatory").over(
        Window.partitionBy(program_col).orderBy(semester_col)
    )
    return (
        semester_courses.withColumn("first_required", first_required)
        .groupBy(program_col, semester_col)
        .agg(
            F.count_if("mandatory").alias("mandatory_courses"),
            F.count_if("elective").alias("elective_courses"),
            F.count_if(F.col("first_required") == F.col(semester_col)).alias(
                "newly_mandatory"
            ),
        )
        .withColumn("mandatory_so_far", running_total)
        .drop("newly_mandatory")
    )


def rank_courses_by_program_count(stored_curricula: DataFrame) -> DataFrame:
    """Rank courses by program count and include each course's most frequent name and semester."""
    # Expand each listing into three grouping sets (course, name, semester) to count in one pass.
    grouping_sets = F.array(
        _name_semester_struct(F.lit(None), F.lit(None)),
        _name_semester_struct(F.col("course_name_mk"), F.lit(None)),
        _name_semester_struct(F.lit(None), F.col("course_semester")),
    )
    program_counts = (
        get_current_curricula(stored_curricula)
        .select(
            "course_url", "study_program_url", "course_type", F.inline(grouping_sets)
        )
        .groupBy("course_url", "name", "semester", "study_program_url")
        .agg(F.bool_or(F.col("course_type") == MANDATORY).alias("mandatory"))
        .groupBy("course_url", "name", "semester")
        .agg(
            F.count("*").alias("votes"),
            F.count_if("mandatory").alias("mandatory_votes"),
        )
    )
    courses = materialize(
        program_counts.groupBy("course_url").agg(
            F.max("votes").alias("programs"),
            F.max("mandatory_votes").alias("mandatory_programs"),
            _most_frequent("name").alias("usual_name"),
            _most_frequent("semester").alias("usual_semester"),
        )
    )
    # The global window is cheap: n listings have fewer than sqrt(2n) distinct program counts.
    rank_window = Window.orderBy(F.desc("programs")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = (
        courses.groupBy("programs").count().select("programs", rank.alias("reach_rank"))
    )
    return courses.join(F.broadcast(ranks), "programs").select(
        *courses.columns, "reach_rank"
    )


def compute_catalog_totals(stored_curricula: DataFrame) -> DataFrame:
    """Roll up exact listing, program and course counts by faculty, duration and course type."""
    group_cols = ["faculty", "study_program_duration", "course_type"]
    return (
        get_current_curricula(stored_curricula)
        .withColumn("faculty", faculty_of("study_program_url"))
        .rollup(group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("listings"),
            F.count_distinct("study_program_url").alias("programs"),
            F.count_distinct("course_url").alias("courses"),
        )
        .select("depth", *group_cols, "listings", "programs", "courses")
    )


def find_overlapping_programs(
    stored_curricula: DataFrame, min_jaccard: float = 0.5
) -> DataFrame:
    """Find program pairs whose current course sets have Jaccard similarity >= ``min_jaccard``."""
    memberships = get_current_listings(stored_curricula).toDF("owner", "item")
    pairs = find_similar_sets(memberships, Fraction(min_jaccard).limit_denominator())
    return pairs.toDF(
        "program_a", "program_b", "courses_a", "courses_b", "shared_courses", "jaccard"
    )


def program_semester_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each program's current plan by semester."""
    return summarize_semesters(read_table(spark, data_dir, "stored_curricula"))


def course_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by program count to show where a change would have the most impact."""
    return rank_courses_by_program_count(
        read_table(spark, data_dir, "stored_curricula")
    )


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current programs and courses by faculty, duration and course type."""
    return compute_catalog_totals(read_table(spark, data_dir, "stored_curricula"))


def program_overlap(
    spark: SparkSession, data_dir: str, *, min_jaccard: float = 0.5
) -> DataFrame:
    """Find pairs of study programs whose current course sets largely overlap."""
    return find_overlapping_programs(
        read_table(spark, data_dir, "stored_curricula"), min_jaccard
    )


def _name_semester_struct(name: Column, semester: Column) -> Column:
    return F.struct(
        name.cast("string").alias("name"), semester.cast("int").alias("semester")
    )


def _most_frequent(column: str) -> Column:
    return F.min_by(
        column, F.when(F.isnotnull(column), F.struct(-F.col("votes"), column))
    )
