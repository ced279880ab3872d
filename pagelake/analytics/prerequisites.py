"""Course dependency graph built from the course codes referenced in prerequisites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import COURSE_CODE
from pagelake.functions.urls import folder_of
from pagelake.operators.graph import longest_paths, shortest_paths
from pagelake.operators.joins import salted_join
from pagelake.plans.stored import get_current_courses, get_earliest_semesters
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize


def extract_prerequisite_refs(stored_courses: DataFrame) -> DataFrame:
    """Extract prerequisite codes and build their URLs from the referencing course's URL folder."""
    codes = F.array_distinct(
        F.regexp_extract_all("course_prerequisites", F.lit(COURSE_CODE), 0)
    )
    return (
        get_current_courses(stored_courses, "course_prerequisites")
        .select("course_url", F.explode(codes).alias("prerequisite_code"))
        .withColumn(
            "prerequisite_url", F.concat(folder_of("course_url"), "prerequisite_code")
        )
    )


def resolve_prerequisite_refs(stored_courses: DataFrame) -> DataFrame:
    """Look up prerequisite references by URL, adding a ``resolved`` flag and the course name."""
    refs = extract_prerequisite_refs(stored_courses)
    courses = get_current_courses(stored_courses, "course_name_mk").toDF(
        "prerequisite_url", "prerequisite_name"
    )
    return salted_join(refs, courses, "prerequisite_url", "left").select(
        *refs.columns,
        F.isnotnull("prerequisite_name").alias("resolved"),
        "prerequisite_name"
    )


def find_transitive_prerequisites(stored_courses: DataFrame) -> DataFrame:
    """Return the transitive closure of the prerequisite graph with shortest-path distances."""
    paths = shortest_paths(_edges(stored_courses))
    return paths.toDF("course_url", "prerequisite_url", "distance")


def compute_chain_lengths(stored_courses: DataFrame) -> DataFrame:
    """Compute each course's longest prerequisite chain length; null if on or blocked by a cycle."""
    # Codes resolve within the same URL folder, so the graph can be partitioned by folder.
    paths = longest_paths(_edges(stored_courses), part=folder_of("source"))
    length = F.when(F.isnull("on_cycle"), 0).otherwise(F.col("length"))
    state = (
        F.when(F.col("on_cycle"), "on_cycle")
        .when(length.isNull(), "blocked")
        .otherwise("ok")
    )
    return (
        stored_courses.select("course_url")
        .distinct()
        .join(paths.withColumnRenamed("node", "course_url"), "course_url", "left")
        .select("course_url", state.alias("state"), length.alias("chain_length"))
    )


def find_scheduling_problems(
    stored_curricula: DataFrame, stored_courses: DataFrame
) -> DataFrame:
    """Find prerequisites that a program omits or does not schedule before the dependent course."""
    schedule = materialize(get_earliest_semesters(stored_curricula))
    prerequisites = extract_prerequisite_refs(stored_courses).filter(
        F.col("course_url") != F.col("prerequisite_url")
    )
    offerings = schedule.toDF(
        "study_program_url", "prerequisite_url", "prerequisite_semester"
    )
    problem = F.when(F.isnull("prerequisite_semester"), "not_offered").when(
        F.col("prerequisite_semester") >= F.col("course_semester"), "not_earlier"
    )
    return (
        salted_join(schedule, prerequisites, "course_url")
        .join(offerings, ["study_program_url", "prerequisite_url"], "left")
        .select(
            "study_program_url",
            "course_url",
            "prerequisite_url",
            "course_semester",
            "prerequisite_semester",
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def prerequisite_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text prerequisites into an edge list of course dependencies."""
    return resolve_prerequisite_refs(read_table(spark, data_dir, "stored_courses"))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all direct and indirect prerequisites of every course."""
    return find_transitive_prerequisites(read_table(spark, data_dir, "stored_courses"))


def prerequisite_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's prerequisite depth and flag courses blocked by cycles."""
    return compute_chain_lengths(read_table(spark, data_dir, "stored_courses"))


def prerequisite_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs that omit a course's prerequisite or schedule it too late."""
    curricula = read_table(spark, data_dir, "stored_curricula")
    return find_scheduling_problems(
        curricula, read_table(spark, data_dir, "stored_courses")
    )


def _edges(stored_courses: DataFrame) -> DataFrame:
    resolved = resolve_prerequisite_refs(stored_courses).filter("resolved")
    return resolved.select("course_url", "prerequisite_url").toDF("source", "target")
