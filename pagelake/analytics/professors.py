"""Teaching reports built from the comma-separated professor lists of current courses.

Names are matched exactly, including titles and case. Only the directory merges spelling variants.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import comma_separated, normalize_whitespace
from pagelake.operators.joins import salted_join
from pagelake.plans.stored import get_current_courses, get_current_listings
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize

_NAMES_PER_BLOCK = 64

# Academic titles that the site uses as name prefixes.
_TITLE_PATTERN = r"(?iu:д-р|м-р|проф\.|доц\.)"
# Boundaries between names concatenated from separate lines: before a title, at a lowercase to
# uppercase transition, or where a capitalized word follows an all-caps name.
_NAME_BOUNDARY_PATTERN = "|".join(
    (
        rf"(?<=\p{{L}})(?={_TITLE_PATTERN})",
        r"(?<=\p{Ll}{3})(?=\p{Lu})",
        rf"(?<=\p{{Lu}}{{3}})(?=\p{{Lu}}(?!{_TITLE_PATTERN})\p{{Ll}})",
    )
)


def get_teaching_teams(stored_courses: DataFrame) -> DataFrame:
    """Return each course with its sorted, distinct professor names as ``team``."""
    team = F.sort_array(comma_separated("course_professors"))
    courses = get_current_courses(stored_courses, "course_professors")
    return courses.select("course_url", team.alias("team"))


def compute_workloads(
    stored_courses: DataFrame, stored_curricula: DataFrame
) -> DataFrame:
    """Compute each professor's fractional course load and course, solo and program counts."""
    assignments = get_teaching_teams(stored_courses).select(
        "course_url",
        F.size("team").alias("team_size"),
        F.explode("team").alias("professor"),
    )
    course_stats = assignments.groupBy("professor").agg(
        F.count("*").alias("courses"),
        F.count_if(F.col("team_size") == 1).alias("sole_courses"),
        F.sum(1 / F.col("team_size")).alias("course_share"),
    )
    listings = get_current_listings(stored_curricula)
    program_counts = (
        salted_join(listings, assignments, "course_url", count_in=stored_curricula)
        .groupBy("professor")
        .agg(F.count_distinct("study_program_url").alias("programs"))
    )
    return course_stats.join(program_counts, "professor", "left").fillna(
        {"programs": 0}
    )


def build_teaching_network(stored_courses: DataFrame) -> DataFrame:
    """Return pairs of co-teaching professors with their shared and individual course counts.

    Pairs are exploded from each course's professor list, which avoids a self-join and generates
    only pairs that contribute to the result. A team that teaches many courses is expanded once.
    Very large teams are split into blocks of names so that several tasks can expand them.
    """
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("team"), F.lit(1)), F.lit(_NAMES_PER_BLOCK)
    )
    blocks = (
        get_teaching_teams(stored_courses)
        .withColumn("start", F.explode(block_starts))
        .groupBy("team", "start")
        .count()
    )
    block = F.slice("team", "start", _NAMES_PER_BLOCK)
    remaining_names = F.slice("team", F.col("start") + F.col("index"), F.size("team"))
    # Include self-pairs to get each professor's course total from the same aggregation.
    pair_counts = materialize(
        blocks.select("*", F.posexplode(block).alias("index", "professor_a"))
        .select("professor_a", F.explode(remaining_names).alias("professor_b"), "count")
        .groupBy("professor_a", "professor_b")
        .agg(F.sum("count").alias("shared_courses"))
    )
    is_self_pair = F.col("professor_a") == F.col("professor_b")
    totals = pair_counts.filter(is_self_pair).select("professor_a", "shared_courses")
    return (
        pair_counts.filter(~is_self_pair)
        .join(totals.toDF("professor_a", "courses_a"), "professor_a")
        .join(totals.toDF("professor_b", "courses_b"), "professor_b")
        .select(*pair_counts.columns, "courses_a", "courses_b")
    )


def extract_professor_mentions(stored_courses: DataFrame) -> DataFrame:
    """Extract each professor's ``name``, ``title`` and ``person`` key from current courses."""
    entries = comma_separated(
        F.regexp_replace("course_professors", _NAME_BOUNDARY_PATTERN, ",")
    )
    name = normalize_whitespace(F.regexp_replace("entry", _TITLE_PATTERN, ""))
    title = F.nullif(F.lower(F.regexp_extract("entry", _TITLE_PATTERN, 0)), F.lit(""))
    return (
        get_current_courses(stored_courses, "course_professors")
        .select("course_url", F.explode(entries).alias("entry"))
        .withColumn("name", name)
        .filter(F.col("name") != "")
        .select(
            "course_url", F.lower("name").alias("person"), "name", title.alias("title")
        )
    )


def deduplicate_professors(stored_courses: DataFrame) -> DataFrame:
    """Return one row per professor with their titles and course count.

    Name matching ignores titles, case and spacing. The display name is the lexicographically
    greatest spelling, which prefers mixed case over all caps.
    """
    return (
        extract_professor_mentions(stored_courses)
        .groupBy("person")
        .agg(
            F.max("name").alias("name"),
            F.sort_array(F.collect_set("title")).alias("titles"),
            F.count_distinct("course_url").alias("courses"),
        )
    )


def professor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses and programs that each professor teaches in."""
    courses = read_table(spark, data_dir, "stored_courses")
    return compute_workloads(courses, read_table(spark, data_dir, "stored_curricula"))


def co_teaching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network of professors who teach courses together."""
    return build_teaching_network(read_table(spark, data_dir, "stored_courses"))


def professor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct professors, merging spelling variants and splitting concatenated names."""
    return deduplicate_professors(read_table(spark, data_dir, "stored_courses"))
