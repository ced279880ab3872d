"""TF-IDF inverted index over the current courses."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import term_counts
from pagelake.operators.joins import salted_join
from pagelake.plans.stored import get_current_courses
from pagelake.sinks.folders import VersionedTable
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize, resolve_output_folder

SEARCHED_FIELDS = (
    "course_name_mk",
    "course_name_en",
    "course_competence",
    "course_content",
)


def weighted_terms(
    stored_courses: DataFrame, postings_per_task: int | None = None
) -> DataFrame:
    """Return one row per term and course, with its document frequency and TF-IDF weight.

    If ``postings_per_task`` is set, the result is repartitioned by course, with at most that many
    rows per partition on average. This is useful for callers that group by course.
    """
    # Count terms within each row; a groupBy would hold all of a task's postings in memory.
    postings = materialize(
        get_current_courses(stored_courses, *SEARCHED_FIELDS)
        .select("course_url", F.inline(term_counts(*SEARCHED_FIELDS)))
        .select("term", "course_url", "occurrences")
    )
    num_courses = stored_courses.agg(F.count_distinct("course_url")).scalar()
    doc_frequencies = materialize(
        postings.groupBy("term").agg(F.count("*").alias("term_courses"))
    )
    index = salted_join(postings, doc_frequencies, "term")
    if postings_per_task:
        parallelism = stored_courses.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(postings.count() / postings_per_task)
        )
        index = index.repartition(num_partitions, "course_url")
    return index.withColumn(
        "weight", F.col("occurrences") * F.log(num_courses / F.col("term_courses"))
    )


def course_search_index(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build and store the index for searching courses by name, competence and content."""
    index = weighted_terms(read_table(spark, data_dir, "stored_courses"))
    return VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/search_index"
    ).replace(index)
