"""Entity resolution for courses across name, code and URL changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import starts_with_code
from pagelake.functions.urls import faculty_of
from pagelake.operators.graph import connected_components
from pagelake.operators.joins import salted_join
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize


def resolve_course_identities(stored_courses: DataFrame) -> DataFrame:
    """Map each course URL to its group's canonical (smallest) URL and size.

    URLs within a faculty are grouped if they ever shared a name or a well-formed code, directly
    or transitively.
    """
    code = F.when(starts_with_code("course_code"), F.col("course_code"))
    name = F.nullif("course_name_mk", F.lit(""))
    labels = materialize(
        stored_courses.select(
            "course_url",
            faculty_of("course_url").alias("faculty"),
            F.posexplode(F.array(code, name)).alias("kind", "label"),
        )
        .dropna(subset="label")
        .distinct()
    )
    # Link each URL to the smallest URL with the same label to avoid generating all pairs.
    join_keys = ["faculty", "kind", "label"]
    shared_labels = (
        labels.groupBy(join_keys)
        .agg(F.min("course_url").alias("target"), F.count("*").alias("urls"))
        .filter(F.col("urls") > 1)
    )
    edges = salted_join(labels, shared_labels, join_keys).withColumnRenamed(
        "course_url", "source"
    )

    non_root_nodes = connected_components(edges).toDF("course_url", "group_url")
    group_sizes = non_root_nodes.groupBy("group_url").agg(
        (F.count("*") + 1).alias("group_size")
    )
    memberships = salted_join(non_root_nodes, group_sizes, "group_url").unionByName(
        group_sizes.withColumn("course_url", F.col("group_url"))
    )
    return (
        stored_courses.select("course_url")
        .distinct()
        .join(memberships, "course_url", "left")
        .select(
            "course_url",
            F.coalesce("group_url", "course_url").alias("group_url"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def course_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same course."""
    return resolve_course_identities(read_table(spark, data_dir, "stored_courses"))
