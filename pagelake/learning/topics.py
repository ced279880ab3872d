"""Cluster courses into subject areas with spherical k-means on their TF-IDF vectors.

The centroid table has one row per term, so the model grows with the vocabulary and no two terms
share a dimension. The model size is estimated first. A small model is broadcast, so each iteration
is one scan that shuffles only partial sums. A larger one is materialized and joined to the
postings. Weights are integers, so sums are order-independent and both strategies agree exactly.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.analytics.search import weighted_terms
from pagelake.sources.tables import read_table
from pagelake.workspace import IterationCheckpointer, materialize

DEFAULT_NUM_TOPICS = 12
# Clustering converges when an iteration improves total similarity by no more than this fraction.
CONVERGENCE_TOLERANCE = 0.002
# Maximum model size (terms plus weights) to collect and broadcast.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
# Building vectors sorts each task's postings at about 200 bytes each. By default, Spark would size
# tasks from the input files, where a posting takes only a few bytes.
POSTINGS_PER_TASK = 500_000

_VECTOR_SCALE = 10**6


def topics_of_courses(
    stored_courses: DataFrame,
    topics: int = DEFAULT_NUM_TOPICS,
    tolerance: float = CONVERGENCE_TOLERANCE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each course with its distinct term count and its zero-based ``topic``.

    The topic is null for a course that has no terms, or only terms that appear in every course.
    """
    unit_vectors = _build_unit_vectors(
        weighted_terms(stored_courses, POSTINGS_PER_TASK)
    )
    # Every iteration groups postings by course, which is cheaper with a numeric surrogate key.
    vectors = materialize(
        unit_vectors.withColumn("course", F.monotonically_increasing_id())
    )
    nonempty_vectors = vectors.filter(F.size("vector") > 0)
    can_broadcast = _estimate_model_bytes(nonempty_vectors, topics) <= broadcast_bytes
    cluster_func = _cluster_with_broadcast if can_broadcast else _cluster_with_joins
    assignments = cluster_func(nonempty_vectors, topics, tolerance)
    clustered = vectors.join(assignments, "course", "left").select(
        "course_url", "term_count", "topic"
    )
    return (
        stored_courses.select("course_url")
        .distinct()
        .join(clustered, "course_url", "left")
        .fillna(0, "term_count")
    )


def course_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = DEFAULT_NUM_TOPICS,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Cluster courses from all faculties into subject areas based on their descriptions."""
    return topics_of_courses(
        read_table(spark, data_dir, "stored_courses"), topics, tolerance
    )


def _build_unit_vectors(postings: DataFrame) -> DataFrame:
    """Return each course's ``term_count`` and a normalized ``vector`` of positive-weight terms."""
    entries = F.collect_list(F.when(F.col("weight") > 0, F.struct("term", "weight")))
    squared_norm = F.aggregate("vector.weight", F.lit(0.0), lambda acc, x: acc + x * x)
    normalized = F.transform(
        "vector",
        lambda entry: entry.withField(
            "weight", F.ceil(entry["weight"] * F.col("scale"))
        ),
    )
    return (
        postings.groupBy("course_url")
        .agg(F.count("*").alias("term_count"), F.sort_array(entries).alias("vector"))
        # Wrap the scale in a generator so Spark evaluates it once per row instead of once per term.
        .withColumn(
            "scale",
            F.explode(
                F.array(F.try_divide(F.lit(_VECTOR_SCALE), F.sqrt(squared_norm)))
            ),
        )
        .select("course_url", "term_count", normalized.alias("vector"))
    )


def _estimate_model_bytes(vectors: DataFrame, topics: int) -> int:
    """Estimate the size in bytes of dense centroids over the full vocabulary."""
    terms = vectors.select(F.explode("vector.term").alias("term")).distinct()
    return terms.agg(F.sum(F.octet_length("term") + 8 * topics)).first()[0] or 0


def _select_seed_courses(vectors: DataFrame, topics: int) -> DataFrame:
    """Select the courses with the lowest URL hashes as seeds, one per ``topic``."""
    hash_order = F.xxhash64("course_url"), "course_url"
    topic_id = F.row_number().over(Window.orderBy(*hash_order)) - 1
    return vectors.orderBy(*hash_order).limit(topics).withColumn("topic", topic_id)


def _cluster_with_broadcast(
    vectors: DataFrame, topics: int, tolerance: float
) -> DataFrame:
    """Run Lloyd's algorithm with a broadcast model.

    Each iteration assigns the courses and computes the next centroids in a single scan.
    """
    sc = vectors.sparkSession.sparkContext
    model, total_similarity = _compute_centroids(
        _select_seed_courses(vectors, topics).withColumn("similarity", F.lit(0)), topics
    )
    while True:
        broadcast_model = sc.broadcast(model)
        prev_similarity = total_similarity
        assignments = vectors.select(
            "course", "vector", F.inline(F.array(_nearest_centroid(broadcast_model)))
        )
        model, total_similarity = _compute_centroids(assignments, topics)
        if total_similarity <= prev_similarity * (1 + tolerance):
            return assignments
        broadcast_model.destroy()


def _compute_centroids(
    assignments: DataFrame, topics: int
) -> tuple[tuple[pa.Array, np.ndarray], int]:
    """Return the model (vocabulary and one unit centroid per topic) and the total similarity.

    Every centroid has an extra trailing zero weight for out-of-vocabulary terms.
    """
    sum_exprs = [
        F.expr(f"sum(if(topic = {n}, col.weight, 0)) AS topic_{n}")
        for n in range(topics)
    ]
    term_sums = (
        assignments.select("topic", "similarity", F.posexplode("vector"))
        .groupBy("col.term")
        .agg(F.expr("sum(if(pos = 0, similarity, 0)) AS similarity"), *sum_exprs)
        .toArrow()
    )
    centroids = np.zeros((topics, len(term_sums) + 1), np.int64)
    for topic in range(topics):
        weights = term_sums[f"topic_{topic}"].to_numpy()
        squared_norm = sum(weight * weight for weight in weights.tolist())
        centroids[topic, :-1] = np.ceil(
            weights * (_VECTOR_SCALE / math.sqrt(squared_norm or 1))
        )
    return (term_sums["term"].combine_chunks(), centroids), pc.sum(
        term_sums["similarity"]
    ).as_py() or 0


def _nearest_centroid(model: Broadcast) -> Column:
    """Return the nearest ``topic`` and its ``similarity`` for a non-empty ``vector``."""

    @F.arrow_udf("topic int, similarity bigint")
    def assign_topic(vectors: pa.Array) -> pa.Array:
        (terms, centroids), entries = model.value, vectors.flatten()
        term_indices = (
            pc.index_in(entries.field("term"), terms).fill_null(len(terms)).to_numpy()
        )
        weights = entries.field("weight").to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        dot_products = np.stack(
            [
                np.add.reduceat(weights * centroid[term_indices], offsets)
                for centroid in centroids
            ]
        )
        nearest = (
            dot_products.argmax(axis=0).astype(np.int32),
            dot_products.max(axis=0) // _VECTOR_SCALE,
        )
        return pa.StructArray.from_arrays(nearest, ["topic", "similarity"])

    return assign_topic("vector")


def _cluster_with_joins(vectors: DataFrame, topics: int, tolerance: float) -> DataFrame:
    """Run Lloyd's algorithm with a materialized model, which scales to any vocabulary size.

    A centroid is the exact sum of its members, so it is updated from reassigned courses only.
    """
    postings = vectors.select("course", F.inline("vector"))
    assignments = _select_seed_courses(vectors, topics).selectExpr(
        "course", "topic", "int(NULL) AS former"
    )

    topic_cols = [f"topic_{topic}" for topic in range(topics)]
    delta_exprs = [
        f"weight * (int(topic = {n}) - int(former <=> {n})) {topic_cols[n]}"
        for n in range(topics)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in topic_cols]
    squared_norms_expr = F.array(
        *(F.sum(F.col(name).cast("decimal(19)") * F.col(name)) for name in topic_cols)
    )
    centroid_checkpointer = IterationCheckpointer()
    assignment_checkpointer = IterationCheckpointer()
    centroids = None
    total_similarity = 0
    while True:
        reassigned = vectors.join(assignments.filter("NOT topic <=> former"), "course")
        deltas = reassigned.select("topic", "former", F.inline("vector")).selectExpr(
            "term", *delta_exprs
        )
        term_sums = (
            (deltas if centroids is None else deltas.union(centroids))
            .groupBy("term")
            .agg(*sum_exprs)
        )
        centroids, squared_norms = centroid_checkpointer.store_measuring(
            term_sums, squared_norms_expr
        )
        scales = {
            name: _VECTOR_SCALE / math.sqrt(squared_norm or 1)
            for name, squared_norm in zip(topic_cols, squared_norms)
        }
        prev_assignments = assignments.selectExpr("course", "topic AS former")
        prev_similarity = total_similarity
        assignments, total_similarity = assignment_checkpointer.store_measuring(
            _assign_topics_by_join(postings, centroids, scales).join(
                prev_assignments, "course", "left"
            ),
            F.coalesce(F.sum("similarity"), F.lit(0)),
        )
        if total_similarity <= prev_similarity * (1 + tolerance):
            return assignments


def _assign_topics_by_join(
    postings: DataFrame, centroids: DataFrame, scales: dict[str, float]
) -> DataFrame:
    """Return each course's nearest ``topic`` and its ``similarity``, in millionths.

    Both sides are materialized. Spark broadcasts the centroids if they are small, and otherwise
    splits partitions skewed by frequent terms. Centroids are scaled before the join, once per term.
    """
    scale_exprs = (
        f"ceil({name} * {scale!r}D) AS {name}" for name, scale in scales.items()
    )
    similarities = ", ".join(f"sum(weight * coalesce({name}, 0))" for name in scales)
    return (
        postings.join(centroids.selectExpr("term", *scale_exprs), "term", "left")
        .groupBy("course")
        .agg(F.expr(f"array({similarities}) AS similarities"))
        .selectExpr(
            "course",
            "int(array_position(similarities, array_max(similarities)) - 1) AS topic",
            f"array_max(similarities) DIV {_VECTOR_SCALE} AS similarity",
        )
    )
