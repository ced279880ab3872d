"""Predict a course's level from its description when it cannot be derived from the course code.

The model is naive Bayes over term presence. Training is a single aggregation, and prediction is a
single join with the table of informative terms.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.courses import starts_with_code
from pagelake.functions.text import terms
from pagelake.operators.joins import salted_join
from pagelake.plans.stored import get_current_courses
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize

LEVELS = (1, 2, 3)
# Chi-squared critical value at p = 0.01 with two degrees of freedom. Terms below it are noise.
_MIN_CHI_SQUARED = 9.21
# Weights are fixed-point integers (millionths), so sums do not depend on summation order.
_WEIGHT_SCALE = 10**6


def label_courses(stored_courses: DataFrame) -> DataFrame:
    """Return each course's distinct ``terms``, the level parsed from its code, and its ``split``.

    Codes that end in 0 or 5 are held out as a test set for measuring accuracy.
    """
    courses = get_current_courses(
        stored_courses, "course_code", "course_competence", "course_content"
    )
    has_label = starts_with_code("course_code")
    is_holdout = F.substring("course_code", 9, 1).isin("0", "5")
    return courses.select(
        "course_url",
        F.when(~has_label, "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("split"),
        F.when(has_label, F.substring("course_code", 5, 1).try_cast("int")).alias(
            "code_level"
        ),
        F.array_distinct(terms("course_competence", "course_content")).alias("terms"),
    )


def predict_levels(stored_courses: DataFrame) -> DataFrame:
    """Return each course's split, the level in its code and the level predicted from its text."""
    courses = materialize(label_courses(stored_courses))
    training = courses.filter(F.col("split") == "train")
    totals = (
        training.groupBy("code_level")
        .agg(F.count("*"), F.sum(F.size("terms")))
        .collect()
    )
    course_counts = dict.fromkeys(LEVELS, 1) | {
        level: count + 1 for level, count, _ in totals
    }
    term_counts = dict.fromkeys(LEVELS, 1) | {
        level: count + 1 for level, _, count in totals
    }

    def score_level(level: int) -> Column:
        log_prior = int(math.log(course_counts[level]) * _WEIGHT_SCALE)
        score = F.coalesce(F.sum(f"weight_{level}"), F.lit(0)) + log_prior
        return F.struct(score.alias("score"), F.lit(level).alias("level"))

    course_terms = courses.withColumn("term", F.explode_outer("terms")).drop("terms")
    return (
        salted_join(
            course_terms, _compute_term_weights(training, term_counts), "term", "left"
        )
        .groupBy("course_url", "split", "code_level")
        .agg(F.greatest(*map(score_level, LEVELS))["level"].alias("predicted_level"))
    )


def predict_course_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict course levels from descriptions, to impute them for legacy or malformed codes."""
    return predict_levels(read_table(spark, data_dir, "stored_courses"))


def _compute_term_weights(
    training: DataFrame, term_counts: dict[int, int]
) -> DataFrame:
    """Select terms by chi-squared test and compute their smoothed log-ratio weight per level."""
    shares = {
        level: count / sum(term_counts.values()) for level, count in term_counts.items()
    }
    observed = {level: F.count_if(F.col("code_level") == level) for level in LEVELS}
    expected = {level: F.count("*") * shares[level] for level in LEVELS}
    chi_squared = sum(
        (observed[level] - expected[level]) ** 2 / expected[level] for level in LEVELS
    )

    def compute_weight(level: int) -> Column:
        smoothing = len(LEVELS) * shares[level]
        ratio = (observed[level] + smoothing) / (expected[level] + smoothing)
        return (F.log(ratio) * _WEIGHT_SCALE).cast("bigint").alias(f"weight_{level}")

    return (
        training.select("code_level", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(chi_squared.alias("chi_squared"), *map(compute_weight, LEVELS))
        .filter(F.col("chi_squared") >= _MIN_CHI_SQUARED)
    )
