"""Recommend courses to a program based on the courses its peers list.

A program's peer groups are its faculty and a few MinHash buckets, which programs with similar
course sets tend to share. A course's score is the highest fraction of programs listing it in any
of those groups. The best new courses are therefore among each group's top few, so the exact top k
is found without scoring every program against every course or comparing programs pairwise.

Both sides of every join grow with the catalog, so all joins are hinted to shuffle. Without hints,
Spark would broadcast them: it estimates from file sizes, where repeated URLs compress to almost
nothing, and ignores the rows added by an explode.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.courses import ELECTIVE
from pagelake.functions.urls import faculty_of
from pagelake.operators.joins import salted_join
from pagelake.operators.ordering import with_row_number
from pagelake.plans.stored import get_current_curricula
from pagelake.sources.tables import read_table
from pagelake.workspace import materialize

DEFAULT_TOP_K = 3
_NUM_BUCKETS = 4
_HASHES_PER_BUCKET = 2

_PROGRAM = "study_program_url"
_COURSE = "course_url"


def get_same_faculty_listings(stored_curricula: DataFrame) -> DataFrame:
    """Return each program's current same-faculty courses, flagged ``elective`` if any row is."""
    return (
        get_current_curricula(stored_curricula)
        .filter(faculty_of(_PROGRAM) == faculty_of(_COURSE))
        .groupBy(_PROGRAM, _COURSE)
        .agg(F.bool_or(F.col("course_type") == ELECTIVE).alias("elective"))
    )


def select_holdout_electives(listings: DataFrame) -> DataFrame:
    """Select one elective per program, deterministically and independently of popularity."""
    position = F.count("*") % F.nullif(F.count_if("elective"), F.lit(0)) + 1
    holdout_positions = listings.groupBy(_PROGRAM).agg(position.alias("position"))
    electives = with_row_number(
        listings.filter("elective"), "position", [_PROGRAM], [_COURSE]
    )
    return electives.join(
        holdout_positions.hint("merge"), [_PROGRAM, "position"]
    ).select(_PROGRAM, _COURSE)


def recommend_courses(
    listings: DataFrame, programs: DataFrame, choices: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each program's top courses not already in its ``listings``, ranked by ``choice_no``."""
    memberships = materialize(
        _with_peer_group_size(materialize(_assign_peer_groups(listings, programs)))
    )
    group_listings = listings.join(memberships.hint("merge"), _PROGRAM)
    listing_counts = group_listings.groupBy("peer_group", "peers", _COURSE).count()
    ranked = with_row_number(
        listing_counts, "place", ["peer_group"], [F.desc("count"), _COURSE]
    )

    # Take enough ranks to fill the top k even if the program's own courses rank highest.
    candidate_ranks = F.sequence(F.lit(1), F.col("own_courses") + choices)
    score = F.struct((F.col("count") / F.col("peers")).alias("share"), "count")
    rank_window = Window.partitionBy(_PROGRAM).orderBy(F.desc("evidence"), _COURSE)
    return (
        memberships.select(
            _PROGRAM, "peer_group", F.explode(candidate_ranks).alias("place")
        )
        .join(ranked.hint("merge"), ["peer_group", "place"])
        .groupBy(_PROGRAM, _COURSE)
        .agg(F.max(score).alias("evidence"))
        .join(listings.hint("merge"), [_PROGRAM, _COURSE], "left_anti")
        .select(_PROGRAM, F.row_number().over(rank_window).alias("choice_no"), _COURSE)
        .filter(F.col("choice_no") <= choices)
    )


def evaluate_recommendations(
    stored_curricula: DataFrame, choices: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend with one elective per program held out; ``is_hidden`` marks a holdout hit."""
    listings = materialize(get_same_faculty_listings(stored_curricula))
    holdout = materialize(select_holdout_electives(listings)).withColumn(
        "is_hidden", F.lit(True)
    )
    join_keys = [_PROGRAM, _COURSE]
    training = listings.join(holdout.hint("merge"), join_keys, "left_anti")
    recommendations = recommend_courses(
        training, listings.select(_PROGRAM).distinct(), choices
    )
    return recommendations.join(holdout.hint("merge"), join_keys, "left").select(
        *recommendations.columns, F.isnotnull("is_hidden").alias("is_hidden")
    )


def recommend_electives(
    spark: SparkSession,
    data_dir: str,
    *,
    choices: int = DEFAULT_TOP_K,
    hold_out: bool = True
) -> DataFrame:
    """Recommend electives that each program could add.

    With ``hold_out``, the model is evaluated on one held-out elective per program. Otherwise it is
    trained on all listings and recommends only courses that the program does not already list.
    """
    stored_curricula = read_table(spark, data_dir, "stored_curricula")
    if hold_out:
        return evaluate_recommendations(stored_curricula, choices)
    listings = materialize(get_same_faculty_listings(stored_curricula))
    return recommend_courses(listings, listings.select(_PROGRAM).distinct(), choices)


def _assign_peer_groups(listings: DataFrame, programs: DataFrame) -> DataFrame:
    """Return one row per program and peer group, with the program's course count."""

    def min_hash(*seed: int) -> Column:
        return F.min(F.xxhash64(*map(F.lit, seed), _COURSE))

    buckets = (
        F.xxhash64(*(min_hash(bucket, n) for n in range(_HASHES_PER_BUCKET)))
        for bucket in range(_NUM_BUCKETS)
    )
    signatures = listings.groupBy(_PROGRAM).agg(
        F.count("*").alias("own_courses"), F.array(*buckets).alias("buckets")
    )
    # Bucket 0 represents the whole faculty. It is the only bucket for a program without courses.
    all_buckets = F.array_union(F.lit([0]), F.coalesce("buckets", F.array()))
    return (
        programs.join(signatures.hint("merge"), _PROGRAM, "left")
        .withColumn("bucket", F.explode(all_buckets))
        .select(
            _PROGRAM,
            F.coalesce("own_courses", F.lit(0)).alias("own_courses"),
            F.concat_ws("/", faculty_of(_PROGRAM), "bucket").alias("peer_group"),
        )
    )


def _with_peer_group_size(memberships: DataFrame) -> DataFrame:
    """Add each group's size and drop single-program groups, which yield no recommendations."""
    sizes = memberships.groupBy("peer_group").agg(F.count("*").alias("peers"))
    return salted_join(
        memberships, sizes.filter(F.col("peers") > 1), "peer_group", shuffled=True
    )
