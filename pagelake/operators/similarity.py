"""An exact set-similarity self-join that uses prefix filtering to avoid comparing all pairs.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). With items ordered from rare to common, two similar sets must share an item in their
prefixes. Only prefixes are joined, so an item found in nearly every set generates no candidates.
Identical sets are deduplicated first. Sets are kept as one row per item and can be of any size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.operators.joins import PAIRED_ROWS_PER_SALT, salted_join
from pagelake.operators.ordering import with_row_number
from pagelake.workspace import materialize

_PAIR_COLUMNS = ["small_set", "large_set", "small_size", "large_size"]


def find_similar_sets(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return all owner pairs whose sets have a Jaccard similarity of at least ``min_jaccard``.

    ``members`` must hold distinct ``owner`` and ``item`` rows. Returns ``owner_a``, ``owner_b``,
    ``size_a``, ``size_b``, ``shared`` and ``jaccard``, with ``owner_a < owner_b``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    members = materialize(members)
    # Identify each set by an order-independent 128-bit fingerprint.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    )
    owners = materialize(
        members.groupBy("owner").agg(
            fingerprint.alias("set"), F.count("*").alias("size")
        )
    )
    distinct_sets = owners.groupBy("set", "size").agg(
        F.min("owner").alias("owner"), F.count("*").alias("n")
    )
    exact_matches = distinct_sets.filter(F.col("n") > 1).select(
        "set", "set", "size", "size", "size"
    )
    ranked_items = materialize(_rank_items_by_rarity(members, distinct_sets))
    return _expand_to_owner_pairs(
        materialize(_matches(ranked_items, min_jaccard).union(exact_matches)), owners
    )


def _rank_items_by_rarity(members: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Rank each set's items by rarity, dropping items that have only one owner.

    ``rest`` is the number of items in the set from this one onward, in rarest-first order.
    """
    frequencies = members.groupBy("item").count().filter(F.col("count") > 1)
    items = salted_join(members, distinct_sets, "owner").select("set", "size", "item")
    items_with_counts = salted_join(items, frequencies, "item", count_in=members)
    return with_row_number(
        items_with_counts, "rest", ["set"], [F.desc("count"), "item"]
    ).drop("count")


def _matches(ranked_items: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return pairs of distinct sets that meet ``min_jaccard``, with their overlap as ``shared``."""
    small, large = (
        _prefix_columns(ranked_items, side, "set", "size", "rest")
        for side in ("small", "large")
    )
    candidates = materialize(_generate_candidate_pairs(small, large, min_jaccard))
    return (
        _join_many_to_many(candidates, small.select("small_set", "item"), "small_set")
        .join(large, ["large_set", "item"], "left_semi")
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(F.col("shared"), min_jaccard))
    )


def _generate_candidate_pairs(
    small: DataFrame, large: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return pairs that share a prefix item and whose overlap upper bound meets the threshold."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    # At threshold t, a match shares at least t of the larger set and 2t / (1 + t) of the smaller.
    large_prefix = large.filter(
        _meets_min_ratio(F.col("large_rest"), min_jaccard, large_size)
    )
    small_prefix = small.filter(
        _meets_min_ratio(
            F.col("small_rest"), 2 * min_jaccard / (1 + min_jaccard), small_size
        )
    )
    is_ordered = F.struct(small_size, "small_set") < F.struct(large_size, "large_set")
    max_suffix_overlap = F.least(F.min("small_rest"), F.min("large_rest")) - 1
    return (
        _join_many_to_many(large_prefix, small_prefix, "item")
        .filter(is_ordered & _meets_min_ratio(small_size, min_jaccard, large_size))
        .groupBy(_PAIR_COLUMNS)
        .agg((F.count("*") + max_suffix_overlap).alias("most_shared"))
        .filter(_meets_jaccard_threshold(F.col("most_shared"), min_jaccard))
        .select(_PAIR_COLUMNS)
    )


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs. Duplicate sets increase only the size of the output."""
    small, large = (
        _prefix_columns(owners.drop("size"), side, "set", "owner")
        for side in ("small", "large")
    )
    with_small_owner = _join_many_to_many(matches, small, "small_set")
    owner_structs = [
        F.struct(
            F.col(f"{side}_owner").alias("owner"), F.col(f"{side}_size").alias("size")
        )
        for side in ("small", "large")
    ]
    first = F.least(*owner_structs)
    second = F.greatest(*owner_structs)
    overlap = F.col("shared")
    return (
        _join_many_to_many(with_small_owner, large, "large_set")
        .filter("small_set != large_set OR small_owner < large_owner")
        .select(
            first["owner"].alias("owner_a"),
            second["owner"].alias("owner_b"),
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
            overlap,
            (overlap / _union_size(overlap)).alias("jaccard"),
        )
    )


def _join_many_to_many(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join with salting, since adaptive skew handling sees input size but not join fan-out."""
    return salted_join(left, right, join_key, rows_per_salt=PAIRED_ROWS_PER_SALT)


def _prefix_columns(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})


def _meets_min_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check ``count >= min_ratio * total`` in integer arithmetic, so boundary cases are kept."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _union_size(overlap: Column) -> Column:
    return F.col("small_size") + F.col("large_size") - overlap


def _meets_jaccard_threshold(overlap: Column, min_jaccard: Fraction) -> Column:
    return _meets_min_ratio(overlap, min_jaccard, _union_size(overlap))
