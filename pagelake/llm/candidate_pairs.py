"""Generate near-duplicate candidate pairs without an all-pairs comparison of any large group.

A ``node`` is a distinct set of shingles, and a ``star`` is a cluster of nodes already known to be
connected. Only pairs from different clusters need to be compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.documents import aggregate_for_skew_join
from pagelake.llm.minhash import Similarity
from pagelake.workspace import IterationCheckpointer, materialize_with_metric

# A task compares sketches in tiles of about TILE_SIDE x TILE_SIDE pairs.
TILE_SIDE = 1024
# A bucket is hot if it has more outliers (members outside its largest cluster) than this. Up to
# this limit, comparing a member's sketch is still cheaper than shuffling its shingles.
MAX_STRAYS = 1024
# Lower limit for texts too long to sample in full, as many of their pairs go on to be shuffled.
MAX_LONG_OUTLIERS = 32


def find_hub_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each ``node`` with the hubs (``other``) whose sketches match, including their reach."""
    members = candidates.select("*", F.explode("buckets").alias("bucket"))
    max_reach_node = F.max(
        F.struct("reach", F.col("node").alias("other"), "size", "sketch")
    )
    hubs = (
        aggregate_for_skew_join(members, "bucket", max_reach_node.alias("hub"))
        .select("bucket", "hub.*")
        .select("bucket", "other", "reach", *similarity.sketch_columns("other"))
    )
    return (
        members.select("bucket", "node", *similarity.sketch_columns("node"))
        .join(hubs, "bucket")
        .filter(
            (F.col("node") != F.col("other"))
            & similarity.sketches_agree("node", "other")
        )
        .select("node", "other", "reach")
        .distinct()
    )


def find_cross_cluster_candidates(
    clusters: DataFrame, texts: DataFrame, similarity: Similarity, num_partitions: int
) -> DataFrame:
    """Return all candidate pairs (``node``, ``other``) from different clusters that share a bucket.

    A bucket's outliers are normally compared with all of its members. That would be quadratic in a
    hot bucket, such as pages sharing a site template, so those members are paired by their rarest
    shingles instead. This prefix filter is also exact, and shared boilerplate produces no pairs.
    """
    members = clusters.drop("key").withColumn("bucket", F.explode("buckets"))
    max_outliers = F.when(
        F.col("longest") > similarity.samples, MAX_LONG_OUTLIERS
    ).otherwise(MAX_STRAYS)
    is_hot = F.col("strays") > max_outliers
    multi_cluster_members, has_hot_buckets = materialize_with_metric(
        _filter_multi_cluster_buckets(members).repartition(num_partitions),
        F.bool_or(is_hot),
    )
    pairs = (
        _find_pairs_by_sketch(
            multi_cluster_members.filter(~is_hot), similarity, "buckets"
        )
        .filter("bucket = array_min(array_intersect(buckets, other_buckets))")
        .select("node", "other")
    )
    if not has_hot_buckets:
        return pairs
    hot_nodes = (
        multi_cluster_members.filter(is_hot)
        .select("node", "star", "size")
        .distinct()
        .join(texts, "node")
    )
    return pairs.union(
        _find_pairs_by_prefix_filter(hot_nodes, clusters, similarity, num_partitions)
    ).distinct()


def _find_pairs_by_prefix_filter(
    hot_nodes: DataFrame,
    clusters: DataFrame,
    similarity: Similarity,
    num_partitions: int,
) -> DataFrame:
    """Find pairs by prefix and positional filtering, as in Xiao, Wang, Lin and Yu (WWW 2008).

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of
    either suffix starting at their first shared shingle. This gives each shingle its ``room``: the
    maximum size of a matching set whose overlap starts there. Only the first few shingles allow any
    match, and those are used as bucket keys.
    """
    checkpointer = IterationCheckpointer()
    percent = similarity.min_percent
    shingles = F.explode(similarity.shingles(F.col("text"))).alias("bucket")
    postings = checkpointer.store(
        hot_nodes.repartition(num_partitions).select("node", "star", "size", shingles)
    )

    spans_clusters = (F.min("star") != F.max("star")).alias("is_mixed")
    shared_shingles = aggregate_for_skew_join(
        postings, "bucket", F.count("*").alias("n"), spans_clusters
    ).filter("is_mixed")
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "bucket")))["bucket"]
    prefixes, prefix_count = checkpointer.store_measuring(
        postings.join(shared_shingles, "bucket")
        .groupBy("node", "star", "size")
        .agg(rarest_first.alias("shared"), F.count("*").alias("n"))
        .selectExpr(
            "node", "star", "size", "n", "posexplode(shared) AS (position, bucket)"
        )
        .withColumn(
            "room", F.expr(f"(n - position) * {100 + percent} DIV {percent} - size")
        )
        .filter(f"100 * room >= {percent} * size")
        .drop("n", "position")
        .repartition(num_partitions),
        F.count("*"),
    )
    if not prefix_count:
        return prefixes.select("node", F.col("node").alias("other"))

    limit_aggs = F.min("size").alias("smallest"), F.max("room").alias("widest")
    size_limits = aggregate_for_skew_join(prefixes, "bucket", *limit_aggs)
    eligible = prefixes.join(size_limits, "bucket").filter(
        "room >= smallest AND size <= widest"
    )
    eligible = checkpointer.store(
        eligible.select(prefixes.columns).repartition(num_partitions)
    )
    members = _filter_multi_cluster_buckets(eligible).join(
        clusters.select("node", "sketch"), "node"
    )
    return (
        _find_pairs_by_sketch(
            checkpointer.store(members.repartition(num_partitions)), similarity, "room"
        )
        .filter("node_size <= other_room AND other_size <= room")
        .select("node", "other")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding each bucket's ``largest`` cluster and stats."""
    bucket_stats = aggregate_for_skew_join(
        members.groupBy("bucket", "star").agg(
            F.expr("count(*) count"), F.expr("max(size) size")
        ),
        "bucket",
        F.max(F.struct("count", "star"))["star"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.sum("count").alias("members"),
        F.max("size").alias("longest"),
    )
    return members.join(bucket_stats.filter("strays > 0"), "bucket")


def _find_pairs_by_sketch(
    members: DataFrame, similarity: Similarity, extra_col: str
) -> DataFrame:
    """Return cross-cluster pairs (``node``, ``other``) with a shared bucket and matching sketches.

    One side is always an outlier, so a large bucket costs members x outliers comparisons instead of
    members squared. The join is split into tiles of bounded size. Both sides keep ``extra_col``.
    """
    counts = {"row": F.col("strays"), "column": F.col("members")}
    tile_counts = {axis: F.ceil(count / TILE_SIDE) for axis, count in counts.items()}

    def assign_tile(axis: str) -> Column:
        return F.pmod(F.xxhash64("node"), tile_counts[axis]).alias(axis)

    def explode_tiles(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0), tile_counts[axis] - 1)).alias(axis)

    in_largest = (F.col("star") == F.col("largest")).alias("in_largest")
    outliers = members.filter(~in_largest).select(
        *(
            "bucket",
            assign_tile("row"),
            explode_tiles("column"),
            "node",
            "star",
            extra_col,
        ),
        *similarity.sketch_columns("node"),
    )
    all_members = members.select(
        *(
            "bucket",
            explode_tiles("row"),
            assign_tile("column"),
            "node",
            "star",
            extra_col,
            in_largest,
        ),
        *similarity.sketch_columns("other"),
    ).withColumnsRenamed(
        {"node": "other", "star": "other_star", extra_col: f"other_{extra_col}"}
    )
    return (
        outliers.join(all_members, ["bucket", *tile_counts])
        .filter("star != other_star AND (in_largest OR node < other)")
        .filter(similarity.sketches_agree("node", "other"))
    )
