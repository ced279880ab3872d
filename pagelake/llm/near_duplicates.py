"""Group near-duplicates using LSH candidates, odd sketch filters and exact Jaccard verification.

A cluster of duplicates is never expanded into all of its pairs.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is compared with the *hub* of each of its buckets: the member that shares the most
   buckets with others, which tends to be the text that the rest were copied from. The nodes
   connected by these edges form a cluster, identified by the ``star`` column.
3. Pairs within a cluster are already connected. All other pairs in a bucket that could meet the
   threshold are also compared, so edges that bypass the hubs are not missed.
4. The verified edges between clusters determine the connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.candidate_pairs import find_hub_pairs, find_cross_cluster_candidates
from pagelake.llm.documents import (
    document_key,
    apply_preserving_columns,
    aggregate_for_skew_join,
    with_struct_fields,
)
from pagelake.llm.minhash import Similarity
from pagelake.operators.graph import connected_components
from pagelake.workspace import (
    IterationCheckpointer,
    freeing_shuffles,
    materialize,
    materialize_with_metric,
)

# Candidate tables are far smaller than the corpus that the shuffle partitions are sized for. Write
# one file per this many documents, instead of a tiny file per partition. This requires a shuffle:
# a task that coalesced the partitions of a join would hold all their sort buffers at once.
DOCUMENTS_PER_FILE = 200_000


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts
    as a single shingle, and a text with no words matches nothing. ``component_id`` is the smallest
    id in the connected component, and all rows with that id are ``kept``, including duplicates.
    Rows are matched on text alone. Null ids sort last.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("leader.doc_id")
    return _find_group_representatives(
        documents.select(document_key().alias("key"), "text"), similarity
    ).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each :func:`near_duplicate_groups` group.

    Line deduplication removes exactly the content a near-duplicate shares with its original, so
    ``uncut`` can supply the ``doc_id`` and ``text`` from before that step. A document whose lines
    all appear in its ``uncut`` text is compared in both versions, and is kept only if it is the
    representative of both groups. Documents that appear only in ``uncut`` are ignored.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("key", document_key())
        texts = keyed.select(_versioned_key(is_uncut=False), "text")
        if uncut is not None:
            with freeing_shuffles(df.sparkSession):
                texts = texts.union(materialize(_get_original_texts(keyed, uncut)))
        is_representative = F.every(F.col("key.row") == F.col("leader.row")).alias(
            "leads"
        )
        keep_flags = (
            _find_group_representatives(texts, similarity)
            .groupBy(F.col("key.row").alias("key"))
            .agg(is_representative)
        )
        return _join_by_key(keyed, keep_flags.filter("leads"), "left_semi")

    return apply_preserving_columns(documents, deduplicate)


def _versioned_key(is_uncut: bool) -> Column:
    return F.struct(F.col("key").alias("row"), F.lit(is_uncut).alias("is_uncut")).alias(
        "key"
    )


def _get_original_texts(keyed: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the original text of each row with removed lines, using the maximum text per id."""
    line_hashes = F.array_distinct(
        F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    )
    non_blank = keyed.filter(F.col("text").rlike(r"\S")).select(
        "doc_id", "key", line_hashes.alias("lines")
    )
    return (
        non_blank.join(
            uncut.groupBy("doc_id").agg(F.max("text").alias("text")), "doc_id"
        )
        .filter(
            (F.col("key") != document_key())
            & (F.size(F.array_except("lines", line_hashes)) == 0)
        )
        .select(_versioned_key(is_uncut=True), "text")
    )


def _join_by_key(texts: DataFrame, keyed: DataFrame, how: str = "inner") -> DataFrame:
    """Deduplicate ``texts`` by ``key`` and join it to ``keyed``, shuffling the text only once.

    Duplicates are dropped map-side first. The join key is cast to the other side's exact type: its
    fields become nullable when materialized, and a cast inside the join would add a second shuffle.
    """
    join_key = F.col("key").cast(keyed.schema["key"].dataType)
    return (
        texts.withColumn("key", join_key)
        .dropDuplicates(["key"])
        .join(keyed, "key", how)
    )


def _find_group_representatives(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its group's minimum key as ``leader``."""
    with_signatures = with_struct_fields(
        texts, similarity.signature(F.col("text"))
    ).drop("text")
    signatures, row_count = materialize_with_metric(with_signatures, F.count("*"))
    num_files = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        row_count // DOCUMENTS_PER_FILE,
    )
    with freeing_shuffles(texts.sparkSession):
        nodes = materialize(_deduplicate_shingle_sets(signatures))
        colliding_nodes = _find_shared_buckets(nodes).join(
            nodes.drop("buckets"), "node"
        )
        candidates = materialize(
            _join_by_key(texts, colliding_nodes).repartition(num_files)
        )
        components = _find_connected_components(candidates, similarity, num_files)
    min_keys = aggregate_for_skew_join(components, "star", F.min("key").alias("leader"))
    representatives = nodes.join(
        components.drop("key").join(min_keys, "star"), "node", "left"
    ).select("fingerprint", F.coalesce("leader", "key").alias("leader"))
    return signatures.join(representatives, "fingerprint", "left").select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its minimum ``key``."""
    return (
        signatures.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("key"),
            *(
                F.first(name).alias(name)
                for name in ("size", "buckets", "sketch", "parities")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``buckets`` each node shares with others, and their total size as ``reach``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        members, "bucket", F.count("*").alias("members")
    ).filter("members > 1")
    return (
        members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("members").alias("reach"))
    )


def _find_connected_components(
    suspects: DataFrame, similarity: Similarity, num_files: int
) -> DataFrame:
    """Return each candidate's ``node``, ``key`` and connected component id (``star``)."""
    checkpointer = IterationCheckpointer()

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize(
            _confirmed(pairs, suspects, similarity).repartition(num_files)
        )

    def merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
        if edges.isEmpty():
            return clusters
        assignments = clusters.select("node", "star")
        cluster_edges = edges.join(assignments.toDF("node", "source"), "node")
        cluster_edges = cluster_edges.join(assignments.toDF("other", "target"), "other")
        roots = connected_components(cluster_edges, num_files).withColumnRenamed(
            "node", "star"
        )
        joined = clusters.join(roots, "star", "left").withColumn(
            "star", F.coalesce("root", "star")
        )
        return checkpointer.store(joined.drop("root").repartition(num_files))

    hub_edges = verify_pairs(find_hub_pairs(suspects, similarity))
    # Most edges point to a node's best hub, which leaves few for the connected components step.
    best_hubs = hub_edges.groupBy("node").agg(
        F.max(F.struct("reach", "other"))["other"].alias("hub")
    )
    initial_clusters = suspects.join(best_hubs, "node", "left").select(
        "node",
        "key",
        F.coalesce("hub", "node").alias("star"),
        "size",
        "sketch",
        "buckets",
    )
    clusters = merge_clusters(
        checkpointer.store(initial_clusters.repartition(num_files)), hub_edges
    )
    cross_cluster_edges = verify_pairs(
        find_cross_cluster_candidates(
            clusters, suspects.select("node", "text"), similarity, num_files
        )
    )
    return merge_clusters(clusters, cross_cluster_edges).select("node", "key", "star")


def _confirmed(
    pairs: DataFrame, suspects: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose texts are near-duplicates.

    A text is only shuffled with a pair after that pair passes the parity check.
    """
    left = suspects.select("node", "size", "parities", "text")
    right = left.toDF("other", "other_size", "other_parities", "other_text")
    total_size = F.col("size") + F.col("other_size")
    text_pairs = (
        pairs.join(left.drop("text"), "node")
        .join(right, "other")
        .filter(
            similarity.parities_agree(
                F.col("parities"), F.col("other_parities"), total_size
            )
        )
        .join(left.select("node", "text"), "node")
    )
    is_match = similarity.texts_agree(F.col("text"), F.col("other_text")).alias(
        "linked"
    )
    return (
        with_struct_fields(text_pairs, F.struct(is_match))
        .filter("linked")
        .select(pairs.columns)
    )
