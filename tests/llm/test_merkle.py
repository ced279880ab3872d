import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagelake.llm.documents import SCHEMAS
from pagelake.llm.jobs import merkle_manifest
from pagelake.llm.merkle import (
    Manifest,
    TreeShape,
    compute_root_from_proof,
    proof_digest,
)
from pagelake.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.plain_merkle import (
    digest,
    reference_root_from_proof,
    reference_leaf_hash,
    reference_proofs,
)
from tests.support.metrics import measured
from tests.support.tables import assert_same_rows

CONFLICTING_COLUMNS = [
    "tree",
    "index",
    "digest",
    "tile",
    "key",
    "leaf",
    "root",
    "proof",
    "a.b",
]


def make_document(doc_id, lang, text="text", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def table(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def test_sample_matches_reference_tree(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(merkle_manifest(spark, sample_dir), reference_proofs(rows))


def test_varied_tree_sizes_and_edge_cases_match_reference_across_tiles_and_tiers(spark):
    """Tiles have four leaves. Some names sort differently by UTF-8 bytes and by UTF-16 units."""
    names = ["", "Z", "\uffff", "\U0001f600", *(f"lang {i}" for i in range(14))]
    ids = [7 * i % 19 - 9 for i in range(len(names))]
    rows = [
        make_document(doc_id, name)
        for size, name in enumerate(names, 1)
        for doc_id in ids[:size]
    ]
    rows += [
        make_document(doc_id, None, text, source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    manifest = Manifest.build(
        table(spark, rows), shape=TreeShape(fan_out=2, tile_levels=2)
    )
    expected = reference_proofs(rows, fan_out=2)

    leaf, proof = F.col("leaf"), F.col("proof")
    assert_same_rows(
        manifest.proofs().select(
            "*", compute_root_from_proof(leaf, proof), proof_digest(proof)
        ),
        [(*row, row[3], digest(*map("".join, row[4]))) for row in expected],
    )
    assert manifest.root() == expected[0][3]
    subroots = dict(manifest.subroots().collect())
    assert set(subroots) == {None, *names} and subroots[""] == reference_leaf_hash(
        rows[0]
    )


def test_audit_distinguishes_unchanged_changed_missing_and_added_rows(spark):
    unchanged = [
        make_document(1, "en"),
        make_document(5, "en", "one"),
        make_document(None, None, None, None),
    ]
    changes = [
        (make_document(2, "en", "Text"), make_document(2, "en")),
        (make_document(3, "de", None), make_document(3, "de", "")),
        (make_document(6, "de"), make_document(6, "en")),
    ]
    missing = make_document(4, "de")
    duplicate_id_row = make_document(5, "en", "two")
    added = make_document(9, "fr")
    rows = [*unchanged, missing, duplicate_id_row, *(before for before, _ in changes)]
    modified_df = table(
        spark, [*unchanged, *unchanged, added, *(after for _, after in changes)]
    )
    changed_leaves = {
        reference_leaf_hash(before): reference_leaf_hash(after)
        for before, after in changes
    }
    changed_leaves |= {
        reference_leaf_hash(missing): None,
        reference_leaf_hash(duplicate_id_row): reference_leaf_hash(unchanged[1]),
    }

    expected = []
    for row in reference_proofs(rows):
        leaf = changed_leaves.get(row[1], row[1])
        expected.append(
            (
                *row,
                leaf and reference_root_from_proof(leaf, row[4]),
                row[1] not in changed_leaves,
            )
        )
    manifest = Manifest.build(table(spark, rows))
    assert_same_rows(manifest.audit(modified_df), expected)
    assert {row.doc_id for row in manifest.unlisted(modified_df).collect()} == {
        2,
        3,
        6,
        9,
    }


def test_skewed_language_is_distributed_across_tasks_without_shuffling_proofs(
    spark, as_on_a_cluster, tmp_path
):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'en' AS lang")
    manifest = Manifest.build(
        documents, fields=["doc_id"], shape=TreeShape(tile_levels=3)
    )
    with measured(spark, tmp_path) as metrics:
        proofs = materialize(
            manifest.proofs().withColumn("task", F.spark_partition_id())
        )
    assert metrics.total["bytes_shuffled"] < 20_000 * 2 * 64
    is_valid_proof = (
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == manifest.root()
    )
    rows_per_task = [
        row[1]
        for row in proofs.filter(is_valid_proof).groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 7_000


def test_empty_table_has_no_root_and_invalid_shape_raises(spark):
    manifest = Manifest.build(table(spark, []))
    assert manifest.root() is None and manifest.audit(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="Invalid shape"):
        TreeShape(fan_out=1)
