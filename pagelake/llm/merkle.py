"""Merkle manifest of a corpus: a single root hash plus an inclusion proof for each document.

Each group of documents, such as a language, has its own tree, and their roots (*subroots*) are the
leaves of a top-level tree. Nodes are labelled by (level, index), so children sort before their
parent. This allows time-forward processing (Chiang et al., "External-Memory Graph Algorithms", SODA
1995): a forward pass visits nodes in label order and sends their digests through a priority queue.
A backward pass then sends each child the rest of its proof. Neither needs random access to nodes.

The queue is external, with one materialized table per *tier* of a few levels. A shuffle partitions
each tier into *tiles*, which are subtrees of bounded size, and a task keeps one tile's messages in
a heap. Messages to nodes outside the tile go to the next tier's table. A tree of any size is thus
distributed across all tasks, and the last pass emits the document proofs without shuffling them.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.llm.documents import column_named, aggregate_for_skew_join
from pagelake.operators.ordering import with_row_number
from pagelake.workspace import materialize, materialize_with_metric, materialized

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level from leaf to root: the sibling digests to the left and right of the path.
_PROOF_TYPE = "array<struct<before: string, after: string>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_FORWARD_SCHEMA = "tree string, index bigint, digest string, is_root boolean"
_BACKWARD_COLUMNS = ["subroot", "root", "proof"]

_NodeLabel = tuple[int, int]
_Proof = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and the number of levels a task processes at once."""

    fan_out: int = 8
    # Only affects how the work is partitioned, never the digests.
    tile_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.tile_levels < 1:
            raise ValueError(f"Invalid shape: {self}")

    @property
    def tile_width(self) -> int:
        """The number of nodes in the bottom level of a full tile."""
        return self.fan_out**self.tile_levels


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash the fields with SHA-256, encoding each as ``<UTF-8 length>:<text>`` or ``-`` if null."""
    texts = (column_named(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without the rest of the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a corpus. They hold ids and digests, but no text."""

    fields: Sequence[str]
    groups: "_Forest"
    crown: "_Forest"

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        group_col: str = "lang",
        fields: Sequence[str] = LEAF_FIELDS,
        shape: TreeShape = TreeShape(),
    ) -> Self:
        """Build a manifest by hashing each row's ``fields`` into a leaf; other columns are ignored.

        A group's leaves are sorted by ``doc_id`` (nulls last), then by digest. Duplicate rows each
        get a leaf. Until one node remains, every ``fan_out`` consecutive nodes, including a final
        partial batch, are replaced by the SHA-256 of their hex digests. Subroots are sorted by the
        bytes of their group; null is a valid group and sorts first. Null and empty fields hash
        differently, and texts are never truncated. An empty table has no root and no proofs.
        """
        hashed = documents.select(
            column_named(group_col).cast("string").alias("tree"),
            leaf_digest(fields).alias("digest"),
            "doc_id",
        )
        with materialized(hashed) as leaves:
            groups = _Forest.grow(
                _index_leaves(leaves, F.asc_nulls_last("doc_id"), "digest"), shape
            )
        subroots = groups.roots.withColumnRenamed("tree", "group").withColumn(
            "tree", F.lit("")
        )
        return cls(
            fields, groups, _Forest.grow(_index_leaves(subroots, "group"), shape)
        )

    def root(self) -> str | None:
        """Return the root digest of the corpus, or ``None`` if it is empty."""
        root_row = self.crown.roots.first()
        return root_row and root_row.digest

    def subroots(self) -> DataFrame:
        """Return each ``group`` and its ``subroot``, for locating differences between corpora."""
        return self.groups.roots.select(
            F.col("tree").alias("group"), F.expr("digest AS subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each document's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        Use :func:`compute_root_from_proof` to verify a proof.
        """
        return self._with_proofs(self.groups.tiers[0])

    def audit(self, corpus_copy: DataFrame) -> DataFrame:
        """Return :meth:`proofs` with the result of verifying each ``doc_id`` in ``corpus_copy``.

        ``folded_root`` is the root recomputed from the copy's leaf and the original siblings, and
        ``verified`` is true if it equals the manifest root. A missing row has a null
        ``folded_root`` and is not verified. If several rows share an id, the one matching the leaf
        is used, falling back to the smallest digest.
        """
        id_key = F.struct("doc_id").alias("identity")
        digest = leaf_digest(self.fields)
        copy_leaves = materialize(corpus_copy.select(id_key, digest.alias("digest")))
        leaves = (
            self.groups.tiers[0]
            .join(
                aggregate_for_skew_join(
                    copy_leaves, "digest", F.first("digest").alias("same")
                ),
                "digest",
                "left",
            )
            .select("*", id_key)
            .join(
                aggregate_for_skew_join(
                    copy_leaves, "identity", F.min("digest").alias("other")
                ),
                "identity",
                "left",
            )
            .select(
                "tree",
                "index",
                "digest",
                "doc_id",
                F.coalesce("same", "other").alias("shown"),
            )
        )
        return (
            self._with_proofs(leaves, "shown")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("shown")
        )

    def unlisted(self, corpus_copy: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for the rows added or changed in ``corpus_copy``."""
        copy_leaves = corpus_copy.select(
            "doc_id", leaf_digest(self.fields).alias("digest")
        )
        unmatched = copy_leaves.join(self.groups.tiers[0], "digest", "left_anti")
        return unmatched.select("doc_id", F.col("digest").alias("leaf"))

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        digest = F.col("digest")
        root_cols = {
            "subroot": digest,
            "root": digest,
            "proof": F.array().cast(_PROOF_TYPE),
        }
        subroots = self.crown.deliver(
            self.crown.roots.withColumns(root_cols), self.crown.tiers[0]
        )
        group_roots = subroots.withColumns({"tree": F.col("group"), "subroot": digest})
        leaf_proofs = self.groups.deliver(group_roots, leaves)
        return leaf_proofs.select(
            "doc_id", digest.alias("leaf"), *_BACKWARD_COLUMNS, *extra_cols
        )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees after the forward pass: one queue table per tier, plus the ``roots``.

    Each message holds the ``digest`` of the node at ``index`` in the tier's bottom level of a
    ``tree``. Each root records the ``tier`` in which its tree was completed.
    """

    shape: TreeShape
    tiers: list[DataFrame]
    roots: DataFrame

    @classmethod
    def grow(cls, leaves: DataFrame, shape: TreeShape) -> Self:
        tiers = []
        roots = []
        queue = leaves
        pending = True
        while pending:
            tile_roots = _run_forward_pass(
                queue.select("tree", "index", "digest"), shape
            )
            messages, pending = materialize_with_metric(
                tile_roots, F.count_if(~F.col("is_root"))
            )
            tier = F.lit(len(tiers)).alias("tier")
            roots.append(messages.filter("is_root").select("tree", "digest", tier))
            tiers.append(queue)
            queue = messages.filter("NOT is_root").drop("is_root")
        return cls(shape, tiers, reduce(DataFrame.union, roots))

    def deliver(self, roots: DataFrame, leaves: DataFrame) -> DataFrame:
        """Propagate :data:`_BACKWARD_COLUMNS` from roots to leaves, extending the proofs."""
        root_proofs = roots.select(
            "tree", F.lit(0).cast("bigint").alias("tile"), *_BACKWARD_COLUMNS, "tier"
        )
        parent_proofs = []
        for tier, queue in reversed(list(enumerate([leaves, *self.tiers[1:]]))):
            tier_roots = root_proofs.filter(F.col("tier") == tier).drop("tier")
            tile_proofs = reduce(DataFrame.union, parent_proofs, tier_roots)
            node_proofs = _run_backward_pass(queue, tile_proofs, self.shape)
            parent_proofs = [
                node_proofs.select(
                    "tree", F.col("index").alias("tile"), *_BACKWARD_COLUMNS
                )
            ]
        return node_proofs


def _index_leaves(leaves: DataFrame, *order_by: Column | str) -> DataFrame:
    """Materialize the leaves with their ``index`` within each tree.

    The input partition id is the final tiebreaker, which avoids skew when many rows tie.
    """
    keyed = leaves.withColumns(
        {"key": F.struct("tree"), "origin": F.spark_partition_id()}
    )
    numbered = with_row_number(keyed, "number", ["key"], [*order_by, "origin"])
    return materialize(
        numbered.select(*leaves.columns, (F.col("number") - 1).alias("index"))
    )


def _group_by_tile(queue: DataFrame, shape: TreeShape) -> GroupedData:
    return queue.withColumn("tile", F.expr(f"index DIV {shape.tile_width}")).groupBy(
        "tree", "tile"
    )


def _run_forward_pass(queue: DataFrame, shape: TreeShape) -> DataFrame:
    """Reduce each tile of a tier to a single message holding its root digest."""

    def hash_tile(messages: pa.Table) -> pa.Table:
        tile = _Tile(shape, messages)
        output = {
            "index": [tile.number],
            "digest": [tile.digest],
            "is_root": [tile.is_whole_tree],
        }
        return pa.table({"tree": messages["tree"][:1], **output})

    return _group_by_tile(queue, shape).applyInArrow(hash_tile, _FORWARD_SCHEMA)


def _run_backward_pass(
    queue: DataFrame, tile_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a tier's messages, given one proof per tile."""

    def attach_proofs(messages: pa.Table, tile_proof: pa.Table) -> pa.Table:
        tile, (parent,) = _Tile(shape, messages), tile_proof.to_pylist()
        proofs = tile.sweep_back(
            tuple((step["before"], step["after"]) for step in parent["proof"])
        )
        result = tile.messages.drop_columns("tile")
        for name in ("subroot", "root"):
            result = result.append_column(name, pa.repeat(parent[name], len(proofs)))
        return result.append_column("proof", pa.array(proofs, _ARROW_PROOF_TYPE))

    schema = StructType(
        [*queue.schema, *tile_proofs.select(_BACKWARD_COLUMNS).schema]
    ).toNullable()
    tiles = _group_by_tile(queue, shape).cogroup(tile_proofs.groupBy("tree", "tile"))
    return tiles.applyInArrow(attach_proofs, schema)


class _Tile:
    """A subtree after its forward pass. Node labels are relative to the tile's first node."""

    def __init__(self, shape: TreeShape, messages: pa.Table):
        self.messages = messages.sort_by("index")
        self.number = messages["tile"][0].as_py()
        # A full first tile may also be the whole tree. The next tier detects that as a single node.
        self.is_whole_tree = self.number == 0 and len(messages) < shape.tile_width
        self._shape = shape
        self._children: dict[_NodeLabel, list[str]] = {}
        self._height, self.digest = self._sweep_forward(
            self.messages["digest"].to_pylist()
        )

    def _sweep_forward(self, digests: list[str]) -> tuple[int, str]:
        """Return the tile root's level and digest. Messages are (recipient, sender, digest)."""
        queue = [((0, index), 0, digest) for index, digest in enumerate(digests)]
        while True:
            level, index = label = queue[0][0]
            child_digests = []
            while queue and queue[0][0] == label:
                child_digests.append(heappop(queue)[2])
            self._children[label] = child_digests
            joined = "".join(child_digests)
            digest = hashlib.sha256(joined.encode()).hexdigest() if level else joined
            if level == self._shape.tile_levels or (self.is_whole_tree and not queue):
                return level, digest
            heappush(queue, ((level + 1, index // self._shape.fan_out), index, digest))

    def sweep_back(self, root_proof: _Proof) -> list[_Proof]:
        """Return the bottom-level nodes' proofs in order. Negated labels reverse the heap order."""
        queue = [((-self._height, 0), root_proof)]
        proofs = []
        while queue:
            negated_label, proof = heappop(queue)
            level = -negated_label[0]
            index = -negated_label[1]
            if not level:
                proofs.append(proof)
                continue
            children = self._children[level, index]
            first_child = index * self._shape.fan_out
            for offset in range(len(children)):
                step = "".join(children[:offset]), "".join(children[offset + 1 :])
                heappush(queue, ((1 - level, -first_child - offset), (step, *proof)))
        return proofs[::-1]
