"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from collections import defaultdict
from hashlib import sha256

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes, fan_out):
    """Return the root hash and each leaf's inclusion proof (left and right siblings per level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:position]),
                    "".join(sibling_groups[group_index][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_proofs(rows, fan_out=8):
    """Return the document ID, leaf hash, subroot, root and inclusion proof for every row."""
    leaves_by_lang = defaultdict(list)
    for row in rows:
        leaves_by_lang[row["lang"]].append(
            (row["doc_id"] is None, row["doc_id"], reference_leaf_hash(row))
        )
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    leaf_groups = [sorted(leaves_by_lang[lang]) for lang in langs]
    subtrees = [
        reference_tree([leaf for *_, leaf in group], fan_out) for group in leaf_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            leaf_groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def reference_root_from_proof(node_hash, proof):
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash
