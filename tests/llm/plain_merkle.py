"""Pure-Python reference implementation of the Merkle manifest, with all tree levels in memory."""

from __future__ import annotations

import hashlib


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_sibling, right_sibling in proof:
        node = sha256(left_sibling, node, right_sibling)
    return node


def build_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof, as (left, right) siblings per level."""
    nodes, proofs = leaves, [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for leaf_index, proof in enumerate(proofs):
            pair_index, side = divmod(leaf_index >> len(proof), 2)
            proof.append(
                (
                    "".join(pairs[pair_index][:side]),
                    "".join(pairs[pair_index][side + 1 :]),
                )
            )
        nodes = [sha256(*pair) for pair in pairs]
    return nodes[0], proofs


def build_proofs(rows: list[dict]) -> list[tuple]:
    """Return the id, leaf hash, subroot, root and inclusion proof for every row."""
    rows_by_lang: dict[tuple, list] = {}
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
    ):
        rows_by_lang.setdefault(
            (row["lang"] is not None, (row["lang"] or "").encode()), []
        ).append(row)
    sorted_groups = [rows_by_lang[key] for key in sorted(rows_by_lang)]
    subtrees = [build_tree(list(map(hash_leaf, group))) for group in sorted_groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        (row["doc_id"], hash_leaf(row), subroot, root, (*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
