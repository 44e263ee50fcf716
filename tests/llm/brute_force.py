"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256
from itertools import groupby


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def build_merkle_tree(
    digests: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        chunks = [digests[i : i + arity] for i in range(0, len(digests), arity)]
        for proof, pos in zip(proofs, positions):
            chunk, offset = chunks[pos // arity], pos % arity
            proof.append(("".join(chunk[:offset]), "".join(chunk[offset + 1 :])))
        digests, positions = [digest(*chunk) for chunk in chunks], [
            pos // arity for pos in positions
        ]
    return digests[0], proofs


def manifest_audit(
    rows: list[tuple], transform_text: Callable, arity: int = 3
) -> list[tuple]:
    """Audit ``doc_id, text, lang, source, n_chars`` rows against their Merkle root.

    Each text is passed through ``transform_text`` before its proof is verified.
    """

    def hash_leaf(doc_id, text, lang, source, n_chars):
        fields = doc_id, source, lang, n_chars, text
        return digest(
            *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
        )

    def sort_key(row):
        source, doc_id = row[3], row[0]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(*row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    trees = [
        build_merkle_tree([hash_leaf(*row) for row in group], arity) for group in groups
    ]
    (root, upper_proofs), audit_rows = (
        build_merkle_tree([subroot for subroot, _ in trees], arity),
        [],
    )
    for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs):
        for row, proof in zip(group, proofs):
            node_hash = hash_leaf(row[0], transform_text(*row[:2]), *row[2:])
            for left, right in proof + upper_proof:
                node_hash = digest(left, node_hash, right)
            proof_hash = digest(*map("".join, proof + upper_proof))
            audit_rows.append(
                (
                    row[0],
                    hash_leaf(*row),
                    subroot,
                    root,
                    proof_hash,
                    node_hash,
                    node_hash == root,
                )
            )
    return audit_rows


def trie_report(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_node = defaultdict(list)
    children_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    leaf_counts, words_saved, report = {}, {}, []
    for node in sorted(ids_by_node, key=len, reverse=True):
        ids, children = ids_by_node[node], children_by_node[node]
        word_count = len(node[-1][1].encode().split()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in children) + (len(ids) - 1) * word_count
        )
        terminal_ids_hash = digest(
            ",".join(str(cid) for cid in ids if len(conversations[cid]) == len(node))
        )
        parent_id = ids_by_node[node[:-1]][0] if node else None
        counts = len(ids), len(children), leaf_counts[node], words_saved[node]
        report.append((ids[0], len(node), parent_id, *counts, terminal_ids_hash))
        children_by_node[node[:-1]].append(node)
    return report
