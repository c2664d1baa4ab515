"""Pure-Python reference implementation of the Merkle tree manifest, computed level by level."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable

Proof = list[tuple[str, str]]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: Iterable) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def levels(nodes: list[str], arity: int) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *levels(
            [
                digest("".join(nodes[i : i + arity]))
                for i in range(0, len(nodes), arity)
            ],
            arity,
        ),
    ]


def proof(tree: list[list[str]], index: int, arity: int) -> Proof:
    steps = []
    for nodes in tree[:-1]:
        group_start = index - index % arity
        steps.append(
            (
                "".join(nodes[group_start:index]),
                "".join(nodes[index + 1 : group_start + arity]),
            )
        )
        index //= arity
    return steps


def compute_root_from_proof(node: str, steps: Proof) -> str:
    for left_siblings, right_siblings in steps:
        node = digest(left_siblings + node + right_siblings)
    return node


def build_row_proofs(
    rows: Iterable[tuple], arity: int = 3
) -> list[tuple[tuple, str, str, Proof]]:
    """Return (row, subroot, root, inclusion proof) for each row of the form (id, source, ...)."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], leaf(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        levels([leaf(row) for row in by_source[source]], arity) for source in sources
    ]
    top_tree = levels([tree[-1][0] for tree in trees], arity)
    return [
        (
            row,
            tree[-1][0],
            top_tree[-1][0],
            proof(tree, row_index, arity) + proof(top_tree, source_index, arity),
        )
        for source_index, (source, tree) in enumerate(zip(sources, trees, strict=True))
        for row_index, row in enumerate(by_source[source])
    ]
