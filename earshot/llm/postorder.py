"""Merkle trees stored as append-only logs in postorder: each node is written right after its last child.

Each group of ``arity`` consecutive nodes on a level, including a final partial group, has one parent:
the SHA-256 of their concatenated hex digests. No pointers are stored, because a node's position in
the log can be computed from the sizes of the subtrees completed before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

DIGEST_BYTES = 32


def tree_height(n_leaves: int, arity: int) -> int:
    """Return the number of levels needed to reduce ``n_leaves`` leaves to a single root."""
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


@dataclass(frozen=True)
class TreeShape:
    """Layout of a tree with ``n_leaves`` leaves. ``height`` may exceed the minimum at a larger tree's right edge."""

    n_leaves: int
    arity: int
    height: int

    def width(self, level: int) -> int:
        """Return the number of nodes on a level. The leaves are level 0."""
        return (self.n_leaves - 1) // self.arity**level + 1

    def position(self, level: int, indices: np.ndarray) -> np.ndarray:
        """Return the log positions of the given nodes on a level.

        A node is stored ``level`` entries after its last leaf. That leaf is preceded by one entry for
        each complete subtree of any height to its left.
        """
        last_leaf = np.minimum((indices + 1) * self.arity**level, self.n_leaves) - 1
        return level + sum(
            last_leaf // self.arity**height for height in range(self.height + 1)
        )

    def append(self, leaves: Iterable[str]) -> Iterator[str]:
        """Yield all node digests in postorder, buffering only one incomplete sibling group per level."""
        level_buffers: list[list[str]] = [[] for _ in range(self.height)]
        for leaf_count, node in enumerate(leaves, 1):
            yield node
            for siblings in level_buffers:
                siblings.append(node)
                if len(siblings) < self.arity and leaf_count < self.n_leaves:
                    break
                node = hashlib.sha256("".join(siblings).encode()).hexdigest()
                siblings.clear()
                yield node

    def read(self, log: bytes, level: int, indices: np.ndarray) -> list[str]:
        """Read the hex digests of the given nodes on a level."""
        offsets = self.position(level, indices) * DIGEST_BYTES
        return [
            log[offset : offset + DIGEST_BYTES].hex() for offset in offsets.tolist()
        ]

    def proofs(
        self, log: bytes, leaf_indices: np.ndarray
    ) -> list[list[tuple[str, str]]]:
        """Build each leaf's inclusion proof: the concatenated (left, right) sibling digests per level, bottom-up."""
        proofs: list[list[tuple[str, str]]] = [[] for _ in leaf_indices]
        for level in range(self.height):
            parents, positions = np.divmod(
                leaf_indices // self.arity**level, self.arity
            )
            unique_parents, inverse = np.unique(parents, return_inverse=True)
            children = (
                unique_parents[:, None] * self.arity + np.arange(self.arity)
            ).ravel()
            digests = self.read(log, level, children[children < self.width(level)])
            for proof, start, position in zip(
                proofs, (inverse * self.arity).tolist(), positions.tolist(), strict=True
            ):
                siblings = digests[start : start + self.arity]
                proof.append(
                    ("".join(siblings[:position]), "".join(siblings[position + 1 :]))
                )
        return proofs
