"""K2-treap (Brisaboa et al., 2014): a sparse integer matrix stored as a max-heap-ordered quadtree.

Each node covers a square cell and stores its maximum point; the remaining points go to its quadrants.
Nodes are stored in level order without pointers: a 4-bit mask marks the non-empty quadrants, values
are delta-encoded against the parent, and positions are Z-order (Morton) offsets within the cell.

A query is a set of weighted rows, and a column's score is the weighted sum of its values in those
rows. The cells where a row intersects a column range give an upper bound on its values there. The
search therefore traverses all query rows together, expanding the ranges with the highest bounds first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import lengths_to_offsets, run_starts

# A Morton code holds the column in its even bits and the row in its odd bits.
_COLUMN_BITS = 0x1555555555555555
_ROW_BITS = _COLUMN_BITS << 1
# Each step expands the top quarter of a query's ranges, but at least this many.
_RANGES_PER_STEP = 16

_Table = TypeVar("_Table", bound=tuple)


class Queries(NamedTuple):
    """Concatenated ``rows`` and ``weights`` of a query batch, sorted by ``owner``, each entry's query index."""

    owner: np.ndarray
    rows: np.ndarray
    weights: np.ndarray


class Hits(NamedTuple):
    query: np.ndarray
    column: np.ndarray
    score: np.ndarray


class _Ranges(NamedTuple):
    """Ranges of ``2 ** height`` columns starting at ``column``, with an upper ``bound`` on the ``query`` score."""

    query: np.ndarray
    column: np.ndarray
    bound: np.ndarray
    height: np.ndarray
    n_paths: np.ndarray


class _Paths(NamedTuple):
    """Traversal state per range and query ``entry``: the current ``node`` for the entry's row and its ``value``.

    A point found on the row in an ancestor is not stored in any descendant, so it is carried down as
    a ``pinned`` path. Pinned paths precede the row's active path, in descending order of value.
    """

    entry: np.ndarray
    node: np.ndarray
    value: np.ndarray
    pinned: np.ndarray


def _take_rows(table: _Table, selector: np.ndarray) -> _Table:
    return type(table)(*(column[selector] for column in table))


def _concat_tables(tables: Sequence[_Table]) -> _Table:
    return type(tables[0])(*map(np.concatenate, zip(*tables, strict=True)))


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before each bit for Morton encoding. Values must be below 2 ** 31."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread = (spread | spread << shift) & (2**64 - 1) // (2**shift + 1)
    return spread


def _rank_within_groups(sorted_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's zero-based rank within its group and the size of that group."""
    starts = run_starts(sorted_groups)
    sizes = np.diff(starts, append=len(sorted_groups))
    return np.arange(len(sorted_groups)) - np.repeat(starts, sizes), np.repeat(
        sizes, sizes
    )


def top_k_hits(candidates: Sequence[Hits], k: int, min_scores: np.ndarray) -> Hits:
    """Return the top ``k`` hits per query, breaking ties by lowest column.

    For queries with ``k`` hits, ``min_scores`` is raised in place to at least the k-th score.
    """
    hits = _concat_tables(candidates)
    hits = _take_rows(hits, np.lexsort((hits.column, -hits.score, hits.query)))
    ranks, _ = _rank_within_groups(hits.query)
    np.maximum.at(min_scores, hits.query[ranks == k - 1], hits.score[ranks == k - 1])
    return _take_rows(hits, ranks < k)


NO_HITS = Hits(*np.zeros((3, 0), np.int64))


@dataclass(frozen=True)
class K2Treap:
    """A sparse square matrix of side ``2 ** height``. ``drops`` holds the root's value, then parent-child deltas."""

    height: int
    quadrants: np.ndarray
    drops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> K2Treap:
        """Build a treap from one or more points with distinct coordinates. All inputs must be in [0, 2 ** 31)."""
        height = int(max(rows.max(), columns.max())).bit_length()
        codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(codes)
        codes = codes[order]
        values = values[order].astype(np.int64) << 32
        indices = np.arange(len(order))
        quadrants = []
        deltas = []
        offsets = []
        parent_cells = None
        parent_maxima = None
        for shift in range(2 * height, -1, -2):
            if not len(codes):
                break
            argmax = (
                np.maximum.reduceat(
                    values | indices[: len(values)], run_starts(codes >> shift)
                )
                & 0xFFFFFFFF
            )
            cells = codes[argmax] >> shift
            maxima = values[argmax] >> 32
            offsets.append(codes[argmax] & (1 << shift) - 1)
            if parent_cells is None:
                deltas.append(maxima)
            else:
                parents = np.searchsorted(parent_cells, cells >> 2)
                quadrants.append(
                    np.bincount(parents, 1 << (cells & 3), len(parent_cells))
                )
                deltas.append(parent_maxima[parents] - maxima)
            parent_cells, parent_maxima = cells, maxima
            remaining = np.ones(len(codes), bool)
            remaining[argmax] = False
            codes = codes[remaining]
            values = values[remaining]
        quadrants.append(np.zeros(len(parent_cells)))
        quadrants, deltas, offsets = map(np.concatenate, (quadrants, deltas, offsets))
        return cls(height, quadrants.astype(np.uint8), deltas.astype("<i4"), offsets)

    def to_bytes(self) -> bytes:
        """Serialize as zstd-compressed byte planes, so the mostly zero high bytes take almost no space."""
        arrays = (self.quadrants, self.drops, self.offsets.astype("<i8"))
        planes = np.concatenate(
            [array.view(np.uint8).reshape(len(array), -1).T for array in arrays]
        )
        return np.array([self.height, len(self.drops)], "<i8").tobytes() + pa.compress(
            planes.tobytes(), "zstd", True
        )

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> K2Treap:
        height, n_nodes = np.frombuffer(data, "<i8", 2).tolist()
        planes = np.frombuffer(
            pa.decompress(data[16:], 13 * n_nodes, "zstd"), np.uint8
        ).reshape(13, n_nodes)
        return cls(
            height,
            planes[0],
            planes[1:5].T.ravel().view("<i4"),
            planes[5:].T.ravel().view("<i8"),
        )

    @cached_property
    def _first_child(self) -> np.ndarray:
        """Index of each node's first child. In level order, this follows from a prefix sum of child counts."""
        return (lengths_to_offsets(np.bitwise_count(self.quadrants)) + 1).astype(
            np.int32
        )

    def _halves(
        self, ranges: _Ranges, paths: _Paths, row_codes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[_Ranges, _Paths]]:
        """Yield the left and then the right halves of the ranges, omitting those that no path reaches."""
        range_ids = np.repeat(
            np.arange(len(ranges.query), dtype=np.int32), ranges.n_paths
        )
        shifts = 2 * ranges.height[range_ids] - 2
        rows = row_codes[paths.entry]
        points = self.offsets[paths.node]
        is_on_row = (points ^ rows) & _ROW_BITS & (4 << shifts) - 1 == 0
        is_right = points >> shifts & 1 == 1
        quadrants = self.quadrants[paths.node] * ~paths.pinned
        left_bit = (1 << (rows >> shifts & 2)).astype(np.uint8)
        for half, bit in enumerate((left_bit, left_bit << 1)):
            active = np.flatnonzero(
                np.column_stack([is_on_row & (is_right == half), quadrants & bit != 0])
            )
            source, descends = active >> 1, active & 1 == 1
            range_id = range_ids[source]
            entry = paths.entry[source]
            node = paths.node[source]
            node = np.where(
                descends,
                self._first_child[node] + np.bitwise_count(quadrants & bit - 1)[source],
                node,
            )
            value = paths.value[source] - self.drops[node] * descends
            starts = run_starts(range_id)
            is_entry_max = np.diff(entry, prepend=-1) != 0
            is_entry_max[starts] = True
            parents = _take_rows(ranges, range_id[starts])
            column = parents.column + (half << parents.height - 1)
            bound = weights[entry] * (value * is_entry_max)
            n_paths = np.diff(starts, append=len(range_id))
            halves = _Ranges(
                parents.query,
                column,
                np.add.reduceat(bound, starts),
                parents.height - 1,
                n_paths,
            )
            yield halves, _Paths(entry, node, value, ~descends)

    def top_columns(self, queries: Queries, k: int, min_scores: np.ndarray) -> Hits:
        """Return each query's top ``k`` columns that meet its ``min_scores`` threshold, which is raised in place."""
        row_codes = _spread_bits(queries.rows) << 1
        n_entries = len(queries.rows)
        starts = run_starts(queries.owner)
        zero = np.zeros_like(starts)
        bound = np.add.reduceat(queries.weights, starts) * int(self.drops[0])
        ranges = _Ranges(
            queries.owner[starts],
            zero,
            bound,
            zero + self.height,
            np.diff(starts, append=n_entries),
        )
        root = np.zeros(n_entries, np.int32)
        paths = _Paths(
            np.arange(n_entries, dtype=np.int32), root, root + self.drops[0], root != 0
        )
        hits = NO_HITS
        while len(ranges.query):
            is_hit = (ranges.height == 0) & (ranges.bound >= min_scores[ranges.query])
            if is_hit.any():
                hits = top_k_hits(
                    [hits, Hits(*_take_rows(ranges, is_hit)[:3])], k, min_scores
                )
            is_candidate = (ranges.height > 0) & (
                ranges.bound >= min_scores[ranges.query]
            )
            candidates = np.flatnonzero(is_candidate)
            ranked = candidates[
                np.lexsort((-ranges.bound[candidates], ranges.query[candidates]))
            ]
            ranks, sizes = _rank_within_groups(ranges.query[ranked])
            should_expand = np.zeros_like(is_candidate)
            should_expand[ranked[ranks < np.maximum(sizes // 4, _RANGES_PER_STEP)]] = (
                True
            )
            deferred, to_expand = (
                (
                    _take_rows(ranges, mask),
                    _take_rows(paths, np.repeat(mask, ranges.n_paths)),
                )
                for mask in (is_candidate & ~should_expand, should_expand)
            )
            left, right = self._halves(*to_expand, row_codes, queries.weights)
            ranges, paths = map(_concat_tables, zip(left, right, deferred, strict=True))
        return hits
