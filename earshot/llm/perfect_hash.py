"""A minimal perfect hash table using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are 128-bit digests, given as rows of two 64-bit integers. The first half selects a bucket, and
the bucket's pilot maps its keys to collision-free slots. There are exactly as many slots as keys.
Each slot stores the second half as a fingerprint, used to reject keys that are not in the table.

A serialized table stores all pilots followed by all slots, so a lookup takes two small reads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from earshot.llm.arrays import lengths_to_offsets, splitmix64

_PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHashTable:
    """The layout of a table with ``size`` keys and values of a single NumPy dtype."""

    size: int
    value_type: np.dtype

    @property
    def _n_buckets(self) -> int:
        return self.size // _KEYS_PER_BUCKET + 1

    @property
    def _slot_type(self) -> np.dtype:
        return np.dtype([("fingerprint", "<u8"), ("value", self.value_type)])

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys[..., 0] % self._n_buckets).astype(np.int64)

    def _slots(self, keys: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        """Return each key's slot index. A non-negative pilot is a hash seed; a negative one encodes the slot."""
        hashed = (
            splitmix64(
                keys[..., 0] ^ splitmix64(keys[..., 1] + pilots.astype(np.uint64))
            )
            % self.size
        )
        return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))

    def _find_pilots(self, keys: np.ndarray) -> np.ndarray:
        """Find a collision-free pilot per bucket, largest first. Buckets of equal size try each seed together."""
        buckets = self._buckets(keys)
        sizes = np.bincount(buckets, minlength=self._n_buckets)
        keys_by_bucket = keys[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)
        pilots = np.zeros(self._n_buckets, _PILOT_DTYPE)
        occupied = np.zeros(self.size, bool)
        for size in range(sizes.max(), 1, -1):
            pending = np.flatnonzero(sizes == size)
            while len(pending):
                slots = self._slots(
                    keys_by_bucket[offsets[pending, None] + np.arange(size)],
                    pilots[pending, None],
                )
                collision_free = ~occupied[slots].any(axis=1)
                _, inverse, counts = np.unique(
                    slots[collision_free].ravel(),
                    return_inverse=True,
                    return_counts=True,
                )
                collision_free[collision_free.copy()] = (
                    counts[inverse].reshape(-1, size) == 1
                ).all(axis=1)
                occupied[slots[collision_free]] = True
                pending = pending[~collision_free]
                pilots[pending] += 1
        pilots[sizes == 1] = ~np.flatnonzero(~occupied)
        return pilots

    def build(self, keys: np.ndarray, values: np.ndarray) -> bytes:
        """Build a serialized table that maps distinct ``keys`` to ``values``."""
        if len(np.unique(keys, axis=0)) != self.size:
            raise ValueError(f"the table takes exactly {self.size} distinct keys")
        pilots = self._find_pilots(keys)
        slot_indices = self._slots(keys, pilots[self._buckets(keys)])
        slots = np.zeros(self.size, self._slot_type)
        slots["fingerprint"][slot_indices], slots["value"][slot_indices] = (
            keys[:, 1],
            values,
        )
        return pilots.tobytes() + slots.tobytes()

    def find_all(self, table: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an in-memory table, returning a mask of the keys found and their values."""
        pilots = np.frombuffer(table, _PILOT_DTYPE, self._n_buckets)
        slots = np.frombuffer(table, self._slot_type, self.size, pilots.nbytes)
        entries = slots[self._slots(keys, pilots[self._buckets(keys)])]
        found = entries["fingerprint"] == keys[:, 1]
        return found, entries["value"][found]

    def find(
        self, read_at: Callable[[int, int], bytes], key: np.ndarray
    ) -> np.void | None:
        """Look up one key in a stored table through ``read_at(n_bytes, offset)``. Return None if it is absent."""
        pilot = np.frombuffer(
            read_at(
                _PILOT_DTYPE.itemsize, int(self._buckets(key)) * _PILOT_DTYPE.itemsize
            ),
            _PILOT_DTYPE,
        )
        slot_size = self._slot_type.itemsize
        offset = (
            self._n_buckets * _PILOT_DTYPE.itemsize
            + int(self._slots(key[None], pilot)[0]) * slot_size
        )
        (slot,) = np.frombuffer(read_at(slot_size, offset), self._slot_type)
        return slot["value"] if slot["fingerprint"] == key[1] else None
