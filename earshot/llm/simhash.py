"""Column expressions for 64-bit SimHash fingerprints (Charikar, 2002) and Hamming distance search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKS = 8
_BLOCK_BITS = 8


@dataclass(frozen=True)
class BitWeightAccumulator:
    """Sums, for each of the 64 bits, the weights of the features whose hash has that bit set.

    Several ``width``-bit counters are packed into each integer, so ``width`` integers hold all 64. They can
    be added and subtracted without unpacking, so a window's total is the difference of two prefix sums.
    """

    width: int

    @classmethod
    def up_to(cls, total_weight: int) -> BitWeightAccumulator:
        return cls(16 if total_weight < 1 << 14 else 32)

    @property
    def _ones(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.width))

    def votes(self, feature_hash: Column, weight: Column) -> list[Column]:
        return [
            F.shiftright(feature_hash, shift).bitwiseAND(self._ones) * weight
            for shift in range(self.width)
        ]

    def fingerprint(self, votes: Sequence[Column], total_weight: Column) -> Column:
        """Set each bit that has over half the total weight. A bias makes exactly those counters set a carry bit."""
        carry_bit = self.width - 2
        bias = ((1 << carry_bit) - 1 - F.shiftright(total_weight, 1)) * self._ones
        majority_bits = (
            F.shiftright(counters + bias, carry_bit).bitwiseAND(self._ones)
            for counters in votes
        )
        return reduce(
            lambda acc, bits: acc.bitwiseOR(bits),
            map(F.shiftleft, majority_bits, range(self.width)),
        )


def _block(fingerprint: Column, block_index: int) -> Column:
    return F.shiftright(fingerprint, block_index * _BLOCK_BITS).bitwiseAND(
        (1 << _BLOCK_BITS) - 1
    )


def _with_probes(df: DataFrame) -> DataFrame:
    """Explode to one row per fingerprint ``block``, with a ``probe`` join key encoding size, block index and bits."""
    probes = [
        F.shiftleft(F.col("size").cast("bigint") * _BLOCKS + i, _BLOCK_BITS)
        + _block(F.col("fingerprint"), i)
        for i in range(_BLOCKS)
    ]
    return df.select("*", F.posexplode(F.array(*probes)).alias("block", "probe"))


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]


def entries_per_item(radius: int) -> int:
    return _BLOCKS * len(_bit_flip_masks(radius))


def build_hamming_index(items: DataFrame, radius: int) -> DataFrame:
    """Index rows by ``size`` and ``fingerprint`` using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` differ by at most ``radius // 8`` bits in at least one of their eight blocks.
    Each item is indexed under every such variant of each block, so an equi-join has no false negatives.
    """
    variants = _with_probes(items).withColumn(
        "flip", F.explode(F.lit(_bit_flip_masks(radius)))
    )
    passthrough_cols = [
        name for name in items.columns if name not in ("size", "fingerprint")
    ]
    return variants.selectExpr(
        "probe ^ flip AS probe", "fingerprint AS item_fingerprint", *passthrough_cols
    )


def join_within_radius(df: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join ``df`` to indexed items of the same ``size`` within Hamming distance ``radius``, emitting each pair once."""
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    matching_blocks = (
        F.when(F.bit_count(_block(diff_bits, i)) <= radius // _BLOCKS, i)
        for i in range(_BLOCKS)
    )
    candidates = (
        _with_probes(df)
        .join(index, "probe")
        .withColumn("distance", F.bit_count(diff_bits))
    )
    matches = candidates.filter(
        (F.col("distance") <= radius) & (F.col("block") == F.coalesce(*matching_blocks))
    )
    return matches.drop("probe", "block", "item_fingerprint")
