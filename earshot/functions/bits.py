"""Bitsets and fingerprints, which let sets be aggregated map-side instead of collected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName, as_column


def bitset_word_index(number: ColumnOrName) -> Column:
    """Return the index of the 64-bit bitset word that contains an integer's bit."""
    return F.shiftright(number, 6)


def bit_mask(number: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the integer's bit set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        as_column(number).bitwiseAND(63).cast("int"),
    )


def set_fingerprint(member: ColumnOrName) -> Column:
    """Aggregate a group's members into an order-independent 128-bit fingerprint. Members must be distinct."""
    seeds = {"low": 0, "high": 1}
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), member)).alias(name)
            for name, seed in seeds.items()
        )
    )
