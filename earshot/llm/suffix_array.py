"""Build the suffix array and longest common prefix (LCP) array of a table of sequences using DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): once they are ranked by their first
``span`` symbols, pairing each rank with the one ``span`` positions ahead sorts them by twice as many.
A suffix's sort key is its first ``symbol`` and its ``rank``, the number of smaller suffixes starting with
that symbol. Keys therefore stay valid when other ties are broken later, and no global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.sized import Limits
from earshot.operators.batches import concat_pages
from earshot.operators.joins import attach
from earshot.operators.ordering import SORT_ID, with_window_columns, with_sort_ids
from earshot.workspace import materialize_with_metrics

INITIAL_SPAN = 16
_TIE_KEYS = ["symbol", "rank"]


def _common_prefix_length(left: Column, right: Column) -> Column:
    mismatches = F.zip_with(left, right, lambda x, y: F.coalesce(x != y, F.lit(True)))
    return F.array_position(F.array_append(mismatches, True), True).cast("int") - 1


def _break_ties(
    suffixes: DataFrame, span: int, min_lcp: Column, fits_in_task: bool
) -> DataFrame:
    """Rank tied suffixes by the ``next`` array, which extends the compared prefix to ``span`` symbols.

    When a suffix's rank increases, ``parted`` records the span and ``min_lcp``, a lower bound on the LCP with
    its predecessor, whose array is ``previous``. ``equal`` counts the suffixes that are still tied.
    If a tie group may not fit in one task, equal suffixes are pre-aggregated and their counts summed in slices.
    """
    if fits_in_task:
        rank_window = Window.partitionBy(*_TIE_KEYS).orderBy("next")
        with_counts = suffixes.withColumns(
            {
                "up_to": F.count("*").over(rank_window),
                "previous": F.lag("next").over(rank_window),
            }
        )
        tie_window = Window.partitionBy(*_TIE_KEYS, "up_to")
        with_counts = with_counts.withColumns(
            {
                "equal": F.count("*").over(tie_window),
                "previous": F.min("previous").over(tie_window),
            }
        )
    else:
        group_counts = with_sort_ids(
            suffixes.groupBy(*_TIE_KEYS, "next").agg(F.count("*").alias("equal")),
            _TIE_KEYS,
            ["next"],
        )
        running_counts = with_window_columns(
            group_counts,
            _TIE_KEYS,
            sums={"up_to": "equal"},
            previous={"previous": "next"},
        )
        with_counts = attach(
            suffixes.drop("equal"), running_counts.drop(SORT_ID), [*_TIE_KEYS, "next"]
        )
    rank_offset = F.col("up_to") - F.col("equal")
    tie_break = F.when(
        rank_offset > 0, F.struct(F.lit(span).alias("span"), min_lcp.alias("shared"))
    ).otherwise(F.col("parted"))
    return with_counts.withColumns(
        {"rank": F.col("rank") + rank_offset, "parted": tie_break}
    ).drop("next", "previous", "up_to")


def _sort_suffixes(
    sequences: DataFrame, n_symbols: int, initial_span: int, limits: Limits
) -> tuple[DataFrame, int]:
    """Return all suffixes with their final ranks, and the span needed to break all ties.

    Each sequence ends in a unique negative sentinel and is excluded from later iterations once it has no ties.
    """
    unsorted = sequences.select(
        "seq", "symbols", F.posexplode("symbols").alias("pos", "symbol")
    ).selectExpr(
        "seq",
        "pos",
        "symbol",
        "get(symbols, pos - 1) AS before",
        f"slice(array_append(slice(symbols, pos + 2, {initial_span}), -1 - seq), 1, {initial_span - 1}) AS next",
        "0L AS rank",
        "struct(1 AS span, 0 AS shared) AS parted",
        "true AS active",
    )
    lcp = _common_prefix_length(F.col("next"), F.col("previous")) + 1
    suffixes = _break_ties(unsorted, initial_span, lcp, n_symbols <= limits.task_rows)
    span = initial_span
    finished = []
    seq_window = Window.partitionBy("seq")
    while True:
        ranked, tie_metrics = materialize_with_metrics(
            suffixes, largest=F.coalesce(F.max("equal"), F.lit(1))
        )
        if tie_metrics["largest"] == 1:
            return concat_pages(ranked, *finished).drop("equal", "active"), span
        finished.append(ranked.filter("NOT active"))
        sentinel = F.array(F.lit(-1), -F.col("seq"))
        next_key = F.coalesce(
            F.lead(F.array(*_TIE_KEYS), span).over(seq_window.orderBy("pos")), sentinel
        )
        paired = ranked.filter("active").withColumns(
            {"next": next_key, "active": F.max("equal").over(seq_window) > 1}
        )
        suffixes = _break_ties(
            paired, 2 * span, F.lit(span), tie_metrics["largest"] <= limits.task_rows
        )
        span *= 2


def _compute_neighbour_lcp(
    suffixes: DataFrame, sequences: DataFrame, initial_span: int
) -> DataFrame:
    """Compute the remaining irreducible LCP values of adjacent suffixes, as the ``shared`` column.

    Suffixes whose tie was broken by a doubled span share its first half, so only the second is compared.
    If both are preceded by the same symbol, their LCP can be derived from that of the longer suffixes.
    This leaves O(n log n) symbols to compare (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffixes.selectExpr("symbol", "rank + 1", "seq", "pos", "before")
    predecessors = predecessors.toDF(
        *_TIE_KEYS, "other_seq", "other_pos", "other_before"
    )
    pairs = suffixes.filter(F.col("parted.span") > initial_span).join(
        predecessors, _TIE_KEYS
    )
    pairs = pairs.filter("(before = other_before) IS NOT TRUE")
    half_span = F.col("parted.shared")
    for side in ("other_", ""):
        symbols = sequences.select(F.col("seq").alias(f"{side}seq"), "symbols")
        second_half = F.slice("symbols", F.col(f"{side}pos") + half_span + 1, half_span)
        pairs = (
            pairs.join(symbols, f"{side}seq")
            .withColumn(f"{side}rest", second_half)
            .drop("symbols")
        )
    return pairs.select(
        "seq",
        "pos",
        (half_span + _common_prefix_length(F.col("rest"), F.col("other_rest"))).alias(
            "shared"
        ),
    )


def suffix_array(
    sequences: DataFrame,
    n_symbols: int,
    initial_span: int = INITIAL_SPAN,
    limits: Limits = Limits(),
) -> DataFrame:
    """Sort all suffixes of a materialized DataFrame with a unique ``seq`` and a ``symbols`` array per row.

    Sequence IDs and symbols must be non-negative, and ``n_symbols`` is the total symbol count. Returns ``seq``,
    ``pos``, ``symbol``, ``rank`` and ``lcp``, the common prefix length with the previous suffix in (``symbol``,
    ``rank``) order. A suffix sorts before any that extend it, and equal suffixes sort by descending ``seq``.
    The first ``initial_span`` symbols are compared directly before prefix doubling starts.
    """
    suffixes, span = _sort_suffixes(sequences, n_symbols, initial_span, limits)
    lcp_bounds = suffixes.select("seq", "pos", *_TIE_KEYS, "parted.shared")
    if span > initial_span:
        irreducible_lcps = _compute_neighbour_lcp(
            suffixes, limits.joinable(sequences, n_symbols), initial_span
        )
        lcp_bounds = lcp_bounds.unionByName(irreducible_lcps, allowMissingColumns=True)
    # Within a sequence, pos + lcp is non-decreasing, so a running maximum recovers the remaining values.
    lcp = F.max(F.col("pos") + F.col("shared")).over(
        Window.partitionBy("seq").orderBy("pos")
    ) - F.col("pos")
    return lcp_bounds.select("seq", "pos", *_TIE_KEYS, lcp.alias("lcp")).filter(
        "rank IS NOT NULL"
    )
