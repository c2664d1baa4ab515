"""Skew-resistant ranks, running totals, lag/lead values and medians for groups of any size.

A plain window sorts each group in one task, which fails when one product or account has a third
of the rows. Here each group is split into slices of bounded size. Windows run within each slice, and
one summary row per slice propagates totals and lag/lead values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName
from earshot.operators.joins import BROADCAST_BYTES
from earshot.workspace import materialize, materialize_with_metrics

SORT_ID = "_place"
SLICE_ROWS = 1 << 16
# The low bits of a sort ID hold the consecutive row index within a partition; the high bits hold the partition ID.
_ROW_BITS = 33

_Values = Mapping[str, ColumnOrName]


def with_sort_ids(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``SORT_ID``, a unique integer that increases with ``order`` within each group.

    Range partitioning on the keys and sort order spreads a skewed group across tasks. The range
    boundaries come from an initial pass over ``rows``, and the result is materialized so that all
    consumers see the same IDs.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(sorted_df.withColumn(SORT_ID, F.monotonically_increasing_id()))


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    sort_col: str = SORT_ID,
    *,
    sums: _Values | None = None,
    maxima: _Values | None = None,
    previous: _Values | None = None,
    following: _Values | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add window columns over each group, ordered by ``sort_col``, an integer unique within the group.

    Each mapping goes from an output column name to its input expression. ``sums`` and ``maxima``
    are running aggregates that include the current row and ignore nulls; ``previous`` and ``following``
    are lag and lead values. ``rows`` is read twice, so it should be materialized or cheap to recompute.
    """
    sliced = rows.withColumns(
        {"_group": F.struct(*keys), "_slice": F.expr(f"{sort_col} div {slice_rows}")}
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(sort_col)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    prior_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)

    carry_cols: dict[str, Column] = {}

    def add_carry(cross_slice_expr: Column) -> Column:
        name = f"_carry{len(carry_cols)}"
        carry_cols[name] = cross_slice_expr.alias(name)
        return F.col(name)

    new_cols = {}
    for name, value in (sums or {}).items():
        prior_sum = add_carry(F.sum(F.sum(value)).over(prior_slices))
        new_cols[name] = F.coalesce(prior_sum, F.lit(0)) + F.coalesce(
            F.sum(value).over(running_window), F.lit(0)
        )
    for name, value in (maxima or {}).items():
        new_cols[name] = F.greatest(
            add_carry(F.max(F.max(value)).over(prior_slices)),
            F.max(value).over(running_window),
        )
    for values, offset_fn, boundary_agg in (
        (previous, F.lag, F.max_by),
        (following, F.lead, F.min_by),
    ):
        for name, value in (values or {}).items():
            at_boundary = offset_fn(sort_col).over(slice_window).isNull()
            adjacent_slice_value = add_carry(
                offset_fn(boundary_agg(value, sort_col)).over(group_window)
            )
            new_cols[name] = F.when(at_boundary, adjacent_slice_value).otherwise(
                offset_fn(value).over(slice_window)
            )

    # Single-slice groups have no carry values, so dropping them leaves very few rows to join.
    summaries = (
        sliced.groupBy("_group", "_slice")
        .agg(*carry_cols.values())
        .dropna("all", subset=list(carry_cols))
    )
    return (
        sliced.join(summaries, ["_group", "_slice"], "left")
        .withColumns(new_cols)
        .drop("_group", "_slice", *carry_cols)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add a one-based ``bigint`` row number within each group, sorted by ``order``.

    In each sorted partition, a group's row numbers differ from its sort IDs by a constant offset. The
    offsets are broadcast if they fit in ``broadcast_bytes``, so the rows are shuffled only once.
    Otherwise they are joined on group and partition, which keeps a skewed group split across tasks.
    """
    join_keys = ["_group", "_partition"]
    key_exprs = {
        "_group": F.struct(*keys),
        "_partition": F.shiftright(SORT_ID, _ROW_BITS),
    }
    sorted_df = with_sort_ids(rows, keys, order).withColumns(key_exprs)
    prior_count = F.sum(F.count("*")).over(
        Window.partitionBy("_group").orderBy("_partition")
    ) - F.count("*")
    offsets, metrics = materialize_with_metrics(
        sorted_df.groupBy(*join_keys).agg(
            (prior_count + 1 - F.min(SORT_ID)).alias("_offset")
        ),
        bytes=F.sum(F.octet_length(F.col("_group").cast("string")) + 64),
    )
    if (metrics["bytes"] or 0) <= broadcast_bytes:
        offsets = F.broadcast(offsets)
    return (
        sorted_df.join(offsets, join_keys)
        .withColumn(name, F.col(SORT_ID) + F.col("_offset"))
        .drop(*join_keys, SORT_ID, "_offset")
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group, or overall if ``keys`` is empty, ranked from 1.

    Spark limits each input partition to ``k`` rows per group before the shuffle, but only up to
    ``windowGroupLimitThreshold``. For a larger ``k``, all rows are ranked with ``number_rows``.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(k)
    elif k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            number_rows(rows, keys, order, name)
            .filter(F.col(name) <= k)
            .withColumn(name, F.col(name).cast("int"))
        )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)


def distinct_top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return ``top_k`` of the distinct rows. Assumes few groups and an ``order`` in which only duplicates tie.

    Deduplicating first would shuffle every row. Instead, each partition keeps its local top ``k``
    by dense rank, and only those candidates are deduplicated and ranked.
    """
    local_window = Window.partitionBy("_task", *keys).orderBy(*order)
    ranked = rows.withColumn("_task", F.spark_partition_id()).withColumn(
        "_rank", F.dense_rank().over(local_window)
    )
    return top_k(
        ranked.filter(F.col("_rank") <= k).select(rows.columns).distinct(),
        keys,
        order,
        k,
    )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute each group's exact median, ignoring nulls and averaging the middle two values for even counts.

    Spark's built-in ``median`` holds all of a group's values in one task's memory.
    """
    values_df = rows.filter(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("key"), value_col
    )
    sorted_df = with_sort_ids(values_df, ["key"], [value_col])
    median_rank = F.explode(F.expr("array((count + 1) div 2, count div 2 + 1)"))
    target_ranks = (
        sorted_df.groupBy("key").count().select("key", median_rank.alias("_rank"))
    )
    ranked = with_window_columns(sorted_df, ["key"], sums={"_rank": F.lit(1)})
    return (
        ranked.join(target_ranks, ["key", "_rank"])
        .groupBy("key")
        .agg(F.avg(value_col).alias(name))
        .select("key.*", name)
    )
