"""Deduplicate repeated runs of lines with a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so documents are split into runs of duplicated lines.
Identical runs are added to the suffix array only once, so heavy duplication does not inflate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.columns import evaluate_once, bind_once
from earshot.llm.corpus import (
    document_key,
    fingerprint,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from earshot.llm.sized import Limits
from earshot.llm.suffix_array import INITIAL_SPAN, suffix_array
from earshot.operators.joins import attach
from earshot.operators.ordering import with_window_columns
from earshot.workspace import materialize, materialize_with_metrics


def _find_duplicate_line_runs(
    docs: DataFrame, min_chars: int, limits: Limits
) -> DataFrame:
    """Find maximal runs of duplicated lines: position (``place``), line ids (``symbols``) and lengths (``weights``)."""
    keyed = docs.select(
        evaluate_once(document_key()).alias("owner"), text_or_empty().alias("text")
    )
    exploded = keyed.select(
        "owner", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    weight = (F.length("line") + 1).alias("weight")
    lines = materialize(
        exploded.select("owner", "number", fingerprint("line").alias("content"), weight)
    )
    repeated = lines.groupBy("content").count().filter("count > 1")
    line_ids = limits.lookup_table(
        repeated.select("content", F.monotonically_increasing_id().alias("id"))
    )

    sorted_lines = F.sort_array(
        F.collect_set(F.struct("number", "id", "weight"))
    ).alias("lines")
    per_document = lines.join(line_ids, "content").groupBy("owner").agg(sorted_lines)
    duplicates = per_document.select("owner", F.posexplode("lines")).select(
        "owner", "pos", "col.*"
    )
    runs = duplicates.groupBy("owner", F.col("number") - F.col("pos")).agg(
        sorted_lines, F.sum("weight").alias("total")
    )
    return runs.filter(F.col("total") >= min_chars).selectExpr(
        "struct(owner, lines[0].number AS start) AS place",
        "lines.id AS symbols",
        "lines.weight AS weights",
    )


def _explode_candidate_depths(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Explode each suffix into one row per candidate ``depth``, a prefix length in lines.

    ``weight`` is the length of the suffix's first line. A prefix is a candidate if it reaches
    ``min_chars`` but would not after dropping its first line or after dropping its last. Every line
    of a qualifying repeat is covered by a candidate within that repeat, and there are at most two
    candidates per line.
    """
    seq_window = Window.partitionBy("seq")
    with_offsets = suffixes.withColumn(
        "offset", F.sum("weight").over(seq_window.orderBy("pos")) - F.col("weight")
    )
    offset_window = seq_window.orderBy("offset")
    lookahead = offset_window.rangeBetween(0, min_chars - 1)
    n_lines = F.count("*").over(lookahead)
    with_counts = with_offsets.withColumns(
        {"n_lines": n_lines, "enough": F.sum("weight").over(lookahead) >= min_chars}
    )
    next_short_depth = F.lead(
        F.col("n_lines") - F.col("enough").cast("int"), 1, 0
    ).over(offset_window)
    depths = F.when(
        F.col("enough"),
        F.sequence("n_lines", F.greatest("n_lines", next_short_depth + 1)),
    )
    return with_counts.withColumn("depths", depths).select(
        *suffixes.columns, F.explode("depths").alias("depth")
    )


def _find_repeat_occurrences(
    suffixes: DataFrame, n_suffixes: int, limits: Limits
) -> DataFrame:
    """Return the position (``place``) and ``length`` of each occurrence of a repeat after its first.

    Suffixes that share their first ``depth`` lines form an interval of the suffix array. The minimum
    longest common prefix (LCP) within it is the length of the maximal run that they all start with.
    """
    group_keys = ["symbol", "depth"]
    starts_interval = F.col("lcp") < F.col("depth")
    start_rank = F.when(starts_interval, F.col("rank"))
    if n_suffixes <= limits.task_rows:
        members = suffixes.withColumn(
            "interval",
            F.max(start_rank).over(Window.partitionBy(*group_keys).orderBy("rank")),
        )
    else:
        members = with_window_columns(
            materialize(suffixes), group_keys, "rank", maxima={"interval": start_rank}
        )
    aggs = {
        "first": F.min("place"),
        "length": F.min(F.when(~starts_interval, F.col("lcp"))),
    }
    duplicates = limits.with_aggregates(
        members, [*group_keys, "interval"], n_suffixes, **aggs
    ).filter("place <> first")
    return duplicates.select("place", "length")


def _merge_ranges_per_document(removals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into sorted ``runs`` of (``start``, ``end``) per document (``owner``)."""
    ranges = removals.selectExpr(
        "place.owner", "place.start", "place.start + length AS end"
    )
    window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = ranges.withColumn("gap", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("gap").over(window)
    )
    merged = numbered.groupBy("owner", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )


def _remove_line_ranges(lines: Column, runs: Column) -> Column:
    """Drop the lines covered by ``runs`` and join the rest with newlines."""
    starts = F.array_prepend(runs["end"], 0)
    ends = F.array_append(runs["start"], F.size(lines))
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 30,
    initial_span: int = INITIAL_SPAN,
    limits: Limits = Limits(),
) -> DataFrame:
    """Remove from ``text`` every run of lines that has at least ``min_chars`` characters and also occurs earlier.

    Lines are split on line feeds, must match exactly, and count one extra character for the newline.
    A short line is therefore removed only as part of a longer repeat. Occurrences are ordered by
    document id, then line number, and the first occurrence of every line is always kept.

    Adds or overwrites ``removed_runs`` with the zero-based ``start`` and exclusive ``end`` line of
    each removed run. Every row is returned: null text stays null, and text with all lines removed
    becomes empty. Rows with the same id and text are treated as one document and get the same result;
    other rows sharing an id are ordered by text hash. ``initial_span`` and ``limits`` affect only the
    query plan. Empty input produces empty output.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    line_runs = _find_duplicate_line_runs(docs, min_chars, limits)
    distinct_runs = line_runs.groupBy("symbols", "weights").agg(
        F.min("place").alias("first")
    )
    numbered = distinct_runs.withColumn("seq", F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        numbered, lines=F.coalesce(F.sum(F.size("symbols")), F.lit(0))
    )
    sequences = limits.joinable(materialized, metrics["lines"])

    suffixes = suffix_array(materialized, metrics["lines"], initial_span, limits).join(
        sequences, "seq"
    )
    position = (
        F.col("first")
        .withField("start", F.col("first.start") + F.col("pos"))
        .alias("place")
    )
    suffixes = suffixes.select(
        "seq",
        "pos",
        "symbol",
        "rank",
        "lcp",
        position,
        F.expr("weights[pos] AS weight"),
    )
    repeats = _find_repeat_occurrences(
        _explode_candidate_depths(suffixes, min_chars), metrics["lines"], limits
    )
    duplicates = line_runs.join(sequences.select("symbols", "first"), "symbols").filter(
        "place <> first"
    )
    removals = _merge_ranges_per_document(
        duplicates.select("place", F.size("symbols").alias("length")).unionByName(
            repeats
        )
    )

    joined = attach(
        pack_documents(docs, owner=document_key()), removals, ["owner"], "left"
    )
    runs, text = F.col("runs"), F.col("doc.text")
    deduped_text = bind_once(
        F.split(text, "\n"), lambda lines: _remove_line_ranges(lines, runs)
    )
    removed_runs = F.coalesce(runs, F.array().cast(removals.schema["runs"].dataType))
    return unpack_documents(
        joined,
        text=F.when(runs.isNull(), text).otherwise(deduped_text),
        removed_runs=removed_runs,
    )
