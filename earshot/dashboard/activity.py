"""Parse the activity widget, which holds one time series of mention counts per source.

All series for a run are stored in a single row, so they can be validated and aligned without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.dashboard import CAPTURE_COLUMNS, SUB_QUERY
from earshot.functions.columns import evaluate_once
from earshot.functions.numbers import to_int
from earshot.functions.payloads import parse_payload
from earshot.functions.times import epoch_day, zone_or_utc
from earshot.operators.faults import OnError, accepted, first_error, handle_errors

_SOURCES_SCHEMA = "array<struct<source: string, mentions: array<struct<dateTime: bigint, mention: variant>>>>"


def decode_activity(runs: DataFrame, key: str = SUB_QUERY) -> DataFrame:
    """Replace ``activity_json`` with ``series``, an array of (``source``, ``points``), or null if unparseable.

    Each point has ``epoch_ms`` and ``mentions``; the latter is null for non-numeric counts. An
    unknown ``tz`` defaults to UTC.
    """

    def parse_point(raw: Column) -> Column:
        return F.struct(
            raw["dateTime"].alias("epoch_ms"), to_int(raw["mention"]).alias("mentions")
        )

    def parse_series(raw: Column) -> Column:
        points = F.coalesce(F.transform(raw["mentions"], parse_point), F.array())
        return F.struct(raw["source"].alias("source"), points.alias("points"))

    series = F.transform(
        parse_payload("activity_json", _SOURCES_SCHEMA, key, "sources"), parse_series
    )
    return (
        runs.withColumn("tz", zone_or_utc("tz"))
        .withColumn("series", evaluate_once(series))
        .drop("activity_json")
    )


def _first_series_points() -> Column:
    return F.get("series", 0)["points"]


def explode_activity(
    runs: DataFrame, key: str = SUB_QUERY, on_error: OnError = "fail"
) -> DataFrame:
    """Return one row per point: the run columns, ``source_pos``, ``source``, ``pos``, ``epoch_ms`` and ``mentions``.

    A missing source, timestamp or count is an error. An unparseable payload is also an error, and
    produces a single row with null point fields when ``on_error="keep"``.
    """
    run_columns = [name for name in runs.columns if name not in CAPTURE_COLUMNS]
    points = (
        decode_activity(runs, key)
        .withColumn("unreadable", F.col("series").isNull())
        .select("*", F.posexplode_outer("series").alias("source_pos", "one"))
        .select("*", F.posexplode_outer("one.points").alias("pos", "point"))
        .filter("unreadable OR pos IS NOT NULL")
    )
    error = first_error(
        unreadable=F.col("unreadable"),
        unnamed_source=F.col("one.source").isNull(),
        undated_point=F.col("point.epoch_ms").isNull(),
        bad_count=F.col("point.mentions").isNull(),
    )
    validated = points.select(
        *run_columns, "source_pos", "one.source", "pos", "point.*", error.alias("error")
    )
    return handle_errors(validated, on_error)


def get_valid_points(runs: DataFrame) -> DataFrame:
    """Return the points from ``explode_activity`` that pass validation."""
    return accepted(explode_activity(runs, on_error="keep"))


def align_by_date(runs: DataFrame) -> DataFrame:
    """Derive ``days`` from each valid point's timestamp in the run's time zone. Required for ragged series."""
    return get_valid_points(runs).withColumn("days", epoch_day("epoch_ms", F.col("tz")))


def with_aligned_days(runs: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Replace ``activity_json`` with ``daily``, which has ``days`` and ``counts`` for each point of the first series.

    Series are aligned by array position, ignoring their own dates: longer series are truncated and
    shorter ones are padded with nulls. ``daily`` is null for runs that fail validation.
    """
    source_names = F.col("series.source")
    error = first_error(
        unreadable=F.col("series").isNull(),
        no_sources=F.array_size("series") == 0,
        empty_first_series=F.array_size(_first_series_points()) == 0,
        undated_point=F.exists(
            _first_series_points(), lambda point: point["epoch_ms"].isNull()
        ),
        unnamed_source=F.exists(source_names, lambda name: name.isNull()),
        repeated_source=F.array_size(F.array_distinct(source_names))
        < F.array_size(source_names),
        bad_count=F.exists(
            F.flatten("series.points"), lambda point: point["mentions"].isNull()
        ),
    )

    def build_day(point: Column, pos: Column) -> Column:
        def get_source_count(series: Column) -> Column:
            return F.struct(
                series["source"].alias("source"),
                F.get(series["points"], pos)["mentions"].alias("mentions"),
            )

        days = epoch_day(point["epoch_ms"], F.col("tz"))
        return F.struct(
            days.alias("days"), F.transform("series", get_source_count).alias("counts")
        )

    validated = decode_activity(runs).withColumn("error", error)
    aligned = validated.withColumn(
        "daily",
        F.when(F.col("error").isNull(), F.transform(_first_series_points(), build_day)),
    )
    return handle_errors(aligned.drop("series"), on_error)


def explode_daily_counts(aligned: DataFrame) -> DataFrame:
    """Explode ``daily`` into rows of ``run_id``, ``pos``, ``days``, ``source_pos``, ``source`` and ``mentions``."""
    return _explode_daily(aligned.select("run_id", "daily"), F.posexplode)


def _explode_daily(
    aligned: DataFrame, explode_fn: Callable[[str], Column]
) -> DataFrame:
    passthrough_columns = [
        name for name in aligned.columns if name not in ("run_id", "daily")
    ]
    return (
        aligned.select("*", explode_fn("daily").alias("pos", "day"))
        .select("*", explode_fn("day.counts").alias("source_pos", "cell"))
        .select(
            "run_id", "pos", "day.days", "source_pos", "cell.*", *passthrough_columns
        )
    )


def align_by_position(runs: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return one row per source and first-series point. With ``keep``, an invalid run yields one ``error`` row."""
    aligned = with_aligned_days(runs, "keep").select(
        "run_id", "error", evaluate_once(F.col("daily")).alias("daily")
    )
    return _explode_daily(handle_errors(aligned, on_error), F.posexplode_outer)


def find_misaligned_series(runs: DataFrame) -> DataFrame:
    """Find series distorted by positional alignment and count their misplaced, dropped and padded points."""
    series = decode_activity(runs).select(
        "run_id",
        _first_series_points()["epoch_ms"].alias("calendar"),
        F.posexplode("series").alias("source_pos", "one"),
    )
    timestamps = F.col("one.points.epoch_ms")
    expected_len = F.array_size("calendar")
    misplaced = F.filter(
        timestamps,
        lambda ts, pos: (pos < expected_len) & ~ts.eqNullSafe(F.get("calendar", pos)),
    )
    length_diff = (F.array_size(timestamps) - expected_len).cast("bigint")
    return series.filter(timestamps != F.col("calendar")).select(
        "run_id",
        "source_pos",
        "one.source",
        F.array_size(misplaced).cast("bigint").alias("misplaced"),
        F.greatest(length_diff, F.lit(0)).alias("dropped"),
        F.greatest(-length_diff, F.lit(0)).alias("padded"),
    )
