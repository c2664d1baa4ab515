"""Export dashboard captures as three CSV tables. Each job decodes its captures once and preserves their row order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.dashboard.activity import explode_daily_counts, with_aligned_days
from earshot.dashboard.cards import CARD_FIELDS, extract_mention_cards
from earshot.dashboard.sentiment import (
    SENTIMENT_COLUMNS,
    decode_sentiment,
    sentiment_rows,
)
from earshot.operators.daily_table import daily_table
from earshot.operators.faults import accepted, get_rejected_rows, require_no_errors
from earshot.sinks.exports import write_csv, write_table
from earshot.workspace import materialize, run_concurrently

_CAPTURE_ORDER = ["run_id", "pos"]


def _report_rejected_runs(validated_runs: DataFrame, path: str) -> None:
    write_csv(get_rejected_rows(validated_runs), path, ["run_id", "error"])


def export_daily_mentions(runs: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/daily_mentions``, aligned by position, with a column for every source in the data.

    Runs whose series cannot be aligned are listed in ``<folder>/daily_mentions_rejected``. Returns
    the table's cells in long form, from which ``daily_table`` makes any choice of columns.
    """
    aligned = materialize(
        with_aligned_days(runs.select("run_id", "tz", "activity_json"), "keep")
    )
    daily_counts = explode_daily_counts(aligned)

    def write_wide() -> None:
        table = daily_table(daily_counts, ["run_id", "pos", "days"])
        columns = [name for name in table.columns if name != "pos"]
        write_csv(table, f"{folder}/daily_mentions", columns, _CAPTURE_ORDER)

    def write_rejected() -> None:
        _report_rejected_runs(aligned, f"{folder}/daily_mentions_rejected")

    run_concurrently(runs.sparkSession, write_wide, write_rejected)
    return daily_counts


def export_sentiment(runs: DataFrame, folder: str) -> DataFrame:
    """Write and return ``<folder>/sentiment``. Unreadable runs are listed in ``<folder>/sentiment_rejected``."""
    decoded = materialize(
        decode_sentiment(runs.select("run_id", "sentiment_json"), on_error="keep")
    )
    table = sentiment_rows(decoded)
    run_concurrently(
        runs.sparkSession,
        lambda: write_csv(
            table, f"{folder}/sentiment", ["run_id", *SENTIMENT_COLUMNS], _CAPTURE_ORDER
        ),
        lambda: _report_rejected_runs(decoded, f"{folder}/sentiment_rejected"),
    )
    return table


def export_latest_mentions(
    runs: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Write the complete cards to ``<folder>/latest_mentions`` and the others to ``<folder>/incomplete_cards``.

    With ``strict``, an incomplete card raises ``FaultyInput`` and leaves an earlier export as it
    was. Returns all cards, the incomplete ones with an ``error``.
    """
    cards = materialize(
        extract_mention_cards(runs.select("run_id", "page_html"), "keep")
    )
    quarantined = write_table(get_rejected_rows(cards), f"{folder}/incomplete_cards")
    if strict:
        require_no_errors(quarantined, f"{folder}/incomplete_cards")
    write_csv(
        accepted(cards),
        f"{folder}/latest_mentions",
        ["run_id", *CARD_FIELDS],
        _CAPTURE_ORDER,
    )
    return cards
