"""Extract mention cards from the dashboard's rendered HTML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import parse_display_timestamp
from earshot.operators.faults import OnError
from earshot.operators.markup import extract_records, missing_field_error, records

# A card's HTML tag and CSS class, followed by the CSS class for each Latest mentions column.
CARD_TAG, CARD_CLASS = "div", "latestMention"
CARD_FIELDS = {
    "username": "username",
    "content": "mentionContent",
    "country": "country",
    "authority": "authority",
    "time": "time",
    "date": "date",
}


def parse_page_cards() -> Column:
    """Parse the ``page_html`` column into an array of cards."""
    return records("page_html", CARD_TAG, CARD_CLASS, CARD_FIELDS)


def page_validation_error(cards: Column) -> Column:
    """Return the first validation error for a ``parse_page_cards`` array, or null if the whole page is valid."""
    card_errors = F.array_compact(
        F.transform(cards, lambda card: missing_field_error(card, CARD_FIELDS))
    )
    return F.when(cards.isNull(), "no_page").otherwise(F.get(card_errors, 0))


def extract_mention_cards(runs: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Extract each run's Latest mentions table: the other run columns, ``pos`` and the six fields as displayed."""
    return extract_records(
        runs, CARD_TAG, CARD_CLASS, CARD_FIELDS, "page_html", on_error
    )


def cast_card_fields(cards: DataFrame) -> DataFrame:
    """Parse ``time`` and ``date`` into ``posted_at``, and cast ``authority`` to an integer (null if invalid).

    Cards without a parseable timestamp, such as those dated "Yesterday", cannot be uniquely identified and are dropped.
    """
    authority = F.when(
        F.col("authority").rlike(r"\A\d{1,9}\z"), F.col("authority").cast("int")
    )
    typed = cards.withColumns(
        {"posted_at": parse_display_timestamp("date", "time"), "authority": authority}
    )
    return typed.filter(F.col("posted_at").isNotNull()).drop("time", "date")
