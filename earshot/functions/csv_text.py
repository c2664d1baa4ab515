"""Serialise small tables as CSV strings within a row, for tables whose schema varies from row to row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName


def to_csv_text(records: ColumnOrName) -> Column:
    """Format an array of string arrays as standard CSV, with minimal quoting and nulls as empty fields."""

    def format_field(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)

    def format_record(fields: Column) -> Column:
        return F.concat(
            F.array_join(F.transform(fields, format_field), ",", ""), F.lit("\n")
        )

    return F.array_join(F.transform(records, format_record), "")


def _split_outside_quotes(text: ColumnOrName, separator: str) -> Column:
    """Split ``text`` into segments that are each terminated by an unquoted ``separator``."""
    return F.regexp_extract_all(
        text, F.lit(f'((?:"[^"]*+"|[^"{separator}]++)*+){separator}'), 1
    )


def from_csv_text(text: ColumnOrName) -> Column:
    """Parse the output of ``to_csv_text`` into records. Empty fields become empty strings."""

    def parse_field(field: Column) -> Column:
        unquoted = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    def parse_record(line: Column) -> Column:
        return F.transform(
            _split_outside_quotes(F.concat(line, F.lit(",")), ","), parse_field
        )

    return F.transform(_split_outside_quotes(text, "\n"), parse_record)
