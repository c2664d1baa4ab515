"""Numeric parsing for loosely typed payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.columns import ColumnOrName, as_column

_DECIMAL_NUMERAL = r"\A *([+-]?\d+)(?:\.\d+)? *\z"


def to_int(value: ColumnOrName) -> Column:
    """Cast a number or decimal string to ``bigint``, truncating toward zero; return null for anything else.

    Strings must not use scientific notation. Pass JSON values as ``variant`` to preserve their type.
    """
    value = as_column(value)
    text = value.try_cast("string")
    is_string = F.schema_of_variant(value.cast("variant")) == "STRING"
    return F.coalesce(
        F.regexp_extract(text, _DECIMAL_NUMERAL, 1).try_cast("bigint"),
        F.when(~is_string, text.try_cast("double").try_cast("bigint")),
    )
