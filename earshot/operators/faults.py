"""Error handling for rows that fail validation. Checks record the failure reason in an ``error`` column."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OnError = Literal["fail", "keep"]


class InvalidInputError(ValueError):
    """Raised when a job in strict mode encounters input that it would otherwise quarantine."""


def first_error(**checks: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(*(F.when(failed, reason) for reason, failed in checks.items()))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``error`` column."""
    return validated_df.filter(F.col("error").isNull()).drop("error")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(F.col("error").isNotNull())


def handle_errors(validated_df: DataFrame, on_error: OnError) -> DataFrame:
    """Keep invalid rows with their ``error``, or fail lazily when an action reads the first one."""
    if on_error == "keep":
        return validated_df
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'keep', not {on_error!r}")
    # Apply the check as a filter so column pruning cannot remove it.
    failure = F.raise_error(F.concat(F.lit("faulty input: "), "error"))
    return validated_df.filter(
        F.when(F.col("error").isNull(), True).otherwise(failure)
    ).drop("error")


def require_no_errors(errors_df: DataFrame, errors_location: str) -> None:
    """Raise ``InvalidInputError`` immediately if ``errors_df`` is not empty."""
    example = errors_df.select("error").first()
    if example is not None:
        raise InvalidInputError(
            f"faulty input ({example.error}); every fault is listed in {errors_location}"
        )
