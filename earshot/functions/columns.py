"""Helpers for referencing columns and controlling where they are evaluated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a plain expression into every filter, which would parse a document
    several times. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it, even in lambdas."""
    return F.get(F.transform(F.array(expr), func), 0)
