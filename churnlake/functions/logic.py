"""Helpers for combining column expressions and controlling their evaluation."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, treating null as false."""
    return F.coalesce(reduce(operator.and_, conditions, F.lit(True)), F.lit(False))


def first_match(cases: Iterable[tuple[Column, Column | str | float | None]]) -> Column:
    """Return the result of the first matching ``(condition, result)`` pair, or null if none match."""
    (condition, result), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, result)
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how often it is referenced downstream.

    The optimizer inlines a projected expression into every filter that references it, which would
    reparse a document for each condition. A generator acts as an optimization barrier. Use this
    only as a top-level expression in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))
