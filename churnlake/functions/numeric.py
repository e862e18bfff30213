"""Null-preserving arithmetic that gives the same results with and without ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity), preserving nulls."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip to ``[low, high]``. Unlike ``greatest`` and ``least`` alone, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def per_at_least_one(amount: Column | str, base: Column | str) -> Column:
    """Return ``amount / max(base, 1)``, or null if either input is null."""
    base = as_column(base).cast("double")
    return as_column(amount).cast("double") / F.when(base < 1, 1.0).otherwise(base)


def per_one_more(amount: Column | str, base: Column | str) -> Column:
    """Return ``amount / (base + 1)``, or null on division by zero."""
    return F.try_divide(
        as_column(amount).cast("double"), as_column(base).cast("double") + 1
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null on division by zero."""
    return F.try_divide(100.0 * as_column(numerator), as_column(denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the floating-point conversion of ``/``."""
    return F.call_function("div", dividend, F.lit(divisor))


def band(
    value: Column,
    edges: Sequence[float | Column],
    labels: Sequence[str],
    default: str | None = None,
) -> Column:
    """Return the label of the right-closed bin ``(edges[i], edges[i + 1]]`` containing the value.

    Out-of-range values, NaN and null map to ``default``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError(
            f"{len(labels)} bands need {len(labels) + 1} edges, got {len(edges)}"
        )
    label_expr = F.when(value <= edges[0], F.lit(default))
    for upper, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value <= upper, label)
    return label_expr.otherwise(F.lit(default))
