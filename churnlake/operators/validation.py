"""Declarative row-level validation rules and the three rule sets for customer data.

The sets differ intentionally: silver accepts any plausible value, the request contract accepts only
the ranges the models were trained on, and the serving rules fall in between.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.logic import all_of, first_match
from churnlake.schemas import CATEGORIES


@dataclass(frozen=True)
class Within:
    """Require a number between ``low`` and ``high``, inclusive. NaN always fails."""

    column: str
    low: float
    high: float
    whole: bool = False

    def holds(self) -> Column:
        value = F.col(self.column)
        in_range = value.between(self.low, self.high)
        return in_range & (value == F.rint(value)) if self.whole else in_range

    def fault(self) -> Column:
        value = F.col(self.column)
        return (
            F.when(value != F.rint(value), "not_whole").otherwise("range")
            if self.whole
            else F.lit("range")
        )


@dataclass(frozen=True)
class Positive:
    """Require a number greater than 0. NaN always fails."""

    column: str

    def holds(self) -> Column:
        return (F.col(self.column) > 0) & (F.col(self.column) <= math.inf)

    def fault(self) -> Column:
        return F.lit("range")


@dataclass(frozen=True)
class OneOf:
    """Require an exact match with one of the allowed strings."""

    column: str
    allowed: tuple[str, ...]

    def holds(self) -> Column:
        return F.col(self.column).isin(*self.allowed)

    def fault(self) -> Column:
        return F.lit("category")


@dataclass(frozen=True)
class Present:
    """Require a non-null value."""

    column: str

    def holds(self) -> Column:
        return F.col(self.column).isNotNull()

    def fault(self) -> Column:
        return F.lit("null")


@dataclass(frozen=True)
class NullOr:
    """Accept null or a value that passes the wrapped rule. All other rule types fail on null."""

    rule: Within | Positive | OneOf

    @property
    def column(self) -> str:
        return self.rule.column

    def holds(self) -> Column:
        return F.col(self.column).isNull() | self.rule.holds()

    def fault(self) -> Column:
        return self.rule.fault()


Rule = Within | Positive | OneOf | Present | NullOr

SILVER_RULES = (
    Within("age", 18, 100),
    Within("tenure", 0, 120),
    Positive("total_spend"),
    Present("churn"),
)

REQUEST_RULES = (
    Within("age", 18, 65, whole=True),
    OneOf("gender", CATEGORIES["gender"]),
    Within("tenure_months", 1, 60, whole=True),
    Within("usage_frequency", 1, 30, whole=True),
    Within("support_calls", 0, 10, whole=True),
    Within("payment_delay_days", 0, 30, whole=True),
    OneOf("subscription_type", CATEGORIES["subscription_type"]),
    OneOf("contract_length", CATEGORIES["contract_length"]),
    Within("total_spend", 100, 1000),
    Within("last_interaction_days", 1, 30, whole=True),
)

_SERVING_RANGES = (
    Within("age", 18, 100),
    Within("tenure_months", 0, 72),
    Within("usage_frequency", 0, 30),
    Within("support_calls", 0, 20),
    Within("payment_delay_days", 0, 60),
    Within("total_spend", 0, 10000),
    Within("last_interaction_days", 0, 365),
)
_SERVING_CATEGORIES = tuple(
    OneOf(name, (*values, *map(str.lower, values)))
    for name, values in CATEGORIES.items()
)
SERVING_RULES = (*map(NullOr, _SERVING_RANGES), *_SERVING_CATEGORIES)
# Serving rules for features passed directly to a model, which cannot accept nulls.
SCORING_RULES = (*_SERVING_RANGES, *_SERVING_CATEGORIES)


def violates_rule(rule: Rule) -> Column:
    """Return whether a row violates the rule. The result is never null."""
    return ~F.coalesce(rule.holds(), F.lit(False))


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all the rules. The result is never null."""
    return all_of(rule.holds() for rule in rules)


def first_failing_column(
    rules: Sequence[Rule], aliases: Mapping[str, str] | None = None
) -> Column:
    """Return the first failing rule's column name, mapped through ``aliases`` if given, or null if all pass."""
    return first_match(
        (violates_rule(rule), aliases[rule.column] if aliases else rule.column)
        for rule in rules
    )
