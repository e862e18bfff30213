"""Derived customer features and the rule-based churn score. Expressions use the bronze column names."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.functions.numeric import as_column, band, clip, per_at_least_one

# Right-closed bin edges and labels for total spend and for tenure in months.
SPEND_EDGES = (0, 250, 500, 750, math.inf)
SPEND_LABELS = ("Low", "Medium", "High", "Very High")
TENURE_EDGES = (0, 12, 24, 36)
TENURE_LABELS = ("<1yr", "1-2yr", "2-3yr", "3+yr")

# Base propensity and clipping bounds for the rule-based churn score.
RULE_BASE_SCORE = 0.18
RULE_BOUNDS = (0.05, 0.95)

DECISION_THRESHOLD = 0.5
# Labels for predicted classes 0 and 1 in reports and in API responses.
REPORT_OUTCOMES = ("ACTIVE", "CHURN")
API_OUTCOMES = ("no_churn", "churn")


def ratio_features(divide: Callable[[str, str], Column]) -> dict[str, Column]:
    """Build the three usage ratio features. ``divide`` determines how small denominators are handled."""
    return {
        "tenure_age_ratio": divide("tenure", "age"),
        "spend_per_usage": divide("total_spend", "usage_frequency"),
        "support_calls_per_tenure": divide("support_calls", "tenure"),
    }


def spending_group() -> Column:
    """Bin total spend using fixed edges."""
    return band(F.col("total_spend"), SPEND_EDGES, SPEND_LABELS)


def spending_quartile(quartiles: Sequence[float | Column]) -> Column:
    """Bin total spend using the three population quartiles; ties fall in the same bin."""
    return band(F.col("total_spend"), [-math.inf, *quartiles, math.inf], SPEND_LABELS)


def tenure_group(max_tenure: float = math.inf, outside: str | None = None) -> Column:
    """Bin tenure, returning ``outside`` if it is 0 or exceeds ``max_tenure``."""
    return band(F.col("tenure"), [*TENURE_EDGES, max_tenure], TENURE_LABELS, outside)


def monthly_spend() -> Column:
    """Compute spend per month of tenure."""
    return per_at_least_one("total_spend", "tenure")


def risk_score(
    delay_weight: float = 0.3, calls_weight: float = 0.2, recency_weight: float = 0.5
) -> Column:
    """Compute a weighted sum of payment delay in days, support calls per month and recency, clipped to [0, 1]."""
    delay = F.col("payment_delay") * delay_weight
    calls = per_at_least_one("support_calls", "tenure") * calls_weight
    recency = (1 - F.col("last_interaction") / 30) * recency_weight
    return clip(delay + calls + recency, 0.0, 1.0)


def rule_terms() -> dict[str, Column]:
    """Return the five feature contributions to the rule-based churn propensity."""
    tenure = F.col("tenure")
    contract = F.col("contract_length")
    return {
        "support_calls": 0.3 * F.col("support_calls") / 10,
        "payment_delay": 0.2 * F.col("payment_delay") / 30,
        "usage_frequency": 0.15 * (1 - F.col("usage_frequency") / 30),
        "tenure": 0.1 * (1 - F.when(tenure > 36, 36).otherwise(tenure) / 36),
        "contract_length": F.when(contract == "Monthly", 0.1)
        .when(contract == "Annual", -0.1)
        .otherwise(0.0),
    }


def rule_propensity() -> Column:
    """Compute the rule-based churn propensity, a baseline that needs no training.

    Rounding to six decimals prevents floating-point error from flipping the prediction at exactly 0.5.
    """
    return F.round(
        clip(sum(rule_terms().values(), F.lit(RULE_BASE_SCORE)), *RULE_BOUNDS), 6
    )


def predicted_class(probability: Column | str) -> Column:
    """Return 1 at or above the decision threshold and 0 below it, preserving nulls."""
    return (as_column(probability) >= DECISION_THRESHOLD).cast("long")


def confidence(probability: Column | str) -> Column:
    """Return the probability of the predicted class."""
    probability = as_column(probability)
    return F.greatest(probability, 1 - probability)


def outcome(prediction: Column | str, labels: Sequence[str]) -> Column:
    """Map a prediction of 0 or 1 to its label, preserving nulls."""
    prediction = as_column(prediction)
    return F.when(prediction == 0, labels[0]).when(prediction == 1, labels[1])
