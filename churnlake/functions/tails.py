"""Survival functions (upper-tail probabilities) for converting test statistics to p-values.

Intended for aggregated results with one row per tested column, not for raw data.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# P-values below this threshold are dominated by approximation error and are reported as 0.
MIN_P_VALUE = 1e-9


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return ``P(X >= statistic)`` under the chi-square distribution, or 1 for zero degrees of freedom."""
    # Commons Math ships with every Spark distribution.
    gamma_method = (
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
    )
    p_value = F.reflect(*gamma_method, dof / 2.0, statistic / 2.0).cast("double")
    return F.when((dof == 0) | (statistic == 0), 1.0).when(
        statistic > 0, _zero_small_p_value(p_value)
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return ``P(|Z| >= |z|)`` under the standard normal distribution."""
    return chi_square_tail(z * z, F.lit(1))


def kolmogorov_tail(t: Column) -> Column:
    """Return ``P(K >= t)`` under the limiting Kolmogorov distribution (Smirnov 1948).

    The alternating series converges quickly for large ``t`` and its theta-function transform for
    small ``t``. Five terms of the appropriate series reach double precision.
    """
    term_indices = F.sequence(F.lit(1), F.lit(5))
    zero = F.lit(0.0)
    alternating_sum = F.aggregate(
        term_indices,
        zero,
        lambda acc, k: acc - F.pow(-1.0, k) * F.exp(-2 * F.pow(k * t, 2)),
    )
    theta_sum = F.aggregate(
        term_indices,
        zero,
        lambda acc, k: acc + F.exp(-F.pow((2 * k - 1) * math.pi / t, 2) / 8),
    )
    return (
        F.when(t == 0, 1.0)
        .when(t < 1, 1 - math.sqrt(2 * math.pi) / t * theta_sum)
        .otherwise(_zero_small_p_value(2 * alternating_sum))
    )


def _zero_small_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
