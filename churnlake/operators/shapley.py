"""Exact Shapley values of a score that is a clipped sum of per-feature terms."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.sources.storage import materialize

# The query plan grows exponentially: one expression per feature subset.
_MAX_FEATURES = 8


def compute_clipped_sum_attribution(
    df: DataFrame,
    id_cols: Sequence[str],
    terms: Mapping[str, Column],
    offset: float,
    bounds: tuple[float, float],
) -> DataFrame:
    """Compute Shapley values per input row and ``feature`` for ``score = clip(offset + sum(terms), *bounds)``.

    A feature outside a coalition takes its term's mean over all rows, so each row's attributions
    sum to ``score - base_value``. Clipping introduces feature interactions, so all coalitions
    are evaluated. This happens within each row, without a shuffle.
    Rows with a null term are dropped.
    """
    num_features = len(terms)
    if num_features > _MAX_FEATURES:
        raise ValueError(
            f"Exact attribution handles up to {_MAX_FEATURES} terms, not {num_features}"
        )
    term_cols = [f"_term{index}" for index in range(num_features)]
    terms_df = materialize(
        df.select(*id_cols, *map(Column.alias, terms.values(), term_cols)).dropna(
            subset=term_cols
        )
    )
    means = [mean or 0.0 for mean in terms_df.agg(*map(F.avg, term_cols)).first()]
    weights = [
        1 / (num_features * math.comb(num_features - 1, size))
        for size in range(num_features)
    ]

    # A coalition is a bit mask over the features.
    def build_coalition_value_sql(coalition: int) -> str:
        constant = offset + sum(
            mean for index, mean in enumerate(means) if not coalition >> index & 1
        )
        terms_sql = "".join(
            f" + {name}"
            for index, name in enumerate(term_cols)
            if coalition >> index & 1
        )
        return f"least(greatest({constant}D{terms_sql}, {bounds[0]}D), {bounds[1]}D) AS _worth{coalition}"

    def build_attribution(index: int) -> Column:
        marginal_contributions = (
            f"(_worth{coalition | 1 << index} - _worth{coalition}) * {weights[coalition.bit_count()]}D"
            for coalition in range(2**num_features)
            if not coalition >> index & 1
        )
        return F.expr(" + ".join(marginal_contributions))

    # The generated method must stay small enough for the JVM to compile. fillna changes no data but
    # eliminates the null checks, and zip_with keeps the attribution expressions out of that method.
    coalition_values_df = terms_df.fillna(0.0, term_cols).selectExpr(
        *id_cols, *map(build_coalition_value_sql, range(2**num_features))
    )
    attributions = F.zip_with(
        F.lit(list(terms)),
        F.array(*map(build_attribution, range(num_features))),
        lambda feature, value: F.struct(
            feature.alias("feature"), value.alias("attribution")
        ),
    )
    base_value = F.col("_worth0")
    score = F.col(f"_worth{2**num_features - 1}")
    return coalition_values_df.select(
        *id_cols,
        F.inline(attributions),
        base_value.alias("base_value"),
        score.alias("score"),
    )
