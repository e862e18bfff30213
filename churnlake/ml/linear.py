"""A fitted logistic regression, evaluated as a native Spark column expression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearPredictor:
    """Predicts log-odds as a weighted sum of the inputs plus an intercept."""

    coefficients: Sequence[float]
    intercept: float

    kind = "linear"
    gives_log_odds = True

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "LinearPredictor":
        """Rebuild a predictor from the metadata returned by :meth:`save`."""
        return cls(**metadata)

    def save(self, path: str) -> dict[str, Any]:
        """Return the metadata that fully describes the predictor. No files are written."""
        return asdict(self)

    def output(self, input_cols: Sequence[str]) -> Column:
        """Return the log-odds of churn."""
        return sum(
            (
                weight * F.col(name)
                for weight, name in zip(self.coefficients, input_cols)
            ),
            F.lit(self.intercept),
        )

    def importances(self, input_count: int) -> list[float]:
        """Return the absolute value of each coefficient."""
        return [abs(weight) for weight in self.coefficients]

    def with_attributions(
        self, df: DataFrame, input_cols: Sequence[str], background: np.ndarray
    ) -> DataFrame:
        """Replace the inputs with exact Shapley values in ``attributions``: coefficient * (input - background mean)."""
        means = background.mean(axis=0).tolist()
        values = F.array(
            *(
                w * (F.col(name) - mean)
                for w, name, mean in zip(self.coefficients, input_cols, means)
            )
        )
        return df.withColumn("attributions", values).drop(*input_cols)
