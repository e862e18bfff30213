"""A trained churn model: its feature order, its encoders and its predictor, saved together."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.features import predicted_class
from churnlake.functions.numeric import clip
from churnlake.ml.inputs import InputEncoder, get_labelled_examples, scorable
from churnlake.ml.linear import LinearPredictor
from churnlake.ml.trees import TreeEnsemble
from churnlake.operators.encoding import LabelEncoder
from churnlake.operators.shaping import require_columns
from churnlake.operators.splits import draw
from churnlake.sources import storage

Predictor = LinearPredictor | TreeEnsemble

_PREDICTORS = {
    predictor.kind: predictor for predictor in (LinearPredictor, TreeEnsemble)
}


@dataclass(frozen=True)
class ChurnModel:
    """Scores any batch or streaming DataFrame that contains the model's feature columns."""

    family: str
    encoder: InputEncoder
    predictor: Predictor
    label: str = "churned"
    classes: tuple[int | str, ...] = (0, 1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        if not storage.exists(spark, f"{path}/model.json"):
            raise FileNotFoundError(f"No saved model at {path}")
        metadata = storage.read_json(spark, f"{path}/model.json")
        encoder = InputEncoder(
            tuple(metadata["features"]), LabelEncoder.load(spark, f"{path}/encoder")
        )
        predictor = _PREDICTORS[metadata["kind"]].load(
            spark, f"{path}/predictor", metadata["predictor"]
        )
        return cls(
            metadata["family"],
            encoder,
            predictor,
            metadata["label"],
            tuple(metadata["classes"]),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial save cannot be loaded."""
        self.encoder.texts.save(f"{path}/encoder")
        metadata = {
            "family": self.family,
            "features": self.encoder.features,
            "label": self.label,
            "classes": self.classes,
            "kind": self.predictor.kind,
            "predictor": self.predictor.save(f"{path}/predictor"),
        }
        storage.write_json_atomic(
            self.encoder.texts.spark, f"{path}/model.json", metadata
        )

    def score(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        """Add ``p_churn`` and ``prediction`` (0 or 1) to every row.

        Both are null for rows that do not match ``where`` or have a non-finite numeric feature.
        """
        output = self.predictor.output(self.encoder.inputs)
        probability = (
            1 / (1 + F.exp(-output))
            if self.predictor.gives_log_odds
            else clip(output, 0.0, 1.0)
        )
        eligible = (
            scorable(self.encoder.numeric)
            if where is None
            else scorable(self.encoder.numeric) & where
        )
        passthrough_cols = [
            name for name in df.columns if name not in ("p_churn", "prediction")
        ]
        scored_df = self.encoder.encode(df).select(
            *passthrough_cols, F.when(eligible, probability).alias("p_churn")
        )
        return scored_df.withColumn("prediction", predicted_class("p_churn"))

    def examples(self, df: DataFrame) -> DataFrame:
        """Return the rows usable for evaluation, with the label encoded as 0 or 1 in ``churned``."""
        require_columns(df, [*self.encoder.features, self.label], "the labelled data")
        return get_labelled_examples(df, self.encoder.numeric, self.label, self.classes)

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return ``(feature, importance)`` pairs sorted by descending importance, breaking ties by name."""
        importances = self.predictor.importances(len(self.encoder.features))
        return sorted(
            zip(self.encoder.features, importances),
            key=lambda entry: (-entry[1], entry[0]),
        )

    def explain(
        self, df: DataFrame, key: str, background_size: int = 100, seed: int = 42
    ) -> DataFrame:
        """Compute exact Shapley values, returning one row per scorable input row and ``feature``.

        Features outside a coalition take their values from a deterministic sample of ``background_size``
        rows. A row's attributions sum to ``model_output - base_value``, in the model's output
        ``unit``: log-odds for logistic regression and boosted trees, probability for other tree models.
        """
        input_cols = self.encoder.inputs
        encoded_df = self.encoder.encode(df.filter(scorable(self.encoder.numeric)))
        encoded_df = encoded_df.select(
            key, *input_cols, self.predictor.output(input_cols).alias("model_output")
        )
        encoded_df = storage.materialize(
            encoded_df.withColumn("_row", F.monotonically_increasing_id())
        )
        sample = (
            encoded_df.orderBy(draw(key, seed), key)
            .limit(background_size)
            .drop(key, "_row")
            .collect()
        )
        background = np.array(sample or np.zeros((1, len(input_cols) + 1)))
        shap_df = self.predictor.with_attributions(
            encoded_df, input_cols, background[:, :-1]
        )
        shap_df = shap_df.select(
            key,
            "model_output",
            F.posexplode("attributions").alias("place", "attribution"),
        )
        return shap_df.select(
            key,
            F.get(F.lit(list(self.encoder.features)), "place").alias("feature"),
            "attribution",
            F.lit(float(background[:, -1].mean())).alias("base_value"),
            "model_output",
            F.lit("log_odds" if self.predictor.gives_log_odds else "probability").alias(
                "unit"
            ),
        )
