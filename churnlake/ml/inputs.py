"""Feature encoding and training data preparation for classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions.logic import all_of
from churnlake.functions.numeric import is_finite
from churnlake.ml.config import TrainingConfig
from churnlake.operators.encoding import LabelEncoder
from churnlake.operators.shaping import split_columns_by_type, require_columns
from churnlake.operators.splits import stratified_sample, stratified_split
from churnlake.sources.storage import materialize

# Code assigned to categories not seen during training.
UNSEEN_CODE = -1

_MAX_INPUT_VALUE = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class InputEncoder:
    """A model's ordered feature names and the label encoder for its categorical features."""

    features: tuple[str, ...]
    texts: LabelEncoder

    @property
    def numeric(self) -> list[str]:
        """The names of the numeric features."""
        return [name for name in self.features if name not in self.texts.columns]

    @property
    def inputs(self) -> list[str]:
        """The names of the columns that :meth:`encode` adds, one per feature."""
        return [f"_input{index}" for index in range(len(self.features))]

    def encode(self, df: DataFrame) -> DataFrame:
        """Validate the feature columns, which may be in any order, and add the model's input columns.

        Numeric features are rounded to float32 to match the gold layer, so a customer gets the same score
        from the feature store as from a request. Inputs are undefined for rows that are not :func:`scorable`.
        """
        require_columns(df, self.features, "the model's input")
        if non_numeric_cols := set(self.numeric) - set(
            split_columns_by_type(df, self.numeric)[0]
        ):
            raise TypeError(
                f"The model needs numbers in: {', '.join(sorted(non_numeric_cols))}"
            )
        input_cols = dict(zip(self.features, self.inputs))
        code_cols = {name: input_cols[name] for name in self.texts.columns}
        exprs = {
            code_col: F.coalesce(code_col, F.lit(UNSEEN_CODE))
            for code_col in code_cols.values()
        }
        for name in self.numeric:
            clipped = F.least(
                F.greatest(name, F.lit(-_MAX_INPUT_VALUE)), F.lit(_MAX_INPUT_VALUE)
            )
            exprs[input_cols[name]] = clipped.cast("float")
        encoded_df = self.texts.encode(df, code_cols)
        return encoded_df.withColumns(
            {name: expr.cast("double") for name, expr in exprs.items()}
        )


@dataclass(frozen=True)
class TrainingData:
    """A prepared training dataset usable by any model family.

    ``rows`` contains the key, the features, the label as 0 or 1 in ``churned``, and ``split``.
    ``class_sizes`` holds the training row count for each observed label.
    """

    rows: DataFrame
    key: str
    encoder: InputEncoder
    class_sizes: dict[int, int]

    @classmethod
    def prepare(
        cls, df: DataFrame, config: TrainingConfig, holdout: bool = True
    ) -> "TrainingData":
        """Select valid rows, optionally split off a stratified holdout, and fit the encoder on the training split.

        The holdout split takes several passes, so ``df`` should be materialized when it is enabled. Without
        a key column, row IDs are generated and the holdout depends on row order.
        """
        numeric, text = split_columns_by_type(df)
        candidates = [
            name
            for name in df.columns
            if name in numeric + text and name not in (config.key, config.label)
        ]
        features = tuple(config.features or candidates)
        require_columns(df, [*features, config.label], "the training data")
        if config.key not in df.columns:
            df = materialize(df.withColumn(config.key, F.monotonically_increasing_id()))
        examples = get_labelled_examples(
            df,
            [name for name in features if name in numeric],
            config.label,
            config.classes,
        )
        examples = examples.select(config.key, *features, "churned")
        if holdout:
            examples = materialize(
                stratified_split(
                    examples, config.key, "churned", config.test_size, config.seed
                )
            )
        else:
            examples = materialize(examples).withColumn("split", F.lit("train"))
        train_df = examples.filter(F.col("split") == "train")
        label_encoder, class_sizes = run_concurrently(
            df.sparkSession,
            [
                lambda: LabelEncoder.fit(
                    train_df, [name for name in features if name not in numeric]
                ),
                lambda: dict(train_df.groupBy("churned").count().collect()),
            ],
        )
        return cls(
            examples, config.key, InputEncoder(features, label_encoder), class_sizes
        )

    @property
    def train_size(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())

    def bounded(self, max_rows: int | None, seed: int) -> "TrainingData":
        """Take a stratified sample of at most ``max_rows`` training rows, keeping the holdout and encoder."""
        if max_rows is None or self.train_size <= max_rows:
            return self
        is_train = F.col("split") == "train"
        sample_df = materialize(
            stratified_sample(
                self.rows.filter(is_train), self.key, "churned", max_rows, seed
            )
        )
        class_sizes = dict(sample_df.groupBy("churned").count().collect())
        return replace(
            self,
            rows=sample_df.unionByName(self.rows.filter(~is_train)),
            class_sizes=class_sizes,
        )


def scorable(numeric_cols: Sequence[str]) -> Column:
    """Check that all numeric features are finite. Null or unseen categories never prevent scoring."""
    return all_of(is_finite(name) for name in numeric_cols)


def get_labelled_examples(
    df: DataFrame, numeric_cols: Sequence[str], label: str, classes: Sequence[int | str]
) -> DataFrame:
    """Return the :func:`scorable` rows whose label is one of the two classes, encoded as 0 or 1 in ``churned``."""
    valid_df = df.filter(F.col(label).isin(*classes) & scorable(numeric_cols))
    return valid_df.withColumn("churned", (F.col(label) == classes[1]).cast("long"))
