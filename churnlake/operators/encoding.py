"""Numeric encoding of categorical columns.

A small vocabulary is inlined in the query, so encoding is a projection. A large one is joined as a
lookup table, which also handles dirty columns with millions of distinct values; ``StringIndexer``
would collect them all in a single process.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.numeric import as_column
from churnlake.operators.ordering import compute_running_totals, get_slice_rows
from churnlake.operators.shaping import melt_categories
from churnlake.schemas import INT, STRING, struct
from churnlake.sources import storage

_VOCABULARY_SCHEMA = struct(column_name=STRING, category=STRING, code=INT)
_MAX_LISTED_CATEGORIES = 256


def ordinal_code(column: Column | str, categories: Sequence[str]) -> Column:
    """Return each value's zero-based index in ``categories``, or null if it is not found."""
    position = F.array_position(_text_array(categories), as_column(column))
    return F.when(position > 0, position - 1).cast("int")


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each string as its zero-based index in the column's fitted vocabulary, sorted by code point.

    Nulls are treated as the string ``null_as``; if that is ``None``, they are excluded and get no code.
    ``vocabulary`` maps each column to its list of categories, or is a lookup table for large vocabularies.
    """

    spark: SparkSession
    columns: tuple[str, ...]
    vocabulary: dict[str, list[str]] | DataFrame
    null_as: str | None

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], null_as: str | None = "None"
    ) -> "LabelEncoder":
        """Fit the vocabularies of all the given columns together."""
        spark = rows.sparkSession
        strings_df = rows.select(
            *(_text(name, null_as).alias(name) for name in columns)
        )
        categories_df = melt_categories(strings_df, columns).distinct()
        inline_limit = min(_MAX_LISTED_CATEGORIES, get_slice_rows(spark))
        category_rows = categories_df.limit(inline_limit + 1).collect()
        if len(category_rows) <= inline_limit:
            vocabulary = {
                name: sorted(
                    category for column, category in category_rows if column == name
                )
                for name in columns
            }
        else:
            ranked_df = compute_running_totals(
                categories_df.withColumn("one", F.lit(1)),
                ["column_name"],
                ["category"],
                ["one"],
            )
            code = (F.col("one_running") - 1).cast("int")
            vocabulary = storage.materialize(
                ranked_df.select("column_name", "category", code.alias("code"))
            )
        return cls(spark, tuple(columns), vocabulary, null_as)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelEncoder":
        """Load an encoder written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{path}/encoder.json")
        vocabulary = metadata["vocabulary"]
        if vocabulary is None:
            vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                f"{path}/vocabulary"
            )
        return cls(spark, tuple(metadata["columns"]), vocabulary, metadata["null_as"])

    def save(self, path: str) -> None:
        """Write the encoder to a new directory."""
        if not self._is_listed:
            self.vocabulary.write.parquet(f"{path}/vocabulary")
        inline_vocabulary = self.vocabulary if self._is_listed else None
        metadata = {
            "columns": self.columns,
            "null_as": self.null_as,
            "vocabulary": inline_vocabulary,
        }
        storage.write_json_atomic(self.spark, f"{path}/encoder.json", metadata)

    def encode(self, rows: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
        """Encode each column into ``code_cols[column]``. Unseen values are encoded as null."""
        for name, code_col in code_cols.items():
            category = _text(name, self.null_as)
            if self._is_listed:
                rows = rows.withColumn(
                    code_col, ordinal_code(category, self.vocabulary[name])
                )
            else:
                rows = rows.join(
                    self._entries(name).toDF("_text", code_col),
                    category == F.col("_text"),
                    "left",
                ).drop("_text")
        return rows

    def decode(self, rows: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
        """Invert :meth:`encode`, restoring each column from its code in ``code_cols[column]``."""
        for name, code_col in code_cols.items():
            if self._is_listed:
                rows = rows.withColumn(
                    name, F.get(_text_array(self.vocabulary[name]), code_col)
                )
            else:
                lookup_df = self._entries(name).toDF(name, "_code")
                rows = rows.join(
                    lookup_df, F.col(code_col) == F.col("_code"), "left"
                ).drop("_code")
        return rows

    def sizes(self) -> dict[str, int]:
        """Return the vocabulary size of each column."""
        if self._is_listed:
            return {
                name: len(categories) for name, categories in self.vocabulary.items()
            }
        return dict.fromkeys(self.columns, 0) | dict(
            self.vocabulary.groupBy("column_name").count().collect()
        )

    @property
    def _is_listed(self) -> bool:
        return isinstance(self.vocabulary, dict)

    def _entries(self, col_name: str) -> DataFrame:
        if col_name not in self.columns:
            raise KeyError(col_name)
        return self.vocabulary.filter(F.col("column_name") == col_name).select(
            "category", "code"
        )


def one_hot_encode(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode the given columns, dropping each column's first category in code point order.

    Adds ``indicators``, an ML vector of 0/1 values ordered by column and then by category, and
    ``width``, its length. ``ones`` lists the ``slot`` and name (``<column>_<value>``) of each active
    indicator. Indicators are not separate DataFrame columns because their names may differ only in case.
    """
    encoder = LabelEncoder.fit(rows, columns, null_as=None)
    widths = {name: size - 1 for name, size in encoder.sizes().items() if size > 1}
    encoded_df = encoder.encode(rows, {name: f"_{name}_code" for name in widths})
    active_indicators, total_width = [], 0
    for name, column_width in widths.items():
        code = F.col(f"_{name}_code")
        indicator = F.struct(
            (code + (total_width - 1)).alias("slot"),
            F.concat(F.lit(f"{name}_"), name).alias("indicator"),
        )
        active_indicators.append(F.when(code > 0, indicator))
        total_width += column_width
    return _with_indicator_vector(encoded_df, widths).select(
        *rows.columns,
        F.col("indicators").alias("indicators", metadata={}),
        F.array_compact(
            F.array(*active_indicators).cast("array<struct<slot:int,indicator:string>>")
        ).alias("ones"),
        F.lit(total_width).alias("width"),
    )


def _with_indicator_vector(
    encoded_df: DataFrame, widths: Mapping[str, int]
) -> DataFrame:
    if not widths:
        return encoded_df.withColumn(
            "indicators", array_to_vector(F.array().cast("array<double>"))
        )
    index_cols = [f"_{name}_place" for name in widths]
    vector_cols = [f"_{name}_vector" for name in widths]
    for (name, width), index_col in zip(widths.items(), index_cols):
        # Spark drops the last category, so map the first category and nulls to the last index.
        code = F.col(f"_{name}_code")
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
        category_index = F.when(code > 0, code - 1).otherwise(width).cast("double")
        encoded_df = encoded_df.withColumn(index_col, category_index).withMetadata(
            index_col, nominal_metadata
        )
    one_hot_df = (
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    return VectorAssembler(inputCols=vector_cols, outputCol="indicators").transform(
        one_hot_df
    )


def _text_array(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _text(col_name: str, null_as: str | None) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(null_as))
