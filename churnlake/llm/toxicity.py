"""Toxic passage detection using maximal-scoring segments, as in local sequence alignment.

Each token is scored by its log-odds of occurring in a toxic rather than a clean text, under a Dirichlet
prior (Monroe, Colaresi and Quinn, 2008). One linear scan finds all maximal segments, so a short
passage is not diluted by a long document. In clean text of ``n`` tokens the top segment score follows an
extreme value distribution: ``K n exp(-lambda s)`` segments are expected to reach a score ``s`` (Karlin and
Altschul, 1990). A passage is significant if that E-value is below one. A document's evidence is the
sum of ``-ln E`` over such passages, and logistic regression maps the evidence to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.batches import iter_text_slices, split_text_batches
from churnlake.llm.segment_scores import NON_TOXIC_WEIGHT, STEM_LENGTHS, Lexicon, Tokens
from churnlake.llm.shingles import ShingleSets
from churnlake.llm.tables import (
    select_id_and_text,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
)

# The extreme value distribution and logistic regression are fitted on out-of-fold scores.
# The model at index _FOLDS is trained on all folds.
_FOLDS = 4
# Prior pseudo-counts per term, split between the classes in proportion to their sizes.
_PRIOR = 1.0
# A term is kept if its counts are e ** 9 times more likely under per-class rates than under a pooled
# rate, and if its odds are too high to be explained by a difference in language or topic alone.
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_MIN_LOG_ODDS = 3.0
# A word below _MIN_LOG_ODDS that occurs in at least this many clean texts does not inherit stem weights.
_MIN_CLEAN_TEXTS = 3
# Log-odds for all other tokens, assuming one in fifty tokens of a toxic text is a selected term.
_DEFAULT_TOKEN_WEIGHT = -0.02

_SEGMENT_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("log_odds", pa.float64())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("segments", pa.list_(_SEGMENT_TYPE))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, E-value parameters ``log_rate`` (ln K) and ``decay`` (lambda), and logistic coefficients."""

    lexicon: Lexicon
    log_rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 200_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Fit on the documents marked 1 or 0 in ``labels``. If an id has both labels, 1 takes precedence.

        At most ``max_examples`` labelled ids are sampled by hash, which also limits the size of the
        lexicon. Exact and near-duplicate examples count once. A model trained without toxic
        examples flags nothing as toxic.
        """
        int_labels_df = labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        unique_labels_df = (
            int_labels_df.filter(F.col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )
        texts_df = deduplicate_by_id(
            select_id_and_text(documents, id_column, text_column)
        )
        examples = _deduplicate_examples(
            texts_df, _sample_labels(unique_labels_df, max_examples)
        )
        lexicon = _learn_lexicon(examples)
        scanned_df = stored(
            examples.select(
                "label",
                _scan_segments(examples, lexicon, F.col("text"), F.col("fold")).alias(
                    "scan"
                ),
            )
        )
        model = cls(
            lexicon, *_fit_extreme_values(scanned_df.filter(F.col("label") == 0))
        )
        histogram_df = scanned_df.groupBy(
            F.round(_log_evidence(model._passages(F.col("scan"))), 2), "label"
        ).count()
        intercept, slope = _fit_logistic(
            np.array(sorted(histogram_df.collect()), float).reshape(-1, 3)
        )
        return replace(model, intercept=intercept, slope=slope)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the toxicity probability (``score``) and the significant ``passages`` to every row.

        Each passage has a token range from ``start`` up to ``end``, its ``log_odds`` and its ``evidence``
        (``-ln E``). Only the text is used. Null or empty text gets no passages and the lowest score.
        """
        scanned_df = documents.withColumn(
            "passages",
            _scan_segments(documents, self.lexicon, F.col(text_column), F.lit(_FOLDS)),
        )
        passages_df = scanned_df.withColumn(
            "passages", self._passages(F.col("passages"))
        )
        logit = self.intercept + self.slope * _log_evidence(F.col("passages"))
        return passages_df.withColumn("score", 1 / (1 + F.exp(-logit)))

    def drop_toxic(
        self, documents: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        records_df = documents.select(
            F.col(text_column).alias("text"), F.struct("*").alias("record")
        )
        return (
            self.score(records_df).filter(F.col("score") < threshold).select("record.*")
        )

    def _passages(self, scan: Column) -> Column:
        log_search_space = self.log_rate + F.log(scan["n_tokens"])
        scored_segments = F.transform(
            scan["segments"],
            lambda seg: seg.withField(
                "evidence", self.decay * seg["log_odds"] - log_search_space
            ),
        )
        return F.filter(scored_segments, lambda passage: passage["evidence"] > 0)


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _scan_segments(
    df: DataFrame, lexicon: Lexicon, text: Column, model_index: Column
) -> Column:
    """Return the token count and maximal-scoring segments for a text column of ``df``."""
    lexicon_broadcast = df.sparkSession.sparkContext.broadcast(vars(lexicon))

    @F.arrow_udf(
        "n_tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
    )
    def scan(texts: pa.Array, model_indices: pa.Array) -> pa.Array:
        results = [
            (
                n_tokens,
                [(seg.start, seg.end, seg.after - seg.before) for seg in segments],
            )
            for rows in iter_text_slices(texts)
            for n_tokens, segments in Lexicon(**lexicon_broadcast.value).segments(
                texts[rows], model_indices[rows].to_numpy()
            )
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan(_sanitize_text(text), model_index)


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the rows with the lowest id hashes, prefiltering with a loose threshold to keep the sort small."""
    normalized_hash = F.xxhash64("id") / 2.0**64 + 0.5
    prefiltered_df = labels.filter(
        normalized_hash < (2 * max_rows + 100) / max(labels.count(), 1)
    )
    return broadcast_if_small(
        prefiltered_df.orderBy(normalized_hash, "id").limit(max_rows)
    )


def _deduplicate_examples(texts_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash, returning its ``text``, ``label`` and ``fold``.

    Otherwise, ordinary words in a frequently duplicated toxic text would be learned as toxic.
    """

    def compute_min_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = ShingleSets.of_texts(batch["text"], 3)
            min_hashes = np.append(sets.hashes.view(np.int64), 0)[
                np.where(sets.sizes > 0, sets.offsets[:-1], -1)
            ]
            yield pa.record_batch(
                {"id": batch["id"], "label": batch["label"], "min_hash": min_hashes}
            )

    hashed_df = texts_df.join(labels, "id").mapInArrow(
        compute_min_hashes, "id long, label int, min_hash long"
    )
    unique_df = broadcast_if_small(
        hashed_df.groupBy("min_hash", "label").agg(F.min("id").alias("id"))
    )
    fold = F.pmod("min_hash", F.lit(_FOLDS)).alias("fold")
    return texts_df.join(unique_df, "id").select(
        _sanitize_text(F.col("text")).alias("text"), "label", fold
    )


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Compute document frequencies per label and fold, and select the terms that indicate toxicity."""
    count_columns = [
        f"{name}_{fold}" for name in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = Tokens.of_texts(batch["text"])
            counts = tokens.texts_with_word(
                batch["label"].to_numpy() * _FOLDS + batch["fold"].to_numpy(),
                len(count_columns),
            )
            terms = pa.concat_tables(
                pa.table([term, *counts.T], ["term", *count_columns])
                for term in tokens.terms()
            )
            term_counts = (
                terms.drop_null()
                .group_by("term", use_threads=False)
                .aggregate([(name, "sum") for name in count_columns])
            )
            yield from term_counts.rename_columns(["term", *count_columns]).to_batches()

    partial_df = examples.mapInArrow(
        count_terms,
        ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    counts_df = stored(partial_df.groupBy("term").agg(*sums))
    is_word = ~F.col("term").endswith("*")
    totals = counts_df.filter(is_word).agg(*sums).first()

    weights = []
    for holdout_fold in range(_FOLDS + 1):
        folds = [fold for fold in range(_FOLDS) if fold != holdout_fold]
        n_toxic, n_clean = (
            sum(F.col(f"{name}_{fold}") for fold in folds)
            for name in ("toxic", "clean")
        )
        total_toxic, total_clean = (
            sum(totals[f"{name}_{fold}"] for fold in folds)
            for name in ("toxic", "clean")
        )
        weights.append(
            _log_odds(
                n_toxic, n_clean, (total_toxic + 1) / (total_toxic + total_clean + 2)
            )
        )
    weights_df = stored(counts_df.select("term", F.array(*weights).alias("weights")))
    toxic_df = weights_df.filter(F.array_max("weights") > 0)
    stems = F.array(
        *(F.concat(F.left("term", F.lit(size)), F.lit("*")) for size in STEM_LENGTHS)
    )
    non_toxic_df = weights_df.filter(
        is_word & (F.array_min("weights") == NON_TOXIC_WEIGHT)
    ).withColumn("stem", F.explode(stems))
    allowlist_df = non_toxic_df.join(
        broadcast_if_small(toxic_df.select(F.col("term").alias("stem"))), "stem"
    ).drop("stem")
    lexicon_table = toxic_df.union(allowlist_df).distinct().toArrow()
    weight_matrix = np.array(
        [*lexicon_table["weights"].to_pylist(), [_DEFAULT_TOKEN_WEIGHT] * len(weights)]
    )
    return Lexicon(lexicon_table["term"].combine_chunks(), weight_matrix)


def _log_odds(n_toxic: Column, n_clean: Column, toxic_share: float) -> Column:
    """Compute a term's weight from its class counts. ``toxic_share`` is the toxic class's fraction of all words."""

    def compute_llr_term(count: Column, share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (share * (n_toxic + n_clean)))
        ).otherwise(0.0)

    log_odds = F.log(n_toxic / toxic_share + _PRIOR) - F.log(
        n_clean / (1 - toxic_share) + _PRIOR
    )
    is_significant = (
        compute_llr_term(n_toxic, toxic_share)
        + compute_llr_term(n_clean, 1 - toxic_share)
        >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    return (
        F.when((log_odds >= _MIN_LOG_ODDS) & is_significant, log_odds)
        .when(
            (log_odds < _MIN_LOG_ODDS) & (n_clean >= _MIN_CLEAN_TEXTS), NON_TOXIC_WEIGHT
        )
        .otherwise(_DEFAULT_TOKEN_WEIGHT)
    )


def _fit_extreme_values(clean_df: DataFrame) -> tuple[float, float]:
    """Fit ln K and lambda by peaks-over-threshold: clean segments exceed the minimum weight by 1 / lambda on average.

    Ten pseudo-observations shrink the estimate of lambda toward 1, its value for true log-odds.
    """
    score = F.aggregate("scan.segments.log_odds", F.lit(0.0), lambda acc, x: acc + x)
    sums = (
        F.zeroifnull(F.sum(value))
        for value in (F.col("scan.n_tokens"), F.size("scan.segments"), score)
    )
    n_tokens, n_segments, total_score = clean_df.agg(*sums).first()
    decay = (n_segments + 10) / (total_score - n_segments * _MIN_LOG_ODDS + 10)
    return math.log((n_segments + 1) / (n_tokens + 1)) + decay * _MIN_LOG_ODDS, decay


def _log_evidence(passages: Column) -> Column:
    return F.log1p(
        F.aggregate(
            passages, F.lit(0.0), lambda acc, passage: acc + passage["evidence"]
        )
    )


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope (clipped at zero) to ``(x, label, count)`` rows using Newton's method."""
    x, label, count = histogram.T
    design = np.column_stack([np.ones_like(x), x])
    coefficients = np.zeros(2)
    ridge = 0.05
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (count * p * (1 - p)) @ design + ridge * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (count * (label - p)) - ridge * coefficients
        )
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
