"""Tests for the block-based gradient boosting used on large datasets."""

import gc
from contextlib import closing

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from churnlake.ml import boosting_batches
from churnlake.ml.boosting import Boosting
from churnlake.ml.fitting import fit_model
from churnlake.ml.inputs import TrainingData
from tests.helpers import collect_sorted_tuples
from tests.test_large_forests import make_noisy_df, preset, scores


@pytest.fixture(scope="module")
def data(spark):
    return TrainingData.prepare(make_noisy_df(spark, 3000), preset("boost_fixed"))


def force_block_boosting(monkeypatch):
    monkeypatch.setattr("churnlake.ml.fitting._MOST_SPARK_ML_BOOSTED_ROWS", 0)
    monkeypatch.setattr(GBTClassifier, "fit", None)


def test_trees_and_learning_curve_match_spark_ml_without_sampling(data, monkeypatch):
    config = preset(
        "boost_balanced", n_estimators=4, max_depth=4, subsample=1.0, max_features="all"
    )
    expected = fit_model(data, config)
    force_block_boosting(monkeypatch)
    actual = fit_model(data, config)
    assert scores(actual.model, data) == pytest.approx(scores(expected.model, data))
    assert np.array(actual.early_stop.curve) == pytest.approx(
        np.array(expected.early_stop.curve)
    )
    assert dict(actual.model.ranked_features()) == pytest.approx(
        dict(expected.model.ranked_features())
    )
    assert actual.not_applied == expected.not_applied


def test_incremental_learning_curve_matches_full_recomputation(data):
    with closing(
        Boosting(data, GBTClassifier(maxDepth=2, maxBins=8, stepSize=0.3), [1.0, 1.0])
    ) as boosting:
        for rounds in (1, 3, 3, 4):
            boosting.grow_to(rounds)
            curve = boosting.holdout_curve()
        ensemble = boosting.ensemble()
    expected_df = ensemble.learning_curve(
        data.encoder.encode(data.rows.filter("split = 'test'")), data.encoder.inputs
    )
    assert np.array(curve) == pytest.approx(
        np.array(collect_sorted_tuples(expected_df))
    )


def test_early_stopping_ends_training_after_patience_rounds(data, monkeypatch):
    force_block_boosting(monkeypatch)
    fit = fit_model(
        data, preset("boost_best_f1", patience=2, max_depth=2, learning_rate=0.5)
    )
    f1_scores = [point["f1"] for point in fit.early_stop.curve]
    best_iter = f1_scores.index(max(f1_scores))
    assert (fit.early_stop.best_iter, len(f1_scores)) == (best_iter, best_iter + 3)
    assert max(collect_sorted_tuples(fit.model.predictor.nodes, "tree")) == (best_iter,)
    assert max(collect_sorted_tuples(fit.early_stop.trees.nodes, "tree")) == (
        best_iter + 2,
    )


def test_subsampled_boosting_is_independent_of_block_size_and_leaks_no_cached_rdds(
    spark, data, monkeypatch
):
    estimator = GBTClassifier(
        maxDepth=2, subsamplingRate=0.8, featureSubsetStrategy="0.6", seed=42
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    nodes_per_run = []
    for block_rows, steps_per_copy in ((10_000, 20), (700, 2)):
        monkeypatch.setattr("churnlake.ml.boosting._STEPS_PER_COPY", steps_per_copy)
        with closing(Boosting(data, estimator, [1.0, 1.0], block_rows)) as boosting:
            boosting.grow_to(4)
            nodes_per_run.append(collect_sorted_tuples(boosting.ensemble().nodes))
    assert nodes_per_run[0] == nodes_per_run[1] and {
        node[0] for node in nodes_per_run[0]
    } == {0, 1, 2, 3}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_histogram_pass_leaves_few_gc_tracked_objects_on_worker(data, monkeypatch):
    original_histograms = boosting_batches.histograms
    gc_object_count = data.rows.sparkSession.sparkContext.accumulator(0)

    def histograms_spy(block, **kwargs):
        gc.unfreeze()
        sums = original_histograms(block, **kwargs)
        gc_object_count.add(len(gc.get_objects()))
        return sums

    monkeypatch.setattr(boosting_batches, "histograms", histograms_spy)
    with closing(Boosting(data, GBTClassifier(maxDepth=1), [1.0, 1.0])) as boosting:
        boosting.grow_to(1)
    assert gc_object_count.value < 1000


def test_histogram_payload_has_exact_sums_and_no_padding_bins(monkeypatch):
    monkeypatch.setattr(gc, "freeze", lambda: None)
    rng = np.random.default_rng(1)
    bins_per_feature = [128, 2, 3]
    class_weights = np.array([1.0, 2.0])
    binned_features = np.array(
        [rng.integers(0, num_bins, 5000) for num_bins in bins_per_feature], np.uint8
    )
    labels = rng.integers(0, 2, 5000)
    residuals = rng.integers(-(2**26), 2**26, 5000)
    sample_mask = rng.random(5000) < 0.8
    block = {
        "bins": binned_features,
        "label": labels,
        "residual": residuals,
        "drawn": sample_mask,
    }
    root = np.array([0])
    payload = boosting_batches.histograms(
        block, {"left": root}, root, bins_per_feature, class_weights
    )
    bin_masks = [
        sample_mask & (feature == bin_index)
        for feature, num_bins in zip(binned_features, bins_per_feature)
        for bin_index in range(num_bins)
    ]
    expected = [
        values[mask].sum()
        for values in (1 - labels, labels, residuals * class_weights[labels])
        for mask in bin_masks
    ]
    assert boosting_batches.decompressed(payload).tolist() == expected
    assert len(payload[1]) < 3 * len(expected)


def test_executor_side_aggregation_produces_same_trees_as_direct_aggregation(
    data, monkeypatch
):
    nodes_per_run, curves = [], []
    for max_direct_sums in (32, 1):
        monkeypatch.setattr("churnlake.ml.boosting._MOST_DIRECT_SUMS", max_direct_sums)
        with closing(
            Boosting(
                data, GBTClassifier(maxDepth=2, seed=1), [1.0, 1.0], block_rows=300
            )
        ) as boosting:
            boosting.grow_to(2)
            nodes_per_run.append(collect_sorted_tuples(boosting.ensemble().nodes))
            curves.append(np.array(boosting.holdout_curve()))
    assert nodes_per_run[0] == nodes_per_run[1] and curves[0] == pytest.approx(
        curves[1]
    )
