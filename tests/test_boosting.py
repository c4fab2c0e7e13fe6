"""Test tree fitting against brute force, and gradient boosting behaviour on Spark."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import pairwise_auroc
from vitalmatch.columns import FEATURE_COLUMNS, LABEL
from vitalmatch.model import boosting
from vitalmatch.model.boosting import PATTERNS_PER_TASK_KEY, fit_forests
from vitalmatch.model.classifier import MatchClassifier
from vitalmatch.model.labels import NotEnoughLabels
from vitalmatch.model.trees import Bins, Forest, Residuals, boost, split_level
from vitalmatch.plans import training
from vitalmatch.sources.scratch import materialize


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    rows = made_up.make_labelled_rows(3_000, random.Random(4), spoiled=0.01)
    folder = made_up.write_tables(tmp_path_factory.mktemp("labels"), train_data_1=rows)
    return materialize(training.training_set(spark, folder))


def make_random_rows(n_rows):
    rng = np.random.default_rng(0)
    features = rng.integers(-3, 9, (n_rows, 4)).astype(float)
    features[rng.random(features.shape) < 0.1] = np.nan
    return features, rng.integers(0, 2, n_rows), rng.uniform(0.5, 2, n_rows)


def fit_single_tree(features, label, weight, max_leaves):
    bins = Bins([range(-3, 9)] * 4)
    return boost(Residuals(features, label, weight, bins), bins, 1, max_leaves)


def make_numbered_rows(spark, n_rows, label):
    """Build a 20-partition DataFrame with sequential row IDs and constant features."""
    return spark.range(n_rows, numPartitions=20).select(
        F.lit(1).alias("batch"),
        F.col("id").alias("row_id"),
        label.cast("int").alias(LABEL),
        *(F.lit(5).alias(name) for name in FEATURE_COLUMNS),
    )


def test_every_split_maximizes_gain():
    features, label, weight = make_random_rows(400)
    tree = fit_single_tree(features, label, weight, 8)
    (leaves,) = tree.leaves(features)
    residual = weight * (label - 0.5)
    hessian = weight / 4

    def score_split(node_mask, feature, threshold):
        right_mask = features[:, feature] > threshold
        child_masks = node_mask & right_mask, node_mask & ~right_mask
        if min(hessian[mask].sum() for mask in child_masks) < 1:
            child_masks = (node_mask,)
        return sum(
            residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)
            for mask in child_masks
        )

    for node in range(1, 8):
        node_mask = (leaves + 8) >> (4 - node.bit_length()) == node
        best_score = max(
            score_split(node_mask, f, t) for f in range(4) for t in range(-4, 9)
        )
        assert score_split(
            node_mask, tree.feature[0, node], tree.threshold[0, node]
        ) == pytest.approx(best_score)
    leaf_values = (
        0.1 * np.bincount(leaves, residual, 8) / (np.bincount(leaves, hessian, 8) + 1)
    )
    assert tree.value[0] == pytest.approx(leaf_values, abs=1e-5)


@pytest.mark.parametrize("max_leaves", [2, 4, 12, 20])
def test_tree_grows_to_max_leaves(max_leaves):
    dataset = make_random_rows(5_000)
    assert (
        len(np.unique(fit_single_tree(*dataset, max_leaves).leaves(dataset[0])))
        == max_leaves
    )


def test_distributed_histogram_fit_matches_single_task_fit(
    labelled, settings, monkeypatch
):
    df = labelled.withColumns(
        {"half": F.abs(F.col("row_id") % 2), "weight": F.lit(1 / 3)}
    )
    single_task_forests = fit_forests(df, ["half"], [2, 6], n_trees=3)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.delattr(boosting, "boost")
    settings(
        {
            PATTERNS_PER_TASK_KEY: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    distributed_forests = fit_forests(df, ["half"], [2, 6], n_trees=3)
    assert len(single_task_forests) == 4
    for key, forest in single_task_forests.items():
        np.testing.assert_equal(vars(distributed_forests[key]), vars(forest))


def test_learns_signal_absent_from_first_partitions(spark):
    df = make_numbered_rows(spark, 4_000, F.col("id") % 2)
    df = df.withColumn(
        "dob_dist", F.when(F.col("row_id") >= 600, F.col(LABEL)).otherwise(5)
    )
    scored_df = MatchClassifier.fit(df).classify(df).select(LABEL, "probability")
    assert pairwise_auroc(scored_df.collect()) > 0.98


def test_auroc_on_twenty_rows_is_at_least_wms_baseline(spark, tiny):
    df = training.training_set(spark, tiny).filter("batch = 1 AND row_id <= 20")
    scored_rows = MatchClassifier.fit(df).classify(df).collect()
    model_auroc = pairwise_auroc((row[LABEL], row.probability) for row in scored_rows)
    assert model_auroc >= pairwise_auroc((row[LABEL], row.wms) for row in scored_rows)


def test_distinguishes_null_from_zero_and_balances_classes(spark):
    # One row in ten is a match. In a quarter of the rows, null vs. 0 determines the label.
    df = make_numbered_rows(spark, 2_000, F.floor(F.col("id") / 4) % 10 == 0)
    signal = F.when(F.col(LABEL) == 0, 0)
    df = df.withColumn(
        "zip_dist", F.when(F.col("row_id") % 4 == 0, signal).otherwise(5)
    )
    scored_df = MatchClassifier.fit(df).classify(df)
    probabilities = dict(
        scored_df.select("zip_dist", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({None: 1, 0: 0, 5: 0.5}, abs=0.02)


def test_saved_model_outperforms_wms_and_validates_feature_order(
    spark, sample, tmp_path
):
    model_path = tmp_path / "model.npz"
    model_path.write_bytes(b"an older model")
    predictions_df = training.train_match_model(spark, sample, str(model_path))
    df = training.training_set(spark, sample)
    scored_rows = df.join(predictions_df.drop(LABEL), ["batch", "row_id"]).collect()
    assert len(scored_rows) == df.count()
    model_auroc = pairwise_auroc((row[LABEL], row.probability) for row in scored_rows)
    assert model_auroc > pairwise_auroc((row[LABEL], row.wms) for row in scored_rows)
    scored_patterns = {
        tuple(row[name] for name in (*FEATURE_COLUMNS, "probability"))
        for row in scored_rows
    }
    assert len(scored_patterns) == len({pattern[:-1] for pattern in scored_patterns})

    np.savez(
        tmp_path / "other.npz",
        **dict(np.load(model_path)) | {"feature_order": FEATURE_COLUMNS[::-1]},
    )
    with pytest.raises(ValueError, match="takes the features"):
        MatchClassifier.load(spark, str(tmp_path / "other.npz"))


def test_fit_rejects_single_class_data(labelled):
    with pytest.raises(NotEnoughLabels, match="0 labelled 0"):
        MatchClassifier.fit(labelled.filter(F.col(LABEL) == 1))


def test_boost_matches_naive_fit_with_fewer_histogram_updates(monkeypatch):
    features, label, weight = make_random_rows(20_000)
    bins = Bins([range(-3, 9)] * 4)
    naive_forest = Forest.blank(3, 20)
    residuals = Residuals(features, label, weight, bins)
    for tree in range(3):
        residuals.start_tree(naive_forest[:tree].log_odds(features))
        for level in range(naive_forest.depth):
            histograms = residuals.histograms(naive_forest.open_nodes(tree, level))
            split_level(naive_forest, tree, level, histograms, bins, 20)
            residuals.descend(naive_forest, tree)

    update_counts, original_bincount = [], np.bincount

    def bincount_spy(bin_indices, *args, **kwargs):
        update_counts.append(len(bin_indices))
        return original_bincount(bin_indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    fitted_forest = boost(Residuals(features, label, weight, bins), bins, 3, 20)
    np.testing.assert_equal(vars(fitted_forest), vars(naive_forest))
    n_naive_updates = 2 * len(naive_forest.value) * naive_forest.depth * features.size
    assert sum(update_counts) < n_naive_updates / 5
