"""Jobs that prepare the manually labelled data and train, tune and evaluate the classifier."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.columns import LABEL, LABELLED_ROW_KEY
from vitalmatch.model import evaluation, field_weights, labels, metrics, splits, tuning
from vitalmatch.model.boosting import N_TREES
from vitalmatch.model.classifier import Classifier, MatchClassifier
from vitalmatch.model.importance import feature_importance
from vitalmatch.model.spark_ml import SparkMLClassifier
from vitalmatch.model.supplied import load_classifier
from vitalmatch.operators.census import agreement_patterns
from vitalmatch.operators.joins import union_all
from vitalmatch.plans.run import LinkageRun
from vitalmatch.session import run_concurrently
from vitalmatch.sources.csv_files import read_edited_csv
from vitalmatch.sources.filesystem import Location
from vitalmatch.sources.layouts import LABEL_TABLES, REVIEWED_EXPORT_SCHEMA
from vitalmatch.sources.readers import Sources, fingerprint_sources, read_source
from vitalmatch.sources.scratch import (
    application_folder,
    materialize,
    new_location,
    scratch_scope,
    short_lived_shuffles,
)
from vitalmatch.sources.tables import Table


def _cells(spark: SparkSession, sources: Sources) -> DataFrame:
    return labels.union_label_files(
        [read_source(spark, sources, name) for name in LABEL_TABLES]
    )


def _materialize_folds(spark: SparkSession, sources: Sources) -> DataFrame:
    return materialize(splits.with_folds(training_set(spark, sources)))


def training_set(
    spark: SparkSession, sources: Sources, quarantine: str | None = None
) -> DataFrame:
    """Parse both label files into numeric rows, writing invalid rows to ``quarantine`` if set."""
    raw_labels = _cells(spark, sources)
    if quarantine:
        Table(spark, f"{quarantine}/labels").replace(labels.rejected_rows(raw_labels))
    return labels.training_rows(raw_labels)


def training_set_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the numeric, missing and unparseable values in each column of the label files."""
    return labels.profile_cells(_cells(spark, sources))


def label_conflicts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find feature combinations with conflicting labels, which no classifier can fit perfectly."""
    return labels.conflicting_labels(training_set(spark, sources))


def balanced_weights(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute a sample weight for each labelled pair to balance matches and non-matches."""
    weighted_df = splits.with_balanced_weights(training_set(spark, sources))
    return weighted_df.select(*LABELLED_ROW_KEY, LABEL, "weight")


def stratified_folds(spark: SparkSession, sources: Sources) -> DataFrame:
    """Assign each labelled pair to one of five contiguous, unshuffled folds stratified by label."""
    return splits.with_folds(
        training_set(spark, sources).select(*LABELLED_ROW_KEY, LABEL)
    )


def holdout_splits(
    spark: SparkSession, sources: Sources, seed: int = splits.SEED
) -> DataFrame:
    """Assign each labelled pair to train or test in 25 reproducible random 80/20 splits."""
    row_keys = training_set(spark, sources).select(*LABELLED_ROW_KEY)
    return splits.in_holdout_splits(row_keys, seed=seed).select(
        "split_no", *LABELLED_ROW_KEY, "is_test"
    )


def wms_cut_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Evaluate every possible score threshold against the manual labels."""
    return metrics.metrics_by_threshold(training_set(spark, sources))


def wms_baseline_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute fold metrics for the rule-based score, as a baseline for the classifier."""
    labelled_scores = training_set(spark, sources).select(
        *LABELLED_ROW_KEY, LABEL, "wms"
    )
    return evaluation.baseline_metrics(splits.with_folds(labelled_scores))


def field_weights_from_labels(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the weight of evidence for each field's points from the manual labels."""
    return field_weights.weights_from_labels(training_set(spark, sources))


def field_weights_unsupervised(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate each field's agreement rate among matches and non-matches without labels."""
    run = LinkageRun(spark, sources)
    with scratch_scope():
        return field_weights.weights_from_patterns(
            agreement_patterns(run.patients, run.deaths)
        )


def score_drift(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure drift in field scores between the training set and the current candidates."""
    candidates = LinkageRun(spark, sources).find_candidates()
    return field_weights.compute_drift(training_set(spark, sources), candidates)


def _resolve_model_path(
    spark: SparkSession, sources: Sources, model: str | None
) -> str:
    """Return ``model`` if set, else an application-wide path keyed by label file fingerprint."""
    if model:
        return model
    return f"{application_folder(spark)}/model-{fingerprint_sources(spark, sources, LABEL_TABLES)}.npz"


def _train(spark: SparkSession, sources: Sources, model: str) -> None:
    with scratch_scope():
        MatchClassifier.fit(materialize(training_set(spark, sources))).save(
            spark, model
        )


def saved_classifier(
    spark: SparkSession, sources: Sources, model: str | None = None
) -> Classifier:
    """Load a saved model in any supported format, training and saving one first if none exists."""
    model = _resolve_model_path(spark, sources, model)
    if not Location(spark, model).exists():
        _train(spark, sources, model)
    return load_classifier(spark, model)


def train_match_model(
    spark: SparkSession, sources: Sources, model: str | None = None
) -> DataFrame:
    """Train and save the classifier, and return the saved model's training set predictions."""
    model = _resolve_model_path(spark, sources, model)
    _train(spark, sources, model)
    predictions = MatchClassifier.load(spark, model).classify(
        training_set(spark, sources)
    )
    return predictions.select(*LABELLED_ROW_KEY, LABEL, "probability", "prediction")


def train_spark_ml_model(
    spark: SparkSession,
    sources: Sources,
    model: str | None = None,
    n_trees: int = N_TREES,
) -> DataFrame:
    """Train the classifier as a Spark ML pipeline and return its training set predictions.

    It is saved as the current version in the ``model`` directory, which every linkage job accepts.
    """
    model = model or new_location(spark, "spark_ml_model")
    training_df = training_set(spark, sources)
    SparkMLClassifier.fit(training_df, n_trees).save(spark, model)
    predictions = load_classifier(spark, model).classify(training_df)
    return predictions.select(*LABELLED_ROW_KEY, LABEL, "probability", "prediction")


def retrain_from_reviewed_export(
    spark: SparkSession,
    sources: Sources,
    reviewed: str,
    model: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Add manually reviewed pairs to the training set and train a new classifier.

    ``reviewed`` is an exported CSV with a ``likely_match`` column added, or a directory of such
    files. The combined ``training_set`` and a ``quarantine`` table of invalid rows are written
    under ``folder``, as is the model unless ``model`` gives another path. Returns the combined
    training set with the new model's predictions.
    """
    folder = folder or new_location(spark, "retraining")
    model = model or f"{folder}/model.npz"
    reviewed_df = read_edited_csv(spark, reviewed, REVIEWED_EXPORT_SCHEMA)
    Table(spark, f"{folder}/quarantine").replace(
        labels.rejected_rows(reviewed_df).distinct()
    )
    with scratch_scope():
        new_labels = labels.reviewed_rows(reviewed_df, batch=len(LABEL_TABLES) + 1)
        combined_df = training_set(spark, sources).union(new_labels)
        training_df = Table(spark, f"{folder}/training_set").replace(combined_df)
    MatchClassifier.fit(training_df).save(spark, model)
    return MatchClassifier.load(spark, model).classify(training_df)


def grid_search(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute cross-validated AUROC for 30 hyperparameter combinations and flag the best."""
    return tuning.search_grid(_materialize_folds(spark, sources))


def nested_cross_validation(spark: SparkSession, sources: Sources) -> DataFrame:
    """Repeat the grid search in each outer fold for an unbiased estimate of tuned performance."""
    return tuning.cross_validate_search(_materialize_folds(spark, sources))


def validation_curve(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute training and held-out AUROC by leaves per tree, to show where overfitting starts."""
    return tuning.leaf_curve(_materialize_folds(spark, sources))


def out_of_fold_predictions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each labelled pair's out-of-fold prediction, before and after the score threshold."""
    return evaluation.predict_out_of_fold(_materialize_folds(spark, sources)).select(
        *LABELLED_ROW_KEY,
        LABEL,
        "wms",
        "fold",
        "probability",
        "model_prediction",
        "prediction",
    )


def cross_validated_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the classifier's accuracy, precision, recall and AUROC over five folds."""
    return evaluation.classifier_metrics(
        evaluation.predict_out_of_fold(_materialize_folds(spark, sources))
    )


def confusion_matrix(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the out-of-fold confusion matrix, rejecting pairs below the score threshold."""
    return metrics.confusion_counts(
        evaluation.predict_out_of_fold(_materialize_folds(spark, sources))
    )


def label_mismatches(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the labelled pairs whose out-of-fold prediction disagrees with the label."""
    return evaluation.mismatches(
        evaluation.predict_out_of_fold(_materialize_folds(spark, sources))
    )


def permutation_importance(spark: SparkSession, sources: Sources) -> DataFrame:
    """Rank the 13 features by the drop in held-out AUROC when each is permuted."""
    return feature_importance(materialize(training_set(spark, sources)))


def evaluate_supplemental_labels(spark: SparkSession, sources: Sources) -> DataFrame:
    """Check whether the second label file improves the classifier in the uncertain score range."""
    return evaluation.gain_from_supplement(_materialize_folds(spark, sources))


def model_development_report(
    spark: SparkSession,
    sources: Sources,
    model: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Tune, train, save and evaluate the classifier, and return summary metrics.

    Each report is written as a table under ``folder``. Tuning results are informational only: the
    saved model uses the default hyperparameters.
    """
    folder = folder or new_location(spark, "model_reports")
    reports: dict[str, DataFrame] = {}

    def write_report(
        name: str, build_report: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> None:
        with scratch_scope():
            reports[name] = Table(spark, f"{folder}/{name}").replace(build_report(df))

    def train_and_evaluate(folds: DataFrame) -> None:
        MatchClassifier.fit(folds).save(
            spark, _resolve_model_path(spark, sources, model)
        )
        predictions = evaluation.predict_out_of_fold(folds)
        write_report("metrics", evaluation.classifier_metrics, predictions)
        write_report("confusion", metrics.confusion_counts, predictions)
        write_report("mismatches", evaluation.mismatches, predictions)

    def rank_features(folds: DataFrame) -> DataFrame:
        return feature_importance(folds).orderBy("importance_rank")

    with scratch_scope(), short_lived_shuffles(spark):
        folds = _materialize_folds(spark, sources)
        run_concurrently(
            spark,
            partial(
                write_report, "profile", labels.profile_cells, _cells(spark, sources)
            ),
            partial(write_report, "nested", tuning.cross_validate_search, folds),
            partial(write_report, "curve", tuning.leaf_curve, folds),
            partial(train_and_evaluate, folds),
            partial(write_report, "importance", rank_features, folds),
        )
    return _summary_metrics(reports)


def _summary_metrics(reports: dict[str, DataFrame]) -> DataFrame:
    confusion_cell = F.get(
        F.lit(["tn", "fp", "fn", "tp"]), 2 * F.col(LABEL) + F.col("prediction")
    )
    summary_columns: dict[str, tuple[Column, str]] = {
        "nested": (F.col("fold"), "test_auroc"),
        "curve": (F.col("max_leaves"), "test_mean"),
        "metrics": (F.col("metric"), "fold_mean"),
        "confusion": (confusion_cell, "n_rows"),
        "importance": (F.col("feature"), "mean_drop"),
    }
    return union_all(
        reports[name].select(
            F.lit(name).alias("report"),
            item_col.cast("string").alias("item"),
            F.col(value_col).cast("double").alias("figure"),
        )
        for name, (item_col, value_col) in summary_columns.items()
    )
