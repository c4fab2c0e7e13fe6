"""Unweighted metrics for evaluating scores and predictions against the manual labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vitalmatch.columns import LABEL
from vitalmatch.operators.summaries import fill_missing_keys

METRICS = ("accuracy", "precision", "recall", "auroc")

# Scores are first ranked within bins of this width, which suits both points and log odds.
_BIN_WIDTH = 0.25


def label_counts(frequency: Column | int = 1) -> tuple[Column, Column]:
    """Return ``n_match`` and ``n_nonmatch`` aggregates, counting each row ``frequency`` times."""
    label = F.col(LABEL)
    return F.sum(label * frequency).alias("n_match"), F.sum(
        (1 - label) * frequency
    ).alias("n_nonmatch")


def auroc(
    df: DataFrame,
    score_column: str,
    by: Sequence[str] = (),
    frequency: Column | int = 1,
) -> DataFrame:
    """Compute the exact AUROC per group, counting tied match/non-match pairs as half.

    The result is null for a group with only one class. To avoid a global sort, distinct scores are
    sorted only within narrow bins; ranking across bins then uses the per-bin totals.
    """
    scores = df.groupBy(*by, score_column).agg(*label_counts(frequency))
    scores = scores.withColumn("band", F.floor(F.col(score_column) / _BIN_WIDTH))
    within_bin_pairs = _concordant_pairs(
        0.5, Window.partitionBy(*by, "band").orderBy(score_column)
    )
    bins = (
        scores.withColumn("wins", within_bin_pairs).groupBy(*by, "band").agg(*_totals())
    )
    return auroc_from_bins(bins, by)


def auroc_from_bins(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUROC from the label counts and concordant pairs (``wins``) in each bin (``band``)."""
    cross_bin_pairs = _concordant_pairs(0.0, Window.partitionBy(*by).orderBy("band"))
    totals = (
        bins.withColumn("wins", F.col("wins") + cross_bin_pairs)
        .groupBy(*by)
        .agg(*_totals())
    )
    auc = F.try_divide("wins", F.col("n_match") * F.col("n_nonmatch"))
    return totals.select(*by, auc.alias("auroc"))


def _concordant_pairs(tie_weight: float, window: WindowSpec) -> Column:
    nonmatches_below = F.sum("n_nonmatch").over(window) - (1 - tie_weight) * F.col(
        "n_nonmatch"
    )
    return F.col("n_match") * nonmatches_below


def _totals() -> list[Column]:
    return [
        F.sum(name).cast("double").alias(name)
        for name in ("n_match", "n_nonmatch", "wins")
    ]


def accuracy(prediction: Column) -> Column:
    """Return an aggregate for the fraction of rows whose prediction equals the label."""
    return F.avg((prediction == F.col(LABEL)).cast("int"))


def metrics_over_folds(
    df: DataFrame, score_column: str, prediction: Column
) -> DataFrame:
    """Compute the mean and population standard deviation of each metric across ``fold`` values."""
    is_match = F.col(LABEL) == 1
    is_predicted_match = prediction == 1
    tp = F.count_if(is_match & is_predicted_match)
    per_fold = df.groupBy("fold").agg(
        accuracy(prediction).alias("accuracy"),
        F.zeroifnull(F.try_divide(tp, F.count_if(is_predicted_match))).alias(
            "precision"
        ),
        F.zeroifnull(F.try_divide(tp, F.count_if(is_match))).alias("recall"),
    )
    summary = (
        per_fold.join(auroc(df, score_column, ["fold"]), "fold")
        .unpivot([], list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(F.avg("value").alias("fold_mean"), F.stddev_pop("value").alias("fold_sd"))
    )
    return fill_missing_keys(summary, {"metric": METRICS})


def metrics_by_threshold(training: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall using each distinct score as the threshold."""
    per_score = training.groupBy(F.col("wms").alias("cut")).agg(*label_counts())
    # The single-partition window is safe: it sees one row per score, about a hundred in total.
    running_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("cut"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp, fp = (F.sum(name).over(running_window) for name in ("n_match", "n_nonmatch"))
    n_matches, n_nonmatches = (
        F.sum(name).over(full_window) for name in ("n_match", "n_nonmatch")
    )
    return per_score.select(
        "cut",
        tp.alias("tp"),
        fp.alias("fp"),
        (n_matches - tp).alias("fn"),
        (n_nonmatches - fp).alias("tn"),
        (tp / (tp + fp)).alias("match_precision"),
        F.try_divide(tp, n_matches).alias("match_recall"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells, each with the total row count for its label."""
    counts = predictions.groupBy(LABEL, "prediction").agg(F.count("*").alias("n_rows"))
    matrix = fill_missing_keys(counts, {LABEL: (0, 1), "prediction": (0, 1)}).fillna(0)
    return matrix.withColumn("n_label", F.sum("n_rows").over(Window.partitionBy(LABEL)))
