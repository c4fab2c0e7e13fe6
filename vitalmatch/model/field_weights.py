"""Diagnostics for the hand-tuned points: supervised and unsupervised field weights, and score drift.

Following Fellegi and Sunter (1969), ``m`` is the probability of a comparison outcome among matches
and ``u`` is its probability among non-matches.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.columns import LABEL
from vitalmatch.functions.scoring import FIELDS, SCORE_THRESHOLD, Points
from vitalmatch.model.metrics import label_counts
from vitalmatch.sources.literals import create_literal_df

# Expectation-maximization (EM): initial values, iteration count and clipping margin from 0 and 1.
EM_START_MATCH_SHARE = 0.1
EM_START_M = 0.9
EM_START_U = 0.1
EM_ITERATIONS = 20
EM_MARGIN = 1e-6


def _points_by_field(pairs: DataFrame, id_column: str) -> DataFrame:
    """Unpivot field scores to one row per pair and field, dropping null ``points``."""
    scores = pairs.select(
        id_column, *(F.col(field.score_column).alias(field.name) for field in FIELDS)
    )
    return scores.unpivot(id_column, None, "field_name", "points").dropna(
        subset="points"
    )


def weights_from_labels(training: DataFrame) -> DataFrame:
    """Estimate Laplace-smoothed ``m`` and ``u`` and the log2 match weight per field and points."""
    counts = (
        _points_by_field(training, LABEL)
        .groupBy("field_name", "points")
        .agg(*label_counts())
    )
    m, u = (
        (F.col(name) + 1)
        / F.sum(F.col(name) + 1).over(Window.partitionBy("field_name"))
        for name in ("n_match", "n_nonmatch")
    )
    return counts.withColumns({"m": m, "u": u, "weight": F.log2(m / u)})


def estimate_points(training: DataFrame) -> Points:
    """Return each agreement level's match weight as an integer, rounding halves away from zero."""
    levels = {
        points for field in FIELDS for points in (0, field.otherwise, *field.points)
    }
    weights = weights_from_labels(training).filter(F.col("points").isin(levels))
    rounded = weights.select(
        "field_name", "points", F.round("weight").cast("int")
    ).collect()
    return {(name, points): weight for name, points, weight in rounded}


def weights_from_patterns(patterns: DataFrame) -> DataFrame:
    """Estimate each field's agreement ``m`` and ``u`` by EM from unlabelled pattern counts.

    There are at most 128 agreement patterns to collect, regardless of the number of pairs.
    """
    schema = "field_name string, m double, u double, match_share double"
    spark = patterns.sparkSession
    pattern_counts = sorted(patterns.collect())
    if not pattern_counts:
        return create_literal_df(spark, [], schema)
    agreement = np.array(
        [pattern >> np.arange(len(FIELDS)) & 1 for pattern, _ in pattern_counts]
    )
    n_pairs = np.array([float(n) for _, n in pattern_counts])

    match_share, m, u = EM_START_MATCH_SHARE, EM_START_M, EM_START_U
    for _ in range(EM_ITERATIONS):
        p_match = match_share * np.where(agreement, m, 1 - m).prod(axis=1)
        p_nonmatch = (1 - match_share) * np.where(agreement, u, 1 - u).prod(axis=1)
        matches, nonmatches = (
            n_pairs * p / (p_match + p_nonmatch) for p in (p_match, p_nonmatch)
        )
        match_share, m, u = (
            np.clip(estimate, EM_MARGIN, 1 - EM_MARGIN)
            for estimate in (
                matches.sum() / n_pairs.sum(),
                matches @ agreement / matches.sum(),
                nonmatches @ agreement / nonmatches.sum(),
            )
        )
    rows = [
        (field.name, *estimates, match_share) for field, *estimates in zip(FIELDS, m, u)
    ]
    return create_literal_df(spark, rows, schema)


def compute_drift(
    training: DataFrame, candidates: DataFrame, threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """Compare field score distributions of candidates and of training rows meeting ``threshold``."""
    baseline = training.filter(F.col("wms") >= threshold).withColumn(
        "side", F.lit("train")
    )
    live = candidates.withColumn("side", F.lit("live"))
    points = _points_by_field(baseline, "side").union(_points_by_field(live, "side"))
    sides = ("train", "live")
    counts = points.groupBy("field_name", "points").agg(
        *(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in sides)
    )
    field_window = Window.partitionBy("field_name")
    shares = (
        F.try_divide(f"n_{side}", F.sum(f"n_{side}").over(field_window)).alias(
            f"{side}_share"
        )
        for side in sides
    )
    return counts.select("*", *shares)
