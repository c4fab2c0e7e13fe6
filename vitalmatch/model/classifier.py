"""Train, save and load the match classifier, and apply it to scored pairs."""

import hashlib
import io
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.columns import FEATURE_COLUMNS
from vitalmatch.model.boosting import (
    MAX_LEAVES,
    N_TREES,
    fit_forests,
    log_odds,
    to_probability,
)
from vitalmatch.model.labels import require_labels
from vitalmatch.model.splits import with_balanced_weights
from vitalmatch.model.trees import Forest
from vitalmatch.sources.filesystem import Location

# A pair is predicted to be a match above this probability.
DECISION_THRESHOLD = 0.5


class Classifier(Protocol):
    """Interface for models that classify scored pairs as matches or non-matches."""

    @property
    def identity(self) -> str:
        """A unique model ID, stored with predictions to record which model produced them."""

    def classify(self, pairs: DataFrame) -> DataFrame:
        """Return all pairs with an added ``prediction`` column: 1 for a match, otherwise 0."""


def filter_accepted_pairs(pairs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the pairs that the classifier predicts to be matches."""
    return classifier.classify(pairs).filter("prediction = 1").select(pairs.columns)


def predict(probability: Column) -> Column:
    """Return 1 where the match probability exceeds the decision threshold, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


@dataclass(frozen=True)
class MatchClassifier:
    """Gradient-boosted trees over the six distances and seven field scores."""

    forest: Forest

    @property
    def identity(self) -> str:
        """The SHA-256 digest of the tree arrays."""
        buffers = (array.tobytes() for array in vars(self.forest).values())
        return hashlib.sha256(b"".join(buffers)).hexdigest()

    @classmethod
    def fit(
        cls, training: DataFrame, n_trees: int = N_TREES, max_leaves: int = MAX_LEAVES
    ) -> "MatchClassifier":
        """Fit on all training rows with balanced class weights."""
        require_labels(training)
        weighted = with_balanced_weights(training)
        (forest,) = fit_forests(
            weighted, leaf_limits=[max_leaves], n_trees=n_trees
        ).values()
        return cls(forest)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and feature order to one NumPy archive, overwriting any existing file."""
        archive = io.BytesIO()
        np.savez_compressed(archive, feature_order=FEATURE_COLUMNS, **vars(self.forest))
        Location(spark, path).write_bytes(archive.getvalue(), replace=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchClassifier":
        """Load a saved classifier and validate that it was trained on the expected features."""
        arrays = dict(np.load(io.BytesIO(Location(spark, path).read_bytes())))
        saved_features = tuple(arrays.pop("feature_order").tolist())
        if saved_features != FEATURE_COLUMNS:
            raise ValueError(
                f"the model at {path} takes the features {saved_features}, not {FEATURE_COLUMNS}"
            )
        return cls(Forest(**arrays))

    def classify(self, pairs: DataFrame) -> DataFrame:
        """Return all pairs with added match ``probability`` and ``prediction`` columns."""
        max_leaves = self.forest.value.shape[1]
        logit = log_odds(pairs.sparkSession, {(max_leaves,): self.forest})
        scored = pairs.withColumn("probability", to_probability(logit))
        return scored.withColumn("prediction", predict(F.col("probability")))
