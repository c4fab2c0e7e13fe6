"""A quality classifier co-trained on two views of a document (Blum and Mitchell, 1998).

One logistic regression uses only the text, the other only the page metadata. In each round, both
pseudo-label the unlabelled documents they predict with high confidence, and each is refitted on the
manual labels plus the other's pseudo-labels. Confidence is calibrated on held-out manual labels, so
an uninformative view produces no pseudo-labels. The same held-out labels are used to fit the
weights that blend the two calibrated views into the final score.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from vitalmatch.llm.documents import text_of
from vitalmatch.llm.words import split_batches, hash_words, split_words
from vitalmatch.session import run_concurrently
from vitalmatch.sources.scratch import materialize, scratch_scope, short_lived_shuffles

_TEACHER_BY_VIEW = {"content": "metadata", "metadata": "content"}
_WORD_BUCKETS = 64
_METADATA_BUCKETS = 1 << 12
_CALIBRATION_INTERVAL = 4

# The fraction of a text in each character class is used as a feature.
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    "".join(set(string.punctuation) - set(_PROSE_PUNCTUATION)),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES]
)
# Scale up ratio features so they are regularized less than word buckets, as they need few labels.
_RATIO_SCALE = 8.0


@dataclass(frozen=True)
class ViewClassifier:
    """A single-view classifier whose calibrated log odds are ``margin * slope + offset``."""

    name: str
    classifier: LogisticRegressionModel | None
    slope: float
    offset: float
    n_pseudo_labels: int = 0

    def with_log_odds(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the calibrated log odds of good quality as ``output_col``."""
        if self.classifier is None:
            return rows.withColumn(output_col, F.lit(self.offset))
        log_odds = vector_to_array("rawPrediction")[1] * self.slope + self.offset
        return self.classifier.transform(rows).select(
            *rows.columns, log_odds.alias(output_col)
        )


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of two calibrated views; ``blend`` holds their weights and an intercept."""

    content: ViewClassifier
    metadata: ViewClassifier
    blend: tuple[float, float, float]
    text_col: str
    metadata_cols: Sequence[str]

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, ``quality_score`` and ``keep``.

        The scores are probabilities of good quality. ``quality_score`` combines both views, and
        ``keep`` is true if it is at least ``min_score``. A null or blank text has quality 0. Each
        row is scored independently on its full text, without a shuffle.
        """
        has_words = text_of(self.text_col).rlike(r"\S").alias("has_words")
        doc_struct = F.struct("*").alias("doc")
        rows = _build_view_features(
            docs, self.text_col, self.metadata_cols, doc_struct, has_words
        )
        rows, (content_weight, metadata_weight, offset) = (
            _score_views(rows, self.content, self.metadata),
            self.blend,
        )
        combined = _sigmoid(
            content_weight * F.col("by_text")
            + metadata_weight * F.col("by_page")
            + offset
        )
        quality = F.when(F.col("has_words"), combined).otherwise(0.0)
        outputs = {
            "content_score": _sigmoid(F.col("by_text")),
            "metadata_score": _sigmoid(F.col("by_page")),
            "quality_score": quality,
            "keep": quality >= min_score,
        }
        passthrough = {
            name: F.col("doc")[name]
            for name in docs.columns
            if name.lower() not in outputs
        }
        return rows.select(
            [column.alias(name) for name, column in (passthrough | outputs).items()]
        )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang", "n_chars"),
    rounds: int = 2,
    confidence: float = 0.95,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Co-train both views on all ``docs``, some of which ``labels`` marks as good (1) or bad (0).

    The views exchange pseudo-labels ``rounds`` times, using predictions that meet the
    ``confidence`` threshold. Null, conflicting and non-binary labels are ignored. Metadata is
    treated as categorical, with numbers bucketed on a log scale and null as its own category. Rows
    are not deduplicated. If either class is missing, every text gets the smoothed fraction of good
    labels, which is 0.5 when there are no labels.
    """
    spark = docs.sparkSession
    label = F.col(label_col).try_cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    is_holdout = F.isnotnull("label") & (
        F.pmod(F.xxhash64("id"), _CALIBRATION_INTERVAL) == 0
    )
    with scratch_scope(), short_lived_shuffles(spark):
        rows = materialize(
            _build_view_features(
                docs, text_col, metadata_cols, F.col(id_col).alias("id")
            )
            .join(valid_labels, "id", "left")
            .withColumn("calibrates", is_holdout)
        )
        n_bad, n_good = _count_classes(rows)
        prior = math.log((n_good + 1) / (n_bad + 1))
        views = dict.fromkeys(_TEACHER_BY_VIEW)
        for _ in range(rounds + 1):
            fit_tasks = (
                partial(_fit_view, name, rows, views[teacher], confidence, prior)
                for name, teacher in _TEACHER_BY_VIEW.items()
            )
            views = dict(zip(_TEACHER_BY_VIEW, run_concurrently(spark, *fit_tasks)))
        holdout_scores = _score_views(rows.filter("calibrates"), **views)
        blend = _calibrate(holdout_scores, ["by_text", "by_page"], offset=-prior)
    return QualityModel(
        views["content"], views["metadata"], blend, text_col, tuple(metadata_cols)
    )


def _score_views(
    rows: DataFrame, content: ViewClassifier, metadata: ViewClassifier
) -> DataFrame:
    return metadata.with_log_odds(content.with_log_odds(rows, "by_text"), "by_page")


def _fit_view(
    name: str,
    rows: DataFrame,
    teacher: ViewClassifier | None,
    confidence: float,
    prior: float,
) -> ViewClassifier:
    """Fit one view on manual labels and the teacher's confident predictions, then calibrate it."""
    train_df = rows.filter("NOT calibrates").withColumn("is_pseudo", F.isnull("label"))
    if teacher:
        prob = _sigmoid(F.col("log_odds"))
        pseudo_label = F.when(prob >= confidence, 1.0).when(prob <= 1 - confidence, 0.0)
        train_df = teacher.with_log_odds(train_df, "log_odds")
        train_df = train_df.withColumn("label", F.coalesce("label", pseudo_label))
    train_df = train_df.filter("label IS NOT NULL")
    n_bad, n_good, n_pseudo = _count_classes(train_df, F.count_if("is_pseudo"))
    if not (n_bad and n_good):
        return ViewClassifier(name, None, 0.0, prior)
    classifier = LogisticRegression(
        featuresCol=name,
        regParam=1 / (n_bad + n_good),
        standardization=False,
        maxIter=20,
    ).fit(train_df)
    margins = ViewClassifier(name, classifier, 1.0, 0.0).with_log_odds(
        rows.filter("calibrates"), "margin"
    )
    slope, offset = _calibrate(margins, ["margin"])
    if slope <= 0:
        return ViewClassifier(name, None, 0.0, prior, n_pseudo)
    return ViewClassifier(name, classifier, slope, offset, n_pseudo)


def _calibrate(
    rows: DataFrame, margin_cols: Sequence[str], offset: float = 0.0
) -> tuple[float, ...]:
    """Fit Platt scaling (Platt, 1999) and return one weight per margin, followed by an intercept.

    The fit uses a histogram of all rows with 201 bins per margin. A unit L2 penalty regularizes
    towards weights of 1 and the given ``offset``, which are returned if either class is missing.
    """
    bins = (
        F.round(F.least(F.greatest(name, F.lit(-10)), F.lit(10)), 1)
        for name in margin_cols
    )
    histogram = sorted(rows.groupBy(*bins, "label").count().collect())
    *values, label, count = np.array(histogram).reshape(-1, len(margin_cols) + 2).T
    coefs = initial_coefs = np.append(np.ones(len(margin_cols)), offset)
    if len(set(label)) == 2:
        design = np.array([*values, np.ones(len(label))])
        # Use an upper bound on the Hessian so that updates never overshoot.
        inv_hessian = np.linalg.inv(design * count @ design.T / 4 + np.eye(len(coefs)))
        for _ in range(500):
            residuals = label - (1 + np.tanh(coefs @ design / 2)) / 2
            coefs = coefs + inv_hessian @ (
                design @ (count * residuals) - (coefs - initial_coefs)
            )
    return tuple(coefs.tolist())


def _count_classes(rows: DataFrame, *extra_aggs: Column) -> tuple[int, ...]:
    class_counts = (F.count_if(F.col("label") == label) for label in (0, 1))
    return tuple(rows.agg(*class_counts, *extra_aggs).first())


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _build_view_features(
    docs: DataFrame, text_col: str, metadata_cols: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Return ``extra_cols`` along with the ``content`` and ``metadata`` feature vectors."""

    def build_term(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.round(F.log2(F.abs(value.cast("double")) + 1))
        return F.concat_ws("=", F.lit(name), value.cast("string"))

    content = F.arrow_udf(_content_features, "array<float>")(text_of(text_col))
    terms = F.array(*map(build_term, metadata_cols)).cast("array<string>")
    rows = docs.select(
        *extra_cols, array_to_vector(content).alias("content"), terms.alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="metadata", numFeatures=_METADATA_BUCKETS
    )
    return hashing_tf.transform(rows).drop("terms")


def _content_features(texts: pa.Array) -> pa.Array:
    features = []
    for chunk in split_batches([pa.record_batch({"text": texts})]):
        words, offsets = split_words(chunk["text"])
        hashes = hash_words(words).view(np.int64)
        for text, (start, stop) in zip(chunk["text"], pairwise(offsets.tolist())):
            features.append(
                _extract_text_features(
                    text.as_buffer().to_pybytes(), hashes[start:stop]
                )
            )
    return pa.array(features, pa.list_(pa.float32()))


def _extract_text_features(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """Compute character class ratios, word/trigram/line repetition and hashed term frequencies."""
    n_words = max(len(hashes), 1)
    lines = [line for line in text.splitlines() if line]
    char_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    trigrams = np.sort(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:])
    repetition_ratios = (
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    )
    ratios = np.sqrt(np.append(char_counts / max(len(text), 1), repetition_ratios))
    term_freqs = np.sqrt(
        np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / n_words
    )
    return np.append(_RATIO_SCALE * ratios, term_freqs).round(2).astype(np.float32)
