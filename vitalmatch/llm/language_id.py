"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two classes and is
predicted by a binary naive Bayes classifier over hashed byte n-grams. The predicted language is the
one whose codeword is nearest to the predicted bits under loss-weighted decoding (Escalera et al.,
2010), which weights each bit by its accuracy on that language's training texts.

Training makes two passes over all labelled texts. Each pass sums an array whose size depends only
on the number of languages, so a dominant language does not create a hot key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmatch.llm.documents import elementwise_arrow_udf, text_of, with_struct_fields
from vitalmatch.llm.sums import sum_over_partitions

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NGRAM_ORDERS = (2, 4)
_BLOCK_BYTES = 1 << 16
_SMOOTHING = 0.01
# Clip each bit's margin to this many nats so that the other bits can correct a misclassified one.
_MAX_MARGIN = 4.0
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``codewords`` and ``reliability`` have shape (languages, bits), and ``log_odds`` has shape
    (n-gram buckets, bits).
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    log_odds: np.ndarray

    def predict(
        self, docs: DataFrame, min_score_gap: float = 0.2, text_col: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties
        go to the first language by name. If the text is null or has no letters, or the model has no
        languages, the result is ``UNDETERMINED`` with score 0 and is flagged as ambiguous. Each row
        is classified independently on its full text.
        """
        languages = self.languages
        codewords = self.codewords
        reliability = self.reliability
        broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(self.log_odds)

        def predict_language(text: str) -> tuple[str, float, bool]:
            if not (languages and any(map(str.isalpha, text))):
                return UNDETERMINED, 0.0, True
            probabilities = decode(
                _margins(text, broadcast_log_odds.value), codewords, reliability
            )
            second_score, top_score = sorted([0.0, *probabilities.tolist()])[-2:]
            return (
                languages[probabilities.argmax()],
                top_score,
                top_score - second_score < min_score_gap,
            )

        predict_udf = elementwise_arrow_udf(
            predict_language, "lang_pred string, score double, ambiguous boolean"
        )
        return with_struct_fields(docs, predict_udf(text_of(text_col)))


def fit_language_identifier(
    labelled: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Fit a language identifier on all rows with a non-null language label.

    Languages are weighted equally within each class of a bit classifier. Duplicate rows are counted
    each time. Raises ``ValueError`` if there are more than ``max_languages`` distinct languages.
    """
    examples = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    ).filter("lang IS NOT NULL")
    language_rows = examples.select("lang").distinct().take(max_languages + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > max_languages:
        raise ValueError(
            f"{lang_col} names more than max_languages={max_languages} languages"
        )
    codewords = build_codebook(len(languages))
    language_to_index = {name: i for i, name in enumerate(languages)}

    def iter_examples(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
        for language, text in zip(batch["lang"], batch["text"]):
            yield language_to_index[language.as_py()], text.as_py()

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for label, text in iter_examples(batch):
            for buckets in _hash_ngrams(text):
                np.add.at(counts[label], buckets, 1.0)

    counts = sum_over_partitions(
        examples, count_ngrams, (len(languages), 1 << _BUCKET_BITS)
    )
    log_odds = _fit_bit_classifiers(counts, codewords)
    broadcast_log_odds = labelled.sparkSession.sparkContext.broadcast(log_odds)

    def count_correct_bits(correct_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for label, text in iter_examples(batch):
            correct_counts[label] += (
                _margins(text, broadcast_log_odds.value) * codewords[label] > 0
            )

    correct_counts = 1 + sum_over_partitions(
        examples, count_correct_bits, codewords.shape
    )
    broadcast_log_odds.destroy()
    reliability = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageIdentifier(languages, codewords, reliability, log_odds)


def build_codebook(n_languages: int) -> np.ndarray:
    """Build a matrix with one codeword of 1 and -1 values per language.

    Up to five languages use an exhaustive code. More use ``10 * log2(n)`` random balanced splits
    (Allwein et al., 2000), choosing the candidate with the largest minimum Hamming distance.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= 5:
        return np.array(
            [(1, *rest) for rest in product((1.0, -1.0), repeat=n_languages - 1)][1:]
        ).T
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    pairs = np.triu_indices(n_languages, 1)
    return min(candidates, key=lambda codewords: (codewords @ codewords.T)[pairs].max())


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Compute each language's probability from the weighted logistic loss against its codeword."""
    losses = len(margins) * (reliability * np.log1p(np.exp(-codewords * margins))).sum(
        axis=1
    )
    likelihoods = np.exp(losses.min() - losses)
    return likelihoods / likelihoods.sum()


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log frequency ratio between each bit's positive and negative class."""
    frequencies = (
        counts / counts.sum(axis=1, keepdims=True).clip(1)
        + _SMOOTHING / counts.shape[1]
    )
    positive, negative = (
        frequencies.T @ (mask / mask.sum(0)) for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _margins(text: str, log_odds: np.ndarray) -> np.ndarray:
    """Compute each bit's clipped log odds, divided by sqrt(n-gram count) since n-grams overlap."""
    sums, ngram_count = np.zeros(log_odds.shape[1]), 0
    for buckets in _hash_ngrams(text):
        sums += np.ones(len(buckets), np.float32) @ log_odds.take(buckets, axis=0)
        ngram_count += len(buckets)
    return (sums / math.sqrt(ngram_count or 1)).clip(-_MAX_MARGIN, _MAX_MARGIN)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hash buckets for the byte n-grams of the lowercased words, one block at a time."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    padded = b" " + b" ".join(words) + b"   "
    # View the text as sliding 4-byte windows, then mask off the bytes beyond each n-gram order.
    windows = np.ndarray(len(padded) - 3 if words else 0, "<u4", padded, strides=1)
    for start in range(0, len(windows), _BLOCK_BYTES):
        block = windows[start : start + _BLOCK_BYTES].copy()
        ngrams = np.concatenate([block & (256**order - 1) for order in _NGRAM_ORDERS])
        yield (ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)).astype(np.intp)
