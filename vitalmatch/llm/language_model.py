"""A hidden Markov language model trained with distributed Baum-Welch.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
token. Every token in the corpus is counted. The most frequent words get their own symbols. All
others map to a single *rare* symbol, whose probability is split among them in proportion to their
add-one smoothed counts. This bounds the size of the broadcast model, while the full vocabulary
stays in a DataFrame that grows with the corpus. Only rare words are joined to the vocabulary, so
the join has no hot keys. Words are represented by 64-bit hashes throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalmatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_of,
    join_results,
)
from vitalmatch.llm.markov import HiddenMarkovChain
from vitalmatch.llm.sums import sum_over_partitions
from vitalmatch.llm.words import split_batches, hash_words, split_words
from vitalmatch.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
    short_lived_shuffles,
)

_END, _RARE, _FIRST_WORD = range(3)
# The vocabulary stores EOS under the hash of the empty word, which never occurs in a text.
_END_TOKEN = 0
_TEXT_BYTES_PER_BATCH = 6 << 20
_SYMBOLS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A fitted HMM language model and its vocabulary.

    The symbols of ``chain`` are EOS, the rare symbol and ``common_words``, in that order, and
    ``symbol_counts`` holds their training counts. ``rare_words`` holds the ``count`` of every other
    ``word`` and has ``n_rare_words`` rows.
    """

    chain: HiddenMarkovChain
    common_words: np.ndarray
    symbol_counts: np.ndarray
    rare_words: DataFrame
    n_rare_words: int

    @property
    def n_training_tokens(self) -> int:
        """The number of training tokens, including EOS tokens."""
        return int(self.symbol_counts.sum())

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

        ``score`` is the exact log10 probability of the full text, without truncation.
        ``unigram_score`` is the same measure under an add-one smoothed unigram baseline.
        ``n_known`` counts the tokens seen in training. A null or blank text is scored as a single
        EOS token, and duplicate rows get the same result.
        """
        vocab_size = (
            len(self.common_words) + self.n_rare_words + bool(self.symbol_counts[_END])
        )
        log_norm = np.log10(self.n_training_tokens + vocab_size + 1).item()
        rare_log_norm = np.log10(
            self.symbol_counts[_RARE] + self.n_rare_words + 1
        ).item()

        def compute_scores() -> DataFrame:
            scored = self._score_symbols(select_keyed_texts(docs, id_col, text_col))
            scored = materialize(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            rare_word_stats = (
                scored.select("row", F.explode("rare").alias("word"))
                .join(self.rare_words, "word")
                .groupBy("row")
                .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
                .toDF("row", "n_rare_known", "rare_log_counts")
            )
            rare_log_counts = F.zeroifnull("rare_log_counts")
            n_tokens = F.col("n_tokens")
            unigram_score = F.col("log_counts") + rare_log_counts - n_tokens * log_norm
            score = (
                F.col("log_likelihood")
                + rare_log_counts
                - F.col("n_rare") * rare_log_norm
            )
            return (
                scored.withColumn("n_rare", F.size("rare"))
                .join(rare_word_stats, "row", "left")
                .select(
                    *DOCUMENT_KEY,
                    n_tokens,
                    (F.col("n_known") + F.zeroifnull("n_rare_known")).alias("n_known"),
                    unigram_score.alias("unigram_score"),
                    score.alias("score"),
                    F.pow(10.0, -score / n_tokens).alias("perplexity"),
                )
                .dropDuplicates(list(DOCUMENT_KEY))
            )

        return join_results(
            docs,
            materialize_and_clean_up(docs.sparkSession, compute_scores),
            id_col,
            text_col,
        )

    def _score_symbols(self, texts: DataFrame) -> DataFrame:
        """Compute symbol-level scores for each text and collect its ``rare`` words."""
        common_counts = np.where(
            np.arange(len(self.symbol_counts)) == _RARE, 0, self.symbol_counts
        )
        sc = texts.sparkSession.sparkContext
        broadcast_model = sc.broadcast(
            (self.chain.matrix, self.common_words, common_counts)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrix, common_words, counts = broadcast_model.value
            chain = HiddenMarkovChain(matrix)
            for chunk in split_batches(batches, n_bytes=_TEXT_BYTES_PER_BATCH):
                symbols, offsets, rare_words = _encode(chunk, common_words)
                lengths, starts = np.diff(offsets), offsets[:-1]
                results = {
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(np.sign(counts)[symbols], starts),
                    "log_counts": np.add.reduceat(
                        np.log10(counts + 1)[symbols], starts
                    ),
                    "log_likelihood": chain.log10_likelihoods(symbols, lengths),
                    "rare": rare_words,
                }
                yield pa.record_batch(
                    {name: chunk[name] for name in DOCUMENT_KEY} | results
                )

        score_schema = StructType.fromDDL(
            "n_tokens long, n_known long, log_counts double, "
            "log_likelihood double, rare array<long>"
        )
        return texts.mapInArrow(
            score_partition,
            StructType([*texts.select(*DOCUMENT_KEY).schema, *score_schema]),
        )


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    iterations: int = 5,
    max_symbols: int = 1 << 16,
    segment_tokens: int = 256,
    seed: int = 0,
    text_col: str = "text",
) -> LanguageModel:
    """Build the vocabulary and run ``iterations`` Baum-Welch passes over all of ``docs``.

    The chain has at most ``max_symbols`` symbols, and words that occur only once are always rare.
    Long texts are split into consecutive segments of ``segment_tokens`` to bound task memory. Null
    texts are treated as empty and rows are not deduplicated. Empty input yields a model with an
    empty vocabulary that assigns every token the same probability.
    """
    spark = docs.sparkSession
    texts = docs.select(text_of(text_col).alias("text"))
    vocabulary = materialize_and_clean_up(spark, lambda: _count_tokens(texts))
    is_end = F.col("word") == _END_TOKEN
    min_count = _min_count_threshold(
        vocabulary.where(~is_end), max_symbols - _FIRST_WORD
    )
    is_frequent = F.col("count") >= min_count
    is_rare = ~is_end & ~is_frequent
    common_vocab = vocabulary.where(~is_end & is_frequent).toArrow()
    common_vocab = common_vocab.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    common_words = common_vocab["word"].to_numpy()
    *special_token_counts, n_rare_words = vocabulary.agg(
        *(
            F.zeroifnull(F.sum(F.when(cond, F.col("count"))))
            for cond in (is_end, is_rare)
        ),
        F.count_if(is_rare),
    ).first()
    counts = np.append(special_token_counts, common_vocab["count"].to_numpy())

    frequencies = (counts + 1) / (counts + 1).sum()
    chain = _init_random_chain(frequencies, n_states, seed)
    with scratch_scope(), short_lived_shuffles(spark):
        segments = materialize(_build_segments(texts, common_words, segment_tokens))
        for _ in range(iterations):
            chain = _maximization_step(_expected_counts(segments, chain), frequencies)
    return LanguageModel(
        chain, common_words, counts, vocabulary.where(is_rare), n_rare_words
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, n_bytes=_TEXT_BYTES_PER_BATCH):
            hashes = [
                _tokenize_and_hash(sub_batch)[0] for sub_batch in split_batches([chunk])
            ]
            tokens = np.concatenate([*hashes, np.full(len(chunk), _END_TOKEN)])
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["word", "count"]
            )

    # Counts are pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    counts = texts.mapInArrow(count_partition, "word long, count long").repartition(
        "word"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _min_count_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold (at least 2) that keeps at most ``max_words`` words."""
    histogram = vocabulary.groupBy(F.col("count").alias("frequency")).count()
    top_bins = histogram.orderBy(F.desc("frequency")).take(max_words + 1)
    for (frequency, _), cumulative_words in zip(
        top_bins, accumulate(n for _, n in top_bins)
    ):
        if cumulative_words > max_words:
            return frequency + 1
    return 2


def _tokenize_and_hash(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts["text"])
    return hash_words(words).view(np.int64), offsets


def _encode(
    texts: pa.RecordBatch, common_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode texts as a flat symbol array, per-text offsets and per-text rare word hashes."""
    word_index = pd.Index(common_words)
    dtype = _symbol_type(len(common_words) + _FIRST_WORD)
    symbols, rare = [], []
    for hashes, offsets in map(_tokenize_and_hash, split_batches([texts])):
        # get_indexer returns -1 for missing words, which maps them to _RARE (_FIRST_WORD - 1).
        encoded = (word_index.get_indexer(hashes) + _FIRST_WORD).astype(dtype)
        rare_idx = np.flatnonzero(encoded == _RARE)
        symbols.append(np.insert(encoded, offsets[1:], _END))
        rare.append(
            pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), hashes[rare_idx]
            )
        )
    symbols = np.concatenate(symbols)
    return (
        symbols,
        np.append(0, np.flatnonzero(symbols == _END) + 1),
        pa.concat_arrays(rare),
    )


def _symbol_type(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols - 1)


def _build_segments(
    texts: DataFrame, common_words: np.ndarray, segment_tokens: int
) -> DataFrame:
    """Pack training segments into binary ``symbols`` to avoid re-tokenizing on each iteration."""
    broadcast_words = texts.sparkSession.sparkContext.broadcast(common_words)

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, n_bytes=_TEXT_BYTES_PER_BATCH):
            symbols, offsets, _ = _encode(chunk, broadcast_words.value)
            packed = [
                symbols[start : min(start + segment_tokens, text_end)].tobytes()
                for text_start, text_end in pairwise(offsets.tolist())
                for start in range(text_start, text_end, segment_tokens)
            ]
            yield pa.record_batch({"symbols": packed})

    return texts.mapInArrow(pack_segments, "symbols binary")


def _expected_counts(
    segments: DataFrame, chain: HiddenMarkovChain
) -> HiddenMarkovChain:
    """Run the E-step in float32 and sum the expected counts across partitions in float64."""
    broadcast_matrix = segments.sparkSession.sparkContext.broadcast(
        chain.matrix.astype(np.float32)
    )
    dtype = _symbol_type(chain.emissions.shape[1])

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        local_chain = HiddenMarkovChain(broadcast_matrix.value)
        for chunk in split_batches(
            [batch], "symbols", dtype.itemsize * _SYMBOLS_PER_BATCH
        ):
            packed = chunk["symbols"].to_pylist()
            lengths = np.fromiter(map(len, packed), int) // dtype.itemsize
            symbols = np.frombuffer(b"".join(packed), dtype)
            local_chain.add_expected_counts(HiddenMarkovChain(counts), symbols, lengths)

    counts = sum_over_partitions(segments, accumulate_counts, chain.matrix.shape)
    broadcast_matrix.destroy()
    return HiddenMarkovChain(counts)


def _maximization_step(
    counts: HiddenMarkovChain, frequencies: np.ndarray
) -> HiddenMarkovChain:
    """Run the M-step with a unigram prior on emissions averaging one pseudocount per symbol."""
    prior = len(frequencies) * frequencies
    return _normalize_chain(
        counts.start + 0.1, counts.transitions + 0.1, counts.emissions + prior
    )


def _init_random_chain(
    frequencies: np.ndarray, n_states: int, seed: int
) -> HiddenMarkovChain:
    """Initialize with strong self-transitions and random emissions so states specialize quickly."""
    noise = np.random.default_rng(seed).lognormal(size=(n_states, len(frequencies)))
    transitions = np.ones((n_states, n_states)) + 20 * n_states * np.eye(n_states)
    return _normalize_chain(np.ones((n_states, 1)), transitions, frequencies * noise)


def _normalize_chain(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> HiddenMarkovChain:
    normalized = (
        block / block.sum(axis=1, keepdims=True) for block in (transitions, emissions)
    )
    return HiddenMarkovChain(np.hstack([start / start.sum(), *normalized]))
