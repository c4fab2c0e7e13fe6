"""Vectorized word tokenization and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LONG_WORD_BYTES = 32
_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``n_bytes`` of ``column`` each."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // n_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
    return words.filter(is_word), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, vectorized across words, eight bytes at a time."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(
        words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
    )
    padded_bytes = words.buffers()[2].to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)

    hashes, pending = lengths.astype(np.uint64) * _MULTIPLIER, slice(None)
    for n_read in range(0, _LONG_WORD_BYTES, 8):
        blocks = uint64_view[starts[pending] + n_read] & _MASKS.take(
            lengths[pending] - n_read, mode="clip"
        )
        hashes[pending] = _splitmix64_finalize(hashes[pending] ^ blocks)
        pending = np.flatnonzero(lengths > n_read + 8)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(word) for word in words.take(pending).to_pylist()
    ]
    return hashes


def hash_word_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a signed 64-bit polynomial hash of each word range in constant time per range."""
    n_words = len(word_hashes)
    prefix_sums = np.zeros(n_words + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(n_words, _MULTIPLIER, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(n_words, _INVERSE, np.uint64).cumprod()
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _splitmix64_finalize(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014) in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits
