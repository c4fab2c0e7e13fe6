"""Vectorized score upper bounds that prune most pairs within a task before scoring.

A pair's initial bound depends on which fields match exactly. Edit distances then tighten it field
by field, and the pair is pruned as soon as the bound falls below the threshold.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from vitalmatch.functions.matrices import (
    Records,
    advance_edits,
    is_null,
    factorize_values,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrices of this size fit in the CPU cache.
_PAIRS_PER_BATCH = 100_000
_MAX_MATRIX_WIDTH = 500
# Edit distances for a full matrix cost as much as for this fraction of its pairs individually.
_SPARSE_THRESHOLD = 0.06
# Code points are compared modulo this number. Collisions can only underestimate the distance.
_ALPHABET_SIZE = 64
# Longer strings are conservatively assigned an edit distance of 0.
_MAX_TEXT_LENGTH = 16

# Row indices into the patient batch and the death batch.
PairIndices = tuple[np.ndarray, np.ndarray]


def prune_pairs_by_upper_bound(
    patients: Records,
    deaths: Records,
    groups: Iterable[PairIndices],
    fields: Sequence[dict],
    cut: int,
) -> Iterator[PairIndices]:
    """Yield batches of all within-group pairs scoring at least ``cut``, plus a few false positives.

    ``fields`` holds the attributes of the scored fields, in evaluation order. A field may specify
    a ``shared`` character slice that is identical across all strings in a group.
    """
    score_levels = [
        (0, *f["points"], f["otherwise"], f["death_missing"], f["patient_missing"])
        for f in fields
    ]
    score_dtype = np.min_scalar_type(
        -1 - sum(max(points) - min(points) for points in score_levels)
    ).type
    bounds = [_Bound(patients, deaths, field, score_dtype) for field in fields]
    buffer, n_buffered = [], 0
    for patient_indices, death_indices in groups:
        for columns in _split_into_batches(death_indices, _MAX_MATRIX_WIDTH):
            for rows in _split_into_batches(
                patient_indices, _PAIRS_PER_BATCH // len(columns)
            ):
                buffer.append(_prune_matrix(bounds, rows, columns, cut))
                n_buffered += len(buffer[-1][0])
                if n_buffered >= _PAIRS_PER_BATCH:
                    yield _prune_pairs(bounds, *np.hstack(buffer), cut)
                    buffer, n_buffered = [], 0
    if n_buffered:
        yield _prune_pairs(bounds, *np.hstack(buffer), cut)


def _split_into_batches(indices: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(indices, -(-len(indices) // max_size)) if len(indices) else []


def _prune_matrix(
    bounds: list["_Bound"], rows: np.ndarray, columns: np.ndarray, cut: int
) -> PairIndices:
    """Prune the cross product of rows and columns, stopping early once it is sparse."""
    initial_bounds = [bound.ceiling(rows[:, None], columns) for bound in bounds]
    total = sum(initial_bounds)
    for bound, initial_bound in zip(bounds, initial_bounds):
        if np.count_nonzero(total >= cut) <= _SPARSE_THRESHOLD * total.size:
            break
        if bound.steps:
            total += bound.measured(rows[:, None], columns) - initial_bound
    row_indices, column_indices = np.divmod(np.flatnonzero(total >= cut), len(columns))
    return rows[row_indices], columns[column_indices]


def _prune_pairs(
    bounds: list["_Bound"], rows: np.ndarray, columns: np.ndarray, cut: int
) -> PairIndices:
    """Prune element-wise (row, column) pairs by tightening the bound of every field."""
    total = sum(bound.ceiling(rows, columns) for bound in bounds)
    for bound in reversed(bounds):
        if bound.steps and len(rows):
            total += bound.measured(rows, columns) - bound.ceiling(rows, columns)
            keep_indices = np.flatnonzero(total >= cut)
            rows, columns, total = (
                rows[keep_indices],
                columns[keep_indices],
                total[keep_indices],
            )
    return rows, columns


class _Bound:
    """Upper bound on one field's score. ``rows`` is a column vector or aligned with ``columns``."""

    def __init__(
        self, patients: Records, deaths: Records, field: dict, kind: type
    ) -> None:
        self._field, self._kind = field, kind
        self._texts = patients[field["texts"][0]], deaths[field["texts"][1]]
        self._missing = list(map(is_null, self._texts))
        patient_col, death_col = field["values"] or field["texts"]
        code_dtype = np.min_scalar_type(-2 - len(deaths))
        self._codes = [
            codes.astype(code_dtype)
            for codes in factorize_values(patients[patient_col], deaths[death_col])
        ]
        points = [*field["points"][1:], field["otherwise"]]
        suffix_max = [max(points[start:]) for start in range(len(points))]
        self._unmeasured, self._far = (
            np.where(self._missing[1], field["death_missing"], max_points).astype(kind)
            for max_points in (suffix_max[0], suffix_max[-1])
        )
        # Each step is (maximum edit distance, points gained by pairs within that distance).
        self.steps = [
            (n, a - b)
            for n, (a, b) in enumerate(zip(suffix_max, suffix_max[1:]), 1)
            if a > b
        ]

    def ceiling(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the upper bound without computing edit distances."""
        return self._unless_settled(rows, columns, self._unmeasured[columns])

    def measured(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the upper bound tightened by edit distances."""
        distances = self._least_edits(rows, columns)
        is_not_null = ~self._missing[1][columns]
        points = self._far[columns]
        for max_distance, gain in self.steps:
            points = points + (distances <= max_distance).view(np.int8) * (
                is_not_null * self._kind(gain)
            )
        return self._unless_settled(rows, columns, points)

    def _unless_settled(
        self, rows: np.ndarray, columns: np.ndarray, mismatch_points: np.ndarray
    ) -> np.ndarray:
        is_equal = self._codes[0][rows] == self._codes[1][columns]
        points = is_equal.view(np.int8) * (self._field["points"][0] - mismatch_points)
        points += mismatch_points
        points[self._missing[0][rows.ravel()]] = self._field["patient_missing"]
        return points

    def _spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode strings as character codes by (position, string), capped lengths and too-long flags."""
        width, max_length = self._field.get(
            "shared", (_MAX_TEXT_LENGTH, _MAX_TEXT_LENGTH)
        )
        texts = texts.fill_null("")
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = (
            texts.to_numpy(zero_copy_only=False).astype(f"U{width}").view(np.uint32)
        )
        char_codes = (
            (code_points.astype(np.uint8) & (_ALPHABET_SIZE - 1))
            .reshape(-1, width)
            .T.copy()
        )
        return (
            char_codes,
            np.minimum(lengths, width).astype(np.uint8),
            lengths > max_length,
        )

    @cached_property
    def _own(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._spelled(self._texts[0])

    @cached_property
    def _patterns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per-character bitmasks, full-length bitmask and too-long flag for each death record."""
        char_codes, lengths, is_too_long = self._spelled(self._texts[1])
        mask_dtype = np.min_scalar_type(2 ** len(char_codes) - 1)
        char_masks = np.zeros((len(lengths), _ALPHABET_SIZE), mask_dtype)
        for position in range(lengths.max()):
            pattern_indices = np.flatnonzero(lengths > position)
            char_masks[pattern_indices, char_codes[position, pattern_indices]] |= (
                1 << position
            )
        return (
            char_masks,
            ((1 << lengths.astype(int)) - 1).astype(mask_dtype),
            is_too_long,
        )

    def _least_edits(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        char_codes, lengths, is_text_too_long = self._own
        char_masks, length_masks, is_pattern_too_long = self._patterns
        is_matrix = rows.ndim == 2
        order = lengths[rows.ravel()].argsort(kind="stable")
        sorted_rows = rows.ravel()[order]
        if is_matrix:
            masks_by_char = char_masks[columns].T.copy()
        else:
            columns = columns[order]
        lengths = lengths[sorted_rows]
        full_mask = length_masks[columns]
        vertical_pos = np.zeros(rows.shape, full_mask.dtype) | full_mask
        vertical_neg = np.zeros_like(vertical_pos)
        for step, n_done in enumerate(
            lengths.searchsorted(np.arange(lengths[-1]), "right")
        ):
            chars = char_codes[step].take(sorted_rows[n_done:])
            match_mask = (
                masks_by_char.take(chars, axis=0)
                if is_matrix
                else char_masks[columns[n_done:], chars]
            )
            advance_edits(vertical_pos[n_done:], vertical_neg[n_done:], match_mask)
        sorted_distances = _count_bits(vertical_pos & full_mask) + lengths.reshape(
            rows.shape
        )
        sorted_distances -= _count_bits(vertical_neg & full_mask)
        sorted_distances[is_text_too_long[sorted_rows]] = 0
        sorted_distances[..., is_pattern_too_long[columns]] = 0
        distances = np.empty_like(sorted_distances)
        distances[order] = sorted_distances
        return distances


def _count_bits(words: np.ndarray) -> np.ndarray:
    """Count set bits in 8- or 16-bit words. Counting per byte is several times faster in NumPy."""
    counts = np.bitwise_count(words.view(np.uint8)).view(words.dtype)
    return counts if words.itemsize == 1 else (counts + (counts >> 8)).astype(np.uint8)
