"""Vectorized all-pairs scoring of patient and death record batches within a task."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrices with this side length fit in the CPU cache.
_MATRIX_SIDE_LENGTH = 400
_SCORES_PER_BATCH = 2_000_000
# Each entry is (maximum string length, dtype wide enough to hold one bit per character).
_BIT_VECTOR_DTYPES = ((16, np.uint16), (64, np.uint64), (np.inf, object))

Records = pa.RecordBatch


def iter_score_batches(
    patients: Records, deaths: Records, fields: Sequence[dict], same_sex_or_ssn: bool
) -> Iterator[tuple[Records, Records, np.ndarray]]:
    """Yield (patient batch, candidate death records, score matrix) tuples.

    ``fields`` holds the attributes of the scored fields. With ``same_sex_or_ssn``, pairs that match
    on neither sex nor SSN may be skipped.
    """
    groups = [(patients, deaths)]
    if same_sex_or_ssn:
        groups = []
        for sex in patients["ehr_sex"].unique():
            value_set = pa.repeat(sex, 1)
            patient_group = patients.filter(pc.is_in(patients["ehr_sex"], value_set))
            mask = pc.or_(
                pc.is_in(deaths["sex"], value_set),
                pc.is_in(deaths["ssn"], patient_group["ehr_ssn"]),
            )
            groups.append((patient_group, deaths.filter(mask)))
    for patient_group, death_group in groups:
        if len(death_group):
            for batch in _cut(
                patient_group,
                min(_MATRIX_SIDE_LENGTH, _SCORES_PER_BATCH // len(death_group) + 1),
            ):
                tiles = [
                    _score_matrix(batch, chunk, fields)
                    for chunk in _cut(death_group, _MATRIX_SIDE_LENGTH)
                ]
                yield batch, death_group, np.hstack(tiles)


def _cut(records: Records, max_size: int) -> list[Records]:
    size = -(-len(records) // -(-len(records) // max_size))
    return [records.slice(start, size) for start in range(0, len(records), size)]


def _score_matrix(
    patients: Records, deaths: Records, fields: Sequence[dict]
) -> np.ndarray:
    total = np.zeros((len(patients), len(deaths)), np.int32)
    for field in fields:
        patient_texts = patients[field["texts"][0]]
        death_texts = deaths[field["texts"][1]]
        points_by_distance = np.array([*field["points"], field["otherwise"]], np.int32)
        if len(field["points"]) == 1:
            points = np.where(
                equality_matrix(patient_texts, death_texts), *points_by_distance
            )
        else:
            points = points_by_distance.take(
                edit_distances(patient_texts, death_texts), mode="clip"
            )
        if value_cols := field["values"]:
            points[equality_matrix(patients[value_cols[0]], deaths[value_cols[1]])] = (
                points_by_distance[0]
            )
        points[:, is_null(death_texts)] = field["death_missing"]
        points[is_null(patient_texts)] = field["patient_missing"]
        total += points
    return total


def is_null(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the null values."""
    return values.is_null().to_numpy(zero_copy_only=False)


def equality_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise equality matrix of two arrays. Nulls never match."""
    left_codes, right_codes = factorize_values(left, right)
    return left_codes[:, None] == right_codes


def factorize_values(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
    """Encode both arrays as integers that match across sides exactly when non-null values do."""
    return [
        pc.index_in(values, right, skip_nulls=True).fill_null(sentinel).to_numpy()
        for values, sentinel in ((left, -1), (right, -2))
    ]


def edit_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise Levenshtein distance matrix, treating nulls as empty strings."""
    (texts, row_indices), (patterns, column_indices) = _unique_by_length(
        left
    ), _unique_by_length(right)
    tiles = []
    for max_length, mask_dtype in _BIT_VECTOR_DTYPES:
        if bucket := [pattern for pattern in patterns if len(pattern) <= max_length]:
            tiles.append(_myers_edit_distances(texts, bucket, mask_dtype))
            patterns = patterns[len(bucket) :]
    return np.hstack(tiles).take(column_indices, axis=1).take(row_indices, axis=0)


def _unique_by_length(texts: pa.Array) -> tuple[list[str], list[int]]:
    """Return the distinct strings, shortest first, and each input's index into them."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    index_by_text = {
        text: index for index, text in enumerate(sorted(set(strings), key=len))
    }
    return list(index_by_text), [index_by_text[text] for text in strings]


def _myers_edit_distances(
    texts: list[str], patterns: list[str], mask_dtype: type
) -> np.ndarray:
    """Compute edit distances per Myers (1999): two bit vectors hold a DP column's +1 and -1 deltas."""
    lengths, pattern_lengths = (
        np.array(list(map(len, strings))) for strings in (texts, patterns)
    )
    code_points = np.frombuffer(
        "".join(texts + patterns).encode("utf-32-le"), np.uint32
    )
    alphabet, char_codes = np.unique(code_points, return_inverse=True)
    pattern_indices = np.repeat(np.arange(len(patterns)), pattern_lengths)
    positions = (
        np.arange(len(pattern_indices))
        - (pattern_lengths.cumsum() - pattern_lengths)[pattern_indices]
    )
    char_masks = np.zeros((len(alphabet), len(patterns)), mask_dtype)
    np.add.at(
        char_masks,
        (char_codes[lengths.sum() :], pattern_indices),
        1 << positions.astype(mask_dtype),
    )
    full_mask = char_masks.sum(axis=0, dtype=mask_dtype)
    offsets = lengths.cumsum() - lengths
    vertical_pos = np.tile(full_mask, (len(texts), 1))
    vertical_neg = np.zeros_like(vertical_pos)
    for step in range(lengths[-1]):
        n_done = lengths.searchsorted(step, "right")
        advance_edits(
            vertical_pos[n_done:],
            vertical_neg[n_done:],
            char_masks[char_codes[offsets[n_done:] + step]],
        )
    n_pos, n_neg = (
        np.bitwise_count(bits & full_mask).astype(np.int32)
        for bits in (vertical_pos, vertical_neg)
    )
    return n_pos - n_neg + lengths.astype(np.int32)[:, None]


def advance_edits(
    vertical_pos: np.ndarray, vertical_neg: np.ndarray, match_mask: np.ndarray
) -> None:
    """Advance the Myers bit vectors by one character, in place.

    ``match_mask`` marks the character's positions in each pattern and is overwritten.
    """
    match_mask |= vertical_neg
    diagonal_zero = match_mask & vertical_pos
    diagonal_zero += vertical_pos
    diagonal_zero ^= vertical_pos
    diagonal_zero |= match_mask
    horizontal_pos = np.invert(
        np.bitwise_or(diagonal_zero, vertical_pos, out=match_mask), out=match_mask
    )
    horizontal_pos |= vertical_neg
    horizontal_pos += horizontal_pos
    horizontal_pos |= 1
    vertical_pos &= diagonal_zero
    vertical_pos += vertical_pos
    np.bitwise_and(horizontal_pos, diagonal_zero, out=vertical_neg)
    diagonal_zero |= horizontal_pos
    vertical_pos |= np.invert(diagonal_zero, out=diagonal_zero)
