"""Filters that reduce the pairs in each tile of a dense block to the few that a job needs.

Spark still applies the rule and the scoring to the selected pairs.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from vitalmatch.functions.ceilings import PairIndices, prune_pairs_by_upper_bound
from vitalmatch.functions.matrices import (
    Records,
    equality_matrix,
    is_null,
    iter_score_batches,
    factorize_values,
)
from vitalmatch.functions.scoring import BIRTH_DATE, FIELDS, LOWEST_WMS, SSN, Scorecard
from vitalmatch.operators.block_join import TILE_COLUMN, PairFilter
from vitalmatch.operators.clues import SsnEvidence
from vitalmatch.operators.rules import LAST_NAME_PREFIX_LENGTH

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Character slice bounds of the SSN suffix.
_SSN_SUFFIX_RANGE = (5, 14)


def min_score_filter(
    cut: int, ssn_evidence: SsnEvidence, fields: Scorecard
) -> PairFilter:
    """Build a filter that keeps every pair scoring at least ``cut``, with few false positives."""
    same_suffix = ssn_evidence is SsnEvidence.SAME_TAIL
    # Compare SSN and birth date first: they prune the most non-matches at the lowest cost.
    field_specs = dict.fromkeys([SSN.name, BIRTH_DATE.name]) | {
        f.name: asdict(f) for f in fields
    }
    if same_suffix:
        field_specs[SSN.name]["shared"] = _SSN_SUFFIX_RANGE

    def filter_pairs(
        patients: Records, deaths: Records
    ) -> Iterator[tuple[Records, Records]]:
        groups = (
            tuple(np.r_[side] for side in tile)
            for tile in _iter_tile_slices(patients, deaths)
        )
        if same_suffix:
            groups = _group_by_sex_or_ssn(patients, deaths, groups)
        for rows, columns in prune_pairs_by_upper_bound(
            patients, deaths, groups, list(field_specs.values()), cut
        ):
            yield patients.take(rows), deaths.take(columns)

    return filter_pairs


def _group_by_sex_or_ssn(
    patients: Records, deaths: Records, tiles: Iterator[PairIndices]
) -> Iterator[PairIndices]:
    """Group each tile's patients by sex, along with the deaths that match a group on sex or SSN."""
    patient_sex, death_sex = factorize_values(patients["ehr_sex"], deaths["sex"])
    patient_ssn, death_ssn = factorize_values(patients["ehr_ssn"], deaths["ssn"])
    for rows, columns in tiles:
        for sex in np.unique(patient_sex[rows]):
            group_rows = rows[patient_sex[rows] == sex]
            same_ssn = np.isin(
                death_ssn[columns], patient_ssn[group_rows], kind="table"
            )
            yield group_rows, columns[(death_sex[columns] == sex) | same_ssn]


def best_per_patient_filter() -> PairFilter:
    """Build a filter that keeps each patient record's best pair under the last-four rules.

    Pairs with the same SSN that fall outside those rules are also kept.
    """
    field_specs = list(map(asdict, FIELDS))

    def filter_tile(
        patients: Records, deaths: Records
    ) -> Iterator[tuple[Records, Records]]:
        for patient_batch, death_batch, scores in iter_score_batches(
            patients, deaths, field_specs, same_sex_or_ssn=True
        ):
            matches_last4 = _matches_last4_rule(patient_batch, death_batch)
            is_selected = (
                equality_matrix(patient_batch["ehr_ssn"], death_batch["ssn"])
                & ~matches_last4
            )
            best_columns = np.where(matches_last4, scores, LOWEST_WMS - 1).argmax(
                axis=1
            )
            is_selected[np.arange(len(patient_batch)), best_columns] = True
            rows, columns = np.divmod(np.flatnonzero(is_selected), len(death_batch))
            yield patient_batch.take(rows), death_batch.take(columns)

    return _make_tiled_filter(filter_tile)


def one_per_score_and_rule_filter(count_columns: tuple[str, str]) -> PairFilter:
    """Build a filter that keeps one pair per score and last-four rule, plus all same-SSN pairs.

    ``count_columns`` names the columns holding how many records a patient row and a death row
    represent. In the output, their product is the number of pairs the selected pair represents.
    """
    field_specs = list(map(asdict, FIELDS))

    def filter_tile(
        patients: Records, deaths: Records
    ) -> Iterator[tuple[Records, Records]]:
        for patient_batch, death_batch, scores in iter_score_batches(
            patients, deaths, field_specs, same_sex_or_ssn=True
        ):
            same_ssn = equality_matrix(patient_batch["ehr_ssn"], death_batch["ssn"])
            rows, columns = np.divmod(np.flatnonzero(same_ssn), len(death_batch))
            yield patient_batch.take(rows), death_batch.take(columns)

            last_names = patient_batch["ehr_lname"], death_batch["lname"]
            prefixes = (
                pc.utf8_slice_codeunits(name, 0, LAST_NAME_PREFIX_LENGTH)
                for name in last_names
            )
            flat_indices = np.flatnonzero(
                _matches_last4_rule(patient_batch, death_batch) & ~same_ssn
            )
            group_ids = (2 * (scores - LOWEST_WMS) + equality_matrix(*prefixes)).take(
                flat_indices
            )
            weights = np.outer(
                patient_batch[count_columns[0]], death_batch[count_columns[1]]
            ).take(flat_indices)
            totals = np.bincount(group_ids, weights).astype(np.int64)
            representatives = np.zeros(len(totals), np.intp)
            representatives[group_ids] = flat_indices
            rows, columns = np.divmod(representatives[totals > 0], len(death_batch))
            yield (
                _with_count(
                    patient_batch.take(rows), count_columns[0], totals[totals > 0]
                ),
                _with_count(
                    death_batch.take(columns),
                    count_columns[1],
                    np.ones(len(rows), np.int64),
                ),
            )

    return _make_tiled_filter(filter_tile)


def _iter_tile_slices(
    patients: Records, deaths: Records
) -> Iterator[tuple[slice, slice]]:
    """Iterate over the (patient, death) row slices of each tile present on both sides."""
    tile_ids = patients[TILE_COLUMN].to_numpy(), deaths[TILE_COLUMN].to_numpy()
    common_tiles = np.intersect1d(*tile_ids)
    bounds = (
        (side.searchsorted(common_tiles), side.searchsorted(common_tiles, "right"))
        for side in tile_ids
    )
    return zip(
        *(map(slice, starts.tolist(), stops.tolist()) for starts, stops in bounds)
    )


def _make_tiled_filter(filter_tile: Callable) -> PairFilter:
    def filter_pairs(
        patients: Records, deaths: Records
    ) -> Iterator[tuple[Records, Records]]:
        for patient_slice, death_slice in _iter_tile_slices(patients, deaths):
            yield from filter_tile(patients[patient_slice], deaths[death_slice])

    return filter_pairs


def _with_count(records: Records, name: str, values: np.ndarray) -> Records:
    return records.set_column(records.column_names.index(name), name, pa.array(values))


def _matches_last4_rule(patients: Records, deaths: Records) -> np.ndarray:
    """Return a mask of pairs with equal sex and non-null last names. Assumes equal SSN suffixes."""
    mask = equality_matrix(patients["ehr_sex"], deaths["sex"])
    mask[is_null(patients["ehr_lname"])] = False
    mask[:, is_null(deaths["lname"])] = False
    return mask
