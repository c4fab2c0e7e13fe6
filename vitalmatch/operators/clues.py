"""Derive match keys from the scorecard: values two records must share to reach a score cutoff.

Two records that agree on no field, and whose SSNs are more than one edit apart, score at most 28.
So a pair that reaches 30 shares one of sixteen hash keys, and a join on those keys finds every
such pair without comparing the rest. A higher cutoff requires several fields to agree at once.
"""

from collections.abc import Sequence
from enum import Enum
from functools import cache, reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalmatch.functions.identifiers import ssn_tail
from vitalmatch.functions.scoring import FIELDS, MIDDLE_INITIAL, SSN, Field, Scorecard
from vitalmatch.operators.block_join import NO_SECONDARY_KEYS, SecondaryKeys

_SEX_COLUMNS = ("ehr_sex", "sex")
_SSN_PREFIX_LENGTH = 5
# Two edits leave one of an SSN prefix's three segments intact, though the middle one may shift by
# one position (Li et al., 2011). Each entry is (patient SSN start, death SSN start, length).
_SSN_PREFIX_SEGMENTS = ((1, 1, 2), (3, 2, 2), (3, 3, 2), (3, 4, 2), (5, 5, 1))


class SsnEvidence(Enum):
    """What a block guarantees about its pairs' SSNs. Each value is the baseline SSN score."""

    SAME = SSN.full_points
    # Sex also matches, unless the full SSN is equal. SSNs within one edit get their own match keys.
    SAME_TAIL = SSN.points[2]
    MISSING = 0

    def points(self, fields: Scorecard) -> int:
        """Return the baseline SSN score under the given scorecard instead of the default one."""
        ssn = fields[FIELDS.index(SSN)]
        if self is SsnEvidence.MISSING:
            return max(ssn.patient_missing, ssn.death_missing)
        return (
            ssn.full_points
            if self is SsnEvidence.SAME
            else max(ssn.points[2], ssn.otherwise)
        )


def sufficient_agreements(
    cut: int, ssn: SsnEvidence, fields: Scorecard = FIELDS
) -> tuple[tuple[Field, ...], ...]:
    """Return the minimal sets of fields whose agreement lets a pair reach the cutoff.

    Every pair that reaches it agrees on all fields of at least one set.
    """
    return _minimal_agreement_sets(cut - ssn.points(fields), fields)


@cache
def _minimal_agreement_sets(
    points: int, fields: Scorecard
) -> tuple[tuple[Field, ...], ...]:
    non_ssn_fields = [field for field in fields if field.name != SSN.name]
    baseline = sum(field.best_without_agreeing for field in non_ssn_fields)
    minimal_sets: list[tuple[Field, ...]] = []
    for size in range(len(non_ssn_fields) + 1):
        for subset in combinations(non_ssn_fields, size):
            gain = sum(
                field.full_points - field.best_without_agreeing for field in subset
            )
            if baseline + gain >= points and not any(
                set(known) <= set(subset) for known in minimal_sets
            ):
                minimal_sets.append(subset)
    return tuple(minimal_sets)


def is_selective_cutoff(cut: int, ssn: SsnEvidence, fields: Scorecard = FIELDS) -> bool:
    """Return whether the cutoff is high enough to require agreement on at least one field."""
    return () not in sufficient_agreements(cut, ssn, fields)


@cache
def clues_for(cut: int, ssn: SsnEvidence, fields: Scorecard = FIELDS) -> SecondaryKeys:
    """Build patient and death match keys. Every pair reaching the cutoff shares at least one."""
    if ssn is SsnEvidence.SAME_TAIL or is_selective_cutoff(cut, ssn, fields):
        return _build_side_match_keys(0, cut, ssn, fields), _build_side_match_keys(
            1, cut, ssn, fields
        )
    return NO_SECONDARY_KEYS


def _build_side_match_keys(
    side: int, cut: int, ssn: SsnEvidence, fields: Scorecard
) -> list[Column]:
    agreement_sets = list(sufficient_agreements(cut, ssn, fields))
    ssn_column, sex, fuzzy_ssn_keys = (
        F.col(SSN.texts[side]),
        F.col(_SEX_COLUMNS[side]),
        [],
    )
    if ssn is SsnEvidence.SAME_TAIL and is_selective_cutoff(cut, ssn, fields):
        fuzzy_ssn_keys += [[prefix] for prefix in _masked_ssn_prefixes(ssn_column)]
        # The middle initial has low selectivity. It suffices alone only with SSNs two edits apart.
        initial = fields[FIELDS.index(MIDDLE_INITIAL)]
        other_sets = [
            set(field_set) for field_set in agreement_sets if field_set != (initial,)
        ]
        ssn_mismatch_sets = _minimal_agreement_sets(
            cut - fields[FIELDS.index(SSN)].otherwise, fields
        )
        are_covered = all(
            any(other <= set(field_set) for other in other_sets)
            for field_set in ssn_mismatch_sets
        )
        if (initial,) in agreement_sets and are_covered:
            agreement_sets.remove((initial,))
            segments = (
                F.substring(ssn_column, segment[side], segment[2])
                for segment in _SSN_PREFIX_SEGMENTS
            )
            fuzzy_ssn_keys += [
                [F.col(initial.compared[side]), segment] for segment in segments
            ]
    key_columns = [
        [F.col(field.compared[side]) for field in field_set]
        for field_set in agreement_sets
    ]
    if ssn is SsnEvidence.SAME_TAIL:
        key_columns = [[ssn_column]] + [
            [sex, *values] for values in key_columns + fuzzy_ssn_keys
        ]
    return [_hash_if_complete(values) for values in key_columns] or [
        F.lit(None).cast("int")
    ]


def _masked_ssn_prefixes(ssn: Column) -> list[Column]:
    """Return variants of the five-character SSN prefix, each with one position masked.

    SSNs one edit apart share a variant, provided an equal suffix implies an equal length. An empty
    or overlong suffix does not, so all such SSNs get one common variant.
    """
    prefix = F.substring(ssn, 1, _SSN_PREFIX_LENGTH)
    length_is_known = F.length(ssn_tail(ssn)).between(1, 8)
    first, *others = (
        F.when(length_is_known, F.overlay(prefix, F.lit("?"), position))
        for position in range(1, _SSN_PREFIX_LENGTH + 1)
    )
    return [first.otherwise(""), *others]


def _hash_if_complete(values: Sequence[Column]) -> Column:
    return F.when(
        reduce(and_, (value.isNotNull() for value in values)), F.hash(*values)
    )
