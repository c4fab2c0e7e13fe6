"""Test that upper-bound pruning keeps every qualifying pair and skips most scoring work.

All people and identifiers are synthetic.
"""

import random

import pyarrow as pa
import pytest

from tests.compare import edit_distance
from vitalmatch.functions import ceilings, matrices
from vitalmatch.functions.scoring import FIELDS, build_scorecard
from vitalmatch.operators import sieves
from vitalmatch.operators.block_join import TILE_COLUMN
from vitalmatch.operators.clues import SsnEvidence


def make_records(side, count, make_value):
    """Build records of one sex, split across two tiles, with fields filled by ``make_value``."""
    rows = []
    for index in range(count):
        row = {
            "number": index,
            TILE_COLUMN: 2 * index // count,
            ("ehr_sex", "sex")[side]: "F",
        }
        for field in FIELDS:
            row[field.texts[side]] = row[field.compared[side]] = make_value(field.name)
        rows.append(row)
    return rows


def collect_candidate_pairs(patients, deaths, threshold, fields):
    pair_filter = sieves.min_score_filter(threshold, SsnEvidence.SAME_TAIL, fields)
    batch_pairs = pair_filter(*map(pa.RecordBatch.from_pylist, (patients, deaths)))
    return [
        pair
        for batches in batch_pairs
        for pair in zip(*(batch["number"].to_pylist() for batch in batches))
    ]


def expected_points(field, patient, death):
    patient_value = patient[field.texts[0]]
    death_value = death[field.texts[1]]
    if patient_value is None or death_value is None:
        return field.patient_missing if patient_value is None else field.death_missing
    distance = edit_distance(patient_value, death_value)
    return field.points[distance] if distance < len(field.points) else field.otherwise


@pytest.mark.parametrize("most", [4, 9, 100, 100_000])
def test_keeps_all_pairs_meeting_threshold_for_random_scorecards(most):
    rng = random.Random(most)
    levels = (-5, 0, 3, 5, 7, 9, 10, 15, 25)
    fields = build_scorecard(
        {(f.name, n): rng.randint(-most, most) for f in FIELDS for n in levels}
    )

    def make_value(field_name):
        if field_name == "ssn":
            return (
                "".join(rng.choices("901", k=5))
                + "234500000"
                + rng.choice(["", "", "1", "12"])
            )
        length = rng.choice([None, 0, 1, 1, 3, 3, 8, 16, 17])
        return None if length is None else "".join(rng.choices("ABÁ\0𝔸", k=length))

    patients = make_records(0, 70, make_value)
    deaths = make_records(1, 70, make_value)
    scores = {
        (patient["number"], death["number"]): sum(
            expected_points(f, patient, death) for f in fields
        )
        for patient in patients
        for death in deaths
        if patient[TILE_COLUMN] == death[TILE_COLUMN]
    }
    ranked = sorted(scores.values())
    for threshold in (ranked[0], ranked[len(ranked) // 2], ranked[-20], ranked[-1]):
        candidates = collect_candidate_pairs(patients, deaths, threshold, fields)
        assert len(candidates) == len(set(candidates))
        assert (
            {pair for pair in scores if scores[pair] >= threshold}
            <= set(candidates)
            <= set(scores)
        )


def test_skips_name_edit_distance_for_most_non_matches(monkeypatch):
    rng, step_counts = random.Random(2), []

    def make_value(field_name):
        if field_name in ("lname", "fname", "mname"):
            return "".join(
                rng.choices("ABCDEFGHIJKLMNOPRSTU", k=1 if field_name == "mname" else 8)
            )
        return f"{rng.randrange(100_000):05}2345"

    def advance_edits_spy(up, down, free):
        step_counts.append(up.size)
        matrices.advance_edits(up, down, free)

    monkeypatch.setattr(ceilings, "advance_edits", advance_edits_spy)
    n_pairs = 2 * 300 * 300
    candidates = collect_candidate_pairs(
        make_records(0, 600, make_value), make_records(1, 600, make_value), 20, FIELDS
    )
    assert len(candidates) < 0.01 * n_pairs
    # Without pruning, scoring takes 34 steps per pair: one per character across four fields.
    assert 0 < sum(step_counts) < 10 * n_pairs
