"""Test that empty input yields no rows, or only zeros and nulls in fixed-size reports."""

import pytest

from vitalmatch.plans import (
    audits,
    cleaning,
    data_quality,
    linkage,
    mortality,
    pairs,
    training,
)

# (job, expected row count, number of leading key columns)
JOBS = [
    (linkage.score_only_matches, 0, 0),
    (linkage.one_to_one_matches, 0, 0),
    (linkage.matches_with_estimated_points, 0, 0),
    (mortality.survival_after_contact, 0, 0),
    (data_quality.death_reporting_delay, 0, 0),
    (pairs.labelling_sample_export, 0, 0),
    (pairs.approx_links_without_ssn, 0, 0),
    (audits.linked_patient_clusters, 0, 0),
    (audits.linkage_funnel, 8, 1),
    (audits.approx_wms_distribution, 106, 1),
    (cleaning.death_rows_validation, 27, 2),
    (cleaning.patient_rows_validation, 9, 1),
    (data_quality.block_sizes, 0, 0),
    (data_quality.provisional_to_final_changes, 7, 1),
    (data_quality.approx_distinct_keys, 12, 2),
    (data_quality.approx_frequent_ssns, 0, 0),
    (training.holdout_splits, 0, 0),
    (training.training_set_profile, 15, 1),
    (training.wms_baseline_metrics, 4, 1),
    (training.field_weights_unsupervised, 0, 0),
]


@pytest.mark.parametrize(("job", "n_rows", "n_names"), JOBS)
def test_job_handles_empty_tables(job_on, empty, n_rows, n_names):
    _, rows = job_on(empty)
    assert len(rows) == n_rows
    assert not any(metric for row in rows for metric in row[n_names:])
