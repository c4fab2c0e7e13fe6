"""Test that every job expressible in SQL exactly matches its reference query."""

import pytest

from tests.compare import assert_equals_sql
from vitalmatch.plans import (
    audits,
    cleaning,
    data_quality,
    incremental,
    linkage,
    mortality,
    pairs,
    training,
)
from vitalmatch.plans.sql import load_sql

CORE_JOBS = [
    cleaning.clean_patient,
    cleaning.death_registry,
    pairs.candidate_pairs,
    linkage.score_only_matches,
    linkage.matches_with_estimated_points,
    training.training_set,
    mortality.survival_after_contact,
]
JOBS = [
    *CORE_JOBS,
    cleaning.clean_death_2010,
    cleaning.clean_death_2014,
    cleaning.clean_death_2020,
    cleaning.death_rows_validation,
    cleaning.patient_rows_validation,
    pairs.pair_distances,
    pairs.pair_scores,
    pairs.link_ssn_exact,
    pairs.link_last4_diff_lname,
    pairs.link_last4_same_lname,
    pairs.best_pairs_per_patient,
    pairs.ssn_pairs_missed_by_rules,
    pairs.name_pairs_without_ssn,
    pairs.approx_links_without_ssn,
    linkage.linkage_resume_after_stop,
    linkage.matches_without_shared_ssns,
    linkage.patient_vital_status,
    incremental.death_registry_upsert,
    incremental.matches_merge_new_deaths,
    incremental.matches_merge_patient_updates,
    incremental.match_changes_between_runs,
    training.training_set_profile,
    training.label_conflicts,
    training.balanced_weights,
    training.stratified_folds,
    training.wms_cut_metrics,
    training.wms_baseline_metrics,
    training.field_weights_from_labels,
    training.score_drift,
    data_quality.death_file_report,
    data_quality.duplicate_death_records,
    data_quality.provisional_to_final_changes,
    data_quality.suspect_ssn_values,
    data_quality.patient_identity_conflicts,
    data_quality.duplicate_patients,
    data_quality.block_sizes,
    audits.linkage_funnel,
    audits.patient_link_outcomes,
    audits.wms_distribution,
    audits.rule_overlap,
    audits.score_patterns,
    audits.matches_lost_to_cause_rule,
    audits.unresolved_multiple_matches,
    audits.deaths_claimed_by_several_patients,
    audits.linked_patient_clusters,
    audits.matches_on_shared_ssns,
    audits.matches_by_cut,
    mortality.death_date_agreement,
    mortality.known_death_capture,
    mortality.match_rate_by_group,
    mortality.contact_after_death,
    mortality.cause_mentions,
    mortality.leading_causes,
]
# Reference queries whose name differs from the job name.
SQL_NAMES_BY_JOB = {
    linkage.linkage_resume_after_stop: "score_only_matches",
    pairs.approx_links_without_ssn: "strong_links_without_ssn",
    incremental.matches_merge_new_deaths: "matches_with_new_deaths",
    incremental.matches_merge_patient_updates: "matches_with_updated_patients",
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql_on_edge_case_tables(job, job_on, awkward):
    assert_equals_sql(
        *job_on(awkward), awkward, load_sql(SQL_NAMES_BY_JOB.get(job, job.__name__))
    )


@pytest.mark.parametrize("job", [*CORE_JOBS, data_quality.death_reporting_delay])
def test_matches_reference_sql_on_realistic_tables(job, job_on, sample):
    assert_equals_sql(*job_on(sample), sample, load_sql(job.__name__))


def test_matches_reference_sql_with_ansi_mode_disabled(spark, settings, awkward):
    settings({"spark.sql.ansi.enabled": "false"})
    matches_df = linkage.score_only_matches(spark, awkward)
    assert_equals_sql(
        matches_df.dtypes, matches_df.collect(), awkward, load_sql("score_only_matches")
    )
