"""Audit reports on score-based linkage results and on cases that need manual review."""

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.functions.scoring import SCORE_THRESHOLD
from vitalmatch.operators.clusters import patient_clusters
from vitalmatch.plans.run import LinkageRun
from vitalmatch.reports import identifiers, matches, stages
from vitalmatch.sources.readers import Sources


def linkage_funnel(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the rows and patients that remain after each stage."""
    run = LinkageRun(spark, sources)
    return stages.funnel(run.patients, run.deaths)


def patient_link_outcomes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report whether each patient was linked to a death or, if not, which stage excluded them."""
    run = LinkageRun(spark, sources)
    return stages.link_outcomes(run.patients, run.deaths, run.candidates)


def wms_distribution(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the exact score distribution for each rule, including pairs below the cutoff."""
    run = LinkageRun(spark, sources)
    return stages.scores_by_rule(run.patients, run.deaths)


def approx_wms_distribution(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the fraction of blocked pairs at or above each score without scoring them all."""
    run = LinkageRun(spark, sources)
    return stages.estimate_score_shares(run.patients, run.deaths)


def rule_overlap(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the candidates and matches each rule finds, alone and in common with another rule."""
    return stages.candidates_by_rule(LinkageRun(spark, sources).candidates)


def score_patterns(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count candidates by field score pattern so that similar pairs can be reviewed together."""
    return stages.candidates_by_scores(LinkageRun(spark, sources).candidates)


def matches_lost_to_cause_rule(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the highest-scoring pairs of patients left unmatched by the cause rule."""
    return matches.pairs_rejected_by_cause_rule(LinkageRun(spark, sources).candidates)


def unresolved_multiple_matches(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report patients with multiple matches and whether those refer to the same decedent."""
    return matches.patients_with_multiple_matches(LinkageRun(spark, sources).matches)


def deaths_claimed_by_several_patients(
    spark: SparkSession, sources: Sources
) -> DataFrame:
    """Find decedents matched to multiple patients (duplicate registrations or living relatives)."""
    return matches.decedents_with_multiple_patients(LinkageRun(spark, sources).matches)


def matches_on_shared_ssns(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find matches that meet the cutoff only because of an SSN shared by several people."""
    run = LinkageRun(spark, sources)
    return matches.matches_dependent_on_shared_ssns(
        run.matches, identifiers.shared_ssns(run.patients)
    )


def matches_by_cut(
    spark: SparkSession, sources: Sources, lowest: int = SCORE_THRESHOLD
) -> DataFrame:
    """Count the patients and matches that would remain at each stricter cutoff."""
    return stages.match_counts_by_cutoff(
        LinkageRun(spark, sources, lowest).matches, lowest
    )


def linked_patient_clusters(spark: SparkSession, sources: Sources) -> DataFrame:
    """Cluster patients connected by candidate decedents so each cluster is reviewed as one case."""
    return patient_clusters(LinkageRun(spark, sources).candidates)
