"""Patient and pair counts at each stage of the linkage pipeline, from raw rows to matches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.columns import DEATH_SIDE_COLUMNS, PATIENT_SIDE_COLUMNS, SCORE_COLUMNS
from vitalmatch.functions import scoring
from vitalmatch.functions.scoring import HIGHEST_WMS, LOWEST_WMS, SCORE_THRESHOLD
from vitalmatch.operators import sieves
from vitalmatch.operators.block_join import BlockLimits
from vitalmatch.operators.census import (
    best_blocked_scores,
    count_pairs_per_patient,
    sampled_score_counts,
    weighted_pairs,
)
from vitalmatch.operators.joins import union_all, anti_join
from vitalmatch.operators.pairing import find_candidates
from vitalmatch.operators.resolution import with_match_flags
from vitalmatch.operators.rules import any_linkage_rule, linkage_rules
from vitalmatch.operators.summaries import aggregate_summary_rows, fill_missing_keys
from vitalmatch.session import run_concurrently
from vitalmatch.sources.literals import create_literal_df
from vitalmatch.sources.scratch import materialize


def _stage_totals(
    counts: DataFrame, stages: Sequence[str], per_patient: bool = True
) -> DataFrame:
    """Return one summary row per stage by summing the row counts in the column of that name."""
    summary_rows = (
        {
            "stage": F.lit(stage),
            "n_rows": F.zeroifnull(F.sum(stage)),
            "n_patients": F.when(F.lit(per_patient), F.count_if(F.col(stage) > 0)),
        }
        for stage in stages
    )
    return aggregate_summary_rows(counts, summary_rows)


def _count_records(rows: DataFrame, record: Sequence[str], side: str) -> DataFrame:
    """Count raw and distinct rows for each combination of the pairing columns in ``record``."""
    by_record = rows.groupBy(rows.columns).count().groupBy(*record)
    return materialize(
        by_record.agg(
            F.sum("count").alias(f"{side}_raw"), F.count("*").alias(f"{side}_clean")
        )
    )


def funnel(
    patients: DataFrame, deaths: DataFrame, threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """Count rows and patients at each stage. The inputs must not be deduplicated beforehand."""
    patients, deaths = run_concurrently(
        patients.sparkSession,
        partial(_count_records, patients, PATIENT_SIDE_COLUMNS, "patient"),
        partial(_count_records, deaths, DEATH_SIDE_COLUMNS, "death"),
    )
    patient_counts = patients.groupBy("mrn").agg(
        *(F.sum(stage).alias(stage) for stage in ("patient_raw", "patient_clean"))
    )
    pairs_per_patient = count_pairs_per_patient(patients, deaths, are_distinct=True)
    pair_counts = pairs_per_patient.withColumnRenamed("n_pairs", "paired")
    candidate_counts = (
        with_match_flags(materialize(find_candidates(patients, deaths, threshold)))
        .groupBy("mrn")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("is_best").alias("best"),
            F.count_if("is_match").alias("matches"),
        )
    )
    return union_all(
        [
            _stage_totals(patient_counts, ["patient_raw", "patient_clean"]),
            _stage_totals(deaths, ["death_raw", "death_clean"], per_patient=False),
            _stage_totals(pair_counts, ["paired"]),
            _stage_totals(candidate_counts, ["candidates", "best", "matches"]),
        ]
    )


def link_outcomes(
    patients: DataFrame, deaths: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each patient's linkage outcome: matched, or the stage that filtered them out."""
    all_patients = patients.groupBy("mrn").agg(
        (F.count("ehr_ssn") > 0).alias("has_ssn")
    )
    above_threshold = (
        with_match_flags(candidates)
        .groupBy("mrn")
        .agg(
            F.max("wms").alias("candidate_wms"),
            F.bool_or("is_match").alias("is_matched"),
        )
    )
    with_ssn = patients.select(*PATIENT_SIDE_COLUMNS).dropna(subset="ehr_ssn")
    without_candidates = materialize(
        anti_join(with_ssn, candidates.select("mrn").distinct())
    )
    below_threshold = best_blocked_scores(without_candidates, deaths)
    outcome = (
        F.when(F.col("is_matched"), "matched")
        .when(F.col("candidate_wms").isNotNull(), "cause_rule")
        .when(F.col("best_wms").isNotNull(), "below_cut")
        .when(F.col("has_ssn"), "no_pair")
        .otherwise("no_ssn")
    )
    best_wms = F.coalesce("candidate_wms", "best_wms").alias("best_wms")
    joined = all_patients.join(above_threshold, "mrn", "left").join(
        below_threshold, "mrn", "left"
    )
    return joined.select("mrn", outcome.alias("outcome"), best_wms)


def scores_by_rule(
    patients: DataFrame, deaths: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return exact and cumulative (at or above) pair counts per rule and score, with no threshold."""
    rule_flags = {rule.name: rule.holds for rule in linkage_rules()}
    pair_filter = sieves.one_per_score_and_rule_filter(
        ("n_patient_records", "n_death_records")
    )
    pairs = weighted_pairs(
        patients, deaths, any_linkage_rule(), limits=limits, sieve=pair_filter
    )
    grouped = pairs.withColumns({"wms": scoring.wms(), **rule_flags}).groupBy(
        "wms", *rule_flags
    )
    per_rule = (
        grouped.agg(F.sum("n_pairs").alias("n_pairs"))
        .unpivot(["wms", "n_pairs"], list(rule_flags), "rule_name", "holds")
        .filter("holds")
        .groupBy("rule_name", "wms")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    cumulative_window = Window.partitionBy("rule_name").orderBy(F.desc("wms"))
    return per_rule.withColumn("n_at_least", F.sum("n_pairs").over(cumulative_window))


def estimate_score_shares(
    patients: DataFrame, deaths: DataFrame, sample_size: int = 100_000
) -> DataFrame:
    """Estimate the share of blocked pairs that meet each possible threshold, using a sample.

    With the default sample size, the standard error of each share is below 0.0016.
    """
    counts = sampled_score_counts(patients, deaths, sample_size)
    total = sum(counts.values())
    shares = [
        (
            threshold,
            (
                sum(n for wms, n in counts.items() if wms >= threshold) / total
                if total
                else None
            ),
        )
        for threshold in range(LOWEST_WMS, HIGHEST_WMS + 1)
    ]
    return create_literal_df(
        patients.sparkSession, shares, "cut int, approx_share double"
    )


def match_counts_by_cutoff(
    matches: DataFrame, min_threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """Count the matched patients and matches retained at each threshold from ``min_threshold`` up.

    Raising the threshold never changes a patient's best pairs, so one run covers every threshold.
    """
    per_score = matches.groupBy("wms").agg(
        F.count_distinct("mrn").alias("n_patients"), F.count("*").alias("n_matches")
    )
    exploded = per_score.withColumn(
        "cut", F.explode(F.sequence(F.lit(min_threshold), "wms"))
    )
    totals = exploded.groupBy("cut").agg(
        *(F.sum(c).alias(c) for c in ("n_patients", "n_matches"))
    )
    return fill_missing_keys(
        totals, {"cut": range(min_threshold, HIGHEST_WMS + 1)}
    ).fillna(0)


def _count_candidates_by(
    candidates: DataFrame, group_columns: Sequence[Column | str]
) -> DataFrame:
    return (
        with_match_flags(candidates)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("mrn").alias("n_patients"),
            F.count_if("is_match").alias("n_matches"),
        )
    )


def candidates_by_rule(candidates: DataFrame) -> DataFrame:
    """Count candidates, patients and final matches for each combination of satisfied rules."""
    return _count_candidates_by(
        candidates, [rule.holds.alias(rule.name) for rule in linkage_rules()]
    )


def candidates_by_scores(candidates: DataFrame) -> DataFrame:
    """Count candidates, patients and final matches for each combination of field scores."""
    return _count_candidates_by(candidates, [*SCORE_COLUMNS, "wms"])
