"""Jobs that return pairs of patient and death records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.columns import COMPARISON_COLUMNS, PAIR_COLUMNS
from vitalmatch.functions.scoring import UNCERTAIN_SCORE_RANGE, SCORE_THRESHOLD
from vitalmatch.operators import rules, searches
from vitalmatch.operators.pairing import scored_pairs, scored_row_pairs
from vitalmatch.operators.resolution import best_pairs
from vitalmatch.plans.run import LinkageRun
from vitalmatch.sources.csv_files import export_csv_file, read_csv
from vitalmatch.sources.readers import Sources
from vitalmatch.sources.scratch import new_location, scratch_scope
from vitalmatch.sources.tables import Table

LABELLING_SAMPLE_SIZE = 200


def pair_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return all same-SSN pairs with distances and scores, unfiltered by rule or threshold."""
    run = LinkageRun(spark, sources)
    return scored_pairs(run.patients, run.deaths, rules.same_ssn())


def pair_distances(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the compared fields and six edit distances for all same-SSN pairs."""
    return pair_scores(spark, sources).select(*COMPARISON_COLUMNS)


def _pairs_for_rule(run: LinkageRun, rule: rules.BlockingRule) -> DataFrame:
    return scored_row_pairs(run.patients, run.deaths, rule, run.cut)


def link_ssn_exact(
    spark: SparkSession, sources: Sources, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Return row pairs scoring >= ``cut`` with the same SSN and clearly different first names."""
    return _pairs_for_rule(LinkageRun(spark, sources, cut), rules.ssn_exact())


def link_last4_diff_lname(
    spark: SparkSession, sources: Sources, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Return row pairs scoring >= ``cut`` sharing sex and SSN last 4 but not last-name prefix."""
    return _pairs_for_rule(LinkageRun(spark, sources, cut), rules.last4_diff_lname())


def link_last4_same_lname(
    spark: SparkSession, sources: Sources, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Return row pairs scoring >= ``cut`` sharing sex, SSN last 4 and last-name prefix."""
    return _pairs_for_rule(LinkageRun(spark, sources, cut), rules.last4_same_lname())


def candidate_pairs(
    spark: SparkSession,
    sources: Sources,
    table: str | None = None,
    cut: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Write and return the distinct pairs that satisfy a blocking rule and score >= ``cut``."""
    with scratch_scope():
        candidates = LinkageRun(spark, sources, cut).find_candidates()
        return Table(spark, table or new_location(spark, "candidate_pairs")).replace(
            candidates
        )


def best_pairs_per_patient(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each patient's highest-scoring candidates, with the tie count and score margin."""
    return best_pairs(LinkageRun(spark, sources).candidates)


def labelling_sample_export(
    spark: SparkSession,
    sources: Sources,
    file: str | None = None,
    lowest: int = UNCERTAIN_SCORE_RANGE[0],
    highest: int = UNCERTAIN_SCORE_RANGE[1],
    size: int = LABELLING_SAMPLE_SIZE,
) -> DataFrame:
    """Export a sample of uncertain pairs to one CSV file for manual labelling, and read it back.

    Pairs are sampled by content hash, so the sample is unbiased and deterministic.
    """
    file = file or f"{new_location(spark, 'labelling')}/sample.csv"
    with scratch_scope():
        candidates = LinkageRun(spark, sources, cut=lowest).find_candidates()
        uncertain_pairs = candidates.filter(F.col("wms") <= highest)
        sample = uncertain_pairs.orderBy(F.xxhash64(*PAIR_COLUMNS)).limit(size)
        export_csv_file(sample, file)
    return read_csv(spark, file, sample.schema)


def ssn_pairs_missed_by_rules(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return same-SSN pairs that meet the threshold but satisfy no blocking rule, with reasons."""
    run = LinkageRun(spark, sources)
    return searches.find_missed_ssn_pairs(run.patients, run.deaths)


def name_pairs_without_ssn(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return scored pairs with equal names and birth date that blocking misses for lack of SSN."""
    run = LinkageRun(spark, sources)
    return searches.find_same_name_dob_pairs(run.patients, run.deaths)


def approx_links_without_ssn(
    spark: SparkSession, sources: Sources, cut: int = searches.MIN_SCORE_WITHOUT_SSN
) -> DataFrame:
    """Return high-scoring fuzzy matches between patients without a usable SSN and any death."""
    run = LinkageRun(spark, sources)
    return searches.strong_links_without_ssn(run.patients, run.deaths, cut)
