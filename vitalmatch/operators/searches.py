"""Searches for likely matches that the three linkage rules miss."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import DEATH_SIDE_COLUMNS, DECEDENT_KEY, PATIENT_SIDE_COLUMNS
from vitalmatch.functions import scoring
from vitalmatch.functions.scoring import UNCERTAIN_SCORE_RANGE, FIELDS, SCORE_THRESHOLD
from vitalmatch.operators.block_join import BlockLimits, join_on_match_keys
from vitalmatch.operators.clues import SsnEvidence, clues_for, is_selective_cutoff
from vitalmatch.operators.joins import with_keys
from vitalmatch.operators.pairing import (
    comparable_deaths,
    comparable_patients,
    pair_up,
    scored_pairs,
    with_scores,
)
from vitalmatch.operators.rules import any_linkage_rule, same_name_and_birth, same_ssn
from vitalmatch.sources.scratch import materialize

# Minimum score worth reviewing for a pair without an SSN, which can score at most 55.
MIN_SCORE_WITHOUT_SSN = 40
# An SSN that occurs with this many birth dates is a default value or is shared by a family.
SHARED_SSN_BIRTH_DATES = 3

# Maps each scored patient column to the corresponding death column.
_PATIENT_TO_DEATH_COLUMNS = {field.compared[0]: field.texts[1] for field in FIELDS}


def find_missed_ssn_pairs(
    patients: DataFrame, deaths: DataFrame, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Find pairs with the same SSN that meet the cutoff but satisfy no rule, with the ``reason``."""
    rule = replace(same_ssn(), condition=~any_linkage_rule().holds)
    reason = F.when(F.col("ehr_sex") == F.col("sex"), "last_name").otherwise("sex")
    return scored_pairs(patients, deaths, rule, cut).withColumn("reason", reason)


def find_same_name_dob_pairs(patients: DataFrame, deaths: DataFrame) -> DataFrame:
    """Find and score pairs with equal names and birth date where either side lacks an SSN."""
    # Every death joins to patients without an SSN; a death without one also joins to the rest.
    # Adding this flag to the blocking key means two records with SSNs are never paired.
    lacks_ssn_flags = F.when(F.isnull("ssn"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    exploded_deaths = deaths.select(*DEATH_SIDE_COLUMNS).withColumn(
        "patient_lacks_ssn", F.explode(lacks_ssn_flags)
    )
    rule = same_name_and_birth()
    rule = replace(
        rule, block=(*rule.block, (F.isnull("ehr_ssn"), F.col("patient_lacks_ssn")))
    )
    return with_scores(
        pair_up(patients.select(*PATIENT_SIDE_COLUMNS), exploded_deaths, rule)
    )


def strong_links_without_ssn(
    patients: DataFrame,
    deaths: DataFrame,
    cut: int = MIN_SCORE_WITHOUT_SSN,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Find all deaths that score at least ``cut`` against a patient with no usable SSN.

    No blocking key is available, but such a score requires at least three fields to match
    exactly. Joining on those combinations misses nothing and tolerates typos in the other fields.
    """
    if not is_selective_cutoff(cut, SsnEvidence.MISSING):
        raise ValueError(
            f"strangers can score {cut}, so every death would have to be compared"
        )
    pairs = join_on_match_keys(
        comparable_patients(
            patients.filter(F.isnull("ehr_ssn")).select(
                "mrn", *_PATIENT_TO_DEATH_COLUMNS
            )
        ),
        comparable_deaths(
            deaths.select("death_date", *_PATIENT_TO_DEATH_COLUMNS.values())
        ),
        clues_for(cut, SsnEvidence.MISSING),
        limits,
    )
    accepted_pairs = pairs.filter(scoring.reaches(cut))
    return accepted_pairs.select(
        "mrn", *DECEDENT_KEY, "death_date", scoring.wms().alias("wms")
    ).distinct()


def find_duplicate_registrations(
    patients: DataFrame,
    threshold: int = UNCERTAIN_SCORE_RANGE[1],
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Find MRNs ``mrn_a`` < ``mrn_b`` with the same personal SSN that score above ``threshold``."""
    patients_with_ssn = patients.dropna(subset="ehr_ssn")
    per_birth_date = patients_with_ssn.groupBy("ehr_ssn", "ehr_dob").agg(
        F.min("mrn").alias("least"), F.max("mrn").alias("greatest")
    )
    is_personal_ssn = F.count("ehr_dob") < SHARED_SSN_BIRTH_DATES
    has_multiple_mrns = F.min("least") < F.max("greatest")
    ssn_flags = per_birth_date.groupBy("ehr_ssn").agg(
        (is_personal_ssn & has_multiple_mrns).alias("is_wanted")
    )
    candidates = with_keys(
        patients_with_ssn, ssn_flags.filter("is_wanted").select("ehr_ssn")
    )
    left = materialize(
        candidates.select(F.col("mrn").alias("mrn_a"), *_PATIENT_TO_DEATH_COLUMNS)
    )

    # Give the right side of the self-join the death column names so the standard scoring applies.
    right = left.withColumnsRenamed({"mrn_a": "mrn_b", **_PATIENT_TO_DEATH_COLUMNS})
    right = right.withColumn("dob", F.col("dob").cast("string"))
    rule = replace(same_ssn(), condition=F.col("mrn_a") < F.col("mrn_b"))
    pairs = pair_up(left, right, rule, threshold + 1, limits)
    return pairs.groupBy("mrn_a", "mrn_b").agg(F.max(scoring.wms()).alias("wms"))
