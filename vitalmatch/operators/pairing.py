"""Generate and score candidate pairs of cleaned patients and deaths under a blocking rule."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import (
    COMPARISON_COLUMNS,
    DEATH_SIDE_COLUMNS,
    PATIENT_SIDE_COLUMNS,
    SCORE_COLUMNS,
)
from vitalmatch.functions import scoring
from vitalmatch.functions.dates import read_date
from vitalmatch.functions.scoring import (
    DEATH_DOB_DAY,
    FIELDS,
    LOWEST_WMS,
    PATIENT_DOB_TEXT,
    SCORE_THRESHOLD,
    Scorecard,
)
from vitalmatch.operators import sieves
from vitalmatch.operators.block_join import (
    BlockLimits,
    JoinSide,
    block_join,
    add_codegen_barrier,
)
from vitalmatch.operators.clues import clues_for
from vitalmatch.operators.rules import BlockingRule, any_linkage_rule
from vitalmatch.sources.scratch import materialize

# Largest update, in records, whose match keys (about 150 bytes per record) are broadcast.
MAX_BROADCAST_RECORDS = 500_000
# Each update record shares a match key with about 1% of the unrelated records in its block. Above
# this many update records per block, the key lookup costs more than it saves.
_MAX_TARGETS_PER_BLOCK = 25


def comparable_patients(patients: DataFrame) -> DataFrame:
    """Deduplicate patients and add the birth date as a string to avoid formatting it per pair."""
    return _with_dob_text(patients.distinct())


def comparable_deaths(deaths: DataFrame) -> DataFrame:
    """Deduplicate deaths and add the birth date as a date to avoid parsing it per pair."""
    return _with_dob_day(deaths.distinct())


def _with_dob_text(patients: DataFrame) -> DataFrame:
    return patients.withColumn(PATIENT_DOB_TEXT, F.col("ehr_dob").cast("string"))


def _with_dob_day(deaths: DataFrame) -> DataFrame:
    return deaths.withColumn(DEATH_DOB_DAY, read_date("dob"))


def patient_side(patients: DataFrame, rule: BlockingRule) -> JoinSide:
    """Build the left side of a rule's join from the eligible patients."""
    blocking_keys = [patient_key for patient_key, _ in rule.block]
    return JoinSide(
        patients.filter(rule.eligible[0]),
        blocking_keys,
        comparable_patients,
        _with_dob_text,
    )


def death_side(deaths: DataFrame, rule: BlockingRule) -> JoinSide:
    """Build the right side of a rule's join from the eligible deaths."""
    blocking_keys = [death_key for _, death_key in rule.block]
    return JoinSide(
        deaths.filter(rule.eligible[1]), blocking_keys, comparable_deaths, _with_dob_day
    )


def filter_candidate_pairs(
    pairs: DataFrame, rule: BlockingRule, cut: int, fields: Scorecard = FIELDS
) -> DataFrame:
    """Keep the blocked pairs that satisfy the rule's condition and score at least ``cut``."""
    pairs = pairs.filter(rule.condition)
    needs_score_filter = cut > scoring.lowest_score(fields)
    return pairs.filter(scoring.reaches(cut, fields)) if needs_score_filter else pairs


def pair_up(
    patients: DataFrame,
    deaths: DataFrame,
    rule: BlockingRule,
    cut: int = LOWEST_WMS,
    limits: BlockLimits = BlockLimits(),
    fields: Scorecard = FIELDS,
) -> DataFrame:
    """Return all columns of the distinct pairs that satisfy the rule and score at least ``cut``."""
    sides = patient_side(patients, rule), death_side(deaths, rule)
    match_keys = clues_for(cut, rule.ssn, fields)
    pair_filter = sieves.min_score_filter(cut, rule.ssn, fields)
    return filter_candidate_pairs(
        block_join(*sides, match_keys, limits, pair_filter), rule, cut, fields
    )


def with_scores(pairs: DataFrame, fields: Scorecard = FIELDS) -> DataFrame:
    """Select each pair's comparison columns with its distances, field scores and ``wms``."""
    scored = pairs.withColumns(scoring.distance_columns()).withColumns(
        scoring.scores(fields)
    )
    return scored.selectExpr(
        *COMPARISON_COLUMNS, *SCORE_COLUMNS, f"{' + '.join(SCORE_COLUMNS)} AS wms"
    )


def scored_pairs(
    patients: DataFrame,
    deaths: DataFrame,
    rule: BlockingRule,
    cut: int = LOWEST_WMS,
    limits: BlockLimits = BlockLimits(),
    fields: Scorecard = FIELDS,
) -> DataFrame:
    """Return the distinct scored pairs of cleaned records under a rule, with an optional cutoff.

    Duplicate rows, encounter types and file names do not affect the result.
    """
    sides = patients.selectExpr(*PATIENT_SIDE_COLUMNS), deaths.selectExpr(
        *DEATH_SIDE_COLUMNS
    )
    return with_scores(pair_up(*sides, rule, cut, limits, fields), fields)


def find_candidates(
    patients: DataFrame,
    deaths: DataFrame,
    cut: int = SCORE_THRESHOLD,
    limits: BlockLimits = BlockLimits(),
    fields: Scorecard = FIELDS,
) -> DataFrame:
    """Return the distinct scored pairs that satisfy any of the three rules and meet the cutoff."""
    return scored_pairs(patients, deaths, any_linkage_rule(), cut, limits, fields)


def prefilter_patients(
    patients: DataFrame, deaths: DataFrame, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Prefilter patients against a small batch of deaths to reduce the shuffle, keeping all candidates."""
    patient_keys, death_keys = _prefilter_keys(cut)
    target_keys = _with_dob_day(deaths).select(death_keys)
    return _prefilter_by_keys(
        _with_dob_text(patients.select(*PATIENT_SIDE_COLUMNS)),
        patient_keys,
        target_keys,
    )


def prefilter_deaths(
    deaths: DataFrame, patients: DataFrame, cut: int = SCORE_THRESHOLD
) -> DataFrame:
    """Prefilter deaths against a small batch of patients to reduce the shuffle, keeping all candidates."""
    patient_keys, death_keys = _prefilter_keys(cut)
    target_keys = _with_dob_text(patients).select(patient_keys)
    return _prefilter_by_keys(
        _with_dob_day(deaths.select(*DEATH_SIDE_COLUMNS)), death_keys, target_keys
    )


def _prefilter_keys(cut: int) -> list[list[Column]]:
    """Return each side's blocking key followed by its match keys."""
    rule = any_linkage_rule()
    return [
        [ssn_suffix, *match_keys]
        for ssn_suffix, match_keys in zip(*rule.block, clues_for(cut, rule.ssn))
    ]


def _prefilter_by_keys(
    rows: DataFrame, keys: list[Column], target_keys: DataFrame
) -> DataFrame:
    """Keep rows sharing a block and a match key with a target, or all if there are too many targets."""
    key_names = [f"wanted{index}" for index in range(len(keys))]
    target_keys = target_keys.toDF(*key_names).dropna(subset=key_names[0])
    block_counts = target_keys.groupBy(key_names[0]).count()
    exceeds_limits = (
        (F.sum("count") > MAX_BROADCAST_RECORDS)
        | (F.max("count") > BlockLimits().partners)
        | (F.avg("count") > _MAX_TARGETS_PER_BLOCK)
    )
    if block_counts.select(exceeds_limits).first()[0]:
        return rows
    # Compute each row's match keys once, then look them up in the key sets of its block.
    key_sets = target_keys.groupBy(key_names[0]).agg(
        *(F.collect_set(name).alias(name) for name in key_names[1:])
    )
    row_keys = (key.alias(f"own_{name}") for key, name in zip(keys, key_names))
    keyed = add_codegen_barrier(
        rows.select(F.struct("*").alias("row"), *row_keys), "rows"
    )
    same_block = F.col(f"own_{key_names[0]}") == F.col(key_names[0])
    shares_match_key = reduce(
        or_, (F.array_contains(name, F.col(f"own_{name}")) for name in key_names[1:])
    )
    filtered = keyed.join(
        F.broadcast(key_sets), same_block & shares_match_key, "left_semi"
    )
    return materialize(
        add_codegen_barrier(filtered.select("row"), "in_reach").select("row.*")
    )


def scored_row_pairs(
    patients: DataFrame,
    deaths: DataFrame,
    rule: BlockingRule,
    cut: int = SCORE_THRESHOLD,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return one scored pair per combination of distinct cleaned rows.

    Unlike in :func:`scored_pairs`, a pair appears once for each encounter type and file.
    """
    patients = patients.withColumnRenamed("ssn", "ssn_as_entered")
    return with_scores(pair_up(patients, deaths, rule, cut, limits))
