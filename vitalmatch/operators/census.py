"""Statistics over all blocked pairs, including the many below the score cutoff.

The number of pairs is quadratic in the input, so they are never materialized or shuffled. Counts
come from block sizes. Only exact score statistics evaluate each pair, and they do so on the fly.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import (
    UNDERLYING_CAUSE,
    DEATH_SIDE_COLUMNS,
    CAUSE_MENTION_COLUMNS,
    PATIENT_SIDE_COLUMNS,
)
from vitalmatch.functions import scoring
from vitalmatch.functions.scoring import FIELDS, LOWEST_WMS, SCORE_THRESHOLD
from vitalmatch.operators import sieves
from vitalmatch.operators.block_join import (
    BlockLimits,
    JoinSide,
    PairFilter,
    block_join,
    count_blocks,
)
from vitalmatch.operators.clues import clues_for
from vitalmatch.operators.joins import join_summary, union_all, with_keys, anti_join
from vitalmatch.operators.pairing import comparable_deaths, comparable_patients
from vitalmatch.operators.rules import (
    BlockingRule,
    any_linkage_rule,
    either_last4,
    only_ssn_exact,
)
from vitalmatch.sources.scratch import materialize

# Columns that distinguish pairs but are not used by any rule or score.
_PATIENT_UNSCORED = ("mrn", "id", "ehr_street")
_DEATH_UNSCORED = (
    "state_final",
    "death_date",
    "street",
    UNDERLYING_CAUSE,
    *CAUSE_MENTION_COLUMNS,
)

_N_PATTERNS = 2 ** len(FIELDS)


def _count_duplicates(rows: DataFrame, ignored: Sequence[str], count: str) -> DataFrame:
    group_columns = [name for name in rows.columns if name not in ignored]
    return rows.groupBy(group_columns).agg(F.count("*").alias(count))


def _build_weighted_sides(
    patients: DataFrame,
    deaths: DataFrame,
    rule: BlockingRule,
    extra_columns: Sequence[str] = (),
) -> tuple[JoinSide, JoinSide]:
    """Build join sides that collapse records with identical scoring inputs into a counted row."""
    patient_block, death_block = zip(*rule.block)
    ignored = [name for name in _PATIENT_UNSCORED if name not in extra_columns]
    added_columns = [name for name in extra_columns if name not in PATIENT_SIDE_COLUMNS]

    def aggregate_patients(rows: DataFrame) -> DataFrame:
        return _count_duplicates(
            comparable_patients(rows), ignored, "n_patient_records"
        )

    def aggregate_deaths(rows: DataFrame) -> DataFrame:
        return _count_duplicates(
            comparable_deaths(rows), _DEATH_UNSCORED, "n_death_records"
        )

    return (
        JoinSide(
            patients.select(*PATIENT_SIDE_COLUMNS, *added_columns),
            patient_block,
            aggregate_patients,
        ),
        JoinSide(deaths.select(*DEATH_SIDE_COLUMNS), death_block, aggregate_deaths),
    )


def weighted_pairs(
    patients: DataFrame,
    deaths: DataFrame,
    rule: BlockingRule,
    extra_columns: Sequence[str] = (),
    limits: BlockLimits = BlockLimits(),
    sieve: PairFilter | None = None,
) -> DataFrame:
    """Return the compared values of a rule's pairs; each row represents ``n_pairs`` distinct pairs.

    Aggregate the result immediately. ``extra_columns`` lists additional patient columns to retain.
    Dense blocks yield only the pairs selected by the pair filter ``sieve``, if one is given.
    """
    sides = _build_weighted_sides(patients, deaths, rule, extra_columns)
    pairs = block_join(*sides, clues_for(LOWEST_WMS, rule.ssn), limits, sieve)
    n_pairs = F.col("n_patient_records") * F.col("n_death_records")
    return pairs.filter(rule.condition).withColumn("n_pairs", n_pairs)


def _filter_with_last_name(
    patients: DataFrame, deaths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the records with a last name, all of which pair within a last-four block."""
    return patients.dropna(subset="ehr_lname"), deaths.dropna(subset="lname")


def count_pairs_per_patient(
    patients: DataFrame,
    deaths: DataFrame,
    limits: BlockLimits = BlockLimits(),
    are_distinct: bool = False,
) -> DataFrame:
    """Count the distinct blocked pairs (``n_pairs``) for each ``mrn`` that has any.

    Set ``are_distinct`` for deduplicated inputs, so only columns used by the rules are shuffled.
    """
    if not are_distinct:
        patients = patients.select(*PATIENT_SIDE_COLUMNS).distinct()
        deaths = deaths.select(*DEATH_SIDE_COLUMNS).distinct()
    left, right = _build_weighted_sides(
        *_filter_with_last_name(patients, deaths), either_last4()
    )
    death_counts = materialize(
        right.keyed().groupBy(right.key).agg(F.count("*").alias("n_pairs"))
    )
    by_last4 = join_summary(left.keyed(), death_counts, left.key)

    rule = only_ssn_exact()
    patient_block, death_block = zip(*rule.block)
    patients = patients.select("mrn", "ehr_ssn", "ehr_sex", "ehr_lname", "ehr_fname")
    deaths = deaths.select("ssn", "sex", "lname", "fname")
    ssn_pairs = block_join(
        JoinSide(
            patients,
            patient_block,
            partial(_count_duplicates, ignored=(), count="n_patients"),
        ),
        JoinSide(
            deaths,
            death_block,
            partial(_count_duplicates, ignored=(), count="n_deaths"),
        ),
        limits=limits,
    )
    by_ssn = ssn_pairs.filter(rule.condition).withColumn(
        "n_pairs", F.expr("n_patients * n_deaths")
    )
    counts = union_all(part.select("mrn", "n_pairs") for part in (by_last4, by_ssn))
    return counts.groupBy("mrn").agg(F.sum("n_pairs").alias("n_pairs"))


def best_blocked_scores(
    patients: DataFrame, deaths: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return the highest score (``best_wms``) per ``mrn`` paired by any rule, with no cutoff."""
    lower_bounds = materialize(score_lower_bounds(patients, deaths, limits))
    scores = pairs_above_lower_bound(patients, deaths, lower_bounds, limits).select(
        "mrn", scoring.wms()
    )
    return (
        lower_bounds.union(scores).groupBy("mrn").agg(F.max("floor").alias("best_wms"))
    )


def score_lower_bounds(
    patients: DataFrame, deaths: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return the highest score (``floor``) per ``mrn`` among the few pairs that share a match key.

    Dense blocks are skipped: their pairs are all scored in bulk, so they need no lower bound.
    """
    rule = any_linkage_rule()
    sides = _build_weighted_sides(patients, deaths, rule, ["mrn"])
    records = [side.keyed() for side in sides]
    key = sides[0].key
    dense_keys = materialize(
        count_blocks(*records, key).filter(limits.is_dense()).select(key)
    )
    sides = [
        replace(side, rows=side.keyed().join(dense_keys, key, "left_anti"))
        for side in sides
    ]
    pairs = block_join(*sides, clues_for(SCORE_THRESHOLD, rule.ssn), limits).filter(
        rule.condition
    )
    return pairs.groupBy("mrn").agg(F.max(scoring.wms()).alias("floor"))


def pairs_above_lower_bound(
    patients: DataFrame,
    deaths: DataFrame,
    lower_bounds: DataFrame,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return blocked pairs that may exceed their patient's lower bound and so need full scoring."""
    bounded = join_summary(patients, lower_bounds, ["mrn"], "left").fillna(
        {"floor": LOWEST_WMS - 1}
    )
    rule = any_linkage_rule()
    pair_filter = sieves.best_per_patient_filter()
    pairs = weighted_pairs(bounded, deaths, rule, ["mrn", "floor"], limits, pair_filter)
    return pairs.filter(
        (F.col("floor") < LOWEST_WMS) | scoring.may_exceed(F.col("floor"))
    )


def _to_bitmask(flags: Sequence[Column]) -> Column:
    return reduce(
        add, (F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
    )


def agreement_patterns(
    patients: DataFrame, deaths: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return the exact number of blocked pairs (``n_pairs``) per field agreement ``pattern``.

    Bit ``i`` of a pattern is set if ``FIELDS[i]`` agrees. Crowded last-four blocks are counted
    without generating their pairs, so their cost scales with records rather than pairs.
    """
    sides = _build_weighted_sides(patients, deaths, any_linkage_rule())
    records = [side.keyed() for side in sides]
    key = sides[0].key
    sizes = count_blocks(*records, key)
    crowded_keys = materialize(sizes.filter(limits.is_crowded()).select(key))

    def count_pairwise(
        patients: DataFrame, deaths: DataFrame, rule: BlockingRule
    ) -> DataFrame:
        pairs = weighted_pairs(patients, deaths, rule, limits=limits)
        pattern = _to_bitmask([field.agrees for field in FIELDS]).alias("pattern")
        return pairs.groupBy(pattern).agg(F.sum("n_pairs").alias("n_pairs"))

    if crowded_keys.isEmpty():
        return count_pairwise(patients, deaths, any_linkage_rule())
    crowded_records = [with_keys(df, crowded_keys) for df in records]
    parts = (
        count_pairwise(
            *(anti_join(df, crowded_keys) for df in records), any_linkage_rule()
        ),
        count_pairwise(*crowded_records, only_ssn_exact()),
        _count_last4_patterns(*crowded_records),
    )
    totals = union_all(parts).groupBy("pattern").agg(F.sum("n_pairs").alias("n_pairs"))
    return totals.filter("n_pairs > 0")


def _count_last4_patterns(patients: DataFrame, deaths: DataFrame) -> DataFrame:
    """Return signed terms that sum to each pattern's pair count under the last-four rules.

    Grouping both sides by a set of fields counts the pairs that agree on at least those fields as
    a sum of products. Inclusion-exclusion over the supersets then gives the exact pattern counts.
    """
    sides = _build_weighted_sides(
        *_filter_with_last_name(patients, deaths), either_last4()
    )
    block_key = sides[0].key

    def explode_subsets(field_mask: Column) -> Column:
        all_masks = F.sequence(F.lit(0), F.lit(_N_PATTERNS - 1))
        return F.explode(
            F.filter(all_masks, lambda subset: subset.bitwiseAND(field_mask) == subset)
        )

    def explode_field_sets(side: int, count: str) -> DataFrame:
        records = sides[side].collapse(sides[side].keyed())
        values = [F.col(field.compared[side]) for field in FIELDS]
        non_null_mask = _to_bitmask([value.isNotNull() for value in values])
        masked = (
            F.when(F.bit_get("fields", F.lit(bit)) == 1, value).alias(field.name)
            for bit, (field, value) in enumerate(zip(FIELDS, values))
        )
        exploded = records.withColumn("fields", explode_subsets(non_null_mask))
        return exploded.select(*block_key, "fields", *masked, count)

    records = explode_field_sets(0, "n_patient_records").unionByName(
        explode_field_sets(1, "n_death_records"), allowMissingColumns=True
    )
    pair_count = F.sum("n_patient_records").cast("decimal(19)") * F.sum(
        "n_death_records"
    )
    inclusive_counts = (
        records.groupBy(*block_key, "fields", *(field.name for field in FIELDS))
        .agg(pair_count.alias("n_pairs"))
        .groupBy("fields")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    sign = 1 - 2 * (F.bit_count(F.col("fields") - F.col("pattern")) % 2)
    terms = inclusive_counts.withColumn("pattern", explode_subsets(F.col("fields")))
    return terms.select("pattern", (sign * F.col("n_pairs")).alias("n_pairs"))


def _hash_bucket(columns: Sequence[str], n_buckets: int) -> Column:
    # The bucket must be non-nullable. Otherwise Spark infers a null check for every combination of
    # aliases of its many input columns, and query planning never finishes.
    return F.coalesce(F.pmod(F.xxhash64(*columns), F.lit(n_buckets)), F.lit(0))


def sampled_score_counts(
    patients: DataFrame,
    deaths: DataFrame,
    sample_size: int = 100_000,
    limits: BlockLimits = BlockLimits(),
) -> dict[int, int]:
    """Count pairs per score in a uniform sample of at least ``sample_size`` blocked pairs.

    All pairs are used if there are fewer. Each record is hashed into one of ``n`` buckets and
    paired only within its bucket, so every pair is sampled with probability ``1 / n`` and
    unsampled pairs are never generated.
    """
    rule = any_linkage_rule()
    left, right = _build_weighted_sides(patients, deaths, rule)
    sizes = count_blocks(left.keyed(), right.keyed(), left.key)
    max_pairs = sizes.select(
        F.sum(F.col("n_left").cast("double") * F.col("n_right"))
    ).first()[0]
    # Duplicates and sex mismatches inflate this upper bound several times over.
    n_buckets = int((max_pairs or 0) / (8 * sample_size))
    while True:
        bucket_key = _hash_bucket(PATIENT_SIDE_COLUMNS, n_buckets), _hash_bucket(
            DEATH_SIDE_COLUMNS, n_buckets
        )
        bucketed_rule = (
            replace(rule, block=(*rule.block, bucket_key)) if n_buckets > 1 else rule
        )
        pairs = weighted_pairs(patients, deaths, bucketed_rule, limits=limits)
        counts = dict(pairs.groupBy(scoring.wms()).agg(F.sum("n_pairs")).collect())
        n_sampled = sum(counts.values())
        if n_sampled >= sample_size or n_buckets <= 1:
            return counts
        n_buckets = n_buckets * max(n_sampled, 1) // (2 * sample_size)
