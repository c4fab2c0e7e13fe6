"""Resolve each patient's accepted pairs into final matches.

Two steps apply per patient. First, only the highest-scoring pairs are kept, including ties.
Ties are usually several records of one death, only one of which has a cause code, so the cause rule
then sums the lengths of their underlying causes. A pair is kept if its cause accounts for the whole
total. If the total is too long for a single code, the tie cannot be broken and all pairs are kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE
from vitalmatch.operators.joins import join_summary

# A total cause length above this many characters indicates more than one code.
MAX_CAUSE_CODE_LENGTH = 5


def top_scores(pairs: DataFrame, patient: str = "mrn") -> DataFrame:
    """Summarize each patient's highest-scoring pairs in one row.

    The columns are ``best_wms``, ``n_tied`` (pairs with that score), ``cause_length`` (their
    causes' total length, null if all are null) and ``margin`` (the gap to the next-best score).
    """
    per_score = pairs.groupBy(patient, F.col("wms").alias("best_wms")).agg(
        F.count("*").alias("n_tied"),
        F.sum(F.length(UNDERLYING_CAUSE)).alias("cause_length"),
    )
    # Each window partition has at most one row per score, however many pairs a patient has.
    score_window = Window.partitionBy(patient).orderBy(F.desc("best_wms"))
    ranked = per_score.select(
        "*",
        (F.col("best_wms") - F.lead("best_wms").over(score_window)).alias("margin"),
        F.row_number().over(score_window).alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def with_match_flags(
    pairs: DataFrame, patient: str = "mrn", cause_limit: int = MAX_CAUSE_CODE_LENGTH
) -> DataFrame:
    """Add the patient's :func:`top_scores` columns, ``is_best`` and ``is_match`` to each pair."""
    is_best = F.col("wms") == F.col("best_wms")
    return join_summary(pairs, top_scores(pairs, patient), [patient]).withColumns(
        {"is_best": is_best, "is_match": is_best & _passes_cause_rule(cause_limit)}
    )


def _passes_cause_rule(cause_limit: int) -> Column:
    total_length = F.col("cause_length")
    return F.coalesce(
        (total_length > cause_limit) | (F.length(UNDERLYING_CAUSE) == total_length),
        F.lit(False),
    )


def best_pairs(pairs: DataFrame, patient: str = "mrn") -> DataFrame:
    """Return each patient's highest-scoring pairs, with ``n_tied`` and ``margin``."""
    return (
        with_match_flags(pairs, patient)
        .filter("is_best")
        .select(*pairs.columns, "n_tied", "margin")
    )


def resolve_matches(
    pairs: DataFrame, patient: str = "mrn", cause_limit: int = MAX_CAUSE_CODE_LENGTH
) -> DataFrame:
    """Return the highest-scoring pairs that pass the cause rule: zero or more per patient."""
    return (
        with_match_flags(pairs, patient, cause_limit)
        .filter("is_match")
        .to(pairs.schema)
    )
