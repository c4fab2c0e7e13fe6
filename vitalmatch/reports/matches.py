"""Reports on matches that need review and on differences between two match tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE, DECEDENT_KEY
from vitalmatch.functions.dates import read_date
from vitalmatch.functions.scoring import SCORE_THRESHOLD
from vitalmatch.functions.text import null_if_empty
from vitalmatch.operators.joins import join_summary, anti_join
from vitalmatch.operators.resolution import with_match_flags
from vitalmatch.sources.scratch import materialize

_UNCHANGED = "same"


def count_decedents() -> Column:
    """Return an aggregate that counts distinct decedents, including those with null key fields."""
    return F.count_distinct(F.struct(*DECEDENT_KEY))


def pairs_rejected_by_cause_rule(candidates: DataFrame) -> DataFrame:
    """Return the best pairs of patients left unmatched by the cause rule, with the ``reason``."""
    flagged = with_match_flags(candidates)
    rejected = anti_join(
        flagged.filter("is_best"), flagged.filter("is_match").select("mrn").distinct()
    )
    reason = F.when(F.isnull("cause_length"), "null_cause").otherwise("short_causes")
    return rejected.select(*candidates.columns, reason.alias("reason"))


def patients_with_multiple_matches(matches: DataFrame) -> DataFrame:
    """Return patients with more than one match and summarize how those matches differ."""
    death_date = read_date("death_date")
    return (
        matches.groupBy("mrn")
        .agg(
            F.count("*").alias("n_matches"),
            F.max("wms").alias("wms"),
            count_decedents().alias("n_decedents"),
            F.count_distinct(death_date).alias("n_death_dates"),
            F.datediff(F.max(death_date), F.min(death_date)).alias("day_span"),
            F.count_distinct(null_if_empty(UNDERLYING_CAUSE)).alias("n_causes"),
        )
        .filter("n_matches > 1")
    )


def decedents_with_multiple_patients(matches: DataFrame) -> DataFrame:
    """Return the links of decedents matched to multiple patients, flagging the top-scoring ones."""
    links = materialize(
        matches.groupBy(*DECEDENT_KEY, "mrn").agg(F.max("wms").alias("wms"))
    )
    decedent_stats = links.groupBy(*DECEDENT_KEY).agg(
        F.count("*").alias("n_patients"), F.max("wms").alias("top_wms")
    )
    ambiguous_links = join_summary(
        links, decedent_stats.filter("n_patients > 1"), DECEDENT_KEY
    )
    return ambiguous_links.withColumn("is_top", F.col("wms") == F.col("top_wms")).drop(
        "top_wms"
    )


def matches_dependent_on_shared_ssns(
    matches: DataFrame, shared_ssns: DataFrame, threshold: int = SCORE_THRESHOLD
) -> DataFrame:
    """Return matches with a shared SSN that would fall below the threshold without the SSN score."""
    wms_without_ssn = (F.col("wms") - F.col("ssn_score")).alias("wms_without_ssn")
    ssn_dependent = join_summary(
        matches.filter(wms_without_ssn < threshold), shared_ssns, ["ehr_ssn"]
    )
    return ssn_dependent.select(
        "mrn", "ehr_ssn", "n_birth_dates", *DECEDENT_KEY, "wms", wms_without_ssn
    ).distinct()


def match_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return patients whose rows differ between two match tables, with the change type."""
    return _compare_by_patient(old_df, new_df).filter(
        F.col("change_kind") != _UNCHANGED
    )


def compare_match_tables(
    candidates: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Compare two match tables for every patient with a candidate or match, even if unchanged."""
    patients = candidates.select("mrn").distinct()
    comparison = patients.join(_compare_by_patient(old_df, new_df), "mrn", "full")
    return comparison.fillna({"change_kind": _UNCHANGED, "n_old": 0, "n_new": 0})


def _compare_by_patient(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    row_counts = combined.groupBy(old_df.columns).agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    in_one_table_only = (n_old == 0) | (n_new == 0)
    count_exprs = F.sum(n_old).alias("n_old"), F.sum(n_new).alias("n_new")
    per_link = row_counts.groupBy("mrn", *DECEDENT_KEY).agg(
        *count_exprs,
        F.max(F.when(n_old > 0, F.col("wms"))).alias("old_wms"),
        F.max(F.when(n_new > 0, F.col("wms"))).alias("new_wms"),
        F.bool_or(in_one_table_only).alias("rows_differ"),
    )
    per_patient = per_link.groupBy("mrn").agg(
        *count_exprs,
        *(F.max(name).alias(name) for name in ("old_wms", "new_wms", "rows_differ")),
        F.bool_or(in_one_table_only).alias("decedents_differ"),
    )
    change_kind = (
        F.when(~F.col("rows_differ"), _UNCHANGED)
        .when(n_old == 0, "added")
        .when(n_new == 0, "removed")
        .when(F.col("decedents_differ"), "relinked")
        .otherwise("revised")
    )
    return per_patient.select(
        "mrn", change_kind.alias("change_kind"), n_old, n_new, "old_wms", "new_wms"
    )
