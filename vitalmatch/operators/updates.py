"""Reconcile incremental patient and death deliveries with existing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import DECEDENT_KEY
from vitalmatch.operators.joins import with_keys, anti_join
from vitalmatch.sources.scratch import materialize


def as_initial_extract(patients: DataFrame) -> DataFrame:
    """Add a null ``extract_date`` to raw patient rows so that any dated extract supersedes them."""
    return patients.withColumn("extract_date", F.lit(None).cast("date"))


def get_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Return all rows of each patient's latest extract, regardless of arrival order."""
    latest_dates = extracts.groupBy("mrn").agg(
        F.max("extract_date").alias("extract_date")
    )
    return with_keys(extracts, latest_dates)


def get_new_deaths(delivery: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct rows of a cleaned delivery that are not yet in the registry."""
    # Only stored rows from a redelivered file can be duplicates, so avoid shuffling the rest.
    redelivered = with_keys(
        registry, materialize(delivery.select("filename").distinct())
    )
    return anti_join(delivery.distinct(), redelivered)


def get_registry_changes(
    registry: DataFrame, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the death registry keys to delete and the rows to insert for a cleaned delivery.

    Provisional rows are deleted once their decedent has a final row. Existing rows are skipped.
    """
    by_decedent = registry.unionByName(delivery).groupBy(*DECEDENT_KEY)
    is_final = F.col("state_final") == "Y"
    status_flags = by_decedent.agg(
        (F.bool_or(is_final) & F.bool_or(~is_final)).alias("has_both")
    )
    superseded_keys = materialize(
        status_flags.filter("has_both").select(
            *DECEDENT_KEY, F.lit("N").alias("state_final")
        )
    )
    return superseded_keys, get_new_deaths(
        anti_join(delivery, superseded_keys), registry
    )
