"""Data quality reports on the source tables, to review before relying on linkage results."""

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.operators.cleaning import standardize_deaths
from vitalmatch.operators.joins import union_all
from vitalmatch.operators.searches import find_duplicate_registrations
from vitalmatch.plans.run import LinkageRun
from vitalmatch.reports import deaths, identifiers
from vitalmatch.sources.readers import Sources, read_source


def _read_recent_deaths(spark: SparkSession, sources: Sources) -> DataFrame:
    raw = union_all(
        read_source(spark, sources, name) for name in ("death_2020", "death_update")
    )
    return standardize_deaths(raw)


def death_file_report(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report each delivered death file's size, duplicates, dates and overlap with other files."""
    return deaths.describe_files(LinkageRun(spark, sources).raw_deaths)


def duplicate_death_records(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report decedents with multiple records (the main source of ties) and how those differ."""
    return deaths.find_duplicate_decedents(LinkageRun(spark, sources).deaths.distinct())


def provisional_to_final_changes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count how often each field changes between a decedent's provisional and final records."""
    return deaths.count_amendments(_read_recent_deaths(spark, sources))


def death_reporting_delay(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure the death reporting lag in months, which shows how complete recent months are."""
    return deaths.reporting_delays(_read_recent_deaths(spark, sources))


def suspect_ssn_values(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find SSNs shared by several people, as candidates for the placeholder list."""
    run = LinkageRun(spark, sources)
    return identifiers.with_death_row_counts(
        identifiers.shared_ssns(run.patients), run.deaths
    )


def patient_identity_conflicts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find MRNs whose rows have conflicting identifying fields."""
    return identifiers.identity_conflicts(LinkageRun(spark, sources).patients)


def duplicate_patients(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find pairs of MRNs whose match score indicates the same person."""
    return find_duplicate_registrations(LinkageRun(spark, sources).patients)


def block_sizes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the row pairs in each (sex, SSN suffix) block to help size a run."""
    run = LinkageRun(spark, sources)
    return identifiers.last4_block_sizes(run.patients.distinct(), run.deaths.distinct())


def approx_distinct_keys(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the cardinality of each identifying field on each side."""
    run = LinkageRun(spark, sources)
    return identifiers.estimate_distinct_values(
        run.patients.distinct(), run.deaths.distinct()
    )


def approx_frequent_ssns(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate which patient SSNs are frequent enough to skew their blocks."""
    return identifiers.estimate_frequent_ssns(LinkageRun(spark, sources).raw_patients)
