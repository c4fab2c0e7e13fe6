"""Mortality reports that analyze the matches and validate them against the health record."""

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.plans.run import LinkageRun
from vitalmatch.reports import mortality
from vitalmatch.reports.survival import STUDY_PERIOD, survival_curves
from vitalmatch.sources.readers import Sources


def death_date_agreement(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report agreement between linked death dates and those in the health record, by score."""
    run = LinkageRun(spark, sources)
    return mortality.date_agreement(run.patients, run.matches)


def known_death_capture(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the known deaths captured and the new deaths added by the linkage, by year."""
    run = LinkageRun(spark, sources)
    return mortality.capture_by_year(run.patients, run.matches)


def match_rate_by_group(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report the capture rate of known deaths by sex and birth decade, to check for bias."""
    run = LinkageRun(spark, sources)
    return mortality.capture_by_group(run.patients, run.matches)


def contact_after_death(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find patients seen after their linked death date, the strongest sign of a false match."""
    run = LinkageRun(spark, sources)
    return mortality.contacts_after_death(run.patients, run.matches)


def cause_mentions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return one row per matched patient and cause-of-death code."""
    return mortality.causes_per_patient(LinkageRun(spark, sources).matches)


def leading_causes(spark: SparkSession, sources: Sources, top: int = 10) -> DataFrame:
    """Return the most frequent underlying causes of death among linked patients, by year."""
    return mortality.top_causes(LinkageRun(spark, sources).matches, top)


def survival_after_contact(
    spark: SparkSession,
    sources: Sources,
    first_day: str = STUDY_PERIOD[0],
    last_day: str = STUDY_PERIOD[1],
) -> DataFrame:
    """Compute survival after the last contact of each type, with and without linked deaths."""
    run = LinkageRun(spark, sources)
    status = mortality.vital_status(run.patients, run.matches)
    return survival_curves(run.patients, status, (first_day, last_day))


def approx_age_at_death(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate yearly age quartiles of linked and unlinked decedents to gauge selection bias."""
    run = LinkageRun(spark, sources)
    return mortality.estimate_age_quartiles(run.deaths, run.matches)
