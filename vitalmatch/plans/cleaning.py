"""Jobs that clean and validate the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.operators.cleaning import clean_deaths, clean_patients
from vitalmatch.operators.joins import union_all
from vitalmatch.reports import validation
from vitalmatch.session import run_concurrently
from vitalmatch.sources.layouts import DEATH_TABLES
from vitalmatch.sources.readers import Sources, read_death_tables, read_source
from vitalmatch.sources.scratch import new_location
from vitalmatch.sources.tables import Table


def clean_patient(spark: SparkSession, sources: Sources) -> DataFrame:
    """Standardize each patient's name, sex, birth date, address and SSN for linkage."""
    return clean_patients(read_source(spark, sources, "patient"))


def _clean_layout(spark: SparkSession, sources: Sources, layout: str) -> DataFrame:
    return clean_deaths({layout: read_source(spark, sources, layout)})


def clean_death_2010(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert 2010-layout deaths to the common schema: parse dates, decode sex, split addresses."""
    return _clean_layout(spark, sources, "death_2010")


def clean_death_2014(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert 2014-layout deaths to the common schema: build each date from its three fields."""
    return _clean_layout(spark, sources, "death_2014")


def clean_death_2020(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert 2020-layout deaths to the common schema: flag final files, split out the causes."""
    return _clean_layout(spark, sources, "death_2020")


def death_registry(
    spark: SparkSession, sources: Sources, table: str | None = None
) -> DataFrame:
    """Write the cleaned, deduplicated deaths of all three layouts to one table and return it."""
    registry = Table(spark, table or new_location(spark, "death_registry"))
    return registry.replace(clean_deaths(read_death_tables(spark, sources)))


def death_rows_validation(
    spark: SparkSession, sources: Sources, quarantine: str | None = None
) -> DataFrame:
    """Copy invalid raw deaths to one quarantine table per layout and count failures per check."""
    quarantine_dir = quarantine or new_location(spark, "quarantine")

    def validate(layout: str) -> DataFrame:
        raw = read_source(spark, sources, layout)
        invalid_rows = Table(spark, f"{quarantine_dir}/{layout}").replace(
            validation.find_invalid_deaths(raw, layout)
        )
        return validation.count_death_check_failures(invalid_rows).select(
            F.lit(layout).alias("source_table"),
            "fault",
            F.lit(raw.count()).cast("long").alias("n_rows"),
            "n_faulty",
        )

    return union_all(
        run_concurrently(spark, *(partial(validate, layout) for layout in DEATH_TABLES))
    )


def patient_rows_validation(
    spark: SparkSession, sources: Sources, quarantine: str | None = None
) -> DataFrame:
    """Copy invalid raw patient rows to a quarantine table and count failures per check."""
    raw = read_source(spark, sources, "patient")
    table = Table(spark, f"{quarantine or new_location(spark, 'quarantine')}/patient")
    counts = validation.count_patient_check_failures(
        table.replace(validation.find_invalid_patients(raw))
    )
    return counts.withColumn("n_rows", raw.select(F.count("*")).scalar())
