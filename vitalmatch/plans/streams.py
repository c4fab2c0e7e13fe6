"""Streaming jobs that process files added since their last run and return the updated table.

``deliveries`` and ``extracts`` are the landing directories for death files (in the latest schema)
and patient extracts. ``folder`` holds a job's tables and checkpoint. To process a landing directory
continuously, start the underlying stream with a :class:`StreamConfig` that has a trigger interval.
A job's table is empty until the first files arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalmatch import __version__
from vitalmatch.operators.standing import StandingSide
from vitalmatch.plans.incremental import open_store
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.training import saved_classifier
from vitalmatch.sources.layouts import CLEAN_DEATH_SCHEMA, DEATH_TABLES, PAIR_SCHEMA
from vitalmatch.sources.literals import create_literal_df
from vitalmatch.sources.readers import Sources, fingerprint_sources
from vitalmatch.sources.tables import Table
from vitalmatch.streaming import deaths, linkage
from vitalmatch.streaming.feeds import StreamConfig

_MONTHLY_COUNTS_SCHEMA = "death_month date, n_decedents long, n_final long"
_FLAGS_SCHEMA = "mrn string, extract_date date, best_wms int, n_decedents long"


def _available_now_config(folder: str) -> StreamConfig:
    return StreamConfig(f"{folder}/progress")


def _load_static_side(
    spark: SparkSession, sources: Sources, folder: str, kind: str
) -> StandingSide:
    """Load the job's snapshot of cleaned patients or deaths, rebuilding it if the files changed."""
    run = LinkageRun(spark, sources)
    table_names = ["patient"] if kind == "patients" else DEATH_TABLES
    fingerprint = f"{__version__}-{fingerprint_sources(spark, sources, table_names)}"
    load_cleaned = partial(getattr, run, kind)
    return StandingSide.open(
        spark, f"{folder}/standing", kind, fingerprint, load_cleaned
    )


def _read_or_create(spark: SparkSession, table: Table, layout: str) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else table.replace(create_literal_df(spark, [], layout))
    )


def stream_clean_deaths(spark: SparkSession, deliveries: str, folder: str) -> DataFrame:
    """Clean incoming death files and write each distinct row exactly once."""
    output_path = f"{folder}/deaths"
    deaths.ingest_deaths(
        spark, deliveries, output_path, _available_now_config(folder)
    ).awaitTermination()
    return spark.read.schema(CLEAN_DEATH_SCHEMA).parquet(output_path)


def stream_monthly_deaths(
    spark: SparkSession, deliveries: str, folder: str
) -> DataFrame:
    """Update total and final decedent counts by month of death, including late registrations."""
    counts_table = Table(spark, f"{folder}/monthly_deaths")
    config = _available_now_config(folder)
    deaths.count_monthly_deaths(
        spark, deliveries, counts_table, config
    ).awaitTermination()
    return _read_or_create(spark, counts_table, _MONTHLY_COUNTS_SCHEMA)


def stream_candidate_pairs(
    spark: SparkSession, sources: Sources, deliveries: str, folder: str
) -> DataFrame:
    """Join incoming deaths to the static patient snapshot and append the candidate pairs."""
    patients = _load_static_side(spark, sources, folder, "patients")
    candidate_table = Table(spark, f"{folder}/candidates")
    query = linkage.pair_incoming_deaths(
        patients, deliveries, candidate_table, _available_now_config(folder)
    )
    query.awaitTermination()
    return _read_or_create(spark, candidate_table, PAIR_SCHEMA.toDDL())


def stream_classified_pairs(
    spark: SparkSession,
    sources: Sources,
    deliveries: str,
    folder: str,
    model: str | None = None,
) -> DataFrame:
    """Classify candidates for incoming deaths and add accepted pairs to the notifications table."""
    patients = _load_static_side(spark, sources, folder, "patients")
    classifier = saved_classifier(spark, sources, model)
    tables = [
        Table(spark, f"{folder}/{name}") for name in ("verdicts", "notifications")
    ]
    linkage.classify_incoming_deaths(
        patients, deliveries, classifier, *tables, _available_now_config(folder)
    ).awaitTermination()
    for table in tables:
        if not table.exists():
            table.replace(
                classifier.classify(create_literal_df(spark, [], PAIR_SCHEMA.toDDL()))
            )
    return tables[0].read()


def stream_screen_patients(
    spark: SparkSession, sources: Sources, extracts: str, folder: str
) -> DataFrame:
    """Flag incoming patient registrations and corrections that may match a known decedent."""
    flags_table = Table(spark, f"{folder}/flags")
    linkage.screen_incoming_patients(
        _load_static_side(spark, sources, folder, "deaths"),
        extracts,
        Table(spark, f"{folder}/evidence"),
        flags_table,
        _available_now_config(folder),
    ).awaitTermination()
    return _read_or_create(spark, flags_table, _FLAGS_SCHEMA)


def stream_current_matches(
    spark: SparkSession, sources: Sources, deliveries: str, extracts: str, folder: str
) -> DataFrame:
    """Update the stored matches from incoming death files and patient extracts."""
    store = open_store(spark, sources, folder)
    config = _available_now_config(folder)
    linkage.keep_matches_current(
        spark, deliveries, extracts, store, config
    ).awaitTermination()
    return store.matches.read()


def stream_classified_matches(
    spark: SparkSession,
    sources: Sources,
    deliveries: str,
    extracts: str,
    folder: str,
    model: str | None = None,
) -> DataFrame:
    """Update the classified matches from incoming death files and patient extracts.

    Only pairs involving a new record are classified. The result equals a full run with the same
    model. If ``folder`` was built with a different model, the job raises without ingesting data.
    """
    store = open_store(spark, sources, folder, saved_classifier(spark, sources, model))
    config = _available_now_config(folder)
    linkage.keep_matches_current(
        spark, deliveries, extracts, store, config
    ).awaitTermination()
    return store.matches.read()
