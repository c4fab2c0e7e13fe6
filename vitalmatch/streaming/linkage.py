"""Streaming record linkage, using the same rules and scoring as a full batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalmatch.columns import DEATH_SIDE_COLUMNS, DECEDENT_KEY
from vitalmatch.functions import scoring
from vitalmatch.functions.scoring import SCORE_THRESHOLD
from vitalmatch.model.classifier import Classifier
from vitalmatch.operators.cleaning import standardize_patients
from vitalmatch.operators.joins import with_keys
from vitalmatch.operators.pairing import with_scores
from vitalmatch.operators.standing import StandingSide
from vitalmatch.reports.matches import count_decedents
from vitalmatch.sources.scratch import materialize
from vitalmatch.sources.tables import Table
from vitalmatch.store import LinkageStore
from vitalmatch.streaming.feeds import (
    StreamConfig,
    read_death_stream,
    read_extract_stream,
    deduplicate_stream,
)


def _read_new_deaths(
    spark: SparkSession, deliveries_path: str, config: StreamConfig
) -> DataFrame:
    """Stream death records deduplicated across all files, so that they yield only new pairs."""
    return deduplicate_stream(
        read_death_stream(spark, deliveries_path, config).select(*DEATH_SIDE_COLUMNS)
    )


def _append_idempotently(table: Table, df: DataFrame, tag: str) -> None:
    if table.tag != tag:
        table.append(df, tag)


def pair_incoming_deaths(
    patients: StandingSide,
    deliveries_path: str,
    candidates: Table,
    config: StreamConfig,
    threshold: int = SCORE_THRESHOLD,
) -> StreamingQuery:
    """Pair incoming deaths with the static patient data and append each candidate exactly once."""

    def pair_batch(deaths: DataFrame, tag: str) -> None:
        _append_idempotently(
            candidates, with_scores(patients.pair_up(deaths, threshold)), tag
        )

    return config.for_each_batch(
        _read_new_deaths(patients.spark, deliveries_path, config), pair_batch
    )


def classify_incoming_deaths(
    patients: StandingSide,
    deliveries_path: str,
    classifier: Classifier,
    predictions: Table,
    notifications: Table,
    config: StreamConfig,
    threshold: int = SCORE_THRESHOLD,
) -> StreamingQuery:
    """Append newly classified pairs to ``predictions`` and accepted ones to ``notifications``."""

    def classify_batch(deaths: DataFrame, tag: str) -> None:
        classified_pairs = materialize(
            classifier.classify(with_scores(patients.pair_up(deaths, threshold)))
        )
        _append_idempotently(
            notifications, classified_pairs.filter("prediction = 1"), tag
        )
        _append_idempotently(predictions, classified_pairs, tag)

    deaths = _read_new_deaths(patients.spark, deliveries_path, config)
    return config.for_each_batch(deaths, classify_batch)


def screen_incoming_patients(
    deaths: StandingSide,
    extracts_path: str,
    evidence: Table,
    flags: Table,
    config: StreamConfig,
    threshold: int = SCORE_THRESHOLD,
) -> StreamingQuery:
    """Flag each patient and extract date that has a candidate match in the static death data.

    Rows of one extract may arrive many micro-batches apart, so ``evidence`` accumulates their
    candidate decedents and the affected rows of ``flags`` are recomputed from it.
    """
    key_columns = ["mrn", "extract_date"]

    def screen_batch(patients: DataFrame, tag: str) -> None:
        pairs = deaths.pair_up(patients, threshold, keep=["extract_date"])
        best_scores = materialize(
            pairs.groupBy(*key_columns, *DECEDENT_KEY).agg(
                F.max(scoring.wms()).alias("wms")
            )
        )
        _append_idempotently(evidence, best_scores, tag)
        affected_keys = best_scores.select(key_columns).distinct()
        summary = (
            with_keys(evidence.read(), affected_keys)
            .groupBy(key_columns)
            .agg(F.max("wms").alias("best_wms"), count_decedents().alias("n_decedents"))
        )
        flags.merge(affected_keys, summary, tag)

    raw_patients = read_extract_stream(deaths.spark, extracts_path, config)
    return config.for_each_batch(
        standardize_patients(raw_patients, keep=["extract_date"]), screen_batch
    )


def keep_matches_current(
    spark: SparkSession,
    deliveries_path: str,
    extracts_path: str,
    store: LinkageStore,
    config: StreamConfig,
) -> StreamingQuery:
    """Apply death deliveries and patient extracts to a linkage store as they arrive.

    Both feeds run in one query, so that the store has a single writer. A store built with a
    different score threshold or classifier is rejected before the query starts.
    """
    store.check_settings()
    deaths = read_death_stream(spark, deliveries_path, config).select(
        F.struct("*").alias("death")
    )
    patients = read_extract_stream(spark, extracts_path, config).select(
        F.struct("*").alias("patient")
    )

    def select_records(batch_df: DataFrame, record_type: str) -> DataFrame | None:
        records = batch_df.filter(F.isnotnull(record_type)).select(f"{record_type}.*")
        return None if records.isEmpty() else records

    def update_store(batch_df: DataFrame, _tag: str) -> None:
        store.update(
            extracts=select_records(batch_df, "patient"),
            delivery=select_records(batch_df, "death"),
        )

    return config.for_each_batch(
        deaths.unionByName(patients, allowMissingColumns=True), update_store
    )
