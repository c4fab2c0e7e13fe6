"""Incremental jobs that apply new death files and patient extracts to stored tables.

Each job runs an initial full load if its target location does not hold one yet.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.columns import PATIENT_SIDE_COLUMNS
from vitalmatch.model.classifier import Classifier
from vitalmatch.operators.cleaning import standardize_deaths, standardize_patients
from vitalmatch.operators.joins import bitmap_semi_join, anti_join
from vitalmatch.operators.pairing import find_candidates, prefilter_patients
from vitalmatch.operators.resolution import resolve_matches
from vitalmatch.operators.updates import get_latest_extracts, get_registry_changes
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.training import saved_classifier
from vitalmatch.reports.matches import match_changes
from vitalmatch.session import run_concurrently
from vitalmatch.sources.readers import Sources, read_source
from vitalmatch.sources.scratch import materialize, new_location, scratch_scope
from vitalmatch.sources.tables import Table
from vitalmatch.store import LinkageStore


def _read_death_update(spark: SparkSession, sources: Sources) -> DataFrame:
    return standardize_deaths(read_source(spark, sources, "death_update"))


def open_store(
    spark: SparkSession,
    sources: Sources,
    folder: str | None = None,
    classifier: Classifier | None = None,
) -> LinkageStore:
    """Open the linkage store in ``folder``, rebuilding it from the source tables if incomplete."""
    store = LinkageStore(
        spark, folder or new_location(spark, "store"), classifier=classifier
    )
    if not store.is_complete():
        run = LinkageRun(spark, sources)
        store.rebuild(run.raw_patients, run.deaths)
    return store


def death_registry_upsert(
    spark: SparkSession, sources: Sources, table: str | None = None
) -> DataFrame:
    """Upsert new death records into the registry. Final records supersede provisional ones."""
    registry = Table(spark, table or new_location(spark, "death_registry"))
    if not registry.exists():
        registry.replace(LinkageRun(spark, sources).deaths.distinct())
    with scratch_scope():
        registry.merge(
            *get_registry_changes(registry.read(), _read_death_update(spark, sources))
        )
    return registry.read()


def matches_merge_new_deaths(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Update the stored matches from new death files without re-pairing existing records."""
    store = open_store(spark, sources, folder)
    store.update(delivery=_read_death_update(spark, sources))
    return store.matches.read()


def matches_merge_patient_updates(
    spark: SparkSession, sources: Sources, folder: str | None = None
) -> DataFrame:
    """Upsert new and corrected patients, and insert, update or delete their stored matches."""
    store = open_store(spark, sources, folder)
    store.update(extracts=read_source(spark, sources, "patient_update"))
    return store.matches.read()


def merge_classified_matches(
    spark: SparkSession,
    sources: Sources,
    model: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Update classified matches from new death files and extracts, classifying only new pairs."""
    store = open_store(spark, sources, folder, saved_classifier(spark, sources, model))
    store.update(
        read_source(spark, sources, "patient_update"),
        _read_death_update(spark, sources),
    )
    return store.matches.read()


def match_changes_between_runs(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the patients whose matches are added, removed or changed by the updates."""
    baseline_run = LinkageRun(spark, sources)
    new_deaths = _read_death_update(spark, sources)
    patient_updates = standardize_patients(
        get_latest_extracts(read_source(spark, sources, "patient_update"))
    )
    patient_updates = materialize(patient_updates.select(*PATIENT_SIDE_COLUMNS))
    # Only patients who were updated or pair with a new death record can differ between the runs.
    candidate_mrns = find_candidates(
        prefilter_patients(baseline_run.patients, new_deaths), new_deaths
    ).select("mrn")
    affected_mrns = materialize(
        candidate_mrns.union(patient_updates.select("mrn")).distinct()
    )
    patients_before = materialize(
        bitmap_semi_join(
            baseline_run.patients.select(*PATIENT_SIDE_COLUMNS), affected_mrns
        )
    )
    patients_after = anti_join(
        patients_before, patient_updates.select("mrn").distinct()
    ).unionByName(patient_updates)

    def compute_matches(patients: DataFrame, deaths: DataFrame) -> DataFrame:
        return resolve_matches(materialize(find_candidates(patients, deaths)))

    return match_changes(
        *run_concurrently(
            spark,
            lambda: compute_matches(patients_before, baseline_run.deaths),
            lambda: compute_matches(
                materialize(patients_after), baseline_run.deaths.unionByName(new_deaths)
            ),
        )
    )
