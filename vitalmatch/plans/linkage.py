"""Scheduled batch jobs that link the source tables and write a match table."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalmatch import __version__
from vitalmatch.functions.scoring import SCORE_THRESHOLD, Points
from vitalmatch.model.classifier import Classifier, filter_accepted_pairs
from vitalmatch.model.field_weights import estimate_points
from vitalmatch.model.supplied import load_classifier
from vitalmatch.operators.assignment import assign_one_to_one
from vitalmatch.operators.cleaning import clean_deaths, clean_patients
from vitalmatch.operators.joins import anti_join
from vitalmatch.operators.pairing import find_candidates
from vitalmatch.operators.resolution import MAX_CAUSE_CODE_LENGTH, resolve_matches
from vitalmatch.operators.rules import linkage_rules
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.training import saved_classifier, training_set
from vitalmatch.reports.identifiers import shared_ssns
from vitalmatch.reports.matches import compare_match_tables
from vitalmatch.reports.mortality import vital_status
from vitalmatch.session import run_concurrently
from vitalmatch.sources.layouts import DEATH_TABLES
from vitalmatch.sources.readers import Sources, fingerprint_sources
from vitalmatch.sources.scratch import materialize, new_location, scratch_scope
from vitalmatch.sources.tables import Table

MATCH_TABLE = "state_death_matches"
# Score threshold when points are log2 likelihood ratios: a match is 8x as likely as a non-match.
EVIDENCE_CUTOFF = 3


def _match_table(spark: SparkSession, path: str | None) -> Table:
    return Table(spark, path or new_location(spark, MATCH_TABLE))


def _accepted_matches(candidates: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify before resolving matches, so a rejected pair never displaces an accepted one."""
    return resolve_matches(materialize(filter_accepted_pairs(candidates, classifier)))


def _publish_views(run: LinkageRun, candidates: DataFrame) -> None:
    """Register the run's intermediate stages as temporary views."""
    views = {
        f"clean_{name}": clean_deaths({name: raw_df})
        for name, raw_df in run.raw_deaths.items()
    }
    views["death_registry"] = run.deaths.distinct()
    views["clean_patient"] = run.patients.distinct()
    views["candidate_pairs"] = candidates
    for rule in linkage_rules():
        views[f"candidates_{rule.name}"] = candidates.filter(rule.holds)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _publish_matches(
    run: LinkageRun,
    candidates: DataFrame,
    classifier: Classifier,
    table: Table,
    name: str,
) -> DataFrame:
    """Overwrite the match table, tag it with the model, and register it and the stage views."""
    with scratch_scope():
        accepted = _accepted_matches(candidates, classifier)
        matches = table.replace(accepted, f"model {classifier.identity}")
    table.publish(name)
    _publish_views(run, candidates)
    return matches


def link_patients_to_deaths(
    spark: SparkSession,
    sources: Sources,
    model: str | None = None,
    table: str | None = None,
    table_name: str = MATCH_TABLE,
    cut: int = SCORE_THRESHOLD,
    ignore_ssns: Sequence[str] = (),
    min_ssn_length: int = 0,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Clean, pair, score, classify, keep each patient's best match and overwrite the match table.

    ``model`` is the path to a saved model in any supported format; if none exists, the classifier
    is trained first. Matches are written to ``table`` and registered as the catalog table
    ``table_name`` only after the write completes. The cleaned records and candidate pairs remain
    available as temporary views. ``ignore_ssns`` and ``min_ssn_length`` discard additional patient
    SSNs that the site knows to be invalid. An application that runs the job repeatedly can set
    ``keep_superseded`` to limit how many previous table versions are retained.
    """
    run = LinkageRun(spark, sources, cut, ignore_ssns, min_ssn_length)
    candidates, classifier = run_concurrently(
        spark, lambda: run.candidates, partial(saved_classifier, spark, sources, model)
    )
    match_table = _match_table(spark, table)
    matches = _publish_matches(run, candidates, classifier, match_table, table_name)
    if keep_superseded is not None:
        match_table.drop_superseded(keep_superseded)
    return matches


def model_rollout(
    spark: SparkSession,
    sources: Sources,
    model: str | None = None,
    table: str | None = None,
    table_name: str = MATCH_TABLE,
    cut: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Publish matches from any supported saved model and return the changes for each patient.

    ``model`` defaults to the application's own classifier. Candidate pairs are stored alongside the
    match table and recomputed only when the package version, source files or score threshold
    change. If the model cannot be loaded or applied, the match table is left unchanged.
    """
    classifier = (
        load_classifier(spark, model) if model else saved_classifier(spark, sources)
    )
    run = LinkageRun(spark, sources, cut)
    table = table or new_location(spark, MATCH_TABLE)
    candidate_table = Table(spark, f"{table.rstrip('/')}_candidates")
    match_table = Table(spark, table)
    fingerprint = f"{__version__} {fingerprint_sources(spark, sources, ['patient', *DEATH_TABLES])} cut {cut}"
    if candidate_table.tag != fingerprint:
        with scratch_scope():
            candidate_table.replace(run.find_candidates(), fingerprint)
    candidates = candidate_table.read()
    has_compatible_table = (
        match_table.exists() and match_table.read().dtypes == candidates.dtypes
    )
    old_matches = match_table.read() if has_compatible_table else candidates.limit(0)
    new_matches = _publish_matches(run, candidates, classifier, match_table, table_name)
    return compare_match_tables(candidates, old_matches, new_matches)


def classify_candidates(
    spark: SparkSession, sources: Sources, model: str | None = None
) -> DataFrame:
    """Return every candidate pair with the saved classifier's probability and prediction."""
    candidates, classifier = run_concurrently(
        spark,
        LinkageRun(spark, sources).find_candidates,
        partial(saved_classifier, spark, sources, model),
    )
    return classifier.classify(candidates)


def score_only_matches(
    spark: SparkSession,
    sources: Sources,
    table: str | None = None,
    cut: int = SCORE_THRESHOLD,
    ignore_ssns: Sequence[str] = (),
    min_ssn_length: int = 0,
    points: Points | None = None,
    cause_limit: int = MAX_CAUSE_CODE_LENGTH,
) -> DataFrame:
    """Overwrite the match table with score-only matches, for sites without a classifier."""
    run = LinkageRun(
        spark, sources, cut, ignore_ssns, min_ssn_length, points, cause_limit
    )
    with scratch_scope():
        return _match_table(spark, table).replace(run.matches)


def matches_with_estimated_points(
    spark: SparkSession,
    sources: Sources,
    table: str | None = None,
    cut: int = EVIDENCE_CUTOFF,
    cause_limit: int = MAX_CAUSE_CODE_LENGTH,
) -> DataFrame:
    """Overwrite the match table with score-only matches, using points estimated from labels."""
    points = estimate_points(training_set(spark, sources))
    return score_only_matches(
        spark, sources, table, cut, points=points, cause_limit=cause_limit
    )


def matches_without_shared_ssns(
    spark: SparkSession,
    sources: Sources,
    table: str | None = None,
    cut: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Overwrite the match table with score-only matches, excluding SSNs shared between people."""
    run = LinkageRun(spark, sources)
    with scratch_scope():
        excluded_ssns = materialize(shared_ssns(run.patients).select("ehr_ssn"))
        patients = anti_join(run.patients.dropna(subset="ehr_ssn"), excluded_ssns)
        candidates = materialize(find_candidates(patients, run.deaths, cut))
        return _match_table(spark, table).replace(resolve_matches(candidates))


def matches_with_supplied_model(
    spark: SparkSession,
    sources: Sources,
    model: str,
    table: str | None = None,
    table_name: str = MATCH_TABLE,
    cut: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Overwrite and publish the match table using an externally trained classifier."""
    classifier = load_classifier(spark, model)
    run = LinkageRun(spark, sources, cut)
    return _publish_matches(
        run, run.candidates, classifier, _match_table(spark, table), table_name
    )


def link_in_stages(
    spark: SparkSession,
    sources: Sources,
    folder: str,
    cut: int = SCORE_THRESHOLD,
    audit: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Run score-only linkage in four checkpointed stages, resuming after the last completed one.

    A stage is reused only if the package version and its inputs (source files and score threshold)
    are unchanged. ``audit`` is called with each stage's name and output before the stage is
    committed, and can abort the run by raising an exception.
    """
    run = LinkageRun(spark, sources)

    def run_stage(
        name: str, fingerprint: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = Table(spark, f"{folder}/{name}")
        tag = f"{__version__} {fingerprint}"
        if table.tag == tag:
            return table.read()
        with scratch_scope():
            return table.replace(compute(), tag, audit and partial(audit, name))

    patient_fingerprint = fingerprint_sources(spark, sources, ["patient"])
    death_fingerprint = fingerprint_sources(spark, sources, DEATH_TABLES)
    patients, deaths = run_concurrently(
        spark,
        partial(
            run_stage,
            "clean_patient",
            patient_fingerprint,
            lambda: clean_patients(run.raw_patients),
        ),
        partial(
            run_stage,
            "death_registry",
            death_fingerprint,
            lambda: run.deaths.distinct(),
        ),
    )
    input_fingerprint = f"{patient_fingerprint} {death_fingerprint} cut {cut}"
    candidates = run_stage(
        "candidate_pairs",
        input_fingerprint,
        partial(find_candidates, patients, deaths, cut),
    )
    return run_stage("matches", input_fingerprint, partial(resolve_matches, candidates))


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a recovery test."""


def linkage_resume_after_stop(
    spark: SparkSession,
    sources: Sources,
    folder: str | None = None,
    stop_at: str = "candidate_pairs",
) -> DataFrame:
    """Test failure recovery on a site's storage by aborting the staged linkage and resuming it.

    The first attempt fails after the ``stop_at`` stage is written but before it is committed.
    """

    def inject_failure(stage_name: str, _df: DataFrame) -> None:
        if stage_name == stop_at:
            raise _SimulatedFailure

    folder = folder or new_location(spark, "stages")
    with suppress(_SimulatedFailure):
        link_in_stages(spark, sources, folder, audit=inject_failure)
    return link_in_stages(spark, sources, folder)


def one_to_one_matches(spark: SparkSession, sources: Sources) -> DataFrame:
    """Match patients to decedents one-to-one, assigning the highest-scoring pairs first."""
    return assign_one_to_one(LinkageRun(spark, sources).find_candidates())


def patient_vital_status(
    spark: SparkSession, sources: Sources, table: str | None = None
) -> DataFrame:
    """Write and return a table of each patient's death date and the source of that date."""
    run = LinkageRun(spark, sources)
    with scratch_scope():
        status = vital_status(run.patients, run.matches)
        return Table(spark, table or new_location(spark, "vital_status")).replace(
            status
        )
