"""Persistent linkage state, updated incrementally from death deliveries and patient extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.functions.scoring import SCORE_THRESHOLD
from vitalmatch.model.classifier import Classifier
from vitalmatch.operators.cleaning import standardize_patients
from vitalmatch.operators.joins import union_all, bitmap_semi_join, anti_join
from vitalmatch.operators.pairing import (
    prefilter_deaths,
    find_candidates,
    prefilter_patients,
)
from vitalmatch.operators.resolution import resolve_matches
from vitalmatch.operators.updates import (
    as_initial_extract,
    get_latest_extracts,
    get_new_deaths,
)
from vitalmatch.session import run_concurrently
from vitalmatch.sources.scratch import materialize, scratch_scope
from vitalmatch.sources.tables import Table


class LinkageStore:
    """Four tables under one directory: raw patients, cleaned deaths, candidates and matches.

    After any sequence of updates, the matches equal those of a full run on the updated inputs. An
    update relinks every record in its input, even if it is already stored, so updates are
    idempotent and an interrupted update can be completed by retrying it.

    With a classifier, each candidate is classified once and stored with its ``prediction``; without
    one, all candidates are accepted. An update with a different classifier or score threshold
    (``cut``) is rejected before anything is written: rebuild the store instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cut: int = SCORE_THRESHOLD,
        classifier: Classifier | None = None,
    ) -> None:
        self._spark = spark
        self._cut = cut
        self._classifier = classifier
        self._tag = f"cut {cut}" + (
            f" and model {classifier.identity}" if classifier else ""
        )
        self.patients = Table(spark, f"{path}/patients")
        self.deaths = Table(spark, f"{path}/deaths")
        self.candidates = Table(spark, f"{path}/candidates")
        self.matches = Table(spark, f"{path}/matches")

    def is_complete(self) -> bool:
        """Return whether all four tables exist."""
        tables = (self.patients, self.deaths, self.candidates, self.matches)
        return all(table.exists() for table in tables)

    def check_settings(self) -> None:
        """Raise unless the tables were built with this store's score threshold and classifier."""
        if self.candidates.tag != self._tag:
            raise ValueError(
                f"the store was built with {self.candidates.tag}, not {self._tag}; rebuild it first"
            )

    def rebuild(self, raw_patients: DataFrame, deaths: DataFrame) -> None:
        """Rebuild all four tables with a full linkage run on raw patients and cleaned deaths."""

        def link_records() -> None:
            candidates = find_candidates(
                standardize_patients(raw_patients), deaths, self._cut
            )
            classified_pairs = self.candidates.replace(
                self._judge(candidates), self._tag
            )
            self.matches.replace(self._resolve(classified_pairs), self._tag)

        with scratch_scope():
            run_concurrently(
                self._spark,
                link_records,
                lambda: self.patients.replace(as_initial_extract(raw_patients)),
                lambda: self.deaths.replace(deaths.distinct()),
            )

    def update(
        self, extracts: DataFrame | None = None, delivery: DataFrame | None = None
    ) -> None:
        """Incrementally apply raw patient extracts, a delivery of cleaned deaths, or both.

        Patients in ``extracts`` are upserted from their latest extract and fully relinked. Others
        are paired only with the delivery, and re-resolved if it yields candidates for them.
        """
        patients = self.patients.read()
        deaths = self.deaths.read()
        self.check_settings()
        steps = []
        if extracts is not None:
            all_deaths = deaths if delivery is None else deaths.unionByName(delivery)
            steps.append(partial(self._upsert_patients, extracts, patients, all_deaths))
        if delivery is not None:
            steps.append(
                partial(self._add_deaths, delivery, patients, deaths, extracts)
            )
        if not steps:
            return
        with scratch_scope():
            changes = run_concurrently(self._spark, *steps)
            affected_mrns = union_all(mrns for mrns, _ in changes)
            candidates = union_all(pairs for _, pairs in changes)
            run_concurrently(
                self._spark,
                lambda: self.candidates.merge(affected_mrns, candidates, self._tag),
                lambda: self.matches.merge(
                    affected_mrns, self._resolve(candidates), self._tag
                ),
            )

    def _upsert_patients(
        self, extracts: DataFrame, patients: DataFrame, deaths: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert the extracts and return the affected MRNs and all their candidate pairs."""
        affected_mrns = extracts.select("mrn").distinct()
        versions = bitmap_semi_join(patients, affected_mrns).unionByName(extracts)
        latest_extracts = materialize(
            get_latest_extracts(materialize(versions)).distinct()
        )
        cleaned_patients = standardize_patients(latest_extracts)
        _, candidates = run_concurrently(
            self._spark,
            lambda: self.patients.merge(affected_mrns, latest_extracts),
            lambda: self._pair(
                cleaned_patients, prefilter_deaths(deaths, cleaned_patients, self._cut)
            ),
        )
        return affected_mrns, candidates

    def _add_deaths(
        self,
        delivery: DataFrame,
        patients: DataFrame,
        deaths: DataFrame,
        extracts: DataFrame | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Append new death records and return the affected MRNs and all their candidate pairs.

        Patients in ``extracts`` are excluded because they are fully relinked in a separate step.
        """
        cleaned_patients = standardize_patients(patients)
        _, new_pairs = run_concurrently(
            self._spark,
            lambda: self.deaths.append(get_new_deaths(delivery, deaths)),
            lambda: self._pair(
                prefilter_patients(cleaned_patients, delivery, self._cut),
                delivery,
                extracts,
            ),
        )
        affected_mrns = new_pairs.select("mrn").distinct()
        existing_pairs = bitmap_semi_join(self.candidates.read(), affected_mrns)
        return affected_mrns, materialize(
            existing_pairs.unionByName(new_pairs).distinct()
        )

    def _pair(
        self,
        patients: DataFrame,
        deaths: DataFrame,
        excluded_patients: DataFrame | None = None,
    ) -> DataFrame:
        candidates = find_candidates(patients, deaths, self._cut)
        if excluded_patients is not None:
            # Drop the few excluded pairs here to avoid shuffling all patients in an anti join.
            # Materialize first, as Spark is very slow to plan a join over the score expressions.
            candidates = anti_join(
                materialize(candidates), excluded_patients.select("mrn").distinct()
            )
        return materialize(self._judge(candidates))

    def _judge(self, candidates: DataFrame) -> DataFrame:
        if self._classifier is None:
            return candidates
        return self._classifier.classify(candidates).select(
            *candidates.columns, "prediction"
        )

    def _resolve(self, candidates: DataFrame) -> DataFrame:
        if self._classifier is not None:
            candidates = candidates.filter("prediction = 1").drop("prediction")
        return resolve_matches(candidates)
