"""Pipeline stages of a single linkage run, shared by the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitalmatch.functions.scoring import SCORE_THRESHOLD, Points, build_scorecard
from vitalmatch.operators.cleaning import (
    discard_ssns,
    standardize_all_deaths,
    standardize_patients,
)
from vitalmatch.operators.pairing import find_candidates
from vitalmatch.operators.resolution import MAX_CAUSE_CODE_LENGTH, resolve_matches
from vitalmatch.sources.readers import Sources, read_death_tables, read_source
from vitalmatch.sources.scratch import materialize


@dataclass(frozen=True)
class LinkageRun:
    """A linkage run whose stages are built lazily on first access.

    Attributes:
        spark: The Spark session.
        sources: Locations of the source tables.
        cut: Minimum score for a candidate pair.
        ignore_ssns: Patient SSNs to treat as missing, in addition to the standard placeholders.
        min_ssn_length: Patient SSNs shorter than this are also treated as missing.
        points: Site-specific scoring points that override the defaults.
        cause_limit: Tied causes whose combined length exceeds this limit are treated as multiple
            codes and are all kept.
    """

    spark: SparkSession
    sources: Sources
    cut: int = SCORE_THRESHOLD
    ignore_ssns: Sequence[str] = ()
    min_ssn_length: int = 0
    points: Points | None = None
    cause_limit: int = MAX_CAUSE_CODE_LENGTH

    @cached_property
    def raw_patients(self) -> DataFrame:
        """The raw patient table."""
        return read_source(self.spark, self.sources, "patient")

    @cached_property
    def raw_deaths(self) -> dict[str, DataFrame]:
        """The three raw death tables, keyed by name."""
        return read_death_tables(self.spark, self.sources)

    @cached_property
    def patients(self) -> DataFrame:
        """Cleaned patient rows, including duplicates, which pairing removes in its own shuffle."""
        raw_df = self.raw_patients
        if self.ignore_ssns or self.min_ssn_length:
            raw_df = discard_ssns(raw_df, self.ignore_ssns, self.min_ssn_length)
        return standardize_patients(raw_df)

    @cached_property
    def deaths(self) -> DataFrame:
        """Cleaned death rows from all source schemas, including duplicates."""
        return standardize_all_deaths(self.raw_deaths)

    def find_candidates(self) -> DataFrame:
        """Return the scored pairs that meet the threshold, unmaterialized, for a single read."""
        return find_candidates(
            self.patients, self.deaths, self.cut, fields=build_scorecard(self.points)
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The scored pairs that meet the threshold, materialized for reuse."""
        return materialize(self.find_candidates())

    @cached_property
    def matches(self) -> DataFrame:
        """Each patient's matches, resolved by score only."""
        return resolve_matches(self.candidates, cause_limit=self.cause_limit)
