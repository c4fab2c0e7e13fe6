"""Edit distances, field scores and the weighted match score (``wms``) of a pair.

The expressions expect each row to hold a cleaned patient joined to a cleaned death record.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs below this threshold are treated as non-matches and never reach the classifier.
SCORE_THRESHOLD = 30
# Inclusive range in which the score alone cannot determine whether a pair is a match.
UNCERTAIN_SCORE_RANGE = (30, 50)

# Birth dates use dates for equality and strings for edit distance, so each side has both types.
PATIENT_DOB_TEXT = "ehr_dob_text"
DEATH_DOB_DAY = "dob_day"


@dataclass(frozen=True)
class Field:
    """A comparison field and its scoring weights.

    Attributes:
        name: Prefix of the field's ``_dist`` and ``_score`` columns.
        texts: The patient and death record columns used for edit distance.
        points: Points indexed by edit distance, starting with an exact match.
        otherwise: Points for any larger edit distance.
        death_missing: Points if only the death record's value is null.
        patient_missing: Points if the patient's value is null.
        values: The columns used for exact matching, if different from ``texts``.
    """

    name: str
    texts: tuple[str, str]
    points: tuple[int, ...]
    otherwise: int
    death_missing: int = 0
    patient_missing: int = 0
    values: tuple[str, str] | None = None

    @property
    def compared(self) -> tuple[str, str]:
        """The patient and death record columns used for exact matching."""
        return self.values or self.texts

    @property
    def score_column(self) -> str:
        """Name of the column that holds the field's score."""
        return f"{self.name}_score"

    @property
    def full_points(self) -> int:
        """Points for an exact match."""
        return self.points[0]

    @property
    def best_without_agreeing(self) -> int:
        """The field's maximum score when its values differ or are null."""
        return max(
            self.patient_missing, self.otherwise, self.death_missing, *self.points[1:]
        )

    @cached_property
    def agrees(self) -> Column:
        """Whether the two values are equal; null if either is null."""
        patient_col, death_col = self.compared
        return F.col(patient_col) == F.col(death_col)

    @cached_property
    def distance(self) -> Column:
        """The exact Levenshtein distance; null if either string is null."""
        patient_col, death_col = map(F.col, self.texts)
        return F.when(patient_col == death_col, 0).otherwise(
            F.levenshtein(patient_col, death_col)
        )

    @cached_property
    def score(self) -> Column:
        """The field's score, with Levenshtein bounded to the distances that ``points`` covers."""
        return self.score_at(F.levenshtein(*self.texts, len(self.points) - 1))

    def score_at(self, distance: Column) -> Column:
        """Return the field's non-null score for an edit distance, where -1 means out of range."""
        patient_col, death_col = self.texts
        mismatch_points = F.lit(self.otherwise)
        if len(self.points) > 1:
            mismatch_points = F.coalesce(
                F.get(F.lit(list(self.points)), distance), mismatch_points
            )
        return (
            F.when(F.isnull(patient_col), self.patient_missing)
            .when(F.isnull(death_col), self.death_missing)
            .when(self.agrees, self.full_points)
            .otherwise(mismatch_points)
        )

    @cached_property
    def ceiling(self) -> Column:
        """An upper bound on the score that does not require an edit distance."""
        if len(self.points) == 1:
            return self.score
        return F.when(self.agrees, self.full_points).otherwise(
            self.best_without_agreeing
        )


# Manually assigned default weights for the seven comparison fields.
_NAME_POINTS = (10, 7, 7, 7, 3, 3, 3)
LAST_NAME = Field(
    "lname", ("ehr_lname", "lname"), _NAME_POINTS, otherwise=-5, death_missing=-5
)
FIRST_NAME = Field(
    "fname", ("ehr_fname", "fname"), _NAME_POINTS, otherwise=-5, death_missing=-5
)
MIDDLE_INITIAL = Field("mname", ("ehr_mname", "mname"), (5,), otherwise=-5)
BIRTH_DATE = Field(
    "dob",
    (PATIENT_DOB_TEXT, "dob"),
    (15, 9, 9, 3, 3),
    otherwise=-5,
    values=("ehr_dob", DEATH_DOB_DAY),
)
SSN = Field("ssn", ("ehr_ssn", "ssn"), (25, 10, 5), otherwise=-5)
ZIP_CODE = Field("zip", ("ehr_zip", "zipcode"), (5,), otherwise=0)
HOUSE_NUMBER = Field("house", ("ehr_house_number", "house_number"), (10,), otherwise=0)

FIELDS = (
    LAST_NAME,
    FIRST_NAME,
    MIDDLE_INITIAL,
    BIRTH_DATE,
    SSN,
    ZIP_CODE,
    HOUSE_NUMBER,
)
LOWEST_WMS = sum(field.otherwise for field in FIELDS)
HIGHEST_WMS = sum(field.full_points for field in FIELDS)

# The seven fields with their active weights.
Scorecard = tuple[Field, ...]
# Site-specific weights, keyed by (field name, default points of the agreement level).
Points = Mapping[tuple[str, int], int]


def build_scorecard(points: Points | None = None) -> Scorecard:
    """Build a scorecard from site-specific weights (omitted levels score 0), or return the default."""

    def reweight_field(field: Field) -> Field:
        def get_site_points(default_points: int) -> int:
            return points.get((field.name, default_points), 0)

        levels = ("otherwise", "death_missing", "patient_missing")
        overrides = {level: get_site_points(getattr(field, level)) for level in levels}
        return replace(
            field, points=tuple(map(get_site_points, field.points)), **overrides
        )

    return FIELDS if points is None else tuple(map(reweight_field, FIELDS))


def lowest_score(fields: Scorecard) -> int:
    """Return a lower bound on the score of any pair."""
    return sum(
        min(f.otherwise, f.death_missing, f.patient_missing, *f.points) for f in fields
    )


def distance_columns() -> dict[str, Column]:
    """Return the six edit distance expressions by column name. The middle initial has none."""
    return {
        f"{field.name}_dist": field.distance
        for field in FIELDS
        if field != MIDDLE_INITIAL
    }


@cache
def scores(fields: Scorecard = FIELDS) -> dict[str, Column]:
    """Return the seven field score expressions by column name. Requires the distance columns."""
    return {
        field.score_column: field.score_at(F.col(f"{field.name}_dist"))
        for field in fields
    }


@cache
def wms(fields: Scorecard = FIELDS) -> Column:
    """Return the weighted match score: the sum of the seven field scores."""
    return reduce(add, (field.score for field in fields))


@cache
def reaches(cut: int, fields: Scorecard = FIELDS) -> Column:
    """Check whether a pair's score is at least ``cut``.

    Scoring the SSN is enough to rule out most non-matches, so that upper bound is checked
    before computing edit distances for names and dates.
    """
    return (_score_upper_bound(fields, {SSN.name}) >= cut) & (wms(fields) >= cut)


def may_exceed(score: Column) -> Column:
    """Return a predicate that is true for all pairs that can exceed ``score`` and false for most others.

    The upper bound is tightened field by field, short-circuiting once it no longer exceeds ``score``.
    """
    order = [field.name for field in (SSN, BIRTH_DATE, LAST_NAME)]
    return reduce(
        and_,
        (
            _score_upper_bound(FIELDS, set(order[:n])) > score
            for n in range(len(order) + 1)
        ),
    )


def _score_upper_bound(fields: Scorecard, scored_fields: set[str]) -> Column:
    return reduce(
        add, (f.score if f.name in scored_fields else f.ceiling for f in fields)
    )
