"""Parse and validate the string columns of hand-labelled files to build the numeric training set."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import (
    FEATURE_COLUMNS,
    LABEL,
    LABEL_FILE_COLUMNS,
    LABELLED_ROW_KEY,
)
from vitalmatch.functions.text import matches_pattern, null_if_empty
from vitalmatch.model.metrics import label_counts
from vitalmatch.operators.joins import union_all
from vitalmatch.operators.ranking import number_rows
from vitalmatch.operators.summaries import fill_missing_keys
from vitalmatch.sources.scratch import materialize

# An integer, which a spreadsheet may have saved with a trailing ".0".
_INTEGER_PATTERN = r"-?[0-9]{1,9}(\.0)?"


class NotEnoughLabels(ValueError):
    """Raised when the labelled data is too small or too imbalanced for the requested operation."""


def union_label_files(label_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the label files, adding the 1-based file number as ``batch``. Duplicates are kept."""
    return union_all(
        df.select(F.lit(batch).alias("batch"), "row_id", *LABEL_FILE_COLUMNS)
        for batch, df in enumerate(label_dfs, start=1)
    )


def _parse_number(column: str) -> Column:
    """Parse a validated string column as an integer. Blank values become null."""
    return F.substring_index(null_if_empty(F.trim(column)), ".", 1).try_cast("int")


def _are_parseable(*columns: str) -> Column:
    """Check that every column is blank or an integer, using a single regex match for all of them."""
    concatenated = F.array_join(F.array(*columns), ",", null_replacement="")
    return matches_pattern(
        concatenated, ",".join([f" *+({_INTEGER_PATTERN})? *+"] * len(columns))
    )


@cache
def _is_valid_row() -> Column:
    is_labelled = F.coalesce(_parse_number(LABEL).isin(0, 1), F.lit(False))
    return (
        _are_parseable(*LABEL_FILE_COLUMNS)
        & _parse_number("wms").isNotNull()
        & is_labelled
    )


def training_rows(cells: DataFrame) -> DataFrame:
    """Parse rows with a label, a score and no malformed values to integers. Blanks become null."""
    return _parse_valid_rows(cells, LABELLED_ROW_KEY)


def reviewed_rows(export: DataFrame, batch: int) -> DataFrame:
    """Convert the valid pairs of a labelled export into a new ``batch`` of training rows.

    An export has no ``row_id``. The pairs are deduplicated and numbered by MRN and content, so the
    result is unaffected by input order or duplicate rows.
    """
    pairs = materialize(_parse_valid_rows(export.distinct(), ["mrn"]))
    numbered = number_rows(
        pairs.withColumn("batch", F.lit(batch)), ["batch"], pairs.columns
    )
    return numbered.select(
        "batch", (F.col("position") + 1).alias("row_id"), *LABEL_FILE_COLUMNS
    )


def _parse_valid_rows(cells: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    parsed_columns = (
        _parse_number(column).alias(column) for column in LABEL_FILE_COLUMNS
    )
    return cells.filter(_is_valid_row()).select(*key_columns, *parsed_columns)


def rejected_rows(cells: DataFrame) -> DataFrame:
    """Return the invalid rows that :func:`training_rows` filters out, unparsed."""
    return cells.filter(~_is_valid_row())


def profile_cells(cells: DataFrame) -> DataFrame:
    """Return each column's counts of numeric, missing and malformed values, and its min and max."""
    unpivoted = cells.unpivot([], list(LABEL_FILE_COLUMNS), "column_name", "cell")
    is_parseable = _are_parseable("cell")
    parsed = F.when(is_parseable, _parse_number("cell"))
    stats = unpivoted.groupBy("column_name").agg(
        F.count(parsed).alias("n_numbers"),
        F.count_if(is_parseable & parsed.isNull()).alias("n_missing"),
        F.count_if(~is_parseable).alias("n_bad"),
        F.min(parsed).alias("min_value"),
        F.max(parsed).alias("max_value"),
    )
    return fill_missing_keys(stats, {"column_name": LABEL_FILE_COLUMNS}).fillna(
        0, ["n_numbers", "n_missing", "n_bad"]
    )


def conflicting_labels(training: DataFrame) -> DataFrame:
    """Return the feature patterns that occur with both labels, with the row count per label."""
    counts = training.groupBy(*FEATURE_COLUMNS).agg(*label_counts())
    return counts.filter("n_match > 0 AND n_nonmatch > 0")


def require_labels(training: DataFrame, min_rows: int = 1) -> None:
    """Raise :class:`NotEnoughLabels` unless each label has at least ``min_rows`` rows."""
    counts = dict(training.groupBy(LABEL).count().collect())
    n_matches = counts.get(1, 0)
    n_nonmatches = counts.get(0, 0)
    if min(n_matches, n_nonmatches) < min_rows:
        raise NotEnoughLabels(
            f"both labels need at least {min_rows} row(s), but the training set has "
            f"{n_matches} labelled 1 and {n_nonmatches} labelled 0"
        )
