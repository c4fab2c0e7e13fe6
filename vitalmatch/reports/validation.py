"""Row-level validation of raw patients and deaths for values that prevent or degrade linkage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE
from vitalmatch.functions.dates import read_date
from vitalmatch.functions.identifiers import is_placeholder_name
from vitalmatch.functions.text import matches_pattern, null_if_empty
from vitalmatch.operators.cleaning import death_columns, patient_columns
from vitalmatch.operators.summaries import aggregate_summary_rows

# Regex patterns for well-formed values.
SSN_PATTERN = "[0-9]{9}"
ZIP_PATTERN = "[0-9]{5}"
CAUSE_PATTERN = "[A-Z][0-9]{2,3}"


def _is_blank(column: Column) -> Column:
    return null_if_empty(column).isNull()


def _death_checks() -> dict[str, Column]:
    row = F.col("cleaned")
    death_date = read_date(row["death_date"])
    birth_date = read_date(row["dob"])
    return {
        "death_date": death_date.isNull(),
        "dob": birth_date.isNull(),
        "date_order": birth_date > death_date,
        "ssn": ~matches_pattern(row["ssn"], SSN_PATTERN),
        "sex": ~matches_pattern(row["sex"], "[MF]"),
        "name": _is_blank(row["lname"]) | _is_blank(row["fname"]),
        "name_case": row["lname"].rlike("[a-z]") | row["fname"].rlike("[a-z]"),
        "zip": ~matches_pattern(row["zipcode"], ZIP_PATTERN),
        "cause": ~matches_pattern(row[UNDERLYING_CAUSE], CAUSE_PATTERN),
    }


def _patient_checks() -> dict[str, Column]:
    row = F.col("cleaned")
    return {
        "ssn_missing": row["ssn"].isNull(),
        "ssn_placeholder": row["ssn"].isNotNull() & row["ehr_ssn"].isNull(),
        "ssn_malformed": row["ehr_ssn"].isNotNull()
        & ~matches_pattern(row["ehr_ssn"], SSN_PATTERN),
        "dob": row["ehr_dob"].isNull(),
        "sex": _is_blank(row["ehr_sex"]),
        "name": _is_blank(row["ehr_lname"]) | _is_blank(row["ehr_fname"]),
        "name_placeholder": is_placeholder_name(row["ehr_lname"]),
        "house_number": _is_blank(row["ehr_house_number"]),
        "zip": ~matches_pattern(row["ehr_zip"], ZIP_PATTERN),
    }


def _find_invalid_rows(
    raw_df: DataFrame,
    cleaned_columns: Sequence[Column | str],
    checks: Mapping[str, Column],
) -> DataFrame:
    failed_checks = F.concat_ws(
        " ", *(F.when(check, name) for name, check in checks.items())
    )
    # The explode blocks predicate pushdown, which would repeat the cleaning once per check.
    checked = raw_df.withColumn("cleaned", F.struct(*cleaned_columns)).select(
        *raw_df.columns, F.explode(F.array(failed_checks)).alias("faults")
    )
    return checked.filter(F.col("faults") != "").withColumn(
        "faults", F.split("faults", " ")
    )


def find_invalid_deaths(raw_df: DataFrame, layout: str) -> DataFrame:
    """Return raw death rows that fail validation, with the failed check names in ``faults``."""
    return _find_invalid_rows(raw_df, death_columns(layout), _death_checks())


def find_invalid_patients(raw_df: DataFrame) -> DataFrame:
    """Return raw patient rows that fail validation, with the failed check names in ``faults``."""
    return _find_invalid_rows(raw_df, patient_columns(), _patient_checks())


def _count_check_failures(check_name: str) -> Column:
    return F.count_if(F.array_contains("faults", check_name))


def count_death_check_failures(invalid_df: DataFrame) -> DataFrame:
    """Count failing death rows (``n_faulty``) per check (``fault``), including zero counts."""
    summary_rows = (
        {"fault": F.lit(name), "n_faulty": _count_check_failures(name)}
        for name in _death_checks()
    )
    return aggregate_summary_rows(invalid_df, summary_rows)


def count_patient_check_failures(invalid_df: DataFrame) -> DataFrame:
    """Count failing rows (``n_faulty``) and patients per check (``fault``), including zero counts."""
    check_names = list(_patient_checks())
    per_patient = invalid_df.groupBy("mrn").agg(
        *(_count_check_failures(name).alias(name) for name in check_names)
    )
    summary_rows = (
        {
            "fault": F.lit(name),
            "n_faulty": F.zeroifnull(F.sum(name)),
            "n_patients": F.count_if(F.col(name) > 0),
        }
        for name in check_names
    )
    return aggregate_summary_rows(per_patient, summary_rows)
