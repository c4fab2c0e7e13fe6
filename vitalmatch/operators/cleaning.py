"""Standardize patient records and the three death file layouts for comparison.

The ``standardize`` functions work row by row, so they also apply to streaming DataFrames. The
``clean`` functions additionally deduplicate.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE, DEATH_COLUMNS, CAUSE_MENTION_COLUMNS
from vitalmatch.functions.dates import join_date_parts, read_date, unpack_date
from vitalmatch.functions.identifiers import (
    DEATH_SEX_CODES,
    DEATH_SSN_PLACEHOLDERS,
    PATIENT_SEX_CODES,
    PATIENT_SSN_PLACEHOLDERS,
    decode_sex,
    null_if_placeholder,
    remove_dashes,
)
from vitalmatch.functions.text import (
    first_token,
    house_number,
    initial,
    second_token,
    split_tokens,
    zip5,
)
from vitalmatch.operators.joins import union_all
from vitalmatch.sources.layouts import SCHEMAS, MENTIONS_2010

# Filename prefix of the state's final files. All other files in the latest layout are provisional.
FINAL_FILE_PREFIX = "FINAL"
CURRENT_LAYOUT = "death_2020"


@cache
def patient_columns() -> tuple[Column | str, ...]:
    """Return the expressions that standardize a raw patient. Cleaned columns start with ``ehr_``."""
    return (
        "mrn",
        "id",
        "last_name",
        "first_name",
        F.upper(first_token("last_name")).alias("ehr_lname"),
        F.upper(first_token("first_name")).alias("ehr_fname"),
        initial("middle_name").alias("ehr_mname"),
        F.coalesce(decode_sex(F.col("sex"), PATIENT_SEX_CODES), F.lit("")).alias(
            "ehr_sex"
        ),
        "birth_date",
        read_date("birth_date").alias("ehr_dob"),
        "add_line_1",
        house_number("add_line_1").alias("ehr_house_number"),
        F.upper(second_token("add_line_1")).alias("ehr_street"),
        zip5("zip").alias("ehr_zip"),
        "ssn",
        null_if_placeholder(remove_dashes("ssn"), PATIENT_SSN_PLACEHOLDERS).alias(
            "ehr_ssn"
        ),
        F.col("death_date").alias("ehr_death_date"),
        "max_contact_dt",
        "enc_type",
    )


def _layout_2010() -> dict[str, Column]:
    return {
        "state_final": F.lit("Y"),
        "death_date": unpack_date("death_date"),
        "sex": decode_sex(F.col("sex"), DEATH_SEX_CODES),
        "dob": unpack_date("date_of_birth"),
        "fname": first_token("decedents_firstname"),
        "mname": initial("decedents_middlename"),
        "lname": first_token("decedents_lastname"),
        "ssn": null_if_placeholder(
            F.col("social_security_number"), DEATH_SSN_PLACEHOLDERS
        ),
        "house_number": house_number("residence_address"),
        "street": second_token("residence_address"),
        "zipcode": F.col("residence_zip_code"),
        UNDERLYING_CAUSE: F.col("manual_underlying_causeofdeathcode"),
        **{
            name: F.col(raw_name)
            for name, raw_name in zip(CAUSE_MENTION_COLUMNS, MENTIONS_2010)
        },
    }


def _person_columns_since_2014() -> dict[str, Column]:
    return {
        "death_date": join_date_parts("dod_yr", "dod_mo", "dod_dy"),
        "dob": join_date_parts("dob_yr", "dob_mo", "dob_dy"),
        "fname": first_token("gname"),
        "mname": initial("mname"),
        "lname": first_token("lname"),
        "ssn": null_if_placeholder(F.col("ssn"), DEATH_SSN_PLACEHOLDERS),
    }


def _layout_2014() -> dict[str, Column]:
    return {
        **_person_columns_since_2014(),
        "state_final": F.lit("Y"),
        "house_number": F.col("addrnum"),
        "street": first_token("addrname"),
        UNDERLYING_CAUSE: F.col("acmecod"),
    }


def _layout_2020() -> dict[str, Column]:
    is_final = F.col("filename").startswith(FINAL_FILE_PREFIX)
    return {
        **_person_columns_since_2014(),
        "state_final": F.when(is_final, "Y").otherwise("N"),
        "house_number": F.col("stnum_d"),
        "street": first_token("stname_r"),
        "zipcode": zip5("zip9_d"),
        UNDERLYING_CAUSE: F.col("acme_uc"),
        **dict(
            zip(CAUSE_MENTION_COLUMNS, split_tokens("rac", len(CAUSE_MENTION_COLUMNS)))
        ),
    }


# Derived columns per layout. Any other column of the common schema is passed through unchanged.
_DEATH_LAYOUTS = {
    "death_2010": _layout_2010,
    "death_2014": _layout_2014,
    "death_2020": _layout_2020,
}


@cache
def death_columns(layout: str) -> tuple[Column, ...]:
    """Return the expressions that map the given raw layout to the common death schema."""
    derived = _DEATH_LAYOUTS[layout]()
    return tuple(
        derived[name].alias(name) if name in derived else F.col(name)
        for name in DEATH_COLUMNS
    )


def discard_ssns(
    raw_df: DataFrame, invalid_ssns: Sequence[str] = (), min_length: int = 0
) -> DataFrame:
    """Null out raw patient SSNs in ``invalid_ssns`` or shorter than ``min_length``, ignoring dashes.

    A site-specific default or blank that the placeholders miss otherwise counts as a real, shared SSN.
    """
    ssn = remove_dashes("ssn")
    is_invalid = ssn.isin([value.replace("-", "") for value in invalid_ssns])
    return raw_df.withColumn(
        "ssn", F.when(~is_invalid & (F.length(ssn) >= min_length), F.col("ssn"))
    )


def standardize_patients(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardize each raw patient row and append the raw columns listed in ``keep``."""
    return raw_df.select(*patient_columns(), *keep)


def standardize_deaths(raw_df: DataFrame, layout: str = CURRENT_LAYOUT) -> DataFrame:
    """Map each raw death row to the common schema."""
    return raw_df.select(*death_columns(layout))


def standardize_all_deaths(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Map each layout to the common schema and union the results."""
    return union_all(
        standardize_deaths(raw_df, layout) for layout, raw_df in raw_by_layout.items()
    )


def clean_patients(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and standardize patient rows. A patient still has one row per encounter type.

    Deduplication runs before the cleaned columns are added, so those are not shuffled. A patient's
    rows are adjacent in the output, which improves compression in files and later shuffles.
    """
    # All other raw columns are preserved, so these rows are duplicates exactly when cleaned ones are.
    normalized = raw_df.select(SCHEMAS["patient"].names).withColumns(
        {
            "middle_name": initial("middle_name"),
            "sex": F.when(
                decode_sex(F.col("sex"), PATIENT_SEX_CODES).isNotNull(), F.col("sex")
            ),
            "zip": zip5("zip"),
        }
    )
    record_key = normalized.drop("enc_type", "max_contact_dt").columns
    deduplicated = normalized.repartition(*record_key).distinct()
    return standardize_patients(
        deduplicated.sortWithinPartitions(F.xxhash64(*record_key))
    )


def clean_deaths(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Standardize and deduplicate death rows. A death delivered in two files remains two rows."""
    return standardize_all_deaths(raw_by_layout).distinct()
