"""Column expressions for Social Security numbers, sex codes and placeholder names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values entered at registration when a patient's SSN is unknown.
PATIENT_SSN_PLACEHOLDERS = (
    "000000000",
    "000000001",
    "000009999",
    "099999999",
    "111111111",
    "123456789",
    "222222222",
    "333333333",
    "444444444",
    "444556666",
    "555555555",
    "666666666",
    "777777777",
    "888888888",
    "999990099",
    "999990999",
    "999991111",
    "999999990",
    "999999991",
    "999999998",
    "999999999",
)
# Values entered by the state when a decedent's SSN is unknown.
DEATH_SSN_PLACEHOLDERS = ("000000000",)

# The EHR and the oldest death file schema use opposite sex codes.
PATIENT_SEX_CODES = {"1": "F", "2": "M"}
DEATH_SEX_CODES = {"1": "M", "2": "F"}

# Last name prefix on charts opened before the patient was identified.
PLACEHOLDER_NAME = "INITIAL"


def remove_dashes(ssn: Column | str) -> Column:
    """Remove the dashes from an SSN."""
    return F.replace(ssn, F.lit("-"))


def null_if_placeholder(ssn: Column, placeholders: Sequence[str]) -> Column:
    """Replace placeholder SSNs with null."""
    return F.when(~ssn.isin(*placeholders), ssn)


def ssn_tail(ssn: Column | str) -> Column:
    """Return characters 6 to 14: the last four digits of a well-formed SSN, empty if too short."""
    return F.substring(ssn, 6, 9)


def decode_sex(code: Column, mapping: Mapping[str, str]) -> Column:
    """Map a sex code to its letter, or null. Codes are compared as strings to avoid cast errors."""
    code_str = code.cast("string")
    return F.coalesce(
        *(F.when(code_str == key, letter) for key, letter in mapping.items())
    )


def is_placeholder_name(last_name: Column) -> Column:
    """Check whether a cleaned last name denotes an unidentified patient."""
    return last_name.startswith(PLACEHOLDER_NAME)
