"""Schema definitions for all input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vitalmatch.columns import (
    DEATH_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    LABEL_FILE_COLUMNS,
    CAUSE_MENTION_COLUMNS,
    PAIR_COLUMNS,
)

# The 2010 death schema numbers its cause-of-death mention columns with ordinal words.
_ORDINALS = (
    "first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth "
    "thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth twentieth"
).split()
MENTIONS_2010 = tuple(f"{ordinal}_mention_cause_of_death" for ordinal in _ORDINALS)


def _string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


PATIENT_SCHEMA = StructType(
    [
        *_string_fields(["mrn", "id", "last_name", "first_name", "middle_name"]),
        StructField("sex", IntegerType()),
        *_string_fields(["birth_date", "add_line_1", "zip", "ssn"]),
        *_string_fields(["death_date", "max_contact_dt", "enc_type"]),
    ]
)
PATIENT_EXTRACT_SCHEMA = StructType(
    [*PATIENT_SCHEMA, StructField("extract_date", DateType())]
)

DEATH_2010_SCHEMA = StructType(
    _string_fields(
        [
            "filename",
            "death_date",
            "sex",
            "date_of_birth",
            "decedents_firstname",
            "decedents_middlename",
            "decedents_lastname",
            "social_security_number",
            "residence_address",
            "residence_zip_code",
            "manual_underlying_causeofdeathcode",
            *MENTIONS_2010,
        ]
    )
)
_COLUMNS_SINCE_2014 = (
    *("filename", "dod_yr", "dod_mo", "dod_dy"),
    *("sex", "dob_yr", "dob_mo", "dob_dy"),
    *("gname", "mname", "lname", "ssn"),
)
DEATH_2014_SCHEMA = StructType(
    _string_fields(
        [
            *_COLUMNS_SINCE_2014,
            "addrnum",
            "addrname",
            "zipcode",
            "acmecod",
            *CAUSE_MENTION_COLUMNS,
        ]
    )
)
DEATH_2020_SCHEMA = StructType(
    _string_fields(
        [*_COLUMNS_SINCE_2014, "stnum_d", "stname_r", "zip9_d", "acme_uc", "rac"]
    )
)
CLEAN_DEATH_SCHEMA = StructType(_string_fields(DEATH_COLUMNS))

LABEL_FILE_SCHEMA = StructType(
    [StructField("row_id", LongType()), *_string_fields(LABEL_FILE_COLUMNS)]
)

_PAIR_TYPES = dict.fromkeys((*FEATURE_COLUMNS, "wms"), IntegerType()) | {
    "ehr_dob": DateType()
}
PAIR_SCHEMA = StructType(
    [StructField(name, _PAIR_TYPES.get(name, StringType())) for name in PAIR_COLUMNS]
)
# Exported pairs returned from review with a label. All columns are strings, as in a label file.
REVIEWED_EXPORT_SCHEMA = StructType(_string_fields([*PAIR_COLUMNS, LABEL]))

DEATH_TABLES = ("death_2010", "death_2014", "death_2020")
LABEL_TABLES = ("train_data_1", "train_data_2")
SCHEMAS = {
    "patient": PATIENT_SCHEMA,
    "patient_update": PATIENT_EXTRACT_SCHEMA,
    "death_2010": DEATH_2010_SCHEMA,
    "death_2014": DEATH_2014_SCHEMA,
    "death_2020": DEATH_2020_SCHEMA,
    "death_update": DEATH_2020_SCHEMA,
    "train_data_1": LABEL_FILE_SCHEMA,
    "train_data_2": LABEL_FILE_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def require_columns(columns: Iterable[str], schema: StructType, source: str) -> None:
    """Raise :class:`SchemaError` if any column of the schema is missing (case-insensitive)."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")
