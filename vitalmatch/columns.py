"""Column names and ordering shared by the linkage steps."""

UNDERLYING_CAUSE = "underlying_cause_of_death"
CAUSE_MENTION_COLUMNS = tuple(f"cod{position}" for position in range(1, 21))

# Death files have no record id, so this composite key identifies a decedent (null-safe equality).
DECEDENT_KEY = ("ssn", "lname", "fname", "dob")

# Columns that each of the two records contributes to a pair.
PATIENT_SIDE_COLUMNS = (
    "mrn",
    "id",
    "ehr_lname",
    "ehr_fname",
    "ehr_mname",
    "ehr_sex",
    "ehr_dob",
    "ehr_ssn",
    "ehr_zip",
    "ehr_house_number",
    "ehr_street",
)
DEATH_SIDE_COLUMNS = (
    "state_final",
    "death_date",
    "sex",
    "dob",
    "fname",
    "mname",
    "lname",
    "ssn",
    "house_number",
    "street",
    "zipcode",
    UNDERLYING_CAUSE,
    *CAUSE_MENTION_COLUMNS,
)

# Common schema of cleaned death records.
DEATH_COLUMNS = ("filename", *DEATH_SIDE_COLUMNS)

DISTANCE_COLUMNS = (
    "lname_dist",
    "fname_dist",
    "dob_dist",
    "ssn_dist",
    "zip_dist",
    "house_dist",
)
SCORE_COLUMNS = (
    "lname_score",
    "fname_score",
    "mname_score",
    "dob_score",
    "ssn_score",
    "zip_score",
    "house_score",
)

# Classifier features, in the order that every model expects.
FEATURE_COLUMNS = (*DISTANCE_COLUMNS, *SCORE_COLUMNS)
LABEL = "likely_match"
LABEL_FILE_COLUMNS = (LABEL, "wms", *FEATURE_COLUMNS)
LABELLED_ROW_KEY = ("batch", "row_id")

# For readability, each patient column is followed by its death record column and their distance.
COMPARISON_COLUMNS = (
    *(
        "mrn",
        "id",
        "state_final",
        "death_date",
        UNDERLYING_CAUSE,
        *CAUSE_MENTION_COLUMNS,
    ),
    *("ehr_lname", "lname", "lname_dist"),
    *("ehr_fname", "fname", "fname_dist"),
    *("ehr_mname", "mname"),
    *("ehr_sex", "sex"),
    *("ehr_dob", "dob", "dob_dist"),
    *("ehr_ssn", "ssn", "ssn_dist"),
    *("ehr_zip", "zipcode", "zip_dist"),
    *("ehr_house_number", "house_number", "house_dist"),
    *("ehr_street", "street"),
)
PAIR_COLUMNS = (*COMPARISON_COLUMNS, *SCORE_COLUMNS, "wms")
