"""Table-driven tests for column expressions. All names and identifiers are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import edit_distance
from vitalmatch.functions import dates, identifiers, scoring, text
from vitalmatch.sources.literals import create_literal_df


def apply_column_function(spark, function, inputs):
    df = create_literal_df(spark, [(value,) for value in inputs], "value string")
    return dict(df.select("value", function(F.col("value"))).collect())


FUNCTION_CASES = {
    dates.read_date: {
        "2014-05-03": date(2014, 5, 3),
        "2014-5-3": date(2014, 5, 3),
        "\t2014-05-03 \n": date(2014, 5, 3),
        "2014-05-03 23:59:59": date(2014, 5, 3),
        "2014-05-03Tnoon": date(2014, 5, 3),
        "2014-5": date(2014, 5, 1),
        "2014": date(2014, 1, 1),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "1950-99-99", "0000-01-01", "05/03/2014", "20140503"]
        ),
        **dict.fromkeys(
            ["+2014-05-03", "12014-05-03", "14-05-03", "2014-05-03x", "2014-5 x"]
        ),
        **dict.fromkeys(["2014--03", "2014-05-", "2014-005-03", "UNKNOWN", "", None]),
    },
    dates.unpack_date: {
        "05032014": "2014-05-03",
        "02292020": "2020-02-29",
        **dict.fromkeys(
            ["02292021", "13452010", "99999999", "5032014", " 05032014", "05032014\n"]
        ),
        **dict.fromkeys(["", None]),
    },
    text.first_token: {
        "A B": "A",
        "A": "A",
        " A": "",
        "A\tB": "A\tB",
        "": "",
        None: None,
    },
    text.second_token: {
        "1 OAK ST": "OAK",
        "1  OAK": "",
        "1 ": "",
        "1": None,
        None: None,
    },
    text.initial: {"élan": "é", "": "", None: None},
    text.zip5: {"00501-1234": "00501", "501": "501", None: None},
    text.house_number: {
        "012 OAK": "012",
        " OAK": "",
        "": "",
        "12B OAK": None,
        "12\n": None,
    },
    text.cause_code: {" i219 ": "I219", "  ": None, None: None},
    identifiers.ssn_tail: {
        "900112345": "2345",
        "900-11-2345": "1-2345",
        "2345": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", FUNCTION_CASES)
def test_column_function_returns_expected_values(either_mode, function):
    assert (
        apply_column_function(either_mode, function, FUNCTION_CASES[function])
        == FUNCTION_CASES[function]
    )


def test_sex_codes_are_compared_as_strings(either_mode):
    expected = {"1": "M", "2": "F", "9": None, "M": None, "": None, None: None}

    def decode(code):
        return identifiers.decode_sex(code, identifiers.DEATH_SEX_CODES)

    assert apply_column_function(either_mode, decode, expected) == expected


def points(spark, field, cases):
    patient_col, death_col = field.texts
    df = create_literal_df(
        spark, list(cases), f"{patient_col} string, {death_col} string"
    )
    if field.values:
        df = df.withColumns(dict(zip(field.values, map(dates.read_date, field.texts))))
    scored_rows = df.select(
        patient_col, death_col, field.score, field.score_at(field.distance)
    ).collect()
    assert all(direct == from_distance for _, _, direct, from_distance in scored_rows)
    return {(a, b): score for a, b, score, _ in scored_rows}


NAME_POINTS = {
    ("ABCDEFGH", "ABCDEFGH"): 10,
    ("", ""): 10,
    ("JOSÉ", "JOSE"): 7,
    ("ABCDEFGH", "ABCDE"): 7,
    ("ABCDEFGH", "ABCD"): 3,
    ("ABCDEFGH", "AB"): 3,
    ("ABCDEFGH", "A"): -5,
    ("A", None): -5,
    (None, "A"): 0,
    (None, None): 0,
}
POINTS = {
    scoring.LAST_NAME: NAME_POINTS,
    scoring.FIRST_NAME: NAME_POINTS,
    scoring.MIDDLE_INITIAL: {
        ("B", "B"): 5,
        ("b", "B"): -5,
        ("", "B"): -5,
        ("B", None): 0,
    },
    scoring.BIRTH_DATE: {
        ("1940-05-03", "1940-05-03"): 15,
        ("1940-05-03", "1940-5-3"): 15,
        ("1940-05-03", "1940-05-03 00:00:00"): 15,
        ("1940-05-03", "1941-05-03"): 9,
        ("1940-05-03", "1940-05-99"): 9,
        ("1940-05-03", "1941-05-99"): 3,
        ("1940-05-03", "1940-99-99"): 3,
        ("1940-05-03", "1941-99-99"): -5,
        ("1940-05-03", None): 0,
        (None, "1940-05-03"): 0,
    },
    scoring.SSN: {
        ("900112345", "900112345"): 25,
        ("900112345", "900122345"): 10,
        ("900112345", "900222345"): 5,
        ("900112345", "987612345"): -5,
        ("900112345", None): 0,
        (None, "900112345"): 0,
    },
    scoring.ZIP_CODE: {
        ("00501", "00501"): 5,
        ("00501", "005011234"): 0,
        (None, None): 0,
    },
    scoring.HOUSE_NUMBER: {
        ("12", "12"): 10,
        ("", ""): 10,
        ("12", "21"): 0,
        ("12", None): 0,
    },
}


@pytest.mark.parametrize("field", POINTS, ids=lambda field: field.name)
def test_field_scores(either_mode, field):
    assert points(either_mode, field, POINTS[field]) == POINTS[field]


def test_edit_distances_and_scores_for_random_names(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("ABÉÑ漢 ", k=rng.randrange(12))) for _ in range(4000)]
    df = create_literal_df(
        spark, list(zip(names, names[1:])), "ehr_lname string, lname string"
    )
    field = scoring.LAST_NAME
    scored_df = df.select("*", field.distance, field.score, field.ceiling)
    for patient_name, death_name, distance, score, upper_bound in scored_df.collect():
        assert distance == edit_distance(patient_name, death_name)
        assert score == {0: 10, 1: 7, 2: 7, 3: 7, 4: 3, 5: 3, 6: 3}.get(distance, -5)
        assert score <= upper_bound


def test_score_range():
    assert (scoring.LOWEST_WMS, scoring.HIGHEST_WMS) == (-25, 80)
