"""Factories for source table rows. All people, identifiers and data errors are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vitalmatch.columns import DISTANCE_COLUMNS, CAUSE_MENTION_COLUMNS, SCORE_COLUMNS
from vitalmatch.sources.layouts import SCHEMAS, MENTIONS_2010


def make_patient(**overrides) -> dict:
    """Build a patient row. The defaults score 80 against the default :func:`make_death` row."""
    return {
        "mrn": "0000000001",
        "id": "Z1",
        "last_name": "Quorvane",
        "first_name": "Tessaly",
        "middle_name": "Bo",
        "sex": 1,
        "birth_date": "1940-05-03",
        "add_line_1": "12 Fenwick Rd",
        "zip": "00501-1234",
        "ssn": "900-11-2345",
        "max_contact_dt": "2019-01-01",
        "enc_type": "LAB",
    } | overrides


def make_death(**overrides) -> dict:
    """Build a death row in the latest schema."""
    return {
        "filename": "FINAL_2020.txt",
        "dod_yr": "2020",
        "dod_mo": "02",
        "dod_dy": "29",
        "sex": "F",
        "dob_yr": "1940",
        "dob_mo": "05",
        "dob_dy": "03",
        "gname": "TESSALY",
        "mname": "BO",
        "lname": "QUORVANE",
        "ssn": "900112345",
        "stnum_d": "12",
        "stname_r": "FENWICK RD",
        "zip9_d": "005011234",
        "acme_uc": "I219",
        "rac": "I219 E119",
    } | overrides


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


_VALID_VALUES = {
    "last": [
        "QUORVANE",
        "QUORVANT",
        "QUARVIN",
        "MØRLÉN",
        "MORLEN",
        "OX",
        "DRAKENSTOFFELBY",
    ],
    "first": ["TESSALY", "TESSA", "TESALY", "JOSÉ", "JOSE", "UMBERTHWAITE"],
    "middle": ["BO", "B", "K"],
    "sex": ["F", "F", "M"],
    "year": ["1940", "1941", "1975"],
    "month": ["05", "5", "11"],
    "day": ["03", "3", "30"],
    "house": ["12", "21", "7044"],
    "zip": ["00501", "005011234", "00544"],
    "head": ["90011", "90012", "90101", "00119", "98765", "91234"],
    "tail": ["2345", "2345", "0001", "7777", "8642", "9753", "1357", "2468"],
    "cause": ["I219", "C34", "J449", "E11"],
}
_DIRTY_VALUES = {
    "last": [None, "", " QUORVANE", "Initial Entry", "quorvane", "OX JR"],
    "first": [None, "", "tessa", "TESSA MAE"],
    "middle": [None, "", "b"],
    "sex": [None, "", "U"],
    "year": [None, "9999", "40"],
    "month": [None, "99", "02"],
    "day": [None, "99", "", "03 00:00"],
    "house": [None, "", "12B", "PO"],
    "zip": [None, "", "501"],
    "head": [None, "", "9001", "00000", "99999", "900-11-", "123450000000"],
    "tail": ["", "0000", "9999", "234"],
    "cause": [None, None, "", "I2", " c34", "  "],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality source tables with many near matches, ties and transitive links."""
    rng = random.Random(seed)
    people = [
        {name: rng.choice(values) for name, values in _VALID_VALUES.items()}
        for _ in range(90)
    ]

    def make_noisy_record(person: dict) -> dict:
        record = dict(person)
        for name in person:
            if (draw := rng.random()) < 0.16:
                record[name] = rng.choice(
                    (_DIRTY_VALUES if draw < 0.1 else _VALID_VALUES)[name]
                )
        record["ssn"] = (
            None if record["head"] is None else record["head"] + record["tail"]
        )
        record["ssn"] = rng.choices([record["ssn"], None, ""], [16, 3, 1])[0]
        record["address"] = (
            None
            if record["house"] is None
            else f"{record['house']} Fenwick, \"Old\" Rd"
        )
        return record

    def sample_date() -> str | None:
        return rng.choice(
            [None, "UNKNOWN", "2020-02-29", "2020-3-1 10:00", "2012", " 2021-07 "]
        )

    def make_patient_row(index: int) -> dict:
        record = make_noisy_record(people[index % len(people)])
        return make_patient(
            mrn=f"{0 if rng.random() < 0.1 else index:010}",
            id=f"Z{index + rng.choice([0, 0, 0, 1])}",
            last_name=record["last"] and record["last"].title(),
            first_name=record["first"],
            middle_name=record["middle"],
            sex={"F": 1, "M": 2, "U": 3}.get(record["sex"]),
            birth_date=record["year"]
            and f"{record['year']}-{record['month']}-{record['day']}",
            add_line_1=record["address"],
            zip=record["zip"],
            ssn=record["ssn"],
            death_date=sample_date(),
            max_contact_dt=sample_date(),
            enc_type=rng.choice(["LAB", "EMERGENCY", None]),
        )

    def make_death_row() -> dict:
        """Build a death row with the columns of all three schemas."""
        record = make_noisy_record(rng.choice(people))
        year, month, day = rng.choice(
            [
                ("2020", "02", "29"),
                ("2020", "3", "1"),
                ("2012", "01", "01"),
                ("2021", "02", "29"),
            ]
        )
        codes = rng.choices(
            _VALID_VALUES["cause"] + ["", "x9 "], k=rng.choice([0, 1, 1, 2, 24])
        )
        return make_death(
            filename=rng.choice(
                ["FINAL_1.txt", "PROV_1.txt", "PROV_2.txt", "final_1.txt", None]
            ),
            **dict(
                dod_yr=year, dod_mo=month, dod_dy=day, death_date=month + day + year
            ),
            **dict(dob_yr=record["year"], dob_mo=record["month"], dob_dy=record["day"]),
            date_of_birth=record["year"]
            and f"{record['month']}{record['day']}{record['year']}",
            sex=record["sex"],
            residence_address=record["address"],
            addrname="FENWICK RD",
            rac=" ".join(codes),
            **dict.fromkeys(["gname", "decedents_firstname"], record["first"]),
            **dict.fromkeys(["mname", "decedents_middlename"], record["middle"]),
            **dict.fromkeys(["lname", "decedents_lastname"], record["last"]),
            **dict.fromkeys(["ssn", "social_security_number"], record["ssn"]),
            **dict.fromkeys(["stnum_d", "addrnum"], record["house"]),
            **dict.fromkeys(["zip9_d", "zipcode", "residence_zip_code"], record["zip"]),
            **dict.fromkeys(["acme_uc", "acmecod"], record["cause"]),
            manual_underlying_causeofdeathcode=record["cause"],
            **dict(zip(CAUSE_MENTION_COLUMNS, codes)),
            **dict(zip(MENTIONS_2010, codes)),
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_death_rows(count: int) -> list[dict]:
        rows = [make_death_row() for _ in range(count)]
        amended = [
            row
            | {
                "filename": "FINAL_2.txt",
                "acme_uc": rng.choice([row["acme_uc"], "I2", "C34"]),
            }
            for row in rows[: count // 4]
        ]
        return add_duplicates(rows + amended)

    def make_patient_update_row() -> dict:
        extract_date = datetime.date(2024, 7, rng.choice([7, 14, 21]))
        return make_patient_row(rng.randrange(80, 120)) | {"extract_date": extract_date}

    sex_codes = {"M": "1", "F": "2", "U": "9", "": "F"}
    recent_deaths = make_death_rows(40)
    labelled = make_labelled_rows(150, random.Random(seed), spoiled=0.02)
    finalized = [row | {"filename": "FINAL_3.txt"} for row in recent_deaths[5:15]]
    relabelled = [
        row | {"row_id": 900 + n, "likely_match": "1"} for n, row in enumerate(labelled)
    ]
    return {
        "patient": add_duplicates(
            [make_patient_row(rng.randrange(110)) for _ in range(200)]
        ),
        "patient_update": add_duplicates(
            [make_patient_update_row() for _ in range(70)]
        ),
        "death_2010": [
            row | {"sex": sex_codes.get(row["sex"])} for row in make_death_rows(25)
        ],
        "death_2014": make_death_rows(25),
        "death_2020": recent_deaths,
        "death_update": make_death_rows(20) + recent_deaths[:5] + finalized,
        "train_data_1": labelled,
        "train_data_2": make_labelled_rows(53, rng, spoiled=0.02) + relabelled[:8],
    }


def make_labelled_rows(
    count: int, rng: random.Random, spoiled: float = 0.0
) -> list[dict]:
    """Generate label file rows in which the birth date score strongly predicts the label."""
    dirty_values = [
        None,
        "",
        " ",
        " 1 ",
        "3.0",
        "3.5",
        "#VALUE!",
        "?",
        "-0",
        "1234567890",
        "+1",
        "2",
    ]
    rows = []
    for index in range(count):
        label = int(rng.random() < 0.6)
        values = {name: rng.randrange(6) for name in DISTANCE_COLUMNS}
        values |= {name: rng.choice([-5, 0, 3, 10]) for name in SCORE_COLUMNS}
        values["dob_score"] = 15 if label != (rng.random() < 0.1) else -5
        values |= {
            "likely_match": label,
            "wms": sum(values[name] for name in SCORE_COLUMNS) + 10,
        }
        raw_values = {
            name: rng.choice(dirty_values) if rng.random() < spoiled else str(value)
            for name, value in values.items()
        }
        rows.append({"row_id": 3 * index - 10, **raw_values})
    rng.shuffle(rows)
    return rows
