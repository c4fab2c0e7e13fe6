"""Test patient deduplication. All people and identifiers are synthetic."""

from itertools import groupby

from tests import made_up
from tests.compare import to_multiset, run_named_query
from vitalmatch.plans.cleaning import clean_patient


def test_shuffles_before_cleaning_and_keeps_patient_rows_contiguous(
    spark, tmp_path, capsys
):
    variants = [
        dict(sex=3),
        dict(sex=None),
        dict(sex=3, middle_name="Bea", zip="00501"),
        dict(sex=3, enc_type="EMERGENCY"),
    ]
    rows = [
        made_up.make_patient(mrn=str(n), **variant)
        for variant in variants
        for n in range(30)
    ]
    folder = made_up.write_tables(tmp_path, patient=rows)
    cleaned_df = clean_patient(spark, folder)
    cleaned_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "ehr_" not in pre_shuffle_plan
    assert to_multiset(cleaned_df) == to_multiset(
        run_named_query(folder, "clean_patient")
    )
    assert [
        len(list(group))
        for _, group in groupby(row.mrn for row in cleaned_df.collect())
    ] == [2] * 30
