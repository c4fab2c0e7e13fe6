"""Test the output, rerun and resume behaviour of jobs that persist data.

All personal details and identifiers are synthetic test data.
"""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle

from tests import made_up
from tests.compare import to_multiset, run_query, run_named_query
from vitalmatch import cli
from vitalmatch.columns import FEATURE_COLUMNS, LABEL, LABEL_FILE_COLUMNS, PAIR_COLUMNS
from vitalmatch.operators.resolution import resolve_matches
from vitalmatch.plans import data_quality, linkage, pairs, training
from vitalmatch.plans.sql import load_sql
from vitalmatch.sources.layouts import SchemaError
from vitalmatch.sources.tables import Table


def test_scheduled_job_resolves_pairs_accepted_by_saved_model(spark, tiny, tmp_path):
    model_path = str(tmp_path / "model.npz")
    table_path = str(tmp_path / "matches")
    initial_matches = to_multiset(
        linkage.link_patients_to_deaths(spark, tiny, model_path, table_path)
    )
    model_mtime = Path(model_path).stat().st_mtime_ns

    predictions_df = linkage.classify_candidates(spark, tiny, model_path).cache()
    assert to_multiset(predictions_df.select(*PAIR_COLUMNS)) == to_multiset(
        run_named_query(tiny, "candidate_pairs")
    )
    assert all(
        row.prediction == (0.5 < row.probability <= 1)
        for row in predictions_df.collect()
    )
    assert {row.prediction for row in predictions_df.collect()} == {0, 1}
    assert initial_matches == to_multiset(
        resolve_matches(predictions_df.filter("prediction = 1").select(*PAIR_COLUMNS))
    )
    predictions_df.unpersist()

    rerun_df = linkage.link_patients_to_deaths(
        spark, tiny, model_path, table_path, keep_superseded=0
    )
    assert to_multiset(rerun_df) == initial_matches
    assert len(list(Path(table_path).glob("v*"))) == 1
    assert Path(model_path).stat().st_mtime_ns == model_mtime
    assert to_multiset(spark.table("state_death_matches")) == initial_matches
    for view in (
        "clean_patient",
        "clean_death_2010",
        "death_registry",
        "candidate_pairs",
    ):
        assert to_multiset(spark.table(view)) == to_multiset(
            run_named_query(tiny, view)
        )


def test_rejected_pair_does_not_displace_accepted_pair(spark, tmp_path):
    zip_dist_index = FEATURE_COLUMNS.index("zip_dist")

    class MissingZipClassifier:
        def predict(self, features):
            return np.isnan(features[:, zip_dist_index])

    model_path = tmp_path / "model.pkl"
    model_path.write_bytes(cloudpickle.dumps(MissingZipClassifier()))
    sources = made_up.write_tables(
        tmp_path / "in",
        patient=[made_up.make_patient()],
        death_2020=[made_up.make_death(), made_up.make_death(zip9_d=None)],
    )
    (match,) = linkage.matches_with_supplied_model(
        spark, sources, str(model_path)
    ).collect()
    assert (match.zipcode, match.wms) == (None, 75)


def test_labelled_exports_are_ingested_as_training_rows(spark, awkward, tmp_path):
    export_path = tmp_path / "export.csv"
    reviewed_dir = tmp_path / "reviewed"
    pairs.labelling_sample_export(spark, awkward, str(export_path))
    with export_path.open(encoding="utf-8", newline="") as file:
        rows = [
            row | {LABEL: "01?"[n % 3]} for n, row in enumerate(csv.DictReader(file))
        ]

    def write_labels_and_retrain(filename, rows, columns):
        reviewed_dir.mkdir(exist_ok=True)
        with (reviewed_dir / filename).open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [columns, *([row[c] for c in columns] for row in rows)]
            )
        paths = dict(reviewed=str(reviewed_dir), folder=str(tmp_path))
        return training.retrain_from_reviewed_export(spark, awkward, **paths)

    training_rows = write_labels_and_retrain("first.csv", rows, list(rows[0])).collect()
    valid_rows = (row for row in rows if row[LABEL] != "?")
    parsed_rows = [
        [row["mrn"], *(row[c] and int(row[c]) for c in LABEL_FILE_COLUMNS)]
        for row in valid_rows
    ]
    parsed_rows.sort(key=lambda row: [(value != "", value) for value in row])
    new_rows = [
        (3, n, *(None if v == "" else v for v in row[1:]))
        for n, row in enumerate(parsed_rows, 1)
    ]
    assert to_multiset(row[:-2] for row in training_rows) == to_multiset(
        run_named_query(awkward, "training_set") + new_rows
    )
    assert (
        Table(spark, f"{tmp_path}/quarantine").read().count()
        == len(rows) - len(new_rows)
        > 0
    )
    assert to_multiset(
        write_labels_and_retrain("again.csv", rows[::-2], sorted(rows[0]))
    ) == to_multiset(training_rows)
    with pytest.raises(SchemaError, match=LABEL):
        write_labels_and_retrain("unlabelled.csv", rows, PAIR_COLUMNS)


def test_reporting_delay_uses_earliest_provisional_file(spark, tmp_path):
    files_by_name = {
        "A": ["PROV_202002.txt", "prov_202005.txt"],
        "B": ["PROV_202004.txt", "FINAL_202001.txt", "PROV_202013.txt"],
        "C": ["Prov_202002.txt", "PROV_2020.txt", None],
    }
    rows = [
        made_up.make_death(lname=name, filename=file)
        for name in files_by_name
        for file in files_by_name[name]
    ]
    earlier_death = made_up.make_death(
        lname="D", dod_mo="01", filename="PROV_202003.txt"
    )
    sources = made_up.write_tables(
        tmp_path, death_2020=rows, death_update=[*rows, earlier_death]
    )
    delays_df = data_quality.death_reporting_delay(spark, sources).drop("death_month")
    assert sorted(delays_df.collect()) == [(0, 1, 1, 0.5), (2, 1, 2, 1.0)]


def test_labelling_sample_is_drawn_from_score_band(spark, awkward, tmp_path):
    export_path = str(tmp_path / "sample.csv")
    band_rows = (
        run_query(awkward, load_sql("candidate_pairs"))
        .filter("wms BETWEEN 35 AND 45")
        .fetchall()
    )
    assert to_multiset(
        pairs.labelling_sample_export(spark, awkward, export_path, 35, 45, 10_000)
    ) == to_multiset(band_rows)
    sample = to_multiset(
        pairs.labelling_sample_export(spark, awkward, export_path, 35, 45, 20)
    )
    assert len(sample) == 20
    assert sample <= to_multiset(band_rows)


class SimulatedInterruption(Exception):
    pass


def test_interrupted_run_resumes_and_recomputes_stale_stages(spark, tmp_path):
    tables = dict(
        patient=[made_up.make_patient()], death_2020=[made_up.make_death(zip9_d=None)]
    )
    sources = made_up.write_tables(tmp_path / "in", **tables)
    stages_dir = str(tmp_path / "stages")

    def run_pipeline(stop_at=None, min_score=30):
        """Run the pipeline and return the computed stages and the scores in the match table."""
        computed_stages = set()

        def audit(stage, _df):
            computed_stages.add(stage)
            if stage == stop_at:
                raise SimulatedInterruption

        try:
            linkage.link_in_stages(spark, sources, stages_dir, min_score, audit)
        except SimulatedInterruption:
            pass
        match_table = Table(spark, f"{stages_dir}/matches")
        return computed_stages, match_table.exists() and [
            row.wms for row in match_table.read().collect()
        ]

    assert run_pipeline("candidate_pairs") == (
        {"clean_patient", "death_registry", "candidate_pairs"},
        False,
    )
    assert run_pipeline() == ({"candidate_pairs", "matches"}, [75])
    assert run_pipeline() == (set(), [75])

    made_up.write_parquet_file(
        Path(sources, "death_2020.parquet"), "death_2020", [made_up.make_death()]
    )
    assert run_pipeline("matches") == (
        {"death_registry", "candidate_pairs", "matches"},
        [75],
    )
    assert run_pipeline() == ({"matches"}, [80])
    assert run_pipeline(min_score=81) == ({"candidate_pairs", "matches"}, [])


def test_cli_runs_job_with_options(spark, awkward, tmp_path, capsys):
    output_path = str(tmp_path / "causes")
    cli.main(
        ["leading_causes", "--sources", awkward, "--top", "1", "--output", output_path]
    )
    expected = [
        row for row in run_named_query(awkward, "leading_causes") if row[1] == 1
    ]
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(expected)
    assert capsys.readouterr().out == f"leading_causes: {len(expected)} rows\n"

    cli.main(
        [
            "clean_patient",
            "--sources",
            f"patient={awkward}/patient.parquet",
            "--show",
            "1",
        ]
    )
    assert "ehr_lname" in capsys.readouterr().out
