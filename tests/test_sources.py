"""Test reading sources and writing tables, CSV files and intermediate results.

All personal details and identifiers are synthetic test data.
"""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import to_multiset, run_named_query
from vitalmatch.plans import cleaning, training
from vitalmatch.sources import layouts, tables
from vitalmatch.sources.csv_files import export_csv_file, read_csv, write_csv
from vitalmatch.sources.layouts import SchemaError
from vitalmatch.sources.literals import create_literal_df
from vitalmatch.sources.readers import read_source
from vitalmatch.sources.scratch import application_folder, materialize, scratch_scope
from vitalmatch.sources.tables import Table


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.drop("zip", "ssn"), "lacks the column.*zip, ssn"),
        (lambda df: df.withColumn("zip", F.lit(501)), "holds zip as int"),
    ],
    ids=["missing", "mistyped"],
)
def test_invalid_schema_is_rejected(spark, awkward, tmp_path, change, message):
    change(read_source(spark, awkward, "patient")).write.parquet(
        f"{tmp_path}/patient.parquet"
    )
    with pytest.raises(SchemaError, match=message):
        read_source(spark, tmp_path, "patient")


def test_read_source_normalizes_column_case_order_and_integer_width(
    spark, awkward, tmp_path
):
    expected_df = read_source(spark, awkward, "patient")
    widened_df = expected_df.withColumns(
        {"sex": F.col("sex").cast("long"), "extra": F.lit(1)}
    )
    uppercase_df = widened_df.select(
        [F.col(name).alias(name.upper()) for name in widened_df.columns[::-1]]
    )
    uppercase_df.write.parquet(f"{tmp_path}/p")
    actual_df = read_source(spark, {"patient": f"{tmp_path}/p"}, "patient")
    assert actual_df.dtypes == expected_df.dtypes
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_csv_export_preserves_values_and_overwrites_existing_file(spark, tmp_path):
    # Synthetic values that CSV readers tend to alter.
    edge_cases = [None, "", " ", " 007 ", 'a,"b"', '"', '""', "É\\", "#", "null"]
    edge_cases += ["x\ny", "x\r\ny", "x\r"]
    rows = [(value, 1, date(1940, 5, 3), value) for value in edge_cases]
    df = create_literal_df(spark, rows, "a string, n int, d date, z string")
    path = str(tmp_path / "sample.csv")
    export_csv_file(df, path)
    assert to_multiset(read_csv(spark, path, df.schema)) == to_multiset(df)

    export_csv_file(df.limit(0), path)
    assert Path(path).read_text() == "a,n,d,z\n"
    assert read_csv(spark, path, df.schema).isEmpty()
    assert [file.name for file in tmp_path.iterdir()] == ["sample.csv"]


def test_csv_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(FileExistsError):
        export_csv_file(spark.range(1), str(tmp_path / "kept"))
    assert [file.name for file in tmp_path.iterdir()] == ["kept"]


def test_label_columns_are_read_by_name_and_invalid_rows_quarantined(
    spark, awkward, tmp_path
):
    label_paths = {name: f"{tmp_path}/{name}.csv" for name in layouts.LABEL_TABLES}
    for name, path in label_paths.items():
        labels_df = read_source(spark, awkward, name)
        write_csv(
            labels_df.select(
                F.lit("x").alias("note"), *labels_df.columns[::-1]
            ).repartition(2),
            path,
        )
    accepted_df = training.training_set(spark, label_paths, quarantine=str(tmp_path))
    assert to_multiset(accepted_df) == to_multiset(
        run_named_query(awkward, "training_set")
    )
    rejected_df = Table(spark, f"{tmp_path}/labels").read()
    assert (
        0
        < rejected_df.count()
        == len(run_named_query(awkward, "label_cells")) - accepted_df.count()
    )

    (tmp_path / "short.csv").write_text("row_id,wms\n1,30\n")
    with pytest.raises(SchemaError, match="likely_match"):
        read_source(spark, {"train_data_1": f"{tmp_path}/short.csv"}, "train_data_1")


def test_invalid_rows_are_quarantined_with_raw_values(spark, tmp_path):
    sources = made_up.write_tables(
        tmp_path / "in",
        patient=[
            made_up.make_patient(),
            made_up.make_patient(ssn="111-11-1111", zip="501"),
        ],
        death_2020=[
            made_up.make_death(),
            made_up.make_death(lname="Quorvane Jr", dob_yr="2040"),
        ],
    )
    cleaning.patient_rows_validation(spark, sources, str(tmp_path))
    cleaning.death_rows_validation(spark, sources, str(tmp_path))
    (patient,) = Table(spark, f"{tmp_path}/patient").read().collect()
    (death,) = Table(spark, f"{tmp_path}/death_2020").read().collect()
    assert (patient.ssn, patient.faults) == ("111-11-1111", ["ssn_placeholder", "zip"])
    assert (death.lname, death.faults) == ("Quorvane Jr", ["date_order", "name_case"])


def keyed(spark, *rows):
    return create_literal_df(spark, rows, "key string, n int")


def test_table_supports_append_merge_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    table = Table(spark, str(tmp_path))
    initial_df = table.replace(keyed(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4)))
    table.append(keyed(spark, ("b", 4)))
    table.merge(
        keyed(spark, ("a", 0), (None, 0)).select("key"), keyed(spark, ("a", 5)), "third"
    )
    assert (to_multiset(table.read()), table.tag) == (
        {("a", 5): 1, ("b", 4): 2},
        "third",
    )
    assert table.unused_folders() == []

    table.merge(keyed(spark, ("b", 0)).select("key"), keyed(spark, ("c", 6)))
    assert sorted(table.read().collect()) == [("a", 5), ("c", 6)]
    assert len(table.unused_folders()) == 3
    assert initial_df.count() == 4


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.publish("published_in_test")
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "lost midway").isNull()
    )
    with pytest.raises(Exception, match="lost midway"):
        table.replace(failing_df)
    assert table.read().count() == spark.table("published_in_test").count() == 3

    table.replace(spark.range(5))
    table.publish("published_in_test")
    assert table.read().count() == spark.table("published_in_test").count() == 5


@pytest.mark.parametrize(
    "earlier",
    [
        "TABLE {} USING parquet AS SELECT 'x' AS other",
        "TABLE {} USING parquet LOCATION '{}' AS SELECT 'x' AS id",
        "TABLE {} USING json LOCATION '{}' AS SELECT 7L AS id",
        "VIEW {} AS SELECT 7L AS id",
    ],
    ids=["other columns", "other types", "other format", "view"],
)
def test_publish_replaces_existing_table_or_view(spark, tmp_path, earlier):
    spark.sql("CREATE " + earlier.format("replaced_in_test", tmp_path / "earlier"))
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.publish("replaced_in_test")
    assert sorted(spark.table("replaced_in_test").collect()) == [(0,), (1,), (2,)]
    spark.sql("DROP TABLE replaced_in_test")
    assert table.read().count() == 3


def test_retention_removes_only_versions_written_by_current_process(spark, tmp_path):
    (previous_run_dir := tmp_path / "v0-of-an-earlier-run").mkdir()
    table = Table(spark, str(tmp_path))
    for n_rows in range(1, 5):
        table.replace(spark.range(n_rows))
        table.drop_superseded(keep=1)
    assert [version_dir.name[:2] for version_dir in sorted(tmp_path.glob("v*"))] == [
        "v0",
        "v3",
        "v4",
    ]
    assert previous_run_dir.exists() and table.read().count() == 4


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        application_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_files_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scratch_file.exists()
        assert scratch_file.is_relative_to(urlparse(application_folder(spark)).path)
    assert not scratch_file.parent.exists()
    assert outer_df.count() == 2
