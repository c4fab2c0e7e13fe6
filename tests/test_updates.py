"""Incremental and streaming updates match a full recompute despite reordering, replays and failures.

All personal data in these tests is synthetic.
"""

import random
from datetime import date

import pytest

from tests import made_up
from tests.compare import to_multiset, run_query, run_named_query
from vitalmatch.columns import PAIR_COLUMNS
from vitalmatch.model.classifier import MatchClassifier
from vitalmatch.operators.cleaning import standardize_deaths
from vitalmatch.plans import incremental, linkage, streams
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.sql import load_sql
from vitalmatch.plans.training import saved_classifier, training_set
from vitalmatch.sources.readers import read_source
from vitalmatch.sources.tables import Table
from vitalmatch.store import LinkageStore
from vitalmatch.streaming.deaths import ingest_deaths
from vitalmatch.streaming.feeds import StreamConfig

TABLES = made_up.make_edge_case_tables()


@pytest.fixture
def land(tmp_path):
    """Write one of two overlapping, shuffled halves of an edge-case table and return its directory."""

    def write_half(table, half):
        rows = random.Random(5).sample(TABLES[table], len(TABLES[table]))
        made_up.write_parquet_file(
            tmp_path / table / f"{half}.parquet", table, rows[half::2] + rows[:6]
        )
        return str(tmp_path / table)

    return write_half


@pytest.fixture
def fail_once(monkeypatch):
    """Make the next call to the given ``Table`` method raise right after it commits."""

    def inject_failure(method_name):
        original = getattr(Table, method_name)

        def commit_and_fail(*args):
            monkeypatch.setattr(Table, method_name, original)
            original(*args)
            raise RuntimeError("lost after committing")

        monkeypatch.setattr(Table, method_name, commit_and_fail)

    return inject_failure


@pytest.fixture(scope="module")
def new_deaths_only(tmp_path_factory):
    """Sources whose death records come only from the incremental updates."""
    tables = dict(patient=TABLES["patient"], death_2020=TABLES["death_update"])
    return made_up.write_tables(tmp_path_factory.mktemp("new_deaths"), **tables)


def test_registry_upsert_is_idempotent_and_order_independent(
    spark, awkward, land, tmp_path
):
    sources = {name: f"{awkward}/{name}.parquet" for name in TABLES}
    for half in (1, 0, 1):
        sources["death_update"] = f"{land('death_update', half)}/{half}.parquet"
        registry = incremental.death_registry_upsert(
            spark, sources, str(tmp_path / "registry")
        )
    assert to_multiset(registry) == to_multiset(
        run_named_query(awkward, "death_registry_upsert")
    )


def test_updates_restore_and_retract_classified_matches(spark, tmp_path):
    class FinalOnlyClassifier:
        identity = "rejects provisional"

        def classify(self, pairs):
            return pairs.withColumn(
                "prediction", (pairs.state_final == "Y").cast("int")
            )

    sources = made_up.write_tables(
        tmp_path / "in",
        patient=[made_up.make_patient()],
        death_2020=[
            made_up.make_death(acme_uc="I2"),
            made_up.make_death(acme_uc="C34"),
        ],
        death_update=[
            made_up.make_death(acme_uc="E11"),
            made_up.make_death(filename="PROV"),
        ],
        patient_update=[
            made_up.make_patient(ssn="900-55-6666", extract_date=date(2024, 7, 14)),
            made_up.make_patient(extract_date=date(2024, 7, 7)),
        ],
    )
    run = LinkageRun(spark, sources)
    store = LinkageStore(
        spark, str(tmp_path / "store"), classifier=FinalOnlyClassifier()
    )
    store.rebuild(run.raw_patients, run.deaths)
    assert store.matches.read().count() == 0
    store.update(
        delivery=standardize_deaths(read_source(spark, sources, "death_update"))
    )
    assert (store.candidates.read().count(), store.matches.read().count()) == (4, 3)
    store.update(extracts=read_source(spark, sources, "patient_update"))
    assert (store.candidates.read().count(), store.matches.read().count()) == (0, 0)
    assert [row.ssn for row in store.patients.read().collect()] == ["900-55-6666"]
    with pytest.raises(ValueError, match="built with cut 30"):
        LinkageStore(spark, str(tmp_path / "store"), cut=40).update(delivery=run.deaths)


def test_merge_matches_full_recompute_and_rejects_different_model(
    spark, awkward, tmp_path
):
    model_path = str(tmp_path / "model.npz")
    store_dir = str(tmp_path / "store")
    merged = to_multiset(
        incremental.merge_classified_matches(spark, awkward, model_path, store_dir)
    )
    updated = run_query(awkward, load_sql("updated_patients"))
    tables = TABLES | {
        "patient": [dict(zip(updated.columns, row)) for row in updated.fetchall()],
        "death_2020": TABLES["death_2020"] + TABLES["death_update"],
    }
    full_sources = made_up.write_tables(tmp_path / "fresh", **tables)
    assert merged == to_multiset(
        linkage.link_patients_to_deaths(spark, full_sources, model_path)
    )
    assert {} != merged != to_multiset(run_named_query(awkward, "current_matches"))
    assert (
        to_multiset(
            incremental.merge_classified_matches(spark, awkward, model_path, store_dir)
        )
        == merged
    )

    files_before = sorted((tmp_path / "store").rglob("*"))
    MatchClassifier.fit(training_set(spark, awkward), n_trees=2).save(spark, model_path)
    with pytest.raises(ValueError, match="built with cut 30 and model"):
        incremental.merge_classified_matches(spark, awkward, model_path, store_dir)
    assert sorted((tmp_path / "store").rglob("*")) == files_before


@pytest.mark.parametrize(
    ("job", "needs_sources", "n_columns"),
    [
        (streams.stream_clean_deaths, False, 33),
        (streams.stream_monthly_deaths, False, 3),
        (streams.stream_candidate_pairs, True, 57),
        (streams.stream_classified_pairs, True, 59),
        (streams.stream_screen_patients, True, 4),
    ],
)
def test_empty_landing_dir_returns_empty_table(
    spark, awkward, tmp_path, job, needs_sources, n_columns
):
    (landing_dir := tmp_path / "landing").mkdir()
    result = job(
        spark, *[awkward] * needs_sources, str(landing_dir), str(tmp_path / "job")
    )
    assert (result.count(), len(result.columns)) == (0, n_columns)


def test_cleaned_deaths_are_written_exactly_once(
    spark, new_deaths_only, land, tmp_path
):
    expected = to_multiset(run_named_query(new_deaths_only, "clean_death_2020"))
    for half in (0, 1):
        landing_dir = land("death_update", half)
        stored = streams.stream_clean_deaths(
            spark, landing_dir, str(tmp_path / "restarted")
        )
    assert to_multiset(stored) == expected

    config = StreamConfig(
        str(tmp_path / "progress"), interval="0 seconds", files_per_batch=1
    )
    query = ingest_deaths(spark, landing_dir, str(tmp_path / "continuous"), config)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(spark.read.parquet(str(tmp_path / "continuous"))) == expected


def test_monthly_counts_are_idempotent_on_replay(
    spark, new_deaths_only, land, fail_once, tmp_path
):
    streams.stream_monthly_deaths(spark, land("death_update", 0), str(tmp_path))
    fail_once("merge")
    with pytest.raises(Exception, match="lost after committing"):
        streams.stream_monthly_deaths(spark, land("death_update", 1), str(tmp_path))
    monthly_counts = streams.stream_monthly_deaths(
        spark, str(tmp_path / "death_update"), str(tmp_path)
    )
    expected = (
        run_query(new_deaths_only, load_sql("dated_death_rows"))
        .filter("died_on IS NOT NULL")
        .aggregate(
            "date_trunc('month', died_on)::DATE, count(DISTINCT decedent),"
            "count(DISTINCT decedent) FILTER (state_final = 'Y')"
        )
    )
    assert to_multiset(monthly_counts) == to_multiset(expected.fetchall())


def test_replayed_batch_does_not_duplicate_candidates(
    spark, awkward, new_deaths_only, land, fail_once, tmp_path
):
    fail_once("append")
    with pytest.raises(Exception, match="lost after committing"):
        streams.stream_candidate_pairs(
            spark, awkward, land("death_update", 0), str(tmp_path)
        )
    candidates = streams.stream_candidate_pairs(
        spark, awkward, land("death_update", 1), str(tmp_path)
    )
    assert to_multiset(candidates) == to_multiset(
        run_named_query(new_deaths_only, "candidate_pairs")
    )


def test_streaming_predictions_match_batch(
    spark, awkward, new_deaths_only, land, tmp_path
):
    for half in (1, 0):
        landing_dir = land("death_update", half)
        predictions = streams.stream_classified_pairs(
            spark, awkward, landing_dir, str(tmp_path)
        )
    pairs = predictions.select(*PAIR_COLUMNS)
    assert to_multiset(pairs) == to_multiset(
        run_named_query(new_deaths_only, "candidate_pairs")
    )
    assert to_multiset(predictions) == to_multiset(
        saved_classifier(spark, awkward).classify(pairs)
    )
    notifications = Table(spark, f"{tmp_path}/notifications").read()
    assert (
        to_multiset(notifications)
        == to_multiset(predictions.filter("prediction = 1"))
        != {}
    )


def test_screening_aggregates_rows_from_same_extract(spark, awkward, land, tmp_path):
    for half in (0, 1):
        landing_dir = land("patient_update", half)
        flags = streams.stream_screen_patients(
            spark, awkward, landing_dir, str(tmp_path)
        )
    # Use the extract date as the id so that it propagates to the recomputed candidates.
    patient_rows = [
        row | {"id": str(row["extract_date"])} for row in TABLES["patient_update"]
    ]
    full_sources = made_up.write_tables(
        tmp_path / "fresh", **TABLES | {"patient": patient_rows}
    )
    expected = run_query(full_sources, load_sql("candidates")).aggregate(
        "mrn, id::DATE, max(wms), count(DISTINCT about.decedent)"
    )
    assert to_multiset(flags) == to_multiset(expected.fetchall()) != {}


def test_current_matches_recover_from_failed_batch(
    spark, awkward, land, fail_once, tmp_path
):
    def run_stream(*landing_dirs):
        return streams.stream_current_matches(
            spark, awkward, *landing_dirs, str(tmp_path / "store")
        )

    run_stream(land("death_update", 0), land("patient_update", 1))
    landing_dirs = land("death_update", 1), land("patient_update", 0)
    fail_once("merge")
    with pytest.raises(Exception, match="lost after committing"):
        run_stream(*landing_dirs)
    assert to_multiset(run_stream(*landing_dirs)) == to_multiset(
        run_named_query(awkward, "current_matches")
    )


def test_streaming_classified_matches_equal_batch_merge(spark, awkward, land, tmp_path):
    store_dir = str(tmp_path / "store")
    other_model_path = str(tmp_path / "other.npz")
    for half in (1, 0):
        landing_dirs = land("death_update", half), land("patient_update", half)
        matches = to_multiset(
            streams.stream_classified_matches(spark, awkward, *landing_dirs, store_dir)
        )
    assert matches == to_multiset(incremental.merge_classified_matches(spark, awkward))
    assert {} != matches != to_multiset(run_named_query(awkward, "current_matches"))

    MatchClassifier.fit(training_set(spark, awkward), n_trees=2).save(
        spark, other_model_path
    )
    with pytest.raises(ValueError, match="built with cut 30 and model"):
        streams.stream_classified_matches(
            spark, awkward, *landing_dirs, store_dir, other_model_path
        )
