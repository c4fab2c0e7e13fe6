"""Test splits, metrics and experiments against brute-force results and held-out accuracy."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from tests.compare import to_multiset, pairwise_auroc, run_named_query
from vitalmatch.columns import LABEL
from vitalmatch.model import metrics
from vitalmatch.model.classifier import MatchClassifier
from vitalmatch.plans import training
from vitalmatch.sources.literals import create_literal_df
from vitalmatch.sources.tables import Table


@pytest.fixture(scope="module")
def baseline(sample):
    return {
        metric: mean
        for metric, mean, _ in run_named_query(sample, "wms_baseline_metrics")
    }


def test_auroc_is_exact_with_ties(spark):
    rng = random.Random(8)
    rows = [(n % 3, rng.randrange(2), rng.randrange(-40, 40) / 16) for n in range(900)]
    scored_df = create_literal_df(
        spark, [*rows, (3, 1, 0.0)], f"g int, {LABEL} int, score double"
    )
    expected = {
        g: pairwise_auroc(row[1:] for row in rows if row[0] == g) for g in range(3)
    }
    assert dict(metrics.auroc(scored_df, "score", ["g"]).collect()) == expected | {
        3: None
    }


def test_supplemental_labels_are_evaluated_within_score_band(spark, sample):
    band_rows = [
        row[2:4]
        for row in run_named_query(sample, "training_set")
        if 30 <= row[3] <= 50
    ]
    results = sorted(training.evaluate_supplemental_labels(spark, sample).collect())
    assert [row[:2] for row in results] == [
        ("both", len(band_rows)),
        ("first", len(band_rows)),
    ]
    assert min(row.auroc for row in results) > pairwise_auroc(band_rows)
    assert results[0].auroc != results[1].auroc


def test_model_development_report_matches_output_tables(spark, awkward, tmp_path):
    model_path = str(tmp_path / "model.npz")
    summary_rows = training.model_development_report(
        spark, awkward, model_path, str(tmp_path)
    ).collect()
    summary = {(report, item): value for report, item, value in summary_rows}
    expected_counts = dict(nested=5, curve=6, metrics=4, confusion=4, importance=13)
    assert Counter(report for report, _ in summary) == expected_counts

    def read_output(name):
        return Table(spark, f"{tmp_path}/{name}").read().collect()

    tn, fp, fn, tp = (summary["confusion", cell] for cell in ("tn", "fp", "fn", "tp"))
    label_counts = Counter(row[2] for row in run_named_query(awkward, "training_set"))
    assert (tn + fp, fn + tp, fp + fn) == (
        label_counts[0],
        label_counts[1],
        len(read_output("mismatches")),
    )
    assert to_multiset(read_output("profile")) == to_multiset(
        run_named_query(awkward, "training_set_profile")
    )
    for row in read_output("nested"):
        assert summary["nested", str(row.fold)] == row.test_auroc > 0.7
    assert all(
        summary["curve", str(row.max_leaves)] == row.test_mean
        for row in read_output("curve")
    )
    assert [row.importance_rank for row in read_output("importance")] == list(
        range(1, 14)
    )
    assert read_output("importance")[0].feature == "dob_score"
    assert len(MatchClassifier.load(spark, model_path).forest.value) == 150
