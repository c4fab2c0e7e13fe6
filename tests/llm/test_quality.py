"""Test the co-trained quality classifier's held-out accuracy and pseudo-label exchange."""

import random

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_preserves_extra_columns,
    junk,
    prose,
    table,
)
from vitalmatch.llm.quality import co_train
from vitalmatch.llm.queries import quality_scores, read_table

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    """Co-train a model on two labelled sources (news and spam) and two unlabelled sources."""
    rng, rows = random.Random(2), []
    for n in range(480):
        text = (prose if n % 2 else junk)(rng, rng.randint(20, 60))
        source = [["spam", "news"], ["unlabelled spam", "unlabelled news"]][n >= 240][
            n % 2
        ]
        rows.append((n, text, "ka", source, 100))
    edge_case_rows = [(None, None, None, None, None), (900, "", "", "", -1), *rows[:3]]
    labels = [(n, n % 2) for n in range(240)] + [
        (1, 1),
        (301, 0),
        (301, 1),
        (302, None),
        (None, 1),
    ]
    docs = table(spark, rows + edge_case_rows, DOCUMENT_SCHEMA)
    return co_train(docs, table(spark, labels, LABEL_SCHEMA), rounds=1)


def test_metadata_view_learns_unlabelled_sources_from_text_view(spark, model):
    rows = [
        (0, "x", "ka", source, 100)
        for source in ("unlabelled spam", "unlabelled news", "unseen")
    ]
    scored = model.score(table(spark, rows, DOCUMENT_SCHEMA))
    assert dict(scored.select("source", "metadata_score").collect()) == pytest.approx(
        {"unlabelled spam": 0, "unlabelled news": 1, "unseen": 0.5}, abs=0.15
    )
    assert model.metadata.n_pseudo_labels >= 100


def test_scores_unseen_texts_without_truncation_and_rejects_blanks(spark, model):
    rng = random.Random(3)
    expected = {prose(rng, 40): True for _ in range(30)} | {
        junk(rng, 40): False for _ in range(30)
    }
    expected |= {None: False, "": False, " \n": False, prose(rng, 100_000): True}
    expected[prose(rng, 2_000) + " " + junk(rng, 100_000)] = False
    rows = [(None, text, None, None, None) for text in expected]
    scored = model.score(table(spark, rows + rows[:2], DOCUMENT_SCHEMA))
    predictions = scored.select("text", "keep").collect()
    assert (len(predictions), dict(predictions)) == (len(rows) + 2, expected)
    assert_preserves_extra_columns(scored, "keep")


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(
        spark, [(1, "ka ki", "ka", "a", 5), (2, "###", "ka", "b", 3)], DOCUMENT_SCHEMA
    )
    scored = co_train(docs, table(spark, labels, LABEL_SCHEMA), rounds=0).score(docs)
    assert (
        scored.select("quality_score", "keep").collect()
        == [(pytest.approx(score), True)] * 2
    )


def test_job_predictions_match_held_out_labels(spark, sample, tmp_path):
    labels = read_table(spark, sample, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels"))
    sources = {
        "documents": f"{sample}/documents.parquet",
        "labels": str(tmp_path / "labels"),
    }
    scores = quality_scores(spark, sources)
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(row.keep == row.quality for row in held_out) >= 0.98 * len(held_out) > 0
