"""Test the language identifier's error-correcting codebook, decoding and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import SYLLABLES, assert_preserves_extra_columns, prose, table
from vitalmatch.llm.language_id import build_codebook, decode, fit_language_identifier
from vitalmatch.llm.queries import predicted_languages, read_table

LABELLED_SCHEMA = "text string, lang string"


@pytest.mark.parametrize(
    ("n_languages", "n_wrong"), [(2, 0), (4, 1), (5, 3), (6, 5), (100, 8)]
)
def test_decode_corrects_bit_errors(n_languages, n_wrong):
    codewords = build_codebook(n_languages)
    assert (abs(codewords.sum(axis=0)) < n_languages).all()
    uniform_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    for language, codeword in enumerate(codewords):
        margins = 4 * codeword
        margins[
            np.random.default_rng(language).permutation(len(margins))[:n_wrong]
        ] *= -1
        assert decode(margins, codewords, uniform_weights).argmax() == language


def test_decode_weights_bits_by_per_language_reliability():
    codewords = np.array([[1.0, 1], [-1, -1]])
    margins = np.array([1.0, -2])
    assert decode(margins, codewords, np.full((2, 2), 0.5)).argmax() == 1
    assert decode(margins, codewords, np.array([[0.9, 0.1], [0.5, 0.5]])).argmax() == 0


def test_classifies_unseen_texts_and_flags_ambiguous_predictions(spark):
    rng = random.Random(10)
    examples = [(prose(rng, 100, lang), lang) for lang in [*SYLLABLES, "ka", "ka"] * 8]
    examples += [(None, "ka"), ("", "lo"), ("unlabelled", None), *examples[:3]]
    identifier = fit_language_identifier(table(spark, examples, LABELLED_SCHEMA))
    expected = {
        prose(rng, 8, lang).upper(): (lang, False) for lang in [*SYLLABLES] * 20
    }
    expected[prose(rng, 10_000, "ka") + " " + prose(rng, 90_000, "zu")] = "zu", False
    expected |= dict.fromkeys([None, "", "12 + 3 = 15 😀"], ("und", True)) | {
        "漢字": ("ka", True)
    }
    result = identifier.predict(
        table(spark, [(text, "ignored") for text in expected], LABELLED_SCHEMA)
    )
    rows = result.collect()
    assert {row.text: (row.lang_pred, row.ambiguous) for row in rows} == expected
    assert all(
        0 <= row.score <= 1 and (row.score < 0.5) == row.ambiguous for row in rows
    )
    assert_preserves_extra_columns(result, "score")


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], ("und", 0)), ([("ka", "ka")], ("ka", 1))]
)
def test_handles_zero_or_one_training_language(spark, examples, verdict):
    identifier = fit_language_identifier(table(spark, examples, LABELLED_SCHEMA))
    predictions = identifier.predict(table(spark, [(1, "lo")]))
    assert predictions.select("lang_pred", "score").first() == verdict
    assert identifier.predict(table(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_documents_with_masked_labels(
    spark, sample, tmp_path
):
    docs = read_table(spark, sample, "documents")
    masked_lang = "if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
