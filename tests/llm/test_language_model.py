"""Test forward-backward against path enumeration, and the language model against unigram counts."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_preserves_extra_columns,
    prose,
    table,
    tokenize,
)
from vitalmatch.llm.language_model import fit_language_model
from vitalmatch.llm.markov import HiddenMarkovChain
from vitalmatch.llm.queries import language_model_scores, read_table
from vitalmatch.llm.words import hash_words


def tokenize_with_end_token(text):
    return [*tokenize(text), ""]


def unigram_stats(text, counts):
    freqs = [counts[token] for token in tokenize_with_end_token(text)]
    total = counts.total() + len(counts) + 1
    return (
        len(freqs),
        np.count_nonzero(freqs),
        sum(math.log10((n + 1) / total) for n in freqs),
    )


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    sequences = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 2]]
    start_probs, *per_state_probs = (
        rng.dirichlet([1] * width, n) for width, n in ((3, 1), (3, 3), (4, 3))
    )
    chain = HiddenMarkovChain(np.hstack([start_probs.T, *per_state_probs]))
    likelihoods = []
    expected = HiddenMarkovChain(np.zeros_like(chain.matrix))
    for symbols in sequences:
        path_probs = {
            path: chain.start[path[0], 0]
            * math.prod(
                chain.transitions[transition] for transition in itertools.pairwise(path)
            )
            * chain.emissions[path, symbols].prod()
            for path in itertools.product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            columns = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in symbols),
            ]
            rows = (path[0], *path[:-1], *path)
            np.add.at(expected.matrix, (rows, columns), prob / likelihoods[-1])

    packed = np.concatenate(sequences), np.array(
        [len(symbols) for symbols in sequences]
    )
    counts = HiddenMarkovChain(np.zeros_like(chain.matrix))
    chain.add_expected_counts(counts, *packed)
    assert counts.matrix == pytest.approx(expected.matrix)
    assert chain.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))


def test_scores_match_reference_and_are_independent_of_partitioning(spark):
    rng = random.Random(13)
    texts = [prose(rng, rng.randint(1, 90), lang) for lang in [*SYLLABLES] * 20]
    texts += [None, "", *texts[:2], "LÉ\x0bKA " + "long" * 99, "long" * 99]
    train_df = table(spark, list(enumerate(texts)))
    fit_kwargs = dict(iterations=2, max_symbols=60)
    model = fit_language_model(train_df, n_states=3, segment_tokens=32, **fit_kwargs)
    coalesced_model = fit_language_model(
        train_df.coalesce(1), n_states=3, segment_tokens=32, **fit_kwargs
    )
    assert len(model.common_words) <= 58 < model.n_rare_words
    assert coalesced_model.chain.matrix == pytest.approx(model.chain.matrix, rel=1e-4)

    counts = Counter(token for text in texts for token in tokenize_with_end_token(text))
    token_by_hash = dict(zip(hash_words(pa.array(list(counts))).view(np.int64), counts))
    symbols = {"": 0} | {
        token_by_hash[word_hash]: n
        for n, word_hash in enumerate(model.common_words, start=2)
    }
    rare_total = 1 + sum(n + 1 for token, n in counts.items() if token not in symbols)

    def compute_log_likelihood(text):
        state_probs = model.chain.start[:, 0]
        log_likelihood = 0
        for token in tokenize_with_end_token(text):
            token_prob = 1 if token in symbols else (counts[token] + 1) / rare_total
            state_probs = (
                state_probs
                * model.chain.emissions[:, symbols.get(token, 1)]
                * token_prob
            )
            log_likelihood += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transitions
        return log_likelihood

    rows = list(enumerate([*texts[-9:], "never seen", prose(rng, 30_000)]))
    rows += [rows[0], (None, "ka kikikiki")]
    result = model.score(table(spark, rows))
    assert len(scored := result.collect()) == len(rows)
    for row in scored:
        expected = (*unigram_stats(row.text, counts), compute_log_likelihood(row.text))
        assert (
            row.n_tokens,
            row.n_known,
            row.unigram_score,
            row.score,
        ) == pytest.approx(expected)
    assert_preserves_extra_columns(result, "n_tokens", "score")


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(table(spark, []), iterations=1)
    scored = model.score(table(spark, [(1, "a b")])).select(
        "n_known", "unigram_score", "score"
    )
    assert tuple(scored.first()) == pytest.approx((0, 0, math.log10(0.5**3)))
    assert model.score(table(spark, [])).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    rows = language_model_scores(spark, tiny).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    counts = Counter(
        token
        for row in rows
        if not row.held_out
        for token in tokenize_with_end_token(row.text)
    )
    for row in rows:
        expected = (*unigram_stats(row.text, counts), counts.total())
        actual = row.n_tokens, row.n_known, row.base_score, row.train_tokens
        assert actual == pytest.approx(expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_multi_state_model_has_lower_perplexity_than_single_state(spark):
    rng = random.Random(14)
    texts = list(enumerate(prose(rng, 80, lang) for lang in [*SYLLABLES] * 40))

    def evaluate_perplexity(n_states, iterations):
        model = fit_language_model(table(spark, texts[12:]), n_states, iterations)
        return (
            model.score(table(spark, texts[:12])).groupBy().avg("perplexity").first()[0]
        )

    assert evaluate_perplexity(8, 5) < 0.6 * evaluate_perplexity(1, 1)
