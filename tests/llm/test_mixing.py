"""Test expected token totals against mixture targets, and gradient descent against NumPy."""

import random

import numpy as np
import pytest

from tests.llm.corpus import assert_preserves_extra_columns, prose, table
from vitalmatch.llm.mixing import sample_mixture, fit_domain_classifier, plan_mixture
from vitalmatch.llm.queries import plan_balanced_mixture, mixture_rates, read_table

LANGUAGES = ["ka", "lo", "zu"]
LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(4)
    rows = [(prose(rng, 200, lang), lang) for lang in LANGUAGES * 10] + [
        (None, "ka"),
        ("ka", None),
    ]
    return fit_domain_classifier(table(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [prose(rng, 60, lang) for lang in ["ka"] * 150 + ["lo"] * 60 + ["zu"] * 30]
    texts += [" ".join(prose(rng, 3, lang) for lang in LANGUAGES) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", "unseen words", prose(rng, 5_000)]))
    return table(spark, rows + rows[:4] + [(None, "lo lé")])


def collect_plan_arrays(plan_df):
    rows = plan_df.select("n_tokens", "posteriors", "rate", "n_copies").collect()
    tokens, posteriors, rates, copies = zip(*rows)
    memberships = [[posterior[lang] for lang in LANGUAGES] for posterior in posteriors]
    return map(np.array, (tokens, memberships, rates, copies))


def test_expected_and_sampled_tokens_meet_targets(docs, classifier):
    plan_df = plan_mixture(
        docs, classifier, {"ka": 1, "lo": 1, "zu": 2, "unknown": 5}, 12_000
    )
    tokens, memberships, rates, copies = collect_plan_arrays(plan_df)
    assert len(tokens) == docs.count()
    assert memberships.sum(axis=1) == pytest.approx(1)
    assert np.count_nonzero(memberships.max(axis=1) < 0.8) > 20
    assert (rates * tokens) @ memberships == pytest.approx(
        [3_000, 3_000, 6_000], rel=0.002
    )
    assert (
        (rates >= 0).all()
        and not rates[tokens == 0].any()
        and (abs(copies - rates) < 1).all()
    )
    assert copies.sum() == pytest.approx(rates.sum(), rel=0.08)
    assert sample_mixture(plan_df).count() == copies.sum()
    assert_preserves_extra_columns(plan_df, "n_tokens", "rate")


def test_upsamples_rare_language_to_equal_token_share(spark):
    rng = random.Random(6)
    languages = ["ka"] * 120 + ["lo"] * 78 + ["zu"] * 2
    rows = [(n, prose(rng, 60, lang), lang) for n, lang in enumerate(languages)]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    tokens, memberships, rates, copies = collect_plan_arrays(
        plan_balanced_mixture(docs, docs.select("doc_id"))
    )
    assert (rates * tokens) @ memberships == pytest.approx([4_000] * 3, rel=0.002)
    assert (copies * tokens) @ memberships == pytest.approx([4_000] * 3, rel=0.2)


def test_infeasible_targets_yield_constrained_least_squares_solution(docs, classifier):
    plan_df = plan_mixture(
        docs, classifier, {"lo": 1, "zu": 3}, 12_000, max_rate=2, tolerance=1e-6
    )
    tokens, memberships, rates, _ = collect_plan_arrays(plan_df)
    domain_tokens = memberships * tokens[:, None]
    targets = np.array([0, 3_000, 9_000])

    def loss(rates):
        return (
            (rates @ domain_tokens - targets) ** 2 / domain_tokens.sum(axis=0)
        ).sum()

    optimum = np.zeros(len(tokens))
    for _ in range(5_000):
        optimum = (
            optimum
            - memberships
            @ ((optimum @ domain_tokens - targets) / domain_tokens.sum(axis=0))
        ).clip(0, 2)
    assert (rates.min(), rates.max()) == (0, 2)
    assert loss(rates) == pytest.approx(loss(optimum), rel=1e-3)


def test_corpus_is_not_resampled_without_domains(spark):
    empty_classifier = fit_domain_classifier(table(spark, [], LABELLED_SCHEMA))
    plan_df = plan_mixture(table(spark, [(1, "ka ki"), (2, None)]), empty_classifier)
    copies = sorted(plan_df.select("doc_id", "domain", "n_copies").collect())
    assert copies == [(1, None, 1), (2, None, 0)]


def test_max_domains_limits_broadcast_model_size(spark):
    train_df = table(spark, [("x", lang) for lang in LANGUAGES], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="max_domains=2"):
        fit_domain_classifier(train_df, max_domains=2)


def test_job_classifies_and_balances_languages(spark, sample):
    joined = mixture_rates(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert joined.filter("domain = lang").count() > 0.97 * joined.count()
    tokens = joined.selectExpr("lang", "rate * n_tokens")
    totals = [n for _, n in tokens.groupBy("lang").sum().collect()]
    assert max(totals) < 1.15 * min(totals)
