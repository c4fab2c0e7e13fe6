"""Test that approximate results are within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.compare import run_query, run_named_query
from vitalmatch.functions.identifiers import PATIENT_SSN_PLACEHOLDERS
from vitalmatch.operators.census import sampled_score_counts
from vitalmatch.plans import audits, data_quality, mortality, training
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.sql import load_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts(spark, folder):
    estimates = sorted(data_quality.approx_distinct_keys(spark, folder).collect())
    for estimate, exact in zip(
        estimates, sorted(run_named_query(folder, "distinct_keys")), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.02)


def test_approx_frequent_ssns(spark, folder):
    sql = "SELECT replace(ssn, '-', ''), count(*) FROM patient WHERE ssn IS NOT NULL GROUP BY 1"
    exact = dict(run_query(folder, sql).fetchall())
    max_error = sum(exact.values()) / 1000
    estimates = data_quality.approx_frequent_ssns(spark, folder).collect()
    assert {row.ssn_value for row in estimates} >= {
        s for s, n in exact.items() if n >= 2 * max_error
    }
    for ssn, estimate, is_placeholder in estimates:
        assert abs(estimate - exact[ssn]) <= max_error <= exact[ssn]
        assert is_placeholder == (ssn in PATIENT_SSN_PLACEHOLDERS)


def test_approx_age_quartiles(spark, folder):
    estimates = sorted(mortality.approx_age_at_death(spark, folder).collect())
    exact = sorted(run_named_query(folder, "ages_at_death"))
    for estimate, (year, is_linked, ages) in zip(estimates, exact, strict=True):
        assert estimate[:3] == (year, is_linked, len(ages))
        for quantile, age in zip((0.25, 0.5, 0.75), estimate[3:]):
            assert age in ages
            assert (
                bisect_left(ages, age)
                <= quantile * len(ages)
                <= bisect_right(ages, age) + 1
            )


def test_score_distribution_is_exact_below_sample_size(spark, awkward):
    distribution_df = audits.approx_wms_distribution(spark, awkward)
    assert dict(distribution_df.collect()) == pytest.approx(
        dict(run_named_query(awkward, "score_shares"))
    )


def test_sampled_score_distribution_is_within_tolerance(spark, sample):
    run = LinkageRun(spark, sample)
    counts = sampled_score_counts(run.patients, run.deaths, sample_size=300)
    n_sampled = sum(counts.values())
    assert 300 <= n_sampled < len(run_named_query(sample, "blocked_pairs")) / 2
    for threshold, fraction in run_named_query(sample, "score_shares"):
        estimate = sum(n for wms, n in counts.items() if wms >= threshold) / n_sampled
        assert estimate == pytest.approx(fraction, abs=2 / math.sqrt(n_sampled))


def test_unsupervised_weights_match_em_on_unaggregated_pairs(spark, awkward):
    max_points = dict(lname=10, fname=10, mname=5, dob=15, ssn=25, zip=5, house=10)
    agreements = ", ".join(
        f"{field}_score = {points}" for field, points in max_points.items()
    )
    pairs = run_query(awkward, load_sql("blocked_pairs")).select(agreements).fetchall()

    def likelihood(pair, agreement_probs):
        return math.prod(
            p if agrees else 1 - p for agrees, p in zip(pair, agreement_probs)
        )

    def clamped_mean(values, weights):
        mean = sum(value * weight for value, weight in zip(values, weights)) / sum(
            weights
        )
        return min(max(mean, 0.000001), 0.999999)

    prior, m, u = 0.1, [0.9] * 7, [0.1] * 7
    for _ in range(20):
        match_odds = [
            prior * likelihood(pair, m) / ((1 - prior) * likelihood(pair, u))
            for pair in pairs
        ]
        posteriors = [odds / (1 + odds) for odds in match_odds]
        prior = clamped_mean(posteriors, [1] * len(pairs))
        m = [clamped_mean(field, posteriors) for field in zip(*pairs)]
        u = [clamped_mean(field, [1 - p for p in posteriors]) for field in zip(*pairs)]

    fitted = training.field_weights_unsupervised(spark, awkward).collect()
    assert {row[0]: row[1:] for row in fitted} == {
        field: pytest.approx((*probs, prior)) for field, *probs in zip(max_points, m, u)
    }
