"""Resample a corpus to target domain weights using probabilistic domain assignments.

A naive Bayes classifier, fitted to a labelled table, gives each document ``i`` a posterior
``p[i, d]`` for each domain ``d``. Sampling it at ``rate[i]`` is then expected to yield
``total[d] = sum(rate[i] * n_tokens[i] * p[i, d])`` tokens of that domain. Projected gradient
descent finds the nonnegative rates that minimize the squared error between totals and targets.

Only built-in DataFrame functions are used. The rates stay distributed: each step collects one value
per domain to the driver, and the corpus is never grouped by domain or source alone.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_of,
    join_results,
)
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words; ``evidence`` holds each bucket's log likelihood per domain."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame
    n_buckets: int

    def memberships(self, texts: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` (in ``domains`` order) per document.

        Words violate the independence assumption, so the summed log likelihood is divided by the
        square root of the token count.
        """
        indices = range(len(self.domains))
        words = texts.select(
            *DOCUMENT_KEY,
            F.posexplode_outer(_tokenize(F.col("text"))).alias("at", "word"),
        )
        doc_stats = (
            words.withColumn("bucket", _hash_bucket(self.n_buckets))
            # Safe to broadcast: at most n_buckets x max_domains values, regardless of corpus size.
            .join(F.broadcast(self.evidence), "bucket", "left")
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.count_if(F.zeroifnull("at") == 0).alias("n_rows"),
                F.count("word").alias("n_words"),
                _double_array(
                    [F.sum(F.col("log_likelihoods")[i]) for i in indices]
                ).alias("sums"),
            )
            .withColumn("n_tokens", F.expr("n_words div n_rows"))
        )
        damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = F.zip_with(
            "sums",
            _double_array(self.log_priors),
            lambda total, prior: F.zeroifnull(total) / damping + prior,
        )
        odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
        posteriors = F.transform("odds", lambda x: x / _array_sum(F.col("odds")))
        return (
            doc_stats.withColumn("logits", logits)
            .withColumn("odds", odds)
            .select(*DOCUMENT_KEY, "n_rows", "n_tokens", posteriors.alias("posteriors"))
        )


def fit_domain_classifier(
    labelled_docs: DataFrame,
    domain_col: str = "domain",
    text_col: str = "text",
    n_buckets: int = 1 << 16,
    max_domains: int = 64,
) -> DomainClassifier:
    """Fit naive Bayes on rows with a non-null domain; raise if ``max_domains`` is exceeded."""
    examples = labelled_docs.select(
        F.col(domain_col).cast("string").alias("domain"),
        text_of(text_col).alias("text"),
    ).filter("domain IS NOT NULL")
    sizes = dict(sorted(examples.groupBy("domain").count().take(max_domains + 1)))
    if len(sizes) > max_domains:
        raise ValueError(
            f"{domain_col} names more than max_domains={max_domains} domains"
        )
    domains, indices = list(sizes), range(len(sizes))
    domain_index = (
        F.array_position(F.lit(domains).cast("array<string>"), F.col("domain")) - 1
    )
    counts = materialize_and_clean_up(
        labelled_docs.sparkSession,
        lambda: examples.select(domain_index.alias("place"), "text")
        .select("place", F.explode(_tokenize(F.col("text"))).alias("word"))
        .groupBy(_hash_bucket(n_buckets).alias("bucket"))
        .agg(
            _double_array([F.count_if(F.col("place") == i) for i in indices]).alias(
                "counts"
            )
        ),
    )
    # Smooth each domain towards the overall word distribution to avoid favouring small domains.
    totals = _column_sums(counts, F.col("counts"), len(domains))
    background = _array_sum(F.col("counts")) / max(sum(totals), 1)
    smoothed = F.zip_with(
        "counts",
        _double_array([max(total, 1) for total in totals]),
        lambda count, total: F.log(0.9 * count / total + 0.1 * background),
    )
    log_probs = counts.select("bucket", smoothed.alias("log_likelihoods"))
    return DomainClassifier(
        domains, [math.log(n) for n in sizes.values()], log_probs, n_buckets
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    total_tokens: int | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, domain ``posteriors``, the predicted ``domain``, ``rate`` and ``n_copies``.

    The ``total_tokens`` budget (default: the token count of ``docs``) is split across domains by
    ``weights`` (default: uniform; omitted domains get weight 0). Rates are nonnegative, and rare
    domains are oversampled to meet their targets. Capping rates with ``max_rate`` may leave targets
    unmet. Optimization stops after ``max_steps``, or once no total changes by more than
    ``tolerance`` times the budget. ``n_copies`` is the stochastically rounded rate, deterministic
    for a given ``seed``.

    Null or blank texts get zero tokens, the prior as their posteriors and rate 0. Ties between
    domains are broken by name. Duplicate rows are all counted and get the same result. If no
    learned domain has a positive weight, all texts get a uniform rate that yields ``total_tokens``.
    """
    domains = classifier.domains
    domain_weights = [
        1.0 if weights is None else weights.get(domain, 0.0) for domain in domains
    ]
    if min(domain_weights, default=0) < 0:
        raise ValueError("weights must not be negative")

    def build_plan() -> DataFrame:
        classified = materialize(
            classifier.memberships(select_keyed_texts(docs, id_col, text_col))
        )
        n_tokens = classified.agg(F.sum(_token_count())).first()[0] or 0
        budget = n_tokens if total_tokens is None else total_tokens
        rates = classified.withColumn(
            "rate", F.lit(min(budget / max(n_tokens, 1), float(max_rate)))
        )
        if n_tokens and any(domain_weights):
            targets = [
                budget * weight / sum(domain_weights) for weight in domain_weights
            ]
            rates = _optimize_rates(
                rates, targets, max_rate, tolerance * budget, max_steps
            )
        rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
        uniform_draw = F.pmod(F.xxhash64(*DOCUMENT_KEY, F.lit(seed)), 1 << 53) / (
            1 << 53
        )
        domain_names = F.lit(domains).cast("array<string>")
        predicted_index = (
            F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
        )
        return rates.select(
            *DOCUMENT_KEY,
            "n_tokens",
            F.map_from_arrays(domain_names, "posteriors").alias("posteriors"),
            F.get(domain_names, predicted_index).alias("domain"),
            rate.alias("rate"),
            F.floor(rate + uniform_draw).cast("int").alias("n_copies"),
        )

    return join_results(
        docs, materialize_and_clean_up(docs.sparkSession, build_plan), id_col, text_col
    )


def sample_mixture(plan: DataFrame) -> DataFrame:
    """Replicate each row ``n_copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.sequence(F.lit(0), F.col("n_copies") - 1)
    return plan.filter("n_copies > 0").withColumn("copy", F.explode(copy_indices))


def _optimize_rates(
    rates: DataFrame,
    targets: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Minimize ``sum((total[d] - target[d])**2 / baseline[d])`` over rates in ``[0, max_rate]``.

    ``baseline`` holds the totals at rate 1. Dividing each document's gradient by its token count
    bounds the curvature by 1, so a unit step always reduces the loss and needs no line search.
    """
    posteriors = F.col("posteriors")
    n_domains = len(targets)
    baselines = _column_sums(rates, posteriors, n_domains, _token_count())
    prev_totals = [math.inf] * n_domains
    for step in range(1, max_steps + 1):
        totals = _column_sums(
            rates, posteriors, n_domains, _token_count() * F.col("rate")
        )
        if all(
            abs(total - prev) <= tolerance for total, prev in zip(totals, prev_totals)
        ):
            break
        residuals = [
            (target - total) / max(baseline, 1.0)
            for target, total, baseline in zip(targets, totals, baselines)
        ]
        update = _array_sum(
            F.zip_with(posteriors, _double_array(residuals), lambda p, r: p * r)
        )
        projected = F.least(
            F.greatest(F.col("rate") + update, F.lit(0.0)), F.lit(max_rate)
        )
        rates, prev_totals = rates.withColumn("rate", projected), totals
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = materialize(rates)
    return rates


def _column_sums(
    df: DataFrame, array: Column, length: int, weight: Column | int = 1
) -> list:
    sums = [F.zeroifnull(F.sum(array[i] * weight)) for i in range(length)]
    return list(df.agg(*sums).first()) if sums else []


def _token_count() -> Column:
    return F.col("n_rows") * F.col("n_tokens")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def _hash_bucket(n_buckets: int) -> Column:
    return F.when(F.isnotnull("word"), F.pmod(F.hash("word"), n_buckets))


def _double_array(values: Sequence[Column | float]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _array_sum(array: Column) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)
