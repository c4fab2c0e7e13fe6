"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_equals_sql,
    assert_preserves_extra_columns,
    prose,
    table,
    tokenize,
)
from vitalmatch.llm import jaccard_join
from vitalmatch.llm.jaccard_join import JaccardJoin
from vitalmatch.llm.queries import near_duplicate_classes
from vitalmatch.sources.scratch import materialize


def make_edge_case_rows():
    rng = random.Random(1)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 2)).split()
        return " ".join(words)

    base_words, shared_prefix, chain_words = (
        prose(rng, n).split() for n in (120, 60, 150)
    )
    long_text = prose(rng, 60_000)
    texts = [apply_random_edits(base_words, rng.randint(0, 4)) for _ in range(90)]
    texts += [
        " ".join(shared_prefix) + " " + prose(rng, rng.randint(1, 25))
        for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 54]) for start in range(0, 90, 5)]
    texts += [" ".join(chain_words[::-1][:n]) for n in (43, 44, 54)]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(30)] + [
        long_text,
        long_text + " end",
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "ONE\ttwo ",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
    ]
    texts += ["la " * 9, "la " * 5, "la " * 4]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return (
        rows
        + rows[:5]
        + [(None, texts[7]), (None, "no id at all"), (3, "same id, other text")]
    )


def brute_force_jaccard_join(rows, threshold, shingle_words):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [build_shingles(tokenize(text)) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in itertools.permutations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
    return [
        (*row, len(shingles), *rest)
        for row, shingles, *rest in zip(rows, shingle_sets, min_ids, n_links)
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(threshold=0.55, shingle_words=2, tile_shingles=2_000)],
    ids=["usual", "loose in small tiles"],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = make_edge_case_rows()
    result = join.classify(table(spark, rows))
    expected = brute_force_jaccard_join(rows, join.threshold, join.shingle_words)
    actual = result.select("doc_id", "text", "n_shingles", "component_id", "n_links")
    assert to_multiset(actual) == to_multiset(expected)
    assert_preserves_extra_columns(result, "component_id")


def test_result_matches_brute_force_with_broadcast_joins_disabled(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard_join, "_MAX_BROADCAST_KEYS", 0)
    rows = make_edge_case_rows()
    result = JaccardJoin().classify(table(spark, rows))
    actual = result.select("doc_id", "text", "n_shingles", "component_id", "n_links")
    assert to_multiset(actual) == to_multiset(brute_force_jaccard_join(rows, 0.8, 5))


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = [
        (4, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (None, "c"),
        (5, None),
        (6, None),
    ]
    deduplicated = JaccardJoin().deduplicate(table(spark, rows))
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(2, "A b"), *rows[4:]]
    )
    assert_preserves_extra_columns(deduplicated)


def test_deduplicates_large_component_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    base_text = prose(rng, 150)
    rows = make_edge_case_rows() + [(1_000 + n, f"{base_text} {n}") for n in range(300)]
    expected = brute_force_jaccard_join(rows, 0.8, 5)
    verified_counts = []
    original_links = JaccardJoin._links

    def spy_on_links(*args):
        links_df = materialize(original_links(*args))
        verified_counts.append(links_df.groupBy().sum("n_links").first()[0])
        return links_df

    monkeypatch.setattr(JaccardJoin, "_links", spy_on_links)
    deduplicated = JaccardJoin(tile_shingles=2_000).deduplicate(table(spark, rows))
    canonical_rows = {
        (doc_id, text) for doc_id, text, _, min_id, _ in expected if doc_id == min_id
    }
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        canonical_rows
    )
    assert sum(verified_counts) < 0.4 * sum(row[-1] for row in expected)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_job_matches_reference_sql(spark, tiny):
    assert_equals_sql(spark, near_duplicate_classes, tiny)
