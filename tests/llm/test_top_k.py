"""Test the top-k threshold algorithm against brute-force scoring."""

import math
import random

import numpy as np
import pytest

from tests.compare import to_multiset
from tests.llm.corpus import assert_equals_sql, table
from vitalmatch.llm.queries import nearest_vectors
from vitalmatch.llm.top_k import SortedLists, top_inner_products


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        rows = (row for row in rows if None not in row and None not in row[1])
        return [row for row in rows if all(map(math.isfinite, row[1]))]

    scores = {}
    for query_id, query in filter_valid(queries):
        for candidate_id, vector in filter_valid(candidates):
            score = max(
                min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
            )
            if candidate_id != query_id:
                query_scores = scores.setdefault(query_id, {})
                query_scores[candidate_id] = max(
                    score, query_scores.get(candidate_id, score)
                )
    return [
        (query_id, rank, candidate_id, query_scores[candidate_id])
        for query_id, query_scores in scores.items()
        for rank, candidate_id in enumerate(
            sorted(query_scores, key=lambda n: (-query_scores[n], n))[:k], start=1
        )
    ]


@pytest.mark.parametrize(
    ("number", "odd_vectors"),
    [
        ("long", [[2**40, 1]]),
        ("double", [[math.nan, 1.0], [math.inf], [-math.inf], [0.5, 0.25]]),
    ],
)
def test_matches_brute_force_with_many_ties(spark, number, odd_vectors):
    rng = random.Random(6)
    vectors = [[rng.randint(-2, 2) for _ in range(4)] for _ in range(300)]
    vectors = [None, [], [0] * 4, [1, None], [3], [1] * 9, *odd_vectors, *vectors]
    rows = [*enumerate(vectors), (None, [9, 9]), *[(20, [2] * 4)] * 7]
    queries = rows[:40] + rows[-8:]
    ddl = f"vec_id long, embedding array<{number}>"
    result = top_inner_products(
        table(spark, queries, ddl), table(spark, rows, ddl), block_rows=25
    )
    assert to_multiset(result) == to_multiset(brute_force_top_k(queries, rows, 5))


def test_handles_small_and_empty_inputs(spark):
    ddl = "vec_id string, embedding array<long>"
    small_df = table(spark, [("a", [2**62]), ("b", [-4])], ddl)
    empty_df = table(spark, [], ddl)
    assert sorted(
        top_inner_products(small_df, small_df, skip_own_id=False).collect()
    ) == [
        ("a", 1, "a", 2**63 - 1),
        ("a", 2, "b", -(2**63)),
        ("b", 1, "b", 16),
        ("b", 2, "a", -(2**63)),
    ]
    assert (
        top_inner_products(small_df, empty_df).isEmpty()
        and top_inner_products(empty_df, small_df).isEmpty()
    )


def test_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 16))
    query = np.array([40, -25] + [0] * 14)
    seen = np.zeros(20_000, bool)
    top_indices, _ = SortedLists(vectors).search(query, 5, seen)
    assert (
        top_indices.tolist()
        == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    )
    assert seen.mean() < 0.1


def test_job_rounds_down_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [1e30]),
        (3, [math.nan]),
        (50, [math.inf]),
        (100, None),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = sorted(nearest_vectors(spark, str(tmp_path)).collect())
    assert actual == [(0, 1, 2, 2**63 - 1), (0, 2, 1, -256)]


def test_job_matches_reference_sql(spark, sample):
    assert_equals_sql(spark, nearest_vectors, sample)
