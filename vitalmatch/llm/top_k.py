"""Exact top-k search by inner product with the threshold algorithm (Fagin et al., 2003).

Candidates and queries are hash-partitioned into blocks, and each task processes one block of each.
The task sorts its candidates once per dimension. For each query it scans all sorted lists starting
from the highest-contributing end, scores each new candidate, and stops once the upper bound at the
current depth shows that no unseen candidate can beat the kth best. The per-block results are then
merged per query.

The algorithm terminates early when a query's weight is concentrated in a few dimensions. With many
equally weighted dimensions it scans most candidates, but the result is still exact.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    Ranks start at 1 and ties go to the smaller id. ``skip_own_id`` excludes the candidate with the
    same id as the query. Integer vectors produce exact long scores, clamped to the long range;
    other types produce doubles. Each task holds about ``block_rows`` rows from each input.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. If ids are duplicated, each id pair is returned once with its highest
    score. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(id_col, vector_col).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    dtype = "long" if is_integral else "double"
    queries, candidates = (_select_valid_vectors(df, dtype) for df in inputs)
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), n_blocks).cast("int")

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, skip_own_id)

    query_blocks = queries.withColumn("row", hash_to_block(n_query_blocks)).withColumn(
        "column", replicate_to_blocks(n_candidate_blocks)
    )
    candidate_blocks = candidates.withColumn(
        "row", replicate_to_blocks(n_query_blocks)
    ).withColumn("column", hash_to_block(n_candidate_blocks))
    query_id_type, candidate_id_type = (df.dtypes[0][1] for df in (queries, candidates))
    block_top_k = (
        query_blocks.groupBy("row", "column")
        .cogroup(candidate_blocks.groupBy("row", "column"))
        .applyInArrow(
            search,
            f"query_id {query_id_type}, candidate_id {candidate_id_type}, score {dtype}",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "candidate_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return block_top_k.select("query_id", rank, "candidate_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """A vector index that stores, for each dimension, the row indices sorted by that component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.ascending = np.argsort(vectors.T, axis=1)

    def search(
        self, query: np.ndarray, k: int, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` unseen rows and their scores, marking scanned rows in ``seen``."""
        neg_dims = np.flatnonzero(query < 0)
        pos_dims = np.flatnonzero(query > 0)
        nonzero_dims = np.append(neg_dims, pos_dims)
        if not len(nonzero_dims):
            rows = np.flatnonzero(~seen)[:k]
            return rows, self.vectors[rows] @ query
        rows = np.empty(0, int)
        scores = np.empty(0, query.dtype)
        depth = 0
        while not seen.all():
            scan_range = slice(depth, depth := 2 * depth + k)
            scanned_rows = np.vstack(
                [
                    self.ascending[neg_dims, scan_range],
                    self.ascending[:, ::-1][pos_dims, scan_range],
                ]
            )
            unseen = ~seen
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(unseen & seen)
            new_scores = self.vectors.take(new_rows, axis=0) @ query
            meets_cutoff = new_scores >= scores[-1] if len(rows) == k else slice(None)
            rows = np.append(rows, new_rows[meets_cutoff])
            scores = np.append(scores, new_scores[meets_cutoff])
            top_idx = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_idx], scores[top_idx]
            # Compare strictly: an unseen row that equals the kth score could win the tie-break.
            upper_bound = (
                self.vectors[scanned_rows[:, -1], nonzero_dims] @ query[nonzero_dims]
            )
            if len(rows) == k and upper_bound < scores[-1]:
                break
        return rows, scores


def _select_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_df = df.filter(F.isnotnull("id") & is_finite)
    return valid_df.select(
        F.col("id").alias("id"), F.col("vector").cast(f"array<{dtype}>")
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    candidates = candidates.sort_by("id")
    ids, best_scores = candidates["id"].to_numpy(), {}
    if len(queries) and len(candidates):
        vectors = _as_matrix(
            [*queries["vector"].to_numpy(), *candidates["vector"].to_numpy()]
        )
        index = SortedLists(vectors[len(queries) :])
        # Fetch extra rows so that duplicate ids cannot displace the kth distinct id.
        n_to_fetch = k + np.count_nonzero(ids[1:] == ids[:-1])
        for query_id, query in zip(queries["id"].to_pylist(), vectors):
            rows, scores = index.search(
                query, n_to_fetch, (ids == query_id) & skip_own_id
            )
            if scores.dtype == object:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            for candidate_id, score in zip(ids[rows].tolist(), scores.tolist()):
                best_scores[query_id, candidate_id] = max(
                    score, best_scores.get((query_id, candidate_id), score)
                )
    return pa.table(
        {
            "query_id": pa.array(
                [query_id for query_id, _ in best_scores], queries["id"].type
            ),
            "candidate_id": pa.array(
                [candidate_id for _, candidate_id in best_scores], candidates["id"].type
            ),
            "score": pa.array(best_scores.values(), queries["vector"].type.value_type),
        }
    )


def _as_matrix(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, using Python ints if scores could overflow int64."""
    matrix = np.zeros((len(vectors), max(map(len, vectors))), vectors[0].dtype)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    may_overflow = (
        matrix.dtype.kind == "i"
        and np.square(matrix, dtype=float).sum(1).max() > 2.0**56
    )
    return matrix.astype(object) if may_overflow else matrix
