"""Helpers for comparing Spark results with DuckDB and pure Python reference implementations."""

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from vitalmatch.plans.sql import load_sql
from vitalmatch.sources.layouts import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql)


def run_named_query(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's SQL queries by name and return its rows."""
    return run_query(data_dir, load_sql(name)).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_equals_sql(dtypes: list, rows: list, data_dir: str, sql: str) -> None:
    """Assert that the result is non-empty and matches the SQL query's schema and rows."""
    expected = run_query(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dtypes == list(zip(expected.columns, types))
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows


def edit_distance(left: str, right: str) -> int:
    """Compute the standard Levenshtein distance."""
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        current = [row]
        for column, b in enumerate(right):
            indel_cost = min(previous[column + 1], current[-1]) + 1
            current.append(min(previous[column] + (a != b), indel_cost))
        previous = current
    return previous[-1]


def pairwise_auroc(scored: Iterable[tuple[int, float]]) -> float:
    """Compute the AUROC of (label, score) rows by comparing all positive-negative pairs."""
    scored = list(scored)
    positives, negatives = (
        [score for label, score in scored if label == target] for target in (1, 0)
    )
    n_concordant = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return n_concordant / (len(positives) * len(negatives))
