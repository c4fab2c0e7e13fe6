"""Brute-force DuckDB SQL reference queries that the tests use to verify the corpus jobs."""

from pathlib import Path


def load_statement(name: str) -> str:
    """Read ``<name>.sql``, which contains a SELECT over the corpus tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
