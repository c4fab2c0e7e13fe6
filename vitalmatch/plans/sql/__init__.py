"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The tests compare the Spark jobs' output against these queries. Each file is a single SELECT over
the source tables and the dependencies declared in its header:

* ``-- uses: name`` includes ``name.sql`` as a CTE.
* ``-- uses: name=file`` overrides ``name`` with another file throughout the query.
* ``-- apart: name`` is like ``uses``, but scopes that file's overrides to its own CTE.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql(name: str, folder: Path = _SQL_DIR) -> str:
    """Load ``<name>.sql`` with its dependencies as CTEs, searching ``folder`` then this package."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(file_stem: str) -> str:
        path = folder / f"{file_stem}.sql"
        sql = (path if path.exists() else _SQL_DIR / path.name).read_text(
            encoding="utf-8"
        )
        for dependency in _parse_header(sql, "uses"):
            cte_name, _, override = dependency.partition("=")
            if cte_name not in ctes:
                ctes[cte_name] = load_with_dependencies(override or cte_name)
        for cte_name in _parse_header(sql, "apart"):
            ctes[cte_name] = load_sql(cte_name, folder)
        return sql

    body = load_with_dependencies(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{body})" if ctes else body


def _parse_header(sql: str, directive: str) -> list[str]:
    return " ".join(re.findall(rf"^-- {directive}:(.*)$", sql, re.MULTILINE)).split()
