"""DuckDB reference SQL that computes each exact query's expected result from the source tables.

``sql/<name>.sql`` is the reference for the query of that name. It may use the CTEs in
``sql/shared``, which also provide the exact values that estimates and models are tested against.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_reference_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, which may read source tables and shared CTEs."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query uses so that it depends only on source tables."""
    shared_sql = {
        path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("shared/*.sql"))
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_sql and relation not in required_ctes:
                resolve_dependencies(shared_sql[relation])
                required_ctes[relation] = f"{relation} AS (\n{shared_sql[relation]})"

    resolve_dependencies(query)
    if not required_ctes:
        return query
    return "WITH " + ",\n".join(required_ctes.values()) + f"\nSELECT * FROM (\n{query})"
