"""Expected results for the queries expressible in SQL, as DuckDB SQL over the same tables."""

from __future__ import annotations

from pathlib import Path


def expected_sql(name: str) -> str:
    """Load the reference SQL for the named query in ``queries``."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
