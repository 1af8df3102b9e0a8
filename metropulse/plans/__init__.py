"""DataFrame plans: reports, analytics, merges and ingest from landed responses.

``sql/`` holds plain DuckDB SQL stating what several of the plans return;
the tests run it over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the plans that have expected SQL."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected SQL of plan ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
