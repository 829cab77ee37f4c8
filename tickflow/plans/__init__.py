"""Ready-made jobs: each takes a session and a folder of tick tables and returns a DataFrame.

Some jobs have an SQL statement beside them (``<job>.sql``) stating the same
result over the raw tables; the test-suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns (raises if it has none)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
