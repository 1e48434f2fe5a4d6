"""Reference SQL of the batch queries, one file per query, for DuckDB.

Each file states what its query returns over the stored tables registered
as views under their table names; the test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
