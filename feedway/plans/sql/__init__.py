"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the test suite.

Each ``NAME.sql`` file computes, over the input tables registered as views under their own
names, the same rows as the job of that name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
