"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``harmpulse/sql/<job>.sql`` states in plain SQL (DuckDB dialect) what the
job of that name returns, over views named ``incidents``, ``incident_csv`` and
``brief_requests``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("harmpulse").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("harmpulse").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
