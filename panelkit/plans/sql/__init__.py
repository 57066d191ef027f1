"""Reference SQL for the survey jobs, one file per job, written for DuckDB.

Each file states what the job of the same name returns, over views named
after the input tables.  The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
