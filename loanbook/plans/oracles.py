"""Reference SQL that states what some jobs return, written for DuckDB over the same tables.

Each ``plans/sql/<job>.sql`` file is an independent statement of a job's result, used by the
tests to check the Spark plan; tables are referred to by their names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("loanbook.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("loanbook.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
