"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name, written for
DuckDB over the input tables registered as views under their own names.  The tests run
both and compare; the files are the executable statement of what each job returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("quarry.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("quarry.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
