"""DuckDB SQL that states what several jobs return, over the tables registered as views under their names.

Each statement lives in ``sql/<job>.sql`` beside the jobs and is used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files("inkstone.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    folder = resources.files("inkstone.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
