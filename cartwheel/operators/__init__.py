"""Reports and checks over the store tables; each function returns a DataFrame.

``sql/`` holds, for many reports, an independent DuckDB formulation over views
named like the store tables (default parameters).  The tests compare each
report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what report ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
