"""Analyses, checks, measures and models over the retail tables.

Where a result can be stated in plain SQL, the statement sits beside the code as
``<analysis name>.sql`` (DuckDB dialect, raw tables as views under their own names).
The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement of the analysis ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
