"""Reference implementations of the jobs in plain SQL for DuckDB.

Each ``<job>.sql`` file sits next to the job's code and shares no logic with it, so tests can
compare their results. It reads the input tables by name, and may also read the derived tables
defined by the ``.sql`` files in :mod:`rollbook.registry`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return a self-contained query for the job's result, or None if it is nondeterministic."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    derived_tables = _resolve_derived_tables(query)
    if not derived_tables:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in derived_tables.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_derived_tables(query: str) -> dict[str, str]:
    """Return the SQL of each derived table that a query requires, in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        sql_file = files("rollbook.registry") / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            dependencies |= _resolve_derived_tables(sql) | {name: sql}
    return dependencies
