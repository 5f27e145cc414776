"""Reference queries in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each package has one file per query in its ``sql`` directory. These files can reference the shared
definitions in ``plans/sql`` by name.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_specification(query: Callable) -> str | None:
    """Return a query function's self-contained SQL over the store's tables, or None if absent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_definitions(query_sql: str) -> str:
    """Prepend the shared definitions that a query references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_definitions(query_sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query_sql})" if ctes else query_sql


def _resolve_definitions(query_sql: str) -> dict[str, str]:
    """Recursively collect the shared definitions that a query references, in dependency order."""
    definitions: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query_sql):
        sql_file = files("feedgauge.plans") / "sql" / f"{name}.sql"
        if name not in definitions and sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            definitions |= {**_resolve_definitions(sql), name: sql}
    return definitions
