"""Reference implementations of the named queries, in DuckDB SQL over views named after the extracts.

The statements favour clear correctness over performance. ``<query>.sql`` holds a query's statement.
It may reference the views in ``shared/`` by name; those it depends on are prepended as CTEs.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements(sql_dir: Traversable | None = None) -> dict[str, str]:
    """Load self-contained SQL statements by query name. Those in a custom ``sql_dir`` can also use the shared views."""
    shared_views = _read_sql_files(files(__name__) / "shared")
    return {
        name: _with_shared_views(sql, shared_views)
        for name, sql in _read_sql_files(sql_dir or files(__name__)).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (file for file in sql_dir.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _with_shared_views(statement: str, shared_views: dict[str, str]) -> str:
    def resolve_dependencies(sql: str) -> list[str]:
        referenced_views = [
            name
            for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
            if name in shared_views
        ]
        return [
            view
            for name in referenced_views
            for view in (*resolve_dependencies(shared_views[name]), name)
        ]

    ctes = ",\n".join(
        f"{name} AS (\n{shared_views[name]})"
        for name in dict.fromkeys(resolve_dependencies(statement))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
