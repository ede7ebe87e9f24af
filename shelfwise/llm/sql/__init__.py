"""Brute-force (all-pairs) reference implementations of the two similarity queries, in plain DuckDB SQL."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
