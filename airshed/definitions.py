"""Loader for the DuckDB reference SQL definitions stored alongside the jobs.

Each definition is a brute-force query for a job's expected output, written for clarity rather than scale, over
views named after the input tables. Definitions share no code with the jobs, and the tests compare the two.
A definition can include another with a ``${name}`` placeholder.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions, including shared subqueries."""
    return sorted(path.stem for path in _PACKAGE.rglob("*.sql"))


def load_definition(name: str) -> str:
    """Return the SQL of a definition with its ``${name}`` placeholders recursively expanded."""
    (path,) = _PACKAGE.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
