"""Load the DuckDB SQL reference implementations of the queries.

Each package keeps them in its ``sql`` folder. They are written for clarity, not for scale, and the
tests compare the Spark jobs against them. A ``${name}`` placeholder expands to the statement of
that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load and expand the statement ``name``, to run on views named after the input tables."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_subqueries(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL statement called {name!r}")


def expand_subqueries(statement: str) -> str:
    """Replace each ``${name}`` placeholder in ``statement`` with the named subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", statement)
