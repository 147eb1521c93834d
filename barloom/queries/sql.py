"""DuckDB reference statements used to independently verify query results.

Each is stored in a ``.sql`` file next to its query and reads the input tables by name. A ``-- uses: a, b`` line
declares dependencies on other statements, which can then be referenced as tables.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build a statement with its transitive dependencies prepended as CTEs, skipping the tables in ``given``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and cte_name not in given:
            sql = _SQL_FILES[cte_name].read_text()
            for dependency in re.findall(
                r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
            ):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
