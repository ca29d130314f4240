"""DuckDB reference SQL that defines the expected query results for the tests.

Each statement is stored in ``sql/<name>.sql`` next to the query's code and is written for clarity, not speed. Like a
view, it references raw tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_expected_sql(name: str) -> bool:
    """Return whether the named query has reference SQL."""
    return name in _load_statements()


def expected_sql(name: str) -> str:
    """Return the self-contained reference SQL for the named query."""
    return complete(_load_statements()[name])


def complete(statement: str, **overrides: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs. ``overrides`` replace or add named statements."""
    statements = _load_statements() | overrides
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements and name not in dependencies:
                collect_dependencies(statements[name])
                dependencies[name] = statements[name]

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
