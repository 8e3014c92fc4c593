"""Reference DuckDB SQL that the tests compare query results against.

Each statement is stored in a `.sql` file next to its query's code. A header line such as
`-- uses: apartments_normalize, parse_model_replies` makes other statements available as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def plain_sql(name: str) -> str:
    """Return runnable SQL for the named statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_plain_sql(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    headers = [
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [
        dep
        for header in headers
        for dep in header.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    all_deps = [
        cte for dep in direct_deps for cte in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
