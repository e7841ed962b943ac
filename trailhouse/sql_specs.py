"""Reference SQL specs, in the DuckDB dialect, that define the expected query results.

Specs are written for clarity rather than scale, and the tests compare each query against its spec. A
spec is named after its query and stored in the adjacent ``sql`` folder. There are two ways to reuse SQL:

- a ``-- uses: a, b`` line makes the named specs available as CTEs;
- the macro ``@name(column)`` expands to the named expression, with the column substituted for ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _find_sql_files()


def build_spec_sql(name: str) -> str:
    """Build a self-contained statement over the dataset's tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_render_sql(dep)})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_sql(name)})"
        if ctes
        else _render_sql(name)
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return a spec's direct and transitive dependencies in topological order."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_render_sql(name))
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def _render_sql(name: str) -> str:
    source = _find_sql_files()[name].read_text(encoding="utf-8")
    return _MACRO_PATTERN.sub(
        lambda match: f"({_render_sql(match[1]).replace('$1', match[2])})", source
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
