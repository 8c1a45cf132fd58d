"""Reference DuckDB SQL statements that the tests compare query results against.

Each statement lives in the ``sql`` folder next to its query. They favour readability over
performance and use cross joins where that is simplest. A statement declares its dependencies
on other statements in a ``-- uses: a, b`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_LIBRARY = Path(__file__).parent.parent
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_roots: Path) -> dict[str, str]:
    """Return all statements by name, with dependencies inlined as CTEs so that each needs only the input tables."""
    paths = sorted(
        path for root in (_LIBRARY, *extra_roots) for path in root.glob("*/sql/*.sql")
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    deps: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        deps[current] = [
            dep
            for line in _USES.findall(sql_by_name[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
