"""DuckDB SQL reference implementations of the exact queries, written for clarity over scale.

The files in `sql/` serve as documentation and test oracles; no query runs them. Each file declares
its dependencies in a `-- uses: a, b` line.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ", ".join(ctes) + f"\nSELECT * FROM {name}"
