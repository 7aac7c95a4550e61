"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are stored in `sql` directories next to the jobs. They serve as documentation and for
validating results on a single machine; the jobs do not use them.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (
        files(package) / "sql"
        for package in ("homeground.plans", "homeground.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as topologically sorted CTEs."""
    statements = _load_sql_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [source for source in sources if source in statements]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
