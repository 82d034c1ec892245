"""Load the `.sql` files in the query packages. In these files, `${name}` references another file's result."""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement(name: str) -> str:
    """Return the DuckDB statement for `<name>.sql`. It expects views named after the input tables."""
    return expand_references(f"SELECT * FROM ${{{name}}}")


def expand_references(query: str, overrides: Mapping[str, str] | None = None) -> str:
    """Prepend all referenced SQL files as CTEs in dependency order, using the SQL in `overrides` where given."""
    ctes: dict[str, str] = {}
    pending = _REFERENCE_PATTERN.findall(query)
    while pending:
        name = pending.pop()
        if name not in ctes:
            (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
            ctes[name] = (overrides or {}).get(name) or path.read_text(encoding="utf-8")
            pending += _REFERENCE_PATTERN.findall(ctes[name])
    order = TopologicalSorter(
        {name: _REFERENCE_PATTERN.findall(sql) for name, sql in ctes.items()}
    ).static_order()
    cte_sql = ",\n".join(f"{name} AS MATERIALIZED (\n{ctes[name]})" for name in order)
    return _REFERENCE_PATTERN.sub(
        r"\1", f"WITH {cte_sql}\n{query}" if cte_sql else query
    )
